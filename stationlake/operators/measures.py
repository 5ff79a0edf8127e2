"""Aggregate measures and guarded ratios used by the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_list(c: Column | str, sep: str = ", ") -> Column:
    """Distinct non-NULL values sorted by UTF-8 bytes and joined; '' when none."""
    return F.concat_ws(sep, F.array_sort(F.collect_set(_c(c))))


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_c(c))


def distinct_count_if(c: Column | str, predicate: Column) -> Column:
    """Distinct non-NULL values among rows where ``predicate`` is true; 0 when none."""
    return F.count_distinct(F.when(predicate, _c(c)))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator when the denominator is positive, else 0.0."""
    d = _c(denominator)
    return F.when(d > 0, _c(numerator) / d).otherwise(F.lit(0.0))


def percent_or_zero(part: Column | str, total: Column | str) -> Column:
    """100 * part / total, unrounded, when total is positive; else 0.0."""
    t = _c(total)
    return F.when(t > 0, _c(part) / t * 100.0).otherwise(F.lit(0.0))


def share_within(df: DataFrame, scope: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Append, for each ``measure -> output``, the measure as a percentage of its
    sum over the rows of the same ``scope``.

    Meant for already-aggregated rows (one per scope member), so the window
    holds a handful of rows per scope and never a raw table's worth.
    """
    w = Window.partitionBy(*scope)
    return df.withColumns(
        {out: percent_or_zero(F.col(m), F.sum(F.col(m)).over(w)) for m, out in measures.items()}
    )
