"""Row-level operators: explode, keep-latest deduplication, guards and filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class EmptyInputError(RuntimeError):
    """Raised when a job's input has no rows and nothing may be overwritten."""


def explode_items(df: DataFrame, array_col: str, alias: str, outer: bool = False) -> DataFrame:
    """One row per element of ``array_col``; NULL or empty arrays give no row
    (or one row with a NULL item when ``outer``). A NULL element still gives a row."""
    gen = F.explode_outer if outer else F.explode
    return df.withColumn(alias, gen(F.col(array_col)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (lexicographic,
    NULL lowest, strings by UTF-8 bytes), ties broken by the remaining
    columns in table order.

    Runs as a grouped ``max`` over a struct, so each map task reduces its
    rows to one per key before the shuffle: a key holding a large share of
    the rows costs no more than any other key, unlike a window sort.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = [c for c in order if c not in keys] + rest
    best = F.max(F.struct(*[F.col(c) for c in packed])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def require_non_empty(df: DataFrame, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise before anything downstream is overwritten."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty; refusing to overwrite outputs")
    return df


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.where(F.col(column).isin(list(values)))


def all_not_null(*cols: str | Column) -> Column:
    """True when every column is non-NULL."""
    out = F.lit(True)
    for c in cols:
        out = out & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return out
