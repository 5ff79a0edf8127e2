"""Change detection over per-entity, per-day snapshots: value changes
between consecutive days and validity periods (slowly changing history)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(cols: Sequence[str], prefix: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return out


def changes_between_days(snap: DataFrame, entity: str, day: str, values: Sequence[str],
                         previous: dict[str, str], current: dict[str, str]) -> DataFrame:
    """One row per entity and day whose ``values`` differ from the entity's
    previous day in ``snap``; the first day of an entity gives no row.

    ``snap`` must already hold one row per (entity, day), so a window holds an
    entity's days, never its raw records.
    """
    w = Window.partitionBy(entity).orderBy(day)
    lagged = snap.select(entity, day, *values, *[F.lag(v).over(w).alias("_prev_" + v) for v in values],
                         F.lag(day).over(w).alias("_prev_day"))
    changed = lagged.where(F.col("_prev_day").isNotNull() & _differs(values, "_prev_"))
    return changed.select(entity, day, *[F.col("_prev_" + v).alias(a) for v, a in previous.items()],
                          *[F.col(v).alias(a) for v, a in current.items()])


def validity_periods(snap: DataFrame, entity: str, day: str, values: Sequence[str],
                     start: str = "valid_from", end: str = "valid_to",
                     current: str = "is_current") -> DataFrame:
    """Group each entity's consecutive days with equal ``values`` into periods:
    ``start`` is the period's first day, ``end`` the next period's first day
    (NULL for the latest period). A value set that returns opens a new period."""
    w = Window.partitionBy(entity).orderBy(day)
    lagged = snap.select(entity, day, *values,
                         *[F.lag(v).over(w).alias("_prev_" + v) for v in values],
                         F.lag(day).over(w).alias("_prev_day"))
    starts = lagged.where(F.col("_prev_day").isNull() | _differs(values, "_prev_"))
    periods = starts.select(entity, F.col(day).alias(start), *values)
    nxt = Window.partitionBy(entity).orderBy(start)
    return (periods.withColumn(end, F.lead(start).over(nxt))
            .withColumn(current, F.col(end).isNull())
            .select(entity, start, end, *values, current))


def marked_periods(snap: DataFrame, entity: str, day: str, values: Sequence[str],
                   start: str = "valid_from", end: str = "valid_to",
                   current: str = "is_current", marks: str = "days") -> DataFrame:
    """Validity periods that also hold, in ``marks``, the days on which they were seen.

    ``snap`` has one row per (entity, day), so the marks of a period are no
    more than the days of the calendar.
    """
    w = Window.partitionBy(entity).orderBy(day)
    nxt = Window.partitionBy(entity).orderBy(start)
    starts = snap.select(entity, day, *values, F.lag(day).over(w).isNull().alias("_first"),
                         *[F.lag(v).over(w).alias("_prev_" + v) for v in values])
    numbered = starts.withColumn("_period", F.count_if(F.col("_first") | _differs(values, "_prev_")).over(w))
    return (numbered.groupBy(entity, "_period", *values)
            .agg(F.min(day).alias(start), F.array_sort(F.collect_list(day)).alias(marks))
            .withColumn(end, F.lead(start).over(nxt)).withColumn(current, F.col(end).isNull())
            .select(entity, start, end, *values, current, marks))


def merge_days(history: DataFrame, snap: DataFrame, entity: str, day: str, values: Sequence[str],
               marks: str = "days") -> DataFrame:
    """Merge the snapshots of any days into marked periods, in whatever order days arrive.

    A day inside a period with other values splits it, since the marks tell on
    which later days the old values were seen again. A day that comes again
    replaces the values of the entities that it holds. Only their periods are
    formed anew; all others pass unchanged.
    """
    arrived = snap.select(entity).distinct()
    seen = (history.join(arrived, entity, "left_semi").select(entity, F.explode(marks).alias(day), *values)
            .join(snap.select(entity, day), [entity, day], "left_anti"))
    again = marked_periods(seen.unionByName(snap.select(entity, day, *values)), entity, day, values, marks=marks)
    return history.join(arrived, entity, "left_anti").select(again.columns).unionByName(again)
