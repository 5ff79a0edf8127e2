"""Each distributor's stations from day to day, from the dated station history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.plans.history import HISTORY_SQL


def distributor_base(periods: DataFrame) -> DataFrame:
    """One row per distributor and day on which stations came to it or left it.

    ``periods`` is a station history (cnpj, distribuidora, valid_from, ...),
    whose periods follow each other without gaps. So only their starts matter:
    a station's first one makes it new, one with another distributor moves it,
    and no period is expanded into days. ``postos`` holds from a day until the
    distributor's next row.
    """
    order = Window.partitionBy("cnpj").orderBy("valid_from")
    starts = periods.select("distribuidora", F.col("valid_from").alias("dia"), F.lag("distribuidora").over(order).alias("before"))
    nothing, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def event(distributor: str, **counts) -> Column:
        return F.struct(F.col(distributor).alias("distribuidora"), *(
            counts.get(name, nothing).alias(name) for name in ("novos", "ganhos", "perdas")))

    events = starts.select("dia", F.explode(
        F.when(F.col("before").isNull(), F.array(event("distribuidora", novos=one)))
        .when(F.col("before") != F.col("distribuidora"),
              F.array(event("distribuidora", ganhos=one), event("before", perdas=one)))).alias("event")).select("dia", "event.*")
    days = events.groupBy("distribuidora", "dia").agg(*(F.sum(c).alias(c) for c in ("novos", "ganhos", "perdas")))
    so_far = Window.partitionBy("distribuidora").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("postos", F.sum(F.col("novos") + F.col("ganhos") - F.col("perdas")).over(so_far))


# Reference SQL (DuckDB dialect): counts the periods open on each day, instead of adding up events.
DISTRIBUTOR_BASE_SQL = f"""
WITH h AS ({HISTORY_SQL["station_history_scd2"]}),
l AS (SELECT *, lag(distribuidora) OVER (PARTITION BY cnpj ORDER BY valid_from) AS p FROM h),
d AS (SELECT distribuidora, valid_from AS dia FROM l WHERE p IS DISTINCT FROM distribuidora
      UNION SELECT p, valid_from FROM l WHERE p <> distribuidora)
SELECT distribuidora, dia,
  (SELECT count(*) FROM l WHERE l.distribuidora = d.distribuidora AND valid_from = dia AND p IS NULL) AS novos,
  (SELECT count(*) FROM l WHERE l.distribuidora = d.distribuidora AND valid_from = dia AND p <> l.distribuidora) AS ganhos,
  (SELECT count(*) FROM l WHERE p = d.distribuidora AND valid_from = dia AND p <> l.distribuidora) AS perdas,
  (SELECT count(*) FROM h WHERE h.distribuidora = d.distribuidora AND valid_from <= dia
     AND (valid_to IS NULL OR valid_to > dia)) AS postos
FROM d"""
