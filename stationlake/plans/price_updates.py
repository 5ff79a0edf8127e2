"""Stored price tables, kept up to date from newly delivered surveys.

Prices and their history are stored by day, city prices by week. A delivery
replaces only the days and weeks that it changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans import prices
from stationlake.session import path_exists
from stationlake.sources import parquet

STORED_BY = {"price_silver": "data_coleta", "station_price_history": "data_coleta", "price_by_city_week": "semana"}
SAME = 1e-9  # relative difference of means that were added up in another order
WEEK = dt.timedelta(7)


def price_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The stored tables as they follow from clean prices."""
    return {"price_silver": clean, "station_price_history": prices.station_price_history(clean),
            "price_by_city_week": prices.price_by_city_week(clean)}


def build_price_tables(surveys: DataFrame, root: str) -> None:
    """Write all tables from scratch."""
    for name, table in price_tables(prices.price_silver(surveys)).items():
        parquet.write_partitioned(table, f"{root}/{name}", [STORED_BY[name]])


def _distinct_days(rows: DataFrame, column: str) -> list[dt.date]:
    """Days are as few as in the calendar, so they may go through the driver to select partitions."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _stage(spark: SparkSession, new: DataFrame, stored: dict[str, DataFrame], stage: str) -> None:
    """Write the new content of every day and week that ``new`` prices change, and the report."""
    def staged(name: str, rows: DataFrame) -> DataFrame:
        parquet.write_partitioned(rows, f"{stage}/{name}", [STORED_BY[name]])
        return parquet.read_parquet(spark, f"{stage}/{name}", schema=rows.schema, columns=rows.columns)

    old = stored["price_silver"]
    days = _distinct_days(new, "data_coleta")
    on_days = F.col("data_coleta").isin(days)
    key = ["cnpj", "produto_nome", "data_coleta"]
    rest = [c for c in prices.PRICE_COLUMNS if c not in key]
    merged = (old.where(on_days).unionByName(new).groupBy(*key)
              .agg(F.max_by(F.struct(*rest), "price_id").alias("last")).select(*key, "last.*").select(prices.PRICE_COLUMNS))
    clean = old.where(~on_days).unionByName(staged("price_silver", merged))

    # A price also changes the entry of the next one at its station, on whatever day that is.
    stations = new.select("cnpj", "produto_nome").distinct()
    again = prices.station_price_history(clean.join(stations, ["cnpj", "produto_nome"], "left_semi")).where(
        on_days | F.col("data_anterior").isin(days)).checkpoint()
    history = stored["station_price_history"]
    untouched = history.where(F.col("data_coleta").isin(_distinct_days(again, "data_coleta"))).join(again.select(key), key, "left_anti")
    staged("station_price_history", untouched.select(history.columns).unionByName(again))

    # A week also shows the mean of the week before.
    changed = {day - dt.timedelta(day.weekday()) for day in days}
    shown = changed | {week + WEEK for week in changed}
    read = shown | {week - WEEK for week in changed}
    near = clean.where(F.col("data_coleta").isin([week + dt.timedelta(d) for week in read for d in range(7)]))
    weeks = staged("price_by_city_week", prices.price_by_city_week(near).where(F.col("semana").isin(list(shown))))
    _changed_weeks(stored["price_by_city_week"], weeks, list(changed)).write.mode("overwrite").parquet(f"{stage}/report")


def _changed_weeks(before: DataFrame, after: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """City prices of these weeks that came, went or changed, with their old and new number and mean."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("semana").isin(weeks)).select(
            F.struct("uf", "municipio", "produto_nome", "semana").alias("key"),
            F.col("precos").alias(f"precos_{name}"), F.col("preco_medio").alias(f"preco_medio_{name}"))

    old, new = F.col("preco_medio_antes"), F.col("preco_medio_depois")
    same = (F.col("precos_antes") == F.col("precos_depois")) & (F.abs(old - new) <= SAME * F.greatest(old, new))
    return side(before, "antes").join(side(after, "depois"), "key", "full").where(~F.coalesce(same, F.lit(False))).select(
        "key.*", "precos_antes", "precos_depois", "preco_medio_antes", "preco_medio_depois")


def update_prices(spark: SparkSession, surveys: DataFrame, root: str, stage: str) -> DataFrame:
    """Merge newly delivered ``surveys`` into the tables under ``root`` and return every weekly city price that changed.

    Late corrections change the week they belong to, however old. Rows that are
    no valid prices are set aside in ``<stage>/quarantine``. The days before a
    late price are searched for the station's previous one, in the few columns
    of the history alone; all else reads the changed days and weeks.

    ``stage`` is a folder of this delivery. All changes are complete there
    before the first table is touched, so a run that was stopped is repeated
    with the same folder and gives the same tables and report.
    """
    new = prices.price_silver(surveys)
    schemas = {name: table.schema for name, table in price_tables(new).items()}
    if not path_exists(spark, f"{stage}/report/_SUCCESS"):
        prices.rejected_prices(surveys).write.mode("overwrite").parquet(f"{stage}/quarantine")
        stored = {name: parquet.read_parquet(spark, f"{root}/{name}", schema=schema, columns=schema.names)
                  for name, schema in schemas.items()}
        _stage(spark, new.checkpoint(), stored, stage)
    for name, schema in schemas.items():
        changed = parquet.read_parquet(spark, f"{stage}/{name}", schema=schema, columns=schema.names)
        parquet.write_dynamic_partitions(changed, f"{root}/{name}", [STORED_BY[name]])
    return spark.read.parquet(f"{stage}/report")
