import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.operators.changes import marked_periods, merge_days
from stationlake.plans import history
from tests.compare import assert_same_rows, duck, rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(history.HISTORY_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_history_matches_reference(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), history.HISTORY_SQL[name])


def _days(records):
    return sorted(r[0] for r in records.select("ingestion_date").distinct().collect())


def test_current_merge_day_by_day_equals_all_at_once(spark, sf001):
    records = spark.read.parquet(f"{sf001}/station_records.parquet")
    days = _days(records)[-4:]
    base = records.where(F.col("ingestion_date") < F.lit(days[0]))
    current = history.upsert_current(None, base).checkpoint()
    for d in days:
        current = history.upsert_current(current, records.where(F.col("ingestion_date") == F.lit(d))).checkpoint()
    at_once = history.upsert_current(None, records)
    assert rows_of(current.collect()) == rows_of(at_once.collect())


def test_history_merged_in_any_order_equals_bulk(spark, sf001):
    """Late days split periods, two days may come together, and a repeated day changes nothing."""
    records = spark.read.parquet(f"{sf001}/station_records.parquet")
    days = _days(records)
    late = [days[-1:], days[3:5], days[-40:-39], days[:1], days[-1:], days[-2:-1]]
    hist = history.marked_history(records.where(~F.col("ingestion_date").isin(sum(late, [])))).checkpoint()
    for some in late:
        hist = history.merge_history_days(hist, records.where(F.col("ingestion_date").isin(some))).checkpoint()
    assert rows_of(hist.collect()) == rows_of(history.marked_history(records).collect())
    assert rows_of(hist.drop("days").collect()) == rows_of(history.station_history(records).collect())
    per_station = hist.groupBy("cnpj").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_station.where("c <> 1").count() == 0


def test_a_late_day_splits_a_period(spark):
    def rows(*days):
        return spark.createDataFrame([("s", dt.date(2025, 7, d), value) for d, value in days], "id string, day date, value string")

    stored = marked_periods(rows((1, "a"), (3, "a"), (5, "b")), "id", "day", ["value"])
    merged = merge_days(stored, rows((2, "b"), (4, "b")), "id", "day", ["value"]).orderBy("valid_from").collect()
    assert [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["value"], [d.day for d in r["days"]]) for r in merged] == [
        (1, 2, "a", [1]), (2, 3, "b", [2]), (3, 4, "a", [3]), (4, None, "b", [4, 5])]
    assert merge_days(stored, rows((9, "b")).limit(0), "id", "day", ["value"]).count() == 2
