import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.plans import serving, silver
from stationlake.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
from stationlake.sources import parquet

FOLDERS = ["sf0.01", "odd"]


def test_silver_partitions_sum_to_silver(spark, sf001):
    parts = jobs.silver_partitions(spark, sf001)
    total = parts.agg(F.sum("rows")).first()[0]
    assert total == jobs.silver_stations(spark, sf001).count()
    plan = spark.sql("SELECT * FROM silver_postos WHERE uf = 'SE'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


VIEWS = {"view_stations": "station_profile", "view_capacity": "product_capacity",
         "view_distributors": "distributor_footprint", "view_geo_quality": "geo_quality"}


def test_mart_consistency_all_pass(spark, sf001):
    rows = {r.check: r.passed for r in jobs.mart_consistency(spark, sf001).collect()}
    assert rows == {"capacity_totals_agree": True, "valid_not_above_total": True,
                    "one_profile_per_station": True, "silver_not_empty": True}


def test_refresh_gold_refuses_empty_silver(spark, sf001, scratch_dir):
    from stationlake.operators.relational import EmptyInputError

    empty = jobs.silver_stations(spark, sf001).limit(0)
    with pytest.raises(EmptyInputError):
        serving.refresh_gold(spark, empty, scratch_dir)


def test_failed_refresh_leaves_old_marts_readable(spark, sf0001, scratch_dir, monkeypatch):
    clean = jobs.silver_stations(spark, sf0001)
    tables = serving.refresh_gold(spark, clean.where("uf = 'AL'"), scratch_dir)
    before = {name: spark.table(table).count() for name, table in tables.items()}
    write, written = serving.write_mart, []

    def fail_at_the_fourth(mart, df, path):
        if len(written) == 3:
            raise OSError("made up for the test")
        written.append(mart)
        write(mart, df, path)

    monkeypatch.setattr(serving, "write_mart", fail_at_the_fourth)
    with pytest.raises(OSError):
        serving.refresh_gold(spark, clean, scratch_dir)
    assert {name: spark.table(table).count() for name, table in tables.items()} == before


def test_silver_merge_reads_only_partitions_of_its_dates(spark, sf0001, scratch_dir):
    parquet.write_partitioned(jobs.silver_stations(spark, sf0001), scratch_dir, SILVER_PARTITIONS)
    stored = parquet.read_parquet(spark, scratch_dir, schema=SILVER_SCHEMA)
    day = stored.agg(F.max("data_obtencao_anp")).first()[0]
    for dates in ([day], [day, None], [None]):
        some = silver.rows_of_dates(stored, dates)
        assert "PartitionFilters: [" in (plan := some._jdf.queryExecution().toString()) and "PartitionFilters: []" not in plan
        assert some.count() == sum(r[0] in dates for r in stored.select("data_obtencao_anp").collect())
