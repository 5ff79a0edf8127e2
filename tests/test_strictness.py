"""Malformed input, other time zones and crashes: results that must not depend on luck."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.functions.geo import dms_to_decimal
from stationlake.functions.text import parse_date, truncate_to_int
from stationlake.plans import ingest, quality, serving, silver
from stationlake.schemas import SILVER_COLUMN_NAMES, SILVER_PARTITIONS, SILVER_SCHEMA
from stationlake.sources import api, parquet


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_degrees_minutes_seconds(spark, ansi):
    want = {"-09:30:00,000": -9.5, "35:45:00.0": 35.75, "-00:30:00": -0.5, "09:30:00:99": 9.5, " -09:30:00": 9.5,
            "99:90:00": 100.5, "": None, "-09:30": None, "-9.5": None, "09:30:00S": None, None: None}
    rows = spark.createDataFrame([(k,) for k in want], "t string").select("t", dms_to_decimal("t")).collect()
    assert dict(map(tuple, rows)) == want


def test_a_final_newline_is_no_part_of_a_number(spark, ansi):
    df = spark.createDataFrame([("15\n", "01/02/2025\n"), ("15", "01/02/2025")], "n string, d string")
    assert [tuple(r) for r in df.select(truncate_to_int("n"), parse_date("d")).collect()] == [
        (None, None), (15, dt.date(2025, 2, 1))]
    ids = spark.createDataFrame([("1" * 14 + "\n",), ("1" * 14,)], "cnpj string")
    assert [r["cnpj"] for r in quality.cnpj_format_issues(ids).collect()] == ["1" * 14 + "\n"]


# Made-up lines: the first two are records, the others are broken on purpose.
LINES = ['{"cnpj":"1"}', ' {"cnpj":"2"} ', '{"cnpj":"1"} lixo', '{"a":1} {"a":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"a":2}']


def test_fetch_time_is_utc_in_any_zone(spark, new_york):
    ts = F.timestamp_micros(F.lit(1762065000123456))  # 2025-11-02T06:30:00.123456Z, in the hour that New York repeats
    assert spark.range(1).select(api.utc_iso_text(ts)).first()[0] == "2025-11-02T06:30:00.123456"


def test_pages_without_data_hold_no_records(spark, ansi):
    pages = spark.sql("""select 1L fetch_id, 1L run_id, 'AL' uf, 1 page_number, timestamp'2025-07-01' requested_at,
                         200 http_status, '{"data":null}' body, cast(null as string) error""")
    assert ingest._fetch_summary(pages).first()["records"] == 0


def test_an_empty_mart_is_not_consistent(spark):
    total = {"station_profile": "tancagem_total_posto", "station_map": "tancagem_total_posto",
             "product_capacity": "capacidade_estatica_total", "distributor_market": "capacidade_estatica_total",
             "distributor_footprint": "capacidade_total", "temporal_trend": "capacidade_total"}
    marts = {m: spark.createDataFrame([(0.5,)], f"{c} double") for m, c in total.items()}
    marts["geo_quality"] = spark.createDataFrame([(1, 1)], "postos_geo_validos int, total_postos int")
    rows = spark.createDataFrame([("1", 0.5)], "cnpj string, tancagem_volume double")

    def agree():
        return {r["check"]: r["passed"] for r in serving.consistency_checks(rows, marts).collect()}["capacity_totals_agree"]
    assert agree()
    marts["station_map"] = marts["station_map"].where("false")
    assert not agree()


def test_managed_tables_are_not_redefined(spark, scratch_dir):
    spark.range(1).write.mode("overwrite").saveAsTable("kept_table")
    with pytest.raises(ValueError, match="managed"):
        parquet.register_table(spark, "kept_table", scratch_dir, spark.range(1).schema)
    assert spark.table("kept_table").count() == 1


def _silver(spark, rows):
    """Rows of (cnpj, uf, capacity) on one date, later ones ingested later."""
    given = spark.createDataFrame([(c, u, v, dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, h)) for h, (c, u, v) in enumerate(rows)],
                                  "cnpj string, uf string, tancagem_volume double, data_obtencao_anp date, ingestion_at timestamp")
    known = {"produto_nome": F.lit("GASOLINA")} | {c: F.col(c) for c in given.columns}
    return given.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields))


def test_merge_empties_a_left_partition_and_survives_a_crash(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/silver"
    silver.merge_into_silver(spark, path, _silver(spark, [("1", "AL", 1.0), ("2", "SE", 2.0)]), f"{scratch_dir}/stage-1")
    late = spark.createDataFrame([("1",)], "cnpj string").join(_silver(spark, [("0", "BA", 0.0), ("1", "SE", 5.0)]), "cnpj")

    def crash(*args):
        raise RuntimeError("stopped while publishing")
    with monkeypatch.context() as broken:
        broken.setattr(parquet, "write_dynamic_partitions", crash)
        with pytest.raises(RuntimeError, match="stopped"):
            silver.merge_into_silver(spark, path, late.select(SILVER_COLUMN_NAMES), f"{scratch_dir}/stage-2")
    silver.merge_into_silver(spark, path, late.select(SILVER_COLUMN_NAMES), f"{scratch_dir}/stage-2")
    found = parquet.read_parquet(spark, path, schema=SILVER_SCHEMA).select("cnpj", "uf", "tancagem_volume").collect()
    assert sorted(map(tuple, found)) == [("1", "SE", 5.0), ("2", "SE", 2.0)]


def test_a_large_partition_is_written_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).select(F.lit("AL").alias(SILVER_PARTITIONS[0]), "id", F.sha2(F.col("id").cast("string"), 256))
        parquet.write_partitioned(rows, f"{scratch_dir}/hot", SILVER_PARTITIONS[:1])
        files = spark.read.parquet(f"{scratch_dir}/hot").select("_metadata.file_path").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert files > 1


def test_blank_states_stay_apart_from_missing_ones(spark, sf0001, scratch_dir):
    """Through partitioned files, per-state files, a merge and a catalog table."""
    records = spark.read.parquet(f"{sf0001}/station_records.parquet")
    third = F.crc32("cnpj") % 3
    state = F.when(third == 0, " ").when(third == 1, None).otherwise(F.col("uf"))
    clean = silver.silver_stations(records.withColumn("uf", state)).drop("processed_at").withColumn(
        "processed_at", F.lit("2025-01-01").cast("timestamp")).select(SILVER_COLUMN_NAMES).checkpoint()
    expected = {r["uf"]: r["count"] for r in clean.groupBy("uf").count().collect()}
    assert expected[""] and expected[None]

    def states(df):
        return {r["uf"]: r["count"] for r in df.groupBy("uf").count().collect()}

    def stored():
        return parquet.read_parquet(spark, f"{scratch_dir}/silver", schema=SILVER_SCHEMA, columns=SILVER_COLUMN_NAMES,
                                    partition_cols=SILVER_PARTITIONS)

    parquet.write_partitioned(clean, f"{scratch_dir}/silver", SILVER_PARTITIONS)
    assert states(stored()) == expected
    silver.merge_into_silver(spark, f"{scratch_dir}/silver", clean.where("uf = ''"), f"{scratch_dir}/stage")
    assert states(stored()) == expected
    assert stored().where("uf = ''").count() == expected[""]
    parquet.write_clustered(clean.select("uf", "cnpj"), f"{scratch_dir}/mart", "uf")
    schema = clean.select("cnpj", "uf").schema
    assert states(parquet.read_parquet(spark, f"{scratch_dir}/mart", schema=schema, partition_cols=["uf"])) == expected
    table = parquet.register_table(spark, "blank_states", f"{scratch_dir}/mart", schema, ["uf"])
    assert {r["uf"]: r["rows"] for r in parquet.partition_rows(spark, table, ["uf"]).collect()} == expected


def test_merging_the_same_rows_again_rewrites_no_partition(spark, scratch_dir):
    rows = _silver(spark, [("1", "AL", 1.0), ("2", "SE", 2.0)])
    for stage in ("a", "b"):
        silver.merge_into_silver(spark, f"{scratch_dir}/silver", rows, f"{scratch_dir}/{stage}")
        files = {r[0] for r in spark.read.parquet(f"{scratch_dir}/silver").select("_metadata.file_path").distinct().collect()}
        first = files if stage == "a" else first
    assert files == first


def test_few_rows_in_many_folders_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(60).selectExpr("id", "string(id % 30) AS place")
    parquet.write_dynamic_partitions(rows, f"{scratch_dir}/t", ["place"])
    stored = spark.read.parquet(f"{scratch_dir}/t")
    files = stored.select(F.col("_metadata.file_name").alias("name")).distinct().collect()
    assert stored.count() == 60
    assert len({f["name"].split("-")[1] for f in files}) > 1
