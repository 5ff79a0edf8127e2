"""Keeping silver and the marts up to date from newly landed days alone.

The marts of one state of silver form a version: a folder that counts once its
last file, a marker, is written. Readers take the newest complete version, so
they never see new marts beside old ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.relational import require_non_empty
from stationlake.plans import gold
from stationlake.plans.silver import deduplicate_silver, exploded_rows, merge_into_silver, obtained_dates, rows_of_dates
from stationlake.schemas import SILVER_COLUMN_NAMES, SILVER_KEY, SILVER_PARTITIONS, SILVER_SCHEMA
from stationlake.session import checkpoint_root, path_exists
from stationlake.sources import parquet

COMPLETE = "_COMPLETE"
RUN_TIMES = ("ingestion_at", "processed_at")  # no mart shows when a row came
SAME = 1e-9  # relative difference of sums that were added up in another order


def _files(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def newest_version(spark: SparkSession, gold_root: str) -> int | None:
    """The number of the newest complete version of the marts."""
    files, pattern = _files(spark, f"{gold_root}/v=*/{COMPLETE}")
    return max((int(re.search(r"/v=(\d+)/", str(f.getPath())).group(1)) for f in files.globStatus(pattern)), default=None)


def read_marts(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """All seven marts of the newest complete version."""
    version = newest_version(spark, gold_root)
    if version is None:
        raise FileNotFoundError(f"no complete version of the marts in {gold_root}")
    return {mart: spark.read.parquet(f"{gold_root}/v={version:06d}/{gold.MART_TABLES[mart]}") for mart in gold.MART_BUILDERS}


def publish_version(spark: SparkSession, marts: dict[str, DataFrame], gold_root: str) -> None:
    """Write all marts as the next version. What an unfinished run left of it is overwritten."""
    folder = f"{gold_root}/v={(newest_version(spark, gold_root) or 0) + 1:06d}"
    for mart, df in marts.items():
        df.write.mode("overwrite").parquet(f"{folder}/{gold.MART_TABLES[mart]}")
    files, marker = _files(spark, f"{folder}/{COMPLETE}")
    files.create(marker).close()


def _key(columns: list[str]) -> Column:
    """Columns as one value that is equal where all are, NULL to NULL."""
    return F.struct(*columns)


def silver_changes(silver: DataFrame, records: DataFrame) -> DataFrame:
    """(old, new): the silver rows that newly landed bronze records add or replace, before and after.

    Rows that come again with the same content are left out.
    """
    arrived = deduplicate_silver(exploded_rows(records))
    keys = arrived.select(_key(SILVER_KEY).alias("key"))
    current = (rows_of_dates(silver.select(SILVER_COLUMN_NAMES), obtained_dates(arrived))
               .withColumn("key", _key(SILVER_KEY)).join(keys, "key", "left_semi").drop("key"))
    shown = [c for c in SILVER_COLUMN_NAMES if c not in RUN_TIMES]

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(_key(SILVER_KEY).alias("key"), F.struct(*shown).alias(name))

    return (rows(deduplicate_silver(current.unionByName(arrived)), "new").join(rows(current, "old"), "key", "left")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new"))


def _same(a: Column, b: Column, kind: str) -> Column:
    if kind != "double":
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def updated_mart(mart: str, before: DataFrame, silver: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mart after ``changes``, and one row with the numbers of its rows inserted, updated and deleted.

    Only groups that a changed row belongs to, or belonged to, are computed again from ``silver``.
    """
    keys = gold.MART_KEYS[mart]
    source = [gold.SILVER_NAMES.get(c, c) for c in keys]
    touched = (changes.select(F.explode(F.array("old", "new")).alias("row")).where("row IS NOT NULL")
               .select(F.struct(*(F.col(f"row.{c}").alias(k) for c, k in zip(source, keys, strict=True))).alias("key")).distinct())
    group = F.struct(*(F.col(c).alias(k) for c, k in zip(source, keys, strict=True)))
    again = gold.MART_BUILDERS[mart](silver.withColumn("key", group).join(touched, "key", "left_semi").drop("key")).checkpoint()
    held = before.withColumn("key", _key(keys))
    after = held.join(touched, "key", "left_anti").drop("key").unionByName(again)

    old = held.join(touched, "key", "left_semi").select("key", F.struct(*before.columns).alias("old"))
    both = old.join(again.select(_key(keys).alias("key"), F.struct(*before.columns).alias("new")), "key", "full")
    same = [_same(F.col(f"old.{c}"), F.col(f"new.{c}"), kind) for c, kind in before.dtypes if c not in keys]
    alike = same[0]
    for one in same[1:]:
        alike = alike & one
    return after, both.agg(F.count_if(F.col("old").isNull()).alias("inserted"),
                           F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~alike).alias("updated"),
                           F.count_if(F.col("new").isNull()).alias("deleted"))


def update_gold(spark: SparkSession, records: DataFrame, silver_path: str, gold_root: str, stage: str) -> DataFrame:
    """Merge newly landed bronze ``records`` into silver, then bring all marts up to date and publish them together.

    Returns one row per mart: how many rows were inserted, updated, deleted and
    left unchanged. Reads the new records, stored silver and the stored marts,
    never older bronze days. Fails on empty silver before it touches a mart.

    ``stage`` is a folder of this batch. A run that was stopped is repeated
    with the same one: what the batch changes is stored there before silver is
    merged, so the marts miss nothing that silver already holds.
    """
    checkpoint_root(spark)

    def stored() -> DataFrame:
        return parquet.read_parquet(spark, silver_path, schema=SILVER_SCHEMA, columns=SILVER_COLUMN_NAMES, partition_cols=SILVER_PARTITIONS)

    if not path_exists(spark, f"{stage}/changes/_SUCCESS"):
        silver_changes(stored(), records).write.mode("overwrite").parquet(f"{stage}/changes")
    changes = spark.read.parquet(f"{stage}/changes")
    merge_into_silver(spark, silver_path, deduplicate_silver(exploded_rows(records)), f"{stage}/silver")
    # The marts read silver many times, so its many small partitions are gathered into a few files first.
    stored().write.mode("overwrite").parquet(f"{stage}/current")
    silver = require_non_empty(spark.read.parquet(f"{stage}/current"), "silver")

    before, marts, report = read_marts(spark, gold_root), {}, None
    for mart, old in before.items():
        marts[mart], counts = updated_mart(mart, old, silver, changes)
        row = counts.select(F.lit(mart).alias("name"), "inserted", "updated", "deleted",
                            (F.lit(old.count()) - F.col("updated") - F.col("deleted")).alias("unchanged"))
        report = row if report is None else report.unionByName(row)
    report.write.mode("overwrite").parquet(f"{stage}/report")
    publish_version(spark, marts, gold_root)
    return spark.read.parquet(f"{stage}/report")
