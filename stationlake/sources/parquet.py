"""Parquet sinks and scans, and catalog tables over Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


BLANK = "__BLANK__"  # the folder name of '', which Spark would otherwise store like NULL

# Each task moves its own files into place, instead of one process moving those of all folders at the end.
MOVED_BY_TASKS = ("mapreduce.fileoutputcommitter.algorithm.version", "2")


def _named_blanks(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``df`` with '' in text columns that become folders replaced by a name."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: F.when(F.col(c) == "", BLANK).otherwise(F.col(c)) for c in partition_cols if kinds[c] == "string"})


def restore_blanks(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows as they were before they were written: '' in place of its folder name.

    Filters on the columns still select folders.
    """
    kinds = dict(df.dtypes)
    return df.withColumns({c: F.when(F.col(c) == BLANK, "").otherwise(F.col(c)) for c in partition_cols if kinds[c] == "string"})


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      mode: str = "overwrite", compression: str = "snappy") -> None:
    """Hive-partitioned Parquet. ``rebalance`` spreads large partitions over
    tasks while keeping files per folder few; AQE sizes the shuffle."""
    (_named_blanks(df, partition_cols).hint("rebalance", *map(F.col, partition_cols))
       .write.mode(mode)
       .option("compression", compression)
       .option(*MOVED_BY_TASKS)
       .partitionBy(*partition_cols)
       .parquet(path))


def write_clustered(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """One folder per value of ``column`` with a single file each: the rows are
    shuffled by the column first. Suited to marts with a few rows per value."""
    _named_blanks(df, [column]).repartition(column).write.mode(mode).partitionBy(column).parquet(path)


def write_plain(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


FEW_ROWS = 1_000_000  # so few that one task can write them all


def write_dynamic_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``, keeping every other folder.

    ``df`` is read twice. Writing few rows to many folders takes as long as
    creating the files does, so the folders are then dealt to all cores.
    ``rebalance`` would give them to one task for each megabyte."""
    named = _named_blanks(df, partition_cols)
    if df.count() <= FEW_ROWS:
        spread = named.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *partition_cols)
    else:
        spread = named.hint("rebalance", *map(F.col, partition_cols))
    (spread.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option(*MOVED_BY_TASKS)
       .partitionBy(*partition_cols)
       .parquet(path))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 columns: Sequence[str] | None = None, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet folder (partition columns recovered from paths) with an
    explicit schema when given, so empty or all-NULL partitions keep their types,
    and return the columns in ``columns`` order (partition columns would
    otherwise come last). Name the text columns that are folders in
    ``partition_cols``, so that '' is told from NULL in them."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = restore_blanks(reader.parquet(path), partition_cols)
    if columns is not None:
        df = df.select(*columns)
    return df


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_cols: Sequence[str] = ()) -> str:
    """Expose a Parquet folder as an external catalog table and discover its
    partitions, so SQL filters on partition columns prune folders. A blank text
    in them shows as ``BLANK``. A previous
    external table of that name is redefined, its files untouched; a managed
    one is refused, since dropping it would delete its data."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return name


def partition_rows(spark: SparkSession, table: str, partition_cols: Sequence[str]) -> DataFrame:
    """Row count per partition of a catalog table."""
    return restore_blanks(spark.table(table), partition_cols).groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a table kept under ``root``.

    State tables are rewritten from their previous version, which Spark cannot
    overwrite while reading it, so each merge lands in a new folder; the write
    also cuts the lineage of iterative merges."""
    path = f"{root.rstrip('/')}/v={version:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path
