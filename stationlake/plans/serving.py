"""Publishing: marts as external catalog tables, state views over them, the
pre-publication consistency checks and the whole gold refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.relational import require_non_empty
from stationlake.plans import gold
from stationlake.sources import parquet

# View published over each mart; the state-specific ones take a suffix.
MART_VIEWS = {
    "station_profile": "vw_postos",
    "product_capacity": "vw_capacidade",
    "distributor_footprint": "vw_distribuidoras",
    "geo_quality": "vw_geo_qualidade",
    "temporal_trend": "vw_temporal",
}

VIEW_NAMES = {
    "station_profile": "view_stations",
    "product_capacity": "view_capacity",
    "distributor_footprint": "view_distributors",
    "geo_quality": "view_geo_quality",
    "temporal_trend": "view_temporal",
}


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_mart(mart: str, df: DataFrame, path: str) -> None:
    """Write the mart's Parquet folder, one folder per state where readers ask for a state."""
    if mart in gold.STATE_PARTITIONED:
        parquet.write_clustered(df, path, "uf")
    else:
        parquet.write_plain(df, path)


def register_mart(spark: SparkSession, mart: str, df: DataFrame, path: str) -> str:
    """Point the mart's catalog table to ``path``, which holds the rows of ``df``."""
    table = gold.MART_TABLES[mart]
    cols = [c for c in df.columns if c != "uf"] + ["uf"] if mart in gold.STATE_PARTITIONED else df.columns
    parquet.register_table(spark, table, path, df.select(*cols).schema, ["uf"] if mart in gold.STATE_PARTITIONED else ())
    return table


def publish_mart(spark: SparkSession, mart: str, df: DataFrame, path: str) -> str:
    """Write one mart and (re)register it as a catalog table."""
    write_mart(mart, df, path)
    return register_mart(spark, mart, df, path)


def publish_view(spark: SparkSession, mart: str, columns: list[str], state: str | None = "AL") -> str:
    """Create or replace the mart's view. Views filter on the state exactly
    (NULL never matches), and read the table's current files at query time;
    the temporal mart has no state, so its view shows every row."""
    table = gold.MART_TABLES[mart]
    base = MART_VIEWS[mart]
    select = ", ".join(f"`{c}`" for c in columns)
    if mart == "temporal_trend" or state is None:
        name = base
        sql = f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {table}"
    else:
        name = f"{base}_{state.lower()}"
        sql = f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {table} WHERE uf = {_quote(state or parquet.BLANK)}"
    spark.sql(sql)
    return name


def consistency_checks(silver: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """One row per check with passed true or false; every check is a distributed
    aggregate, and only the one-row results meet."""
    totals = [
        marts["station_profile"].agg(F.sum("tancagem_total_posto").alias("t")),
        marts["station_map"].agg(F.sum("tancagem_total_posto").alias("t")),
        marts["product_capacity"].agg(F.sum("capacidade_estatica_total").alias("t")),
        marts["distributor_market"].agg(F.sum("capacidade_estatica_total").alias("t")),
        marts["distributor_footprint"].agg(F.sum("capacidade_total").alias("t")),
        marts["temporal_trend"].agg(F.sum("capacidade_total").alias("t")),
    ]
    mart_totals = totals[0]
    for t in totals[1:]:
        mart_totals = mart_totals.unionByName(t)
    s = silver.agg(F.sum("tancagem_volume").alias("s"))
    spread = mart_totals.agg(F.max("t").alias("hi"), F.min("t").alias("lo"),
                             F.count("t").alias("n"))
    both = spread.unionByName(s.select(F.lit(None).cast("double").alias("hi"),
                                       F.lit(None).cast("double").alias("lo"),
                                       F.lit(None).cast("bigint").alias("n"), "s"),
                              allowMissingColumns=True)
    agree = both.agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.max("n").alias("n"),
                     F.max("s").alias("s"))
    tol = F.lit(1e-9) * F.abs("s")
    capacity = agree.select(
        F.lit("capacity_totals_agree").alias("check"),
        F.coalesce((F.col("n") == len(totals)) & ((F.col("hi") - F.col("s")) <= tol) & ((F.col("s") - F.col("lo")) <= tol),
                   F.col("s").isNull() & (F.col("n") == 0)).alias("passed"))
    valid = marts["geo_quality"].agg(F.coalesce(
        F.bool_and(F.col("postos_geo_validos") <= F.col("total_postos")), F.lit(True)).alias("passed"))
    profiles = marts["station_profile"].agg(F.count(F.lit(1)).alias("n"))
    stations = silver.select("cnpj").distinct().agg(F.count(F.lit(1)).alias("m"))
    per_station = profiles.unionByName(stations.select(F.lit(None).cast("bigint").alias("n"), "m"),
                                       allowMissingColumns=True)
    one = per_station.agg((F.max("n") == F.max("m")).alias("passed"))
    non_empty = silver.agg((F.count(F.lit(1)) > 0).alias("passed"))
    return (capacity
            .unionByName(valid.select(F.lit("valid_not_above_total").alias("check"), "passed"))
            .unionByName(one.select(F.lit("one_profile_per_station").alias("check"), "passed"))
            .unionByName(non_empty.select(F.lit("silver_not_empty").alias("check"), "passed")))


CAPACITY_COLUMNS = ("tancagem_total_posto", "capacidade_estatica_total", "capacidade_total")


def refresh_gold(spark: SparkSession, silver: DataFrame, gold_root: str, state: str = "AL") -> dict[str, str]:
    """Check silver, rebuild all seven marts from one persisted scan, publish
    them as tables and then replace the state views. Returns the table or view
    of each mart name and view name.

    Each run writes into a new folder below ``gold_root``. Tables are pointed
    to it once all marts are complete, so a run that fails leaves the old ones
    readable. Old folders stay for readers that still use them."""
    used = silver.persist()
    try:
        require_non_empty(used, "silver")
        built = {mart: build(used) for mart, build in gold.MART_BUILDERS.items()}
        folder = f"{gold_root.rstrip('/')}/{uuid.uuid4().hex}"
        for mart, df in built.items():
            write_mart(mart, df, f"{folder}/{gold.MART_TABLES[mart]}")
    finally:
        used.unpersist()
    published = {mart: register_mart(spark, mart, df, f"{folder}/{gold.MART_TABLES[mart]}") for mart, df in built.items()}
    return published | {view: publish_view(spark, mart, built[mart].columns, state) for mart, view in VIEW_NAMES.items()}


def published_totals(spark: SparkSession, published: dict[str, str]) -> DataFrame:
    """Rows and capacity of every published mart and view, read back."""
    found = None
    for name, table in published.items():
        df = spark.table(table)
        capacity = next((F.sum(c) for c in CAPACITY_COLUMNS if c in df.columns), F.lit(None).cast("double"))
        kind = "view" if name in VIEW_NAMES.values() else "mart"
        row = df.agg(F.count("*").alias("rows"), capacity.alias("capacidade")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows", "capacidade")
        found = row if found is None else found.unionByName(row)
    return found
