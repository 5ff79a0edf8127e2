"""Runnable jobs: each takes a session and the folder holding the input tables
(``station_records``, ``bronze_lines``, ``page_probes``, ``registry_pages``)
and returns its result as a DataFrame. Jobs that publish tables write them
under a fresh folder of the session's shared checkpoint location and return
what a reader of the published table sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.plans import (
    analytics,
    base,
    competition,
    forecast,
    gold,
    history,
    identity,
    ingest,
    map_tiles,
    names,
    prices,
    quality,
    serving,
    silver,
    units,
)
from stationlake.schemas import SILVER_COLUMN_NAMES, SILVER_PARTITIONS, SILVER_SCHEMA
from stationlake.session import checkpoint_root, work_dir
from stationlake.sources import api, bronze, parquet
from stationlake.sources.tables import (
    BRONZE_LINES,
    PAGE_PROBES,
    PRICE_SURVEYS,
    REGISTRY_PAGES,
    STATION_RECORDS,
    UNIT_SPELLINGS,
    read_table,
)


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return silver.silver_stations(read_table(spark, tables, STATION_RECORDS))


def _published_mart(spark: SparkSession, tables: str, mart: str) -> DataFrame:
    df = gold.MART_BUILDERS[mart](_silver(spark, tables))
    path = work_dir(spark, gold.MART_TABLES[mart])
    if mart in gold.STATE_PARTITIONED:
        parquet.write_clustered(df, path, "uf")
        return parquet.read_parquet(spark, path, schema=df.schema, columns=df.columns, partition_cols=["uf"])
    parquet.write_plain(df, path)
    return parquet.read_parquet(spark, path, schema=df.schema, columns=df.columns)


def silver_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Clean bronze station records into silver (one row per station, product, date)."""
    return _silver(spark, tables)


def station_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One profile row per station, published one folder per state."""
    return _published_mart(spark, tables, "station_profile")


def product_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """Stations and static capacity per state, city and product."""
    return _published_mart(spark, tables, "product_capacity")


def distributor_footprint(spark: SparkSession, tables: str) -> DataFrame:
    """Per distributor, state and city: stations, capacity, nozzles, product mix."""
    return _published_mart(spark, tables, "distributor_footprint")


def geo_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinate coverage per state and city."""
    return _published_mart(spark, tables, "geo_quality")


def temporal_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Station base per registry obtained date."""
    return _published_mart(spark, tables, "temporal_trend")


def station_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map points per raw coordinate pair and station identity."""
    return _published_mart(spark, tables, "station_map")


def distributor_market(spark: SparkSession, tables: str) -> DataFrame:
    """Distributor presence per state, city and product."""
    return _published_mart(spark, tables, "distributor_market")


# ---- analytics over silver -------------------------------------------------

def market_share(spark: SparkSession, tables: str) -> DataFrame:
    """Distributor share of stations and capacity within each state."""
    return analytics.market_share(_silver(spark, tables), ["uf"])


def market_share_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Distributor share of stations and capacity within each city."""
    return analytics.market_share(_silver(spark, tables), ["uf", "municipio"])


def market_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Distributor share of stations per state and obtained date."""
    return analytics.market_share_trend(_silver(spark, tables))


def capacity_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.capacity_by_state(_silver(spark, tables))


def capacity_by_product_state(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.capacity_by_product_state(_silver(spark, tables))


def capacity_by_unit(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.capacity_by_unit(_silver(spark, tables))


def top_distributors_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """The five distributors with most stations in each state."""
    return analytics.top_distributors_by_state(_silver(spark, tables), k=5)


def top_cities_by_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """The ten cities with most tank capacity in each state."""
    return analytics.top_cities_by_capacity(_silver(spark, tables), k=10)


def geo_quality_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return gold.geo_quality(_silver(spark, tables), keys=("uf",))


def approx_stations_per_city(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_stations_per_city(_silver(spark, tables))


def capacity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.capacity_quantiles(_silver(spark, tables))


def station_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.station_first_seen(_silver(spark, tables))


def dashboard_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of state AL, read from the partitioned silver table so that
    only that state's folders are scanned."""
    path = work_dir(spark, "silver")
    parquet.write_partitioned(_silver(spark, tables), path, SILVER_PARTITIONS)
    stored = parquet.read_parquet(spark, path, schema=SILVER_SCHEMA, columns=SILVER_COLUMN_NAMES, partition_cols=SILVER_PARTITIONS)
    return analytics.dashboard_slice(stored, states=["AL"])


# ---- data quality ----------------------------------------------------------

def dms_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dms_coordinates(read_table(spark, tables, STATION_RECORDS))


def coordinate_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    return quality.coordinate_parse_failures(read_table(spark, tables, STATION_RECORDS))


def date_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    return quality.date_parse_failures(read_table(spark, tables, STATION_RECORDS))


def cnpj_format_issues(spark: SparkSession, tables: str) -> DataFrame:
    return quality.cnpj_format_issues(read_table(spark, tables, STATION_RECORDS))


def stations_without_products(spark: SparkSession, tables: str) -> DataFrame:
    return quality.stations_without_products(read_table(spark, tables, STATION_RECORDS))


def dedup_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dedup_collisions(silver.exploded_rows(read_table(spark, tables, STATION_RECORDS)))


def coordinate_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.coordinate_duplicates(_silver(spark, tables))


def coordinates_outside_country(spark: SparkSession, tables: str) -> DataFrame:
    return quality.coordinates_outside_country(_silver(spark, tables))


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    return quality.ingest_audit(read_table(spark, tables, STATION_RECORDS))


# ---- registry history ------------------------------------------------------

def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, STATION_RECORDS)


def _latest_day(records: DataFrame):
    """The latest ingestion day; None in an empty table, which then has no rows before or on it."""
    return records.agg(F.max("ingestion_date")).first()[0]


def distributor_switches(spark: SparkSession, tables: str) -> DataFrame:
    return history.distributor_switches(_records(spark, tables))


def station_relocations(spark: SparkSession, tables: str) -> DataFrame:
    return history.station_relocations(_records(spark, tables))


def registry_day_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Stations added, removed and changed between the two latest ingestion days."""
    records = _records(spark, tables)
    days = [r[0] for r in records.select("ingestion_date").distinct()
            .orderBy(F.col("ingestion_date").desc()).limit(2).collect()]
    first, second = (days[-1], days[0]) if days else (None, None)
    return history.registry_day_diff(records, first, second)


def stale_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Stations absent for more than 30 days before the latest ingestion day."""
    records = _records(spark, tables)
    latest = _latest_day(records)
    return history.stale_stations(records, latest, k=30)


def station_current_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Current-state table: the history up to the day before the latest is
    merged first, then the latest day is upserted, then upserted again to show
    the merge is idempotent."""
    records = _records(spark, tables)
    latest = F.lit(_latest_day(records)).cast("date")
    root = work_dir(spark, "station_current")
    path = parquet.write_version(
        history.upsert_current(None, records.where(F.col("ingestion_date") < latest)), root, 0)
    for version in (1, 2):
        current = spark.read.parquet(path)
        day = records.where(F.col("ingestion_date") == latest)
        path = parquet.write_version(history.upsert_current(current, day), root, version)
    return spark.read.parquet(path).select(*history.CURRENT_COLUMNS)


def station_history_scd2(spark: SparkSession, tables: str) -> DataFrame:
    """Dated attribute history: built from every day but the latest, then the
    latest day is merged in, closing the periods it changes."""
    records = _records(spark, tables)
    latest = F.lit(_latest_day(records)).cast("date")
    root = work_dir(spark, "station_history")
    path = parquet.write_version(
        history.marked_history(records.where(F.col("ingestion_date") < latest)), root, 0)
    merged = history.merge_history_days(spark.read.parquet(path),
                                        records.where(F.col("ingestion_date") == latest))
    path = parquet.write_version(merged, root, 1)
    return spark.read.parquet(path).drop("days")


# ---- bronze layer ------------------------------------------------------------

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, BRONZE_LINES)


def bronze_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze lines of every ingestion day read with the fixed bronze schema."""
    return bronze.bronze_records(_lines(spark, tables))


def bronze_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Unreadable bronze lines, written beside the bronze folders and read back."""
    path = f"{work_dir(spark, 'bronze')}/_quarantine"
    bad = bronze.quarantined_lines(_lines(spark, tables))
    bad.hint("rebalance", F.col("ingestion_date")).write.mode("overwrite").partitionBy("ingestion_date").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    return bronze.schema_drift(_lines(spark, tables))


def bronze_type_errors(spark: SparkSession, tables: str) -> DataFrame:
    return bronze.type_errors(_lines(spark, tables))


def silver_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole silver job over every ingestion day of bronze lines: quarantine
    unreadable lines, clean and deduplicate, write Snappy Parquet partitioned by
    state and obtained date, and return the table as read back."""
    root = work_dir(spark, "lake")
    return silver.silver_job(spark, _lines(spark, tables), f"{root}/silver", f"{root}/bronze/_quarantine")


def silver_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Silver registered as a partitioned catalog table, with rows per partition."""
    path = work_dir(spark, "silver")
    parquet.write_partitioned(_silver(spark, tables), path, SILVER_PARTITIONS)
    schema = StructType([f for f in SILVER_SCHEMA.fields if f.name not in SILVER_PARTITIONS]
                        + [f for f in SILVER_SCHEMA.fields if f.name in SILVER_PARTITIONS])
    table = parquet.register_table(spark, "silver_postos", path, schema, SILVER_PARTITIONS)
    return parquet.partition_rows(spark, table, SILVER_PARTITIONS)


# ---- serving -------------------------------------------------------------------

def _view(spark: SparkSession, tables: str, mart: str) -> DataFrame:
    df = gold.MART_BUILDERS[mart](_silver(spark, tables))
    serving.publish_mart(spark, mart, df, work_dir(spark, gold.MART_TABLES[mart]))
    return spark.table(serving.publish_view(spark, mart, df.columns, "AL"))


def view_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Station profiles of state AL, as a view over the published mart."""
    return _view(spark, tables, "station_profile")


def view_capacity(spark: SparkSession, tables: str) -> DataFrame:
    return _view(spark, tables, "product_capacity")


def view_distributors(spark: SparkSession, tables: str) -> DataFrame:
    return _view(spark, tables, "distributor_footprint")


def view_geo_quality(spark: SparkSession, tables: str) -> DataFrame:
    return _view(spark, tables, "geo_quality")


def view_temporal(spark: SparkSession, tables: str) -> DataFrame:
    """The temporal mart has no state column, so its view shows every row."""
    return _view(spark, tables, "temporal_trend")


def mart_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-checks of the seven marts against each other and silver."""
    checkpoint_root(spark)
    clean = _silver(spark, tables).checkpoint()
    marts = {name: build(clean) for name, build in gold.MART_BUILDERS.items()}
    return serving.consistency_checks(clean, marts)


# ---- ingest ------------------------------------------------------------------

def plan_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages to fetch for every ingest run, from its page-1 probe."""
    return api.plan_pages(read_table(spark, tables, PAGE_PROBES))


def ingest_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Stamped bronze records of the fetched pages, landed as JSON Lines per day."""
    records = ingest.ingest_records(read_table(spark, tables, REGISTRY_PAGES),
                                    read_table(spark, tables, PAGE_PROBES))
    landed = f"{work_dir(spark, 'bronze')}"
    stored = records.checkpoint()
    api.write_jsonl(stored, landed)
    return stored


def fetch_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Records of all planned pages with up to two retries each; pages that never succeeded are stored as a report."""
    pages = read_table(spark, tables, REGISTRY_PAGES)
    path = work_dir(spark, "fetch_registry")
    ingest.successful_attempts(read_table(spark, tables, PAGE_PROBES), pages).write.parquet(f"{path}/attempts")
    attempts = spark.read.parquet(f"{path}/attempts")
    attempts.where("attempt IS NULL").select("run_id", "page_number").write.parquet(f"{path}/missing_pages")
    return ingest.fetched_records(pages, attempts, on_error="skip")


def ingest_resume(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.pages_to_resume(read_table(spark, tables, PAGE_PROBES),
                                  read_table(spark, tables, REGISTRY_PAGES))


def page_fetch_status(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.page_fetch_status(read_table(spark, tables, PAGE_PROBES),
                                    read_table(spark, tables, REGISTRY_PAGES))


# ---- identities --------------------------------------------------------------

def station_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Tax ids and registry codes linked transitively into station identities."""
    checkpoint_root(spark)
    return identity.station_identity_groups(_records(spark, tables))


def colocated_station_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Stations within 30 m of each other, transitively (likely duplicate registrations)."""
    checkpoint_root(spark)
    profiles = gold.station_profile(_silver(spark, tables))
    return identity.colocated_station_clusters(profiles, 30.0)


def nearest_competitor(spark: SparkSession, tables: str) -> DataFrame:
    """For each station the nearest one of another distributor."""
    checkpoint_root(spark)
    return competition.nearest_competitor(gold.station_profile(_silver(spark, tables)))


def distributor_base(spark: SparkSession, tables: str) -> DataFrame:
    """Each distributor's number of stations, with those new, won and lost, on every day that changes it."""
    return base.distributor_base(history.station_history(_records(spark, tables)))


def map_window(spark: SparkSession, tables: str) -> DataFrame:
    """Map points around the state AL, read from points stored by place."""
    points = gold.station_map(_silver(spark, tables))
    path = work_dir(spark, "map")
    map_tiles.write_map_tiles(points, path)
    return map_tiles.map_window(spark, path, points.schema)


def similar_names(spark: SparkSession, tables: str) -> DataFrame:
    """City and distributor names one edit away from a commoner name."""
    checkpoint_root(spark)
    return names.similar_names(_silver(spark, tables))


# ---- whole runs ----------------------------------------------------------------

def refresh_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild every mart and view from silver and report what was published."""
    published = serving.refresh_gold(spark, _silver(spark, tables), work_dir(spark, "gold"))
    return serving.published_totals(spark, published)


def registry_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """From fetched API responses to landed bronze files, silver, marts and views; returns the station profiles."""
    root = work_dir(spark, "registry")
    records = ingest.ingest_records(read_table(spark, tables, REGISTRY_PAGES), read_table(spark, tables, PAGE_PROBES))
    api.write_jsonl(records, f"{root}/bronze")
    lines = bronze.read_bronze_text(spark, f"{root}/bronze")
    clean = silver.silver_job(spark, lines, f"{root}/silver", f"{root}/quarantine")
    published = serving.refresh_gold(spark, clean, f"{root}/gold")
    return parquet.restore_blanks(spark.table(published["station_profile"]), ["uf"]).select(gold.station_profile(clean).columns)


# ---- units and prices ------------------------------------------------------------

def capacity_by_unit_normalised(spark: SparkSession, tables: str) -> DataFrame:
    return units.capacity_by_unit_normalised(_silver(spark, tables), read_table(spark, tables, UNIT_SPELLINGS))


def product_mix_by_city(spark: SparkSession, tables: str) -> DataFrame:
    return units.product_mix_by_city(_silver(spark, tables), read_table(spark, tables, UNIT_SPELLINGS))


def _prices(spark: SparkSession, tables: str) -> DataFrame:
    return prices.price_silver(read_table(spark, tables, PRICE_SURVEYS))


def price_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Clean prices as published by state and day; rejected survey rows are stored beside them."""
    root = work_dir(spark, "prices")
    prices.rejected_prices(read_table(spark, tables, PRICE_SURVEYS)).write.parquet(f"{root}/quarantine")
    clean = _prices(spark, tables)
    parquet.write_partitioned(clean, f"{root}/silver", ["uf", "data_coleta"])
    return parquet.read_parquet(spark, f"{root}/silver", schema=clean.schema, columns=clean.columns, partition_cols=["uf"])


def station_price_history(spark: SparkSession, tables: str) -> DataFrame:
    return prices.station_price_history(_prices(spark, tables))


def price_by_city_week(spark: SparkSession, tables: str) -> DataFrame:
    return prices.price_by_city_week(_prices(spark, tables))


def price_by_distributor(spark: SparkSession, tables: str) -> DataFrame:
    return prices.price_by_distributor(_prices(spark, tables), history.station_history(_records(spark, tables)))


def price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Price index per state and product, from week to week over the same stations."""
    return prices.price_index(_prices(spark, tables))


def survey_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Surveyed and registered stations, and where survey and registry disagree."""
    return prices.survey_reconciliation(_prices(spark, tables), _silver(spark, tables))


def local_price_competition(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly prices beside those of the stations within 5 km."""
    checkpoint_root(spark)
    return competition.local_price_competition(_prices(spark, tables), gold.station_profile(_silver(spark, tables)))


def price_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """City prices of the last four surveyed weeks, as forecast from the weeks before."""
    checkpoint_root(spark)
    return forecast.price_forecast(prices.price_by_city_week(_prices(spark, tables)).checkpoint())
