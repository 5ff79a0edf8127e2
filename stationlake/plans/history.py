"""Registry history across ingestion days: daily station snapshots, distributor
switches, relocations, day-to-day diffs, the current-state table, dated
attribute history and stations that stopped appearing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import dms_to_decimal, normalize_text, parse_utc_timestamp
from stationlake.operators.changes import changes_between_days, marked_periods, merge_days, validity_periods
from stationlake.operators.relational import latest_per_key

ENTITY, DAY = "cnpj", "ingestion_date"


def _snapshot_value(c: str) -> Column:
    v = normalize_text(c)
    return F.when(v != "", v)


def daily_snapshots(records: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Per station (non-NULL cnpj, exact text) and ingestion day: for each
    attribute the greatest normalised non-empty value of the day's records.

    Records collapse to one row per station-day map-side, so a station with
    a large share of the records reaches the window with one row per day."""
    stations = records.where(F.col(ENTITY).isNotNull())
    return stations.groupBy(ENTITY, DAY).agg(*[F.max(_snapshot_value(a)).alias(a) for a in attrs])


def distributor_switches(records: DataFrame) -> DataFrame:
    snap = daily_snapshots(records, ["distribuidora"]).where(F.col("distribuidora").isNotNull())
    return changes_between_days(snap, ENTITY, DAY, ["distribuidora"],
                                {"distribuidora": "distribuidora_anterior"},
                                {"distribuidora": "distribuidora_nova"})


def station_relocations(records: DataFrame) -> DataFrame:
    lat, lon = dms_to_decimal("latitude_ANP4C"), dms_to_decimal("longitude_ANP4C")
    located = (records.where(F.col(ENTITY).isNotNull())
               .select(ENTITY, DAY, lat.alias("lat"), lon.alias("lon"))
               .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    snap = located.groupBy(ENTITY, DAY).agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    return changes_between_days(snap, ENTITY, DAY, ["lat", "lon"],
                                {"lat": "latitude_anterior", "lon": "longitude_anterior"},
                                {"lat": "latitude_nova", "lon": "longitude_nova"})


def registry_day_diff(records: DataFrame, first_day, second_day) -> DataFrame:
    """Stations added, removed or changed (distributor, city or product set)
    between two ingestion days."""
    days = records.where(F.col(DAY).isin(F.lit(first_day).cast("date"), F.lit(second_day).cast("date")))
    stations = days.where(F.col(ENTITY).isNotNull())
    names = F.transform(F.coalesce(F.col("produtos"), F.array()), lambda p: normalize_text(p["produto"]))
    per_day = (stations.select(ENTITY, DAY, _snapshot_value("distribuidora").alias("d"),
                               _snapshot_value("municipio").alias("m"),
                               F.explode_outer(names).alias("p"))
               .groupBy(ENTITY, DAY)
               .agg(F.max("d").alias("d"), F.max("m").alias("m"),
                    F.array_sort(F.collect_set("p")).alias("ps")))
    a = per_day.where(F.col(DAY) == F.lit(first_day).cast("date")).drop(DAY)
    b = per_day.where(F.col(DAY) == F.lit(second_day).cast("date")).drop(DAY)
    b = b.select(ENTITY, *[F.col(c).alias("b_" + c) for c in ("d", "m", "ps")])
    j = a.join(b, ENTITY, "full_outer")
    differs = (~F.col("d").eqNullSafe(F.col("b_d")) | ~F.col("m").eqNullSafe(F.col("b_m"))
               | ~F.col("ps").eqNullSafe(F.col("b_ps")))
    change = (F.when(F.col("ps").isNull(), F.lit("added"))
               .when(F.col("b_ps").isNull(), F.lit("removed"))
               .when(differs, F.lit("changed")))
    return j.select(ENTITY, change.alias("change")).where(F.col("change").isNotNull())


def stale_stations(records: DataFrame, latest_day, k: int = 30) -> DataFrame:
    """Stations whose last ingestion day is more than ``k`` days before ``latest_day``."""
    per = (records.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY)
           .agg(F.max(DAY).alias("ultima_ingestao"), F.count(F.lit(1)).alias("registros")))
    gap = F.datediff(F.lit(latest_day).cast("date"), F.col("ultima_ingestao"))
    return (per.select(ENTITY, "ultima_ingestao", gap.cast("int").alias("dias_sem_registro"),
                       "registros")
            .where(F.col("dias_sem_registro") > k))


# ---- current-state table ----------------------------------------------------

CURRENT_COLUMNS = ["cnpj", "codigo_simp", "razao_social", "uf", "municipio", "distribuidora",
                   "products", "ingestion_at", "ingestion_date"]
# Stored beside the output columns so later merges can break ties the same way.
CURRENT_STATE_COLUMNS = CURRENT_COLUMNS + ["source_page"]
CURRENT_ORDER = ["ingestion_at", "ingestion_date", "source_page", "codigo_simp", "razao_social",
                 "uf", "municipio", "distribuidora", "products"]


def current_updates(records: DataFrame) -> DataFrame:
    """Records shaped as rows of the current-state table."""
    products = F.size(F.filter(F.coalesce(F.col("produtos"), F.array()), lambda p: p.isNotNull()))
    return records.where(F.col(ENTITY).isNotNull()).select(
        ENTITY, F.col("codigoSIMP").alias("codigo_simp"),
        normalize_text("razaoSocial").alias("razao_social"), normalize_text("uf").alias("uf"),
        normalize_text("municipio").alias("municipio"),
        normalize_text("distribuidora").alias("distribuidora"),
        products.cast("int").alias("products"),
        parse_utc_timestamp("ingestion_timestamp").alias("ingestion_at"), DAY, "source_page")


def upsert_current(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert records into the current-state table: per cnpj the latest record
    wins. Associative and idempotent, so merging day by day equals merging
    all days at once, and rerunning a day changes nothing."""
    updates = current_updates(records)
    rows = updates if current is None else current.select(*CURRENT_STATE_COLUMNS).unionByName(updates)
    return latest_per_key(rows, [ENTITY], CURRENT_ORDER).select(*CURRENT_STATE_COLUMNS)


# ---- dated attribute history ---------------------------------------------------

HISTORY_ATTRS = ["distribuidora", "municipio", "classe"]


def history_snapshots(records: DataFrame) -> DataFrame:
    snap = daily_snapshots(records, HISTORY_ATTRS)
    full = F.col("distribuidora").isNotNull() & F.col("municipio").isNotNull() & F.col("classe").isNotNull()
    return snap.where(full)


def station_history(records: DataFrame) -> DataFrame:
    """Periods during which distributor, city and class stayed the same."""
    return validity_periods(history_snapshots(records), ENTITY, DAY, HISTORY_ATTRS)


def marked_history(records: DataFrame) -> DataFrame:
    """The history as it is stored: each period with the ``days`` on which it was seen."""
    return marked_periods(history_snapshots(records), ENTITY, DAY, HISTORY_ATTRS)


def merge_history_days(history: DataFrame, records: DataFrame) -> DataFrame:
    """Merge whole ingestion days into the stored history: late ones too, in any order."""
    return merge_days(history, history_snapshots(records), ENTITY, DAY, HISTORY_ATTRS)


HISTORY_SQL = {
    "distributor_switches": """
WITH s AS (SELECT cnpj, ingestion_date,
             max(CASE WHEN upper(trim(distribuidora, ' ')) <> '' THEN upper(trim(distribuidora, ' ')) END) AS d
           FROM station_records WHERE cnpj IS NOT NULL GROUP BY cnpj, ingestion_date),
l AS (SELECT *, lag(d) OVER (PARTITION BY cnpj ORDER BY ingestion_date) AS p FROM s WHERE d IS NOT NULL)
SELECT cnpj, ingestion_date, p AS distribuidora_anterior, d AS distribuidora_nova
FROM l WHERE p IS NOT NULL AND p <> d""",
    "stale_stations": """
WITH m AS (SELECT max(ingestion_date) AS m FROM station_records),
p AS (SELECT cnpj, max(ingestion_date) AS u, count(*) AS n FROM station_records
      WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT cnpj, u AS ultima_ingestao, CAST(m.m - u AS INTEGER) AS dias_sem_registro, n AS registros
FROM p, m WHERE m.m - u > 30""",
}

HISTORY_SQL["station_current_merge"] = """
WITH u AS (
  SELECT cnpj, codigoSIMP AS codigo_simp, upper(trim(razaoSocial, ' ')) AS razao_social,
    upper(trim(uf, ' ')) AS uf, upper(trim(municipio, ' ')) AS municipio,
    upper(trim(distribuidora, ' ')) AS distribuidora,
    CAST(coalesce(len(list_filter(produtos, lambda p: p IS NOT NULL)), 0) AS INTEGER) AS products,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_at, ingestion_date, source_page
  FROM station_records WHERE cnpj IS NOT NULL)
SELECT * EXCLUDE (source_page, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ingestion_at DESC NULLS LAST,
    ingestion_date DESC NULLS LAST, source_page DESC NULLS LAST, codigo_simp DESC NULLS LAST,
    razao_social DESC NULLS LAST, uf DESC NULLS LAST, municipio DESC NULLS LAST,
    distribuidora DESC NULLS LAST, products DESC NULLS LAST) AS rn FROM u)
WHERE rn = 1"""

_SNAP3 = """SELECT cnpj, ingestion_date,
  max(CASE WHEN upper(trim(distribuidora, ' ')) <> '' THEN upper(trim(distribuidora, ' ')) END) AS distribuidora,
  max(CASE WHEN upper(trim(municipio, ' ')) <> '' THEN upper(trim(municipio, ' ')) END) AS municipio,
  max(CASE WHEN upper(trim(classe, ' ')) <> '' THEN upper(trim(classe, ' ')) END) AS classe
FROM station_records WHERE cnpj IS NOT NULL GROUP BY cnpj, ingestion_date"""

HISTORY_SQL["station_history_scd2"] = f"""
WITH s AS (SELECT * FROM ({_SNAP3}) WHERE distribuidora IS NOT NULL AND municipio IS NOT NULL
           AND classe IS NOT NULL),
l AS (SELECT *, lag(distribuidora) OVER w AS pd, lag(municipio) OVER w AS pm,
        lag(classe) OVER w AS pc, lag(ingestion_date) OVER w AS pday
      FROM s WINDOW w AS (PARTITION BY cnpj ORDER BY ingestion_date)),
st AS (SELECT cnpj, ingestion_date AS valid_from, distribuidora, municipio, classe FROM l
       WHERE pday IS NULL OR pd <> distribuidora OR pm <> municipio OR pc <> classe)
SELECT cnpj, valid_from, lead(valid_from) OVER (PARTITION BY cnpj ORDER BY valid_from) AS valid_to,
  distribuidora, municipio, classe,
  lead(valid_from) OVER (PARTITION BY cnpj ORDER BY valid_from) IS NULL AS is_current
FROM st"""

HISTORY_SQL["registry_day_diff"] = """
WITH days AS (SELECT DISTINCT ingestion_date AS d FROM station_records ORDER BY d DESC LIMIT 2),
r AS (SELECT * FROM station_records WHERE cnpj IS NOT NULL
      AND ingestion_date IN (SELECT d FROM days)),
p AS (SELECT cnpj, ingestion_date,
        max(CASE WHEN upper(trim(distribuidora, ' ')) <> '' THEN upper(trim(distribuidora, ' ')) END) AS dd,
        max(CASE WHEN upper(trim(municipio, ' ')) <> '' THEN upper(trim(municipio, ' ')) END) AS mm,
        list_sort(list_distinct(flatten(list(coalesce(list_transform(produtos, lambda x: upper(trim(x.produto, ' '))), []))))) AS ps
      FROM r GROUP BY cnpj, ingestion_date),
a AS (SELECT * FROM p WHERE ingestion_date = (SELECT min(d) FROM days)),
b AS (SELECT * FROM p WHERE ingestion_date = (SELECT max(d) FROM days))
SELECT coalesce(a.cnpj, b.cnpj) AS cnpj,
  CASE WHEN a.cnpj IS NULL THEN 'added' WHEN b.cnpj IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.cnpj = b.cnpj
WHERE a.cnpj IS NULL OR b.cnpj IS NULL OR a.dd IS DISTINCT FROM b.dd OR a.mm IS DISTINCT FROM b.mm
  OR a.ps IS DISTINCT FROM b.ps"""


def _relocation_sql() -> str:
    from stationlake.plans.silver import dms_sql

    return f"""
WITH x AS (SELECT cnpj, ingestion_date, {dms_sql('latitude_ANP4C')} AS lat,
             {dms_sql('longitude_ANP4C')} AS lon FROM station_records WHERE cnpj IS NOT NULL),
s AS (SELECT cnpj, ingestion_date, max(lat) AS lat, max(lon) AS lon FROM x
      WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY cnpj, ingestion_date),
l AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(ingestion_date) OVER w AS pday
      FROM s WINDOW w AS (PARTITION BY cnpj ORDER BY ingestion_date))
SELECT cnpj, ingestion_date, plat AS latitude_anterior, plon AS longitude_anterior,
  lat AS latitude_nova, lon AS longitude_nova
FROM l WHERE pday IS NOT NULL AND (plat <> lat OR plon <> lon)"""


HISTORY_SQL["station_relocations"] = _relocation_sql()
