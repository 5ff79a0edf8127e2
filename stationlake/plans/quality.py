"""Data-quality reports over bronze records and silver: parse failures,
malformed ids, suspicious coordinates, vanished records, deduplication
collisions and per-day ingest audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import dms_to_decimal, parse_date, parse_utc_timestamp
from stationlake.functions.text import normalize_text
from stationlake.operators.measures import distinct_count
from stationlake.schemas import SILVER_KEY

# The country's bounding box in decimal degrees (inclusive).
COUNTRY_LATITUDE = (-33.75, 5.27)
COUNTRY_LONGITUDE = (-73.99, -34.79)


def _fields(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """(field, text) rows for each label -> column, one per record and field."""
    pairs = F.array(*[F.struct(F.lit(label).alias("field"), F.col(c).alias("text"))
                      for label, c in fields.items()])
    return records.select(F.inline(pairs))


def dms_coordinates(records: DataFrame) -> DataFrame:
    """Every distinct coordinate text with its decimal degrees."""
    texts = _fields(records, {"latitude": "latitude_ANP4C", "longitude": "longitude_ANP4C"})
    return (texts.where(F.col("text").isNotNull()).select("text").distinct()
            .select("text", dms_to_decimal("text").alias("degrees")))


def coordinate_parse_failures(records: DataFrame) -> DataFrame:
    """Present coordinate texts that do not convert, per field, with frequency."""
    texts = _fields(records, {"latitude": "latitude_ANP4C", "longitude": "longitude_ANP4C"})
    bad = texts.where(F.col("text").isNotNull() & dms_to_decimal("text").isNull())
    return bad.groupBy("field", "text").agg(F.count(F.lit(1)).alias("occurrences"))


def date_parse_failures(records: DataFrame) -> DataFrame:
    """Present registry date texts that are not strict dd/MM/yyyy dates."""
    texts = _fields(records, {f: f for f in ("dataPublicacao", "dataVinculacao", "dataObtencao")})
    bad = texts.where(F.col("text").isNotNull() & parse_date("text").isNull())
    return bad.groupBy("field", "text").agg(F.count(F.lit(1)).alias("occurrences"))


def cnpj_format_issues(records: DataFrame) -> DataFrame:
    """Tax ids that are not exactly 14 ASCII digits, with their digits-only form."""
    bad = records.where(F.col("cnpj").isNotNull() & ~F.col("cnpj").rlike(r"^[0-9]{14}\z"))
    agg = bad.groupBy("cnpj").agg(F.count(F.lit(1)).alias("occurrences"))
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    return agg.select("cnpj", digits.alias("digits"), (F.length(digits) == 14).alias("digits_ok"),
                      "occurrences")


def stations_without_products(records: DataFrame) -> DataFrame:
    """Records that vanish at the product explode, with the reason."""
    reason = (F.when(F.col("produtos").isNull(), F.lit("null"))
               .when(F.size("produtos") == 0, F.lit("empty")))
    return (records.select("cnpj", "codigoSIMP", "ingestion_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dedup_collisions(exploded: DataFrame) -> DataFrame:
    """Silver keys shared by several exploded rows, where deduplication keeps one."""
    agg = exploded.groupBy(*SILVER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_count("tancagem_volume").alias("capacities"),
        distinct_count("ingestion_at").alias("ingestions"),
    )
    return agg.where(F.col("rows") >= 2)


def coordinate_duplicates(silver: DataFrame) -> DataFrame:
    """Exact coordinate pairs shared by two or more stations."""
    located = silver.where(F.col("cnpj").isNotNull() & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull())
    agg = located.groupBy("latitude", "longitude").agg(
        distinct_count("cnpj").alias("qtd_postos"), distinct_count("municipio").alias("municipios"))
    return agg.where(F.col("qtd_postos") >= 2)


def coordinates_outside_country(silver: DataFrame, latitude=COUNTRY_LATITUDE,
                                longitude=COUNTRY_LONGITUDE) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = ~lat.between(*latitude) | ~lon.between(*longitude)
    located = silver.where(F.col("cnpj").isNotNull() & lat.isNotNull() & lon.isNotNull() & outside)
    return located.select("cnpj", "uf", "municipio", "latitude", "longitude").distinct()


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ingest_audit(records: DataFrame) -> DataFrame:
    """Per ingestion day and state: records, stations, late records, exact
    repeats and records without products.

    Exact repeats are found by grouping on every column once; identical rows
    collapse map-side, so a page delivered many times costs one row per task.
    """
    counted = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = utc_date(parse_utc_timestamp("ingestion_timestamp")) > F.col("ingestion_date")
    empty = F.col("produtos").isNull() | (F.size("produtos") == 0)
    keyed = counted.select(
        "ingestion_date", normalize_text("uf").alias("uf"), "cnpj", "_n",
        F.when(late, F.col("_n")).otherwise(0).alias("_late"),
        F.when(empty, F.col("_n")).otherwise(0).alias("_empty"))
    return keyed.groupBy("ingestion_date", "uf").agg(
        F.sum("_n").alias("registros"),
        distinct_count("cnpj").alias("postos"),
        F.sum("_late").alias("atrasados"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repetidos"),
        F.sum("_empty").alias("sem_produtos"),
    )


# Reference SQL (DuckDB dialect): over ``station_records`` unless marked silver.
_DMS_SQL_COLS = ("latitude_ANP4C", "longitude_ANP4C")

QUALITY_SQL = {
    "date_parse_failures": """
SELECT field, text, count(*) AS occurrences FROM (
  SELECT 'dataPublicacao' AS field, dataPublicacao AS text FROM station_records
  UNION ALL SELECT 'dataVinculacao', dataVinculacao FROM station_records
  UNION ALL SELECT 'dataObtencao', dataObtencao FROM station_records)
WHERE text IS NOT NULL AND NOT (regexp_matches(text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
  AND try_strptime(text, '%d/%m/%Y') IS NOT NULL)
GROUP BY field, text""",
    "cnpj_format_issues": """
SELECT cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits,
  length(regexp_replace(cnpj, '[^0-9]', '', 'g')) = 14 AS digits_ok, count(*) AS occurrences
FROM station_records WHERE cnpj IS NOT NULL AND NOT regexp_matches(cnpj, '^[0-9]{14}$')
GROUP BY cnpj""",
    "stations_without_products": """
SELECT cnpj, codigoSIMP, ingestion_date,
  CASE WHEN produtos IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM station_records WHERE produtos IS NULL OR len(produtos) = 0""",
    "coordinate_duplicates_silver": """
SELECT latitude, longitude, count(DISTINCT cnpj) AS qtd_postos,
  count(DISTINCT municipio) AS municipios
FROM silver WHERE cnpj IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude HAVING count(DISTINCT cnpj) >= 2""",
    "coordinates_outside_country_silver": """
SELECT DISTINCT cnpj, uf, municipio, latitude, longitude FROM silver
WHERE cnpj IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN -33.75 AND 5.27 OR longitude NOT BETWEEN -73.99 AND -34.79)""",
    "ingest_audit": """
WITH d AS (SELECT *, count(*) AS n FROM station_records GROUP BY ALL)
SELECT ingestion_date, upper(trim(uf, ' ')) AS uf, CAST(sum(n) AS BIGINT) AS registros,
  count(DISTINCT cnpj) AS postos,
  CAST(sum(CASE WHEN CAST(TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS DATE) > ingestion_date
           THEN n ELSE 0 END) AS BIGINT) AS atrasados,
  CAST(sum(n) - count(*) AS BIGINT) AS repetidos,
  CAST(sum(CASE WHEN produtos IS NULL OR len(produtos) = 0 THEN n ELSE 0 END) AS BIGINT)
    AS sem_produtos
FROM d GROUP BY ingestion_date, upper(trim(uf, ' '))""",
}


def dms_reference_sql() -> dict[str, str]:
    from stationlake.plans.silver import dms_sql

    texts = ("SELECT 'latitude' AS field, latitude_ANP4C AS text FROM station_records "
             "UNION ALL SELECT 'longitude', longitude_ANP4C FROM station_records")
    return {
        "dms_coordinates": f"SELECT text, {dms_sql('text')} AS degrees FROM "
                           f"(SELECT DISTINCT text FROM ({texts}) WHERE text IS NOT NULL)",
        "coordinate_parse_failures": f"SELECT field, text, count(*) AS occurrences FROM ({texts}) "
                                     f"WHERE text IS NOT NULL AND {dms_sql('text')} IS NULL "
                                     "GROUP BY field, text",
    }


QUALITY_SQL.update(dms_reference_sql())
