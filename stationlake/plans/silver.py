"""Bronze station records -> silver: explode products, normalise, deduplicate."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import (
    dms_to_decimal,
    normalize_text,
    parse_date,
    parse_utc_timestamp,
    truncate_to_int,
)
from stationlake.operators.relational import explode_items, latest_per_key
from stationlake.schemas import SILVER_COLUMN_NAMES, SILVER_DEDUP_ORDER, SILVER_KEY
from stationlake.session import path_exists

_ITEM = "_item"


def _processed_at(processed_at: dt.datetime | None) -> Column:
    if processed_at is None:
        return F.current_timestamp()
    return F.lit(processed_at).cast("timestamp")


def clean_record(processed_at: dt.datetime | None = None) -> list[Column]:
    """The silver columns that a bronze record gives to all of its products."""
    b = F.col
    return [
        b("codigoSIMP").alias("codigo_simp"),
        b("autorizacao").alias("autorizacao_anp"),
        parse_date("dataPublicacao").alias("data_publicacao"),
        normalize_text("razaoSocial").alias("razao_social"),
        b("cnpj").alias("cnpj"),
        normalize_text("endereco").alias("endereco"),
        normalize_text("complemento").alias("complemento"),
        normalize_text("bairro").alias("bairro"),
        b("cep").alias("cep"),
        normalize_text("uf").alias("uf"),
        normalize_text("municipio").alias("municipio"),
        normalize_text("distribuidora").alias("distribuidora"),
        parse_date("dataVinculacao").alias("data_vinculacao"),
        normalize_text("classe").alias("classe_posto"),
        dms_to_decimal("latitude_ANP4C").alias("latitude"),
        dms_to_decimal("longitude_ANP4C").alias("longitude"),
        b("latitude_ANP4C").alias("latitude_anp4c_original"),
        b("longitude_ANP4C").alias("longitude_anp4c_original"),
        normalize_text("validacao").alias("status_validacao_geo"),
        truncate_to_int("estimativaAcuracia").alias("estimativa_acuracia_metros"),
        b("srid").alias("srid"),
        b("src").alias("sistema_referencia_geo"),
        parse_date("dataObtencao").alias("data_obtencao_anp"),
        normalize_text("origemInformacao").alias("origem_informacao"),
        b("situacaoConstatada").alias("codigo_situacao_constatada"),
        b("observacao").alias("observacao"),
        b("statusSIGAF").alias("status_sigaf"),
        parse_utc_timestamp("ingestion_timestamp").alias("ingestion_at"),
        _processed_at(processed_at).alias("processed_at"),
    ]


def clean_product() -> list[Column]:
    """The silver columns that come from the product itself."""
    item = F.col(_ITEM)
    return [
        normalize_text(item.getField("produto")).alias("produto_nome"),
        item.getField("tancagem").alias("tancagem_volume"),
        normalize_text(item.getField("unidMedidaTancagem")).alias("unidade_medida_tancagem"),
        item.getField("qtdeBicos").alias("quantidade_bicos"),
    ]


def exploded_rows(records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One normalised silver-shaped row per product element, before deduplication.

    A record is cleaned before its products are exploded, so once and not for each of them.
    """
    cleaned = records.select(*clean_record(processed_at), "produtos")
    return explode_items(cleaned, "produtos", _ITEM).select("*", *clean_product()).select(*SILVER_COLUMN_NAMES)


def deduplicate_silver(rows: DataFrame) -> DataFrame:
    """One row per (cnpj, produto_nome, data_obtencao_anp), NULLs equal: the most
    recent ingestion wins, then the larger tank and nozzle count, then the
    remaining columns; fully deterministic, so reruns give the same rows."""
    return latest_per_key(rows, SILVER_KEY, SILVER_DEDUP_ORDER).select(*SILVER_COLUMN_NAMES)


def silver_stations(records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """The cleaning job over bronze records typed with the bronze schema.

    Records of one station and obtained date are brought together before their
    products are exploded. So records move only once and as they came, and no
    task holds more rows than its share, however large its input files are.
    """
    together = records.repartition("cnpj", parse_date("dataObtencao"))
    return deduplicate_silver(exploded_rows(together, processed_at))


# Reference SQL (DuckDB dialect) for the silver rows over ``station_records``,
# without processed_at, which is the run time. Used to test the Spark job.
SILVER_ROWS_SQL = r"""
WITH exploded AS (
  SELECT r.*, unnest(r.produtos) AS item FROM station_records r
), shaped AS (
  SELECT
    codigoSIMP AS codigo_simp,
    autorizacao AS autorizacao_anp,
    CASE WHEN regexp_matches(dataPublicacao, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN CAST(try_strptime(dataPublicacao, '%d/%m/%Y') AS DATE) END AS data_publicacao,
    upper(trim(razaoSocial, ' ')) AS razao_social,
    cnpj,
    upper(trim(endereco, ' ')) AS endereco,
    upper(trim(complemento, ' ')) AS complemento,
    upper(trim(bairro, ' ')) AS bairro,
    cep,
    upper(trim(uf, ' ')) AS uf,
    upper(trim(municipio, ' ')) AS municipio,
    upper(trim(distribuidora, ' ')) AS distribuidora,
    CASE WHEN regexp_matches(dataVinculacao, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN CAST(try_strptime(dataVinculacao, '%d/%m/%Y') AS DATE) END AS data_vinculacao,
    upper(trim(classe, ' ')) AS classe_posto,
    upper(trim(item.produto, ' ')) AS produto_nome,
    item.tancagem AS tancagem_volume,
    upper(trim(item.unidMedidaTancagem, ' ')) AS unidade_medida_tancagem,
    item.qtdeBicos AS quantidade_bicos,
    {dms_lat} AS latitude,
    {dms_lon} AS longitude,
    latitude_ANP4C AS latitude_anp4c_original,
    longitude_ANP4C AS longitude_anp4c_original,
    upper(trim(validacao, ' ')) AS status_validacao_geo,
    CASE WHEN regexp_matches(trim(estimativaAcuracia, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(regexp_extract(trim(estimativaAcuracia, ' '), '^([+-]?)', 1)
              || coalesce(nullif(regexp_extract(trim(estimativaAcuracia, ' '), '^[+-]?([0-9]*)', 1), ''), '0')
              AS INTEGER) END AS estimativa_acuracia_metros,
    srid,
    src AS sistema_referencia_geo,
    CASE WHEN regexp_matches(dataObtencao, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN CAST(try_strptime(dataObtencao, '%d/%m/%Y') AS DATE) END AS data_obtencao_anp,
    upper(trim(origemInformacao, ' ')) AS origem_informacao,
    situacaoConstatada AS codigo_situacao_constatada,
    observacao,
    statusSIGAF AS status_sigaf,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_at
  FROM exploded
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj, produto_nome, data_obtencao_anp
    ORDER BY ingestion_at DESC NULLS LAST, tancagem_volume DESC NULLS LAST,
      quantidade_bicos DESC NULLS LAST, codigo_simp DESC NULLS LAST,
      autorizacao_anp DESC NULLS LAST, data_publicacao DESC NULLS LAST,
      razao_social DESC NULLS LAST, endereco DESC NULLS LAST, complemento DESC NULLS LAST,
      bairro DESC NULLS LAST, cep DESC NULLS LAST, uf DESC NULLS LAST,
      municipio DESC NULLS LAST, distribuidora DESC NULLS LAST,
      data_vinculacao DESC NULLS LAST, classe_posto DESC NULLS LAST,
      unidade_medida_tancagem DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, latitude_anp4c_original DESC NULLS LAST,
      longitude_anp4c_original DESC NULLS LAST, status_validacao_geo DESC NULLS LAST,
      estimativa_acuracia_metros DESC NULLS LAST, srid DESC NULLS LAST,
      sistema_referencia_geo DESC NULLS LAST, origem_informacao DESC NULLS LAST,
      codigo_situacao_constatada DESC NULLS LAST, observacao DESC NULLS LAST,
      status_sigaf DESC NULLS LAST) AS _rn
  FROM shaped
)
SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1
"""


def _dms_sql(col: str) -> str:
    parts = f"string_split(replace(replace({col}, '-', ''), ',', '.'), ':')"

    def part(i: int) -> str:
        p = f"{parts}[{i}]"
        return (f"(CASE WHEN regexp_matches({p}, '^\\s*([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
                f"THEN TRY_CAST(trim({p}) AS DOUBLE) END)")

    return (f"(CASE WHEN substr({col}, 1, 1) = '-' THEN -1.0 ELSE 1.0 END * "
            f"({part(1)} + {part(2)} / 60.0 + {part(3)} / 3600.0))")


def dms_sql(col: str) -> str:
    """DuckDB expression converting degrees:minutes:seconds text, for reference SQL."""
    return _dms_sql(col)


SILVER_ROWS_SQL = SILVER_ROWS_SQL.replace("{dms_lat}", _dms_sql("latitude_ANP4C")).replace(
    "{dms_lon}", _dms_sql("longitude_ANP4C"))

# Reference SQL of the exploded, normalised rows before deduplication.
EXPLODED_ROWS_SQL = SILVER_ROWS_SQL[: SILVER_ROWS_SQL.index("), ranked AS (")] + ") SELECT * FROM shaped"


def silver_job(spark, lines: DataFrame, silver_path: str, quarantine_path: str,
               dates=None, processed_at: dt.datetime | None = None) -> DataFrame:
    """Bronze lines of the chosen ingestion days -> quarantine + silver table.

    Unreadable lines are written to ``quarantine_path``; the cleaned rows are
    written as Snappy Parquet partitioned by state and obtained date,
    overwriting ``silver_path``. Returns the silver table as read back."""
    from stationlake.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
    from stationlake.sources import bronze, parquet

    chosen = bronze.only_dates(lines, dates)
    bad = bronze.quarantined_lines(chosen)
    bad.hint("rebalance", F.col("ingestion_date")).write.mode("overwrite").partitionBy("ingestion_date").parquet(
        quarantine_path)
    rows = silver_stations(bronze.bronze_records(chosen), processed_at)
    parquet.write_partitioned(rows, silver_path, SILVER_PARTITIONS)
    return parquet.read_parquet(spark, silver_path, schema=SILVER_SCHEMA, columns=SILVER_COLUMN_NAMES, partition_cols=SILVER_PARTITIONS)


def obtained_dates(rows: DataFrame) -> list:
    """The distinct obtained dates, which are few: one for each day of the registry, and None."""
    return [r[0] for r in rows.select("data_obtencao_anp").distinct().collect()]


def rows_of_dates(silver: DataFrame, dates: list) -> DataFrame:
    """Silver rows of these obtained dates, read from their partitions alone."""
    column = F.col("data_obtencao_anp")
    known = [d for d in dates if d is not None]
    return silver.where(column.isin(known) | column.isNull() if None in dates else column.isin(known))


def merge_into_silver(spark, silver_path: str, new_rows: DataFrame, stage_path: str) -> None:
    """Upsert rows into the partitioned silver table.

    The key includes the obtained date, so only partitions of the dates in
    ``new_rows`` can change. Their current rows are merged with the new ones
    and staged to ``stage_path``, which belongs to this batch, in few large
    files; then the partitions in which a row is new, replaced or gone are
    replaced. A row that comes again unchanged leaves its partition alone. A
    retry that finds the stage complete publishes from it and does not merge
    again, so a crash while publishing loses nothing. A partition that all its
    rows have left is overwritten with an empty file."""
    from stationlake.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
    from stationlake.sources import parquet

    def stored() -> DataFrame:
        return parquet.read_parquet(spark, silver_path, schema=SILVER_SCHEMA, partition_cols=SILVER_PARTITIONS)

    if not path_exists(spark, f"{stage_path}/merged/_SUCCESS"):
        new_rows.select(SILVER_COLUMN_NAMES).write.mode("overwrite").parquet(f"{stage_path}/arrived")
        rows = spark.read.parquet(f"{stage_path}/arrived").withColumn("held", F.lit(False))
        if path_exists(spark, silver_path):
            current = rows_of_dates(stored().select(SILVER_COLUMN_NAMES), obtained_dates(rows))
            rows = current.withColumn("held", F.lit(True)).unionByName(rows)
        order = [c for c in SILVER_DEDUP_ORDER if c not in SILVER_KEY]
        (rows.groupBy(*SILVER_KEY).agg(F.max(F.struct(*order, "held", "processed_at")).alias("best"),
                                       F.max(F.when(F.col("held"), F.struct("uf"))).alias("was"))
         .select(*SILVER_KEY, "best.*", "was").write.mode("overwrite").parquet(f"{stage_path}/merged"))
    merged = spark.read.parquet(f"{stage_path}/merged")
    place = F.struct(*SILVER_PARTITIONS)
    former = F.when(F.col("was").isNotNull(), F.struct("was.uf", "data_obtencao_anp"))
    touched = (merged.where("NOT held").select(F.explode(F.array(place, former)).alias("place"))
               .where("place IS NOT NULL").distinct())
    changed = merged.withColumn("place", place).join(touched, "place", "left_semi")
    left = touched.join(changed.select("place"), "place", "left_anti").select("place.*").collect()
    parquet.write_dynamic_partitions(changed.select(SILVER_COLUMN_NAMES), silver_path, SILVER_PARTITIONS)
    if left:
        gone = spark.createDataFrame(left, merged.select(*SILVER_PARTITIONS).schema)
        held = rows_of_dates(stored(), [r["data_obtencao_anp"] for r in left]).select(
            *SILVER_PARTITIONS, F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder")).distinct()
        same = [held[c].eqNullSafe(gone[c]) for c in SILVER_PARTITIONS]
        for row in held.join(gone, same, "left_semi").select("folder").collect():
            merged.select(SILVER_COLUMN_NAMES).drop(*SILVER_PARTITIONS).limit(0).write.mode("overwrite").parquet(unquote(row["folder"]))


def backfill_silver(spark, records: DataFrame, silver_path: str, stage_path: str, first, last,
                    processed_at: dt.datetime | None = None) -> DataFrame:
    """Reprocess bronze records of ingestion dates ``first``..``last`` into an
    existing silver table, keeping the rows of every untouched partition."""
    chosen = records.where(F.col("ingestion_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    rows = deduplicate_silver(exploded_rows(chosen, processed_at))
    merge_into_silver(spark, silver_path, rows, stage_path)
    from stationlake.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
    from stationlake.sources import parquet

    return parquet.read_parquet(spark, silver_path, schema=SILVER_SCHEMA, columns=SILVER_COLUMN_NAMES, partition_cols=SILVER_PARTITIONS)
