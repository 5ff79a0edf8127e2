"""Ingest bookkeeping over page probes and fetched pages: landing records,
pages still missing after a partial run, and a per-page status report."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.session import path_exists
from stationlake.sources import api


def ingest_records(pages: DataFrame, probes: DataFrame) -> DataFrame:
    """Stamped bronze records of every successful fetch, dated by its run.

    Probes hold one small row per run; Spark broadcasts them when its
    runtime statistics show they fit, and shuffles both sides otherwise.
    Stored pages are spread before they are parsed, since a single task may
    read thousands of them from one compressed file."""
    if not pages.isStreaming:
        pages = pages.repartition("fetch_id")
    runs = probes.select("run_id", F.col("run_date").alias("ingestion_date"))
    recs = api.page_records(pages).join(runs, "run_id", "left")
    return recs.select("fetch_id", "run_id", "uf", "page_number", "element_index", "ingestion_date",
                       "record")


def _fetch_summary(pages: DataFrame) -> DataFrame:
    ok = api.succeeded(F.col("http_status"), F.col("body"))
    data = F.try_variant_get(F.try_parse_json(F.col("body")), "$.data", "array<variant>")
    n_data = F.when(data.isNull(), 0).otherwise(F.size(data)).cast("bigint")
    latest = F.max(F.struct("requested_at", "fetch_id", "http_status", "error"))
    latest_ok = F.max(F.when(ok, F.struct("requested_at", "fetch_id", n_data.alias("n"))))
    return pages.groupBy("run_id", "page_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(ok).alias("succeeded"),
        latest_ok.getField("n").alias("records"),
        latest.getField("http_status").alias("last_status"),
        latest.getField("error").alias("last_error"))


def pages_to_resume(probes: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned pages without a successful response, with attempts so far."""
    plan = api.plan_pages(probes).select("run_id", "uf", "page_number")
    summary = _fetch_summary(pages).select("run_id", "page_number", "attempts", "succeeded")
    j = plan.join(summary, ["run_id", "page_number"], "left")
    return (j.where(~F.coalesce(F.col("succeeded"), F.lit(False)))
            .select("run_id", "uf", "page_number",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def page_fetch_status(probes: DataFrame, pages: DataFrame) -> DataFrame:
    """One status row per planned or fetched page of every run."""
    plan = api.plan_pages(probes).select("run_id", "page_number", F.lit(True).alias("planned"))
    summary = _fetch_summary(pages)
    runs = probes.select("run_id", "uf")
    j = plan.join(summary, ["run_id", "page_number"], "full_outer").join(runs, "run_id", "left")
    return j.select("run_id", "uf", "page_number",
                    F.coalesce(F.col("planned"), F.lit(False)).alias("planned"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    F.coalesce(F.col("succeeded"), F.lit(False)).alias("succeeded"),
                    "records", "last_status", "last_error")


def successful_attempts(probes: DataFrame, pages: DataFrame, retries: int = 2) -> DataFrame:
    """Per planned page its first successful attempt (counted from 1) and that one's ``fetch_id``.

    Both are NULL if none of the first ``retries`` + 1 attempts succeeded."""
    order = Window.partitionBy("run_id", "page_number").orderBy("requested_at", "fetch_id")
    tried = pages.select("run_id", "page_number", "fetch_id", "requested_at",
                         api.succeeded(F.col("http_status"), F.col("body")).alias("ok")).withColumn(
        "attempt", F.row_number().over(order))
    first = (tried.where(F.col("ok") & (F.col("attempt") <= retries + 1)).groupBy("run_id", "page_number")
             .agg(F.min(F.struct("attempt", "fetch_id")).alias("first")))
    plan = api.plan_pages(probes).select("run_id", "page_number")
    return plan.join(first, ["run_id", "page_number"], "left").select("run_id", "page_number", "first.*")


def _landed_waves(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The responses of each complete wave below ``folder``."""
    waves = []
    while path_exists(spark, f"{folder}/wave={len(waves)}/_SUCCESS"):
        waves.append(spark.read.parquet(f"{folder}/wave={len(waves)}"))
    return waves


def fetch_in_waves(spark: SparkSession, plan: DataFrame, transport: api.Transport, folder: str, retries: int = 2, tasks: int = 8,
                   with_request: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Responses (run_id, uf, page_number, attempt, ...) to all requests for the pages of ``plan``, landed in ``folder``.

    The first wave asks for every page. Each further one asks for the pages
    without a successful response so far, up to ``retries`` times. A wave is
    landed before the next is planned, so no page is requested again after it
    has succeeded, also when a stopped run is started again with the same
    folder: it goes on with the first wave that is not complete.

    ``with_request(pages, attempt)`` may add columns that the transport needs.
    """
    waves = _landed_waves(spark, folder)
    pages = plan.select("run_id", "uf", "page_number")
    while len(waves) <= retries:
        left = pages if not waves else waves[-1].where(~api.succeeded(F.col("http_status"), F.col("body"))).select(pages.columns)
        if waves and left.isEmpty():
            break
        attempt = len(waves) + 1
        wanted = with_request(left, attempt) if with_request else left
        api.fetch_pages(wanted, transport, tasks).withColumn("attempt", F.lit(attempt)).write.mode("overwrite").parquet(
            f"{folder}/wave={len(waves)}")
        waves.append(spark.read.parquet(f"{folder}/wave={len(waves)}"))
    return reduce(DataFrame.unionByName, waves)


def lost_pages(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned pages (run_id, page_number) that never succeeded."""
    good = responses.where(api.succeeded(F.col("http_status"), F.col("body"))).select("run_id", "page_number")
    return plan.select("run_id", "page_number").join(good, ["run_id", "page_number"], "left_anti")


def fetched_records(pages: DataFrame, attempts: DataFrame, on_error: str = "fail") -> DataFrame:
    """Stamped records of every planned page, each page counted once, from its successful attempt.

    With ``on_error='fail'`` pages that never succeeded end the job with an
    error; with ``'skip'`` they are left out."""
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    if on_error == "fail" and (lost := attempts.where("attempt IS NULL").count()):
        raise RuntimeError(f"{lost} planned pages have no successful response")
    got = attempts.where("attempt IS NOT NULL").select("fetch_id", "attempt")
    return api.page_records(pages).join(got, "fetch_id").select(
        "run_id", "page_number", "element_index", "attempt", "fetch_id", "record")


# Reference SQL (DuckDB dialect) over ``page_probes`` and ``registry_pages``.
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _count_sql(field: str) -> tuple[str, str]:
    t = f"json_type(body, '$.searchPageFilter.{field}')"
    value = f"(CASE WHEN {t} IN {_NUM} THEN CAST(json_extract(body, '$.searchPageFilter.{field}') AS DOUBLE) END)"
    bad = f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN {_NUM})"
    return value, bad


_OK = ("coalesce(http_status = 200, false) AND "
       "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)")

_tp, _btp = _count_sql("totalPagina")
_tr, _btr = _count_sql("totalRegistro")
_ts, _bts = _count_sql("tamanhoPagina")

PLAN_PAGES_SQL = f"""
WITH o AS (SELECT *, {_OK} AS ok0 FROM page_probes),
c AS (SELECT run_id, uf, run_date,
        CASE WHEN ok0 THEN {_tp} END AS tp, CASE WHEN ok0 THEN {_tr} END AS tr,
        CASE WHEN ok0 THEN {_ts} END AS ts,
        CASE WHEN ok0 THEN coalesce(json_array_length(body, '$.data'), 0) ELSE 0 END AS nd,
        ok0 AND NOT coalesce(CASE WHEN ok0 THEN {_btp} OR {_btr} OR {_bts} END, false) AS ok
      FROM o),
n AS (SELECT *, CASE WHEN tp > 0 THEN ceil(tp)
                     WHEN tr > 0 THEN ceil(tr / CASE WHEN ts > 0 THEN ts WHEN nd > 0 THEN nd ELSE 100 END)
                END AS fc FROM c)
SELECT run_id, uf, run_date, CAST(unnest(generate_series(1, CAST(
         CASE WHEN NOT ok THEN 100 ELSE coalesce(fc, 500) END AS BIGINT))) AS INTEGER) AS page_number,
  CASE WHEN NOT ok THEN 'probe_failed' WHEN fc IS NULL THEN 'no_totals' END AS fallback
FROM n"""

INGEST_SQL = {
    "plan_pages": PLAN_PAGES_SQL,
    "ingest_resume": f"""
WITH plan AS ({PLAN_PAGES_SQL}),
f AS (SELECT run_id, page_number, count(*) AS attempts,
        bool_or({_OK}) AS ok FROM registry_pages GROUP BY run_id, page_number)
SELECT plan.run_id, plan.uf, plan.page_number, CAST(coalesce(f.attempts, 0) AS BIGINT) AS attempts
FROM plan LEFT JOIN f ON plan.run_id = f.run_id AND plan.page_number = f.page_number
WHERE NOT coalesce(f.ok, false)""",
}
