"""Registry API pages: page planning from page-1 probes, envelope unnesting
with lineage stamps, the JSON Lines landing sink, and a distributed fetcher
that takes its HTTP transport from the caller.

Responses are rows (run, page, status, body, error), so a fetched page can
be landed once and re-read, instead of being requested again by every
action or task retry that touches it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.text import parse_json_object

_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# Pages assumed when the probe has no usable totals, when it failed, and rows
# per page assumed when neither the page size nor the data length is known.
NO_TOTALS_PAGES = 500
FAILED_PROBE_PAGES = 100
DEFAULT_PAGE_SIZE = 100
MOST_PAGES = 1_000_000  # a probe that tells of more is not believed


def succeeded(status: Column, body: Column) -> Column:
    """A response counts when its status is 200 and its body is a JSON object."""
    return F.coalesce((status == 200) & parse_json_object(body).isNotNull(), F.lit(False))


def _count(v: Column, field: str) -> tuple[Column, Column]:
    """(value when numeric, True when present but not a number)."""
    raw = F.variant_get(v, f"$.searchPageFilter.{field}", "variant")
    kind = F.schema_of_variant(raw)
    present = raw.isNotNull() & (kind != "VOID")
    numeric = kind.rlike(_NUMBER)
    value = F.when(present & numeric, F.try_variant_get(v, f"$.searchPageFilter.{field}", "double"))
    return value, F.coalesce(present & ~numeric, F.lit(False))


def plan_pages(probes: DataFrame) -> DataFrame:
    """Pages 1..n for every run, n taken from its page-1 probe: totalPagina;
    else ceil(totalRegistro / size) with size = tamanhoPagina, else the number
    of records on page 1, else 100; else 500 ('no_totals'). A failed probe
    gives 100 pages ('probe_failed'), as does one that tells of more than a
    million. Zero and missing counts are absent."""
    v = F.try_parse_json(F.col("body"))
    pages, bad_p = _count(v, "totalPagina")
    total, bad_t = _count(v, "totalRegistro")
    size, bad_s = _count(v, "tamanhoPagina")
    n_data = F.coalesce(F.size(F.try_variant_get(v, "$.data", "array<variant>")), F.lit(0))
    ok = succeeded(F.col("http_status"), F.col("body")) & ~(bad_p | bad_t | bad_s)
    per_page = (F.when(size > 0, size).when(n_data > 0, n_data.cast("double"))
                 .otherwise(F.lit(float(DEFAULT_PAGE_SIZE))))
    from_counts = F.when(pages > 0, F.ceil(pages)).when(total > 0, F.ceil(total / per_page))
    ok = ok & (F.coalesce(from_counts, F.lit(NO_TOTALS_PAGES)) <= MOST_PAGES)
    n = (F.when(~ok, F.lit(FAILED_PROBE_PAGES))
          .otherwise(F.coalesce(from_counts, F.lit(NO_TOTALS_PAGES)))).cast("int")
    fallback = (F.when(~ok, F.lit("probe_failed"))
                 .when(from_counts.isNull(), F.lit("no_totals")))
    planned = probes.select("run_id", "uf", "run_date", n.alias("_n"), fallback.alias("fallback"))
    return planned.select("run_id", "uf", "run_date",
                          F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("page_number"),
                          "fallback")


def utc_iso_text(ts: Column) -> Column:
    """An instant as ISO text in UTC without offset: yyyy-MM-ddTHH:mm:ss.ffffff."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def page_records(pages: DataFrame) -> DataFrame:
    """One stamped record per JSON-object element of a successful page's ``data``.

    The element keeps every key and value (unknown keys, explicit nulls,
    non-ASCII text); ``ingestion_timestamp`` (the fetch time as UTC text) and
    ``source_page`` replace same-named keys."""
    # Without a filter, which Spark would move to where the pages are read and so parse them there as well.
    items = F.when(F.col("http_status") == 200, F.try_variant_get(parse_json_object(F.col("body")), "$.data", "array<variant>"))
    exploded = pages.select("*", F.posexplode(items).alias("element_index", "_e"))
    fields = F.try_variant_get(F.col("_e"), "$", "map<string,variant>")
    stamps = F.create_map(
        F.lit("ingestion_timestamp"), F.parse_json(F.concat(F.lit('"'), utc_iso_text(F.col("requested_at")), F.lit('"'))),
        F.lit("source_page"), F.parse_json(F.col("page_number").cast("string")))
    kept = F.map_filter(fields, lambda k, _: ~k.isin("ingestion_timestamp", "source_page"))
    record = F.to_json(F.map_concat(kept, stamps))
    return (exploded.where(fields.isNotNull())
            .select("fetch_id", "run_id", "uf", "page_number",
                    F.col("element_index").cast("int").alias("element_index"),
                    record.alias("record"), "requested_at"))


def write_jsonl(records: DataFrame, root: str, text_col: str = "record",
                date_col: str = "ingestion_date") -> None:
    """Land records as JSON Lines under ``root/ingestion_date=<date>/``. Only the
    dates present are replaced, so a rerun leaves other days untouched."""
    (records.select(F.col(text_col).alias("value"), date_col)
     .hint("rebalance", F.col(date_col))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).text(root))


Transport = Callable[[str, int, dict], tuple[int | None, str | None, str | None]]


def fetch_pages(plan: DataFrame, transport: Transport, tasks: int, params: dict | None = None) -> DataFrame:
    """Fetch every planned page once, spread over ``tasks`` tasks (which also
    bounds concurrent requests). ``transport(uf, page, params)`` returns
    (status, body, error) and must be picklable; what it raises is recorded as
    a failed request. ``params`` go with every request, and so do the values of
    the plan's other columns, by name. Land the result before reusing it: each
    action would fetch again."""
    extra = dict(params or {})

    def run(batches: Iterator):
        import datetime as dt

        import pyarrow as pa

        for batch in batches:
            cols = batch.to_pydict()
            out = {"run_id": [], "uf": [], "page_number": [], "requested_at": [], "http_status": [],
                   "body": [], "error": []}
            own = [name for name in cols if name not in ("run_id", "uf", "page_number")]
            for run_id, uf, page, *values in zip(*(cols[name] for name in ("run_id", "uf", "page_number", *own)), strict=True):
                started = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body, error = transport(uf, page, extra | dict(zip(own, values, strict=True)))
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                for k, v in (("run_id", run_id), ("uf", uf), ("page_number", page),
                             ("requested_at", started), ("http_status", status), ("body", body),
                             ("error", error)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("run_id", pa.int64()), ("uf", pa.string()), ("page_number", pa.int32()),
                ("requested_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                ("body", pa.string()), ("error", pa.string())]))

    schema = ("run_id bigint, uf string, page_number int, requested_at timestamp, "
              "http_status int, body string, error string")
    return plan.repartition(tasks).mapInArrow(run, schema)
