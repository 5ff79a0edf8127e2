import json

import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.plans import ingest
from stationlake.sources import api
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(ingest.INGEST_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches_reference(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), ingest.INGEST_SQL[name])


def _probe(body, status=200):
    return (1, "AL", "2025-12-01", status, body)


PAGING_CASES = [
    ('{"searchPageFilter":{"totalPagina":3,"totalRegistro":999,"tamanhoPagina":10},"data":[' + ",".join(["{}"] * 10) + "]}", 200, 3, None),
    ('{"searchPageFilter":{"totalRegistro":101,"tamanhoPagina":50},"data":[' + ",".join(["{}"] * 50) + "]}", 200, 3, None),
    ('{"searchPageFilter":{"totalPagina":0,"totalRegistro":101},"data":[' + ",".join(["{}"] * 20) + "]}", 200, 6, None),
    ('{"searchPageFilter":{"totalRegistro":101,"tamanhoPagina":0},"data":[]}', 200, 2, None),
    ('{"searchPageFilter":{"totalPagina":0,"totalRegistro":0,"tamanhoPagina":50},"data":[]}', 200, 500, "no_totals"),
    ('{"searchPageFilter":{"totalPagina":"x"},"data":[]}', 200, 100, "probe_failed"),
    ('{"searchPageFilter":{"totalPagina":3000000000},"data":[]}', 200, 100, "probe_failed"),
    ('{"searchPageFilter":{"totalRegistro":1e300},"data":[]}', 200, 100, "probe_failed"),
    ("<html>oops</html>", 200, 100, "probe_failed"),
    (None, 500, 100, "probe_failed"),
]


@pytest.mark.parametrize("body,status,pages,fallback", PAGING_CASES)
def test_paging_rules(spark, body, status, pages, fallback):
    probes = spark.createDataFrame([_probe(body, status)],
                                   "run_id bigint, uf string, run_date string, http_status int, body string")
    out = api.plan_pages(probes).collect()
    assert sorted(r.page_number for r in out) == list(range(1, pages + 1))
    assert {r.fallback for r in out} == {fallback}


def test_records_are_stamped_and_keep_raw_fields(spark):
    # Made-up API responses: a full page, a failure, an HTML body and a page without data.
    body = json.dumps({"data": [{"cnpj": "1", "extra": None, "nome": "ÓLEO", "source_page": 9},
                                5, {"ingestion_timestamp": "old"}]}, ensure_ascii=False)
    rows = [(1, 7, "AL", 3, "2025-12-01 10:00:00", 200, body, None),
            (2, 7, "AL", 4, "2025-12-01 10:00:01", 500, None, "boom"),
            (3, 7, "AL", 5, "2025-12-01 10:00:02", 200, "<html/>", None),
            (4, 7, "AL", 6, "2025-12-01 10:00:03", 200, '{"data": null}', None)]
    pages = spark.createDataFrame(rows, "fetch_id bigint, run_id bigint, uf string, page_number int, "
                                        "requested_at string, http_status int, body string, error string") \
        .withColumn("requested_at", F.to_timestamp("requested_at"))
    probes = spark.createDataFrame([(7, "AL", "2025-12-01")], "run_id bigint, uf string, run_date string") \
        .withColumn("run_date", F.col("run_date").cast("date"))
    out = sorted(ingest.ingest_records(pages, probes).collect(), key=lambda r: r.element_index)
    assert [r.element_index for r in out] == [0, 2]
    first = json.loads(out[0].record)
    assert first == {"cnpj": "1", "extra": None, "nome": "ÓLEO", "source_page": 3,
                     "ingestion_timestamp": "2025-12-01T10:00:00.000000"}
    assert json.loads(out[1].record)["ingestion_timestamp"] == "2025-12-01T10:00:00.000000"
    assert str(out[0].ingestion_date) == "2025-12-01"


def test_landing_replaces_only_its_dates(spark, scratch_dir):
    a = spark.createDataFrame([("x", "2025-12-01"), ("y", "2025-12-02")], "record string, ingestion_date string")
    api.write_jsonl(a, scratch_dir)
    b = spark.createDataFrame([("z", "2025-12-02")], "record string, ingestion_date string")
    api.write_jsonl(b, scratch_dir)
    got = {(r.value, str(r.ingestion_date)) for r in spark.read.text(scratch_dir).collect()}
    assert got == {("x", "2025-12-01"), ("z", "2025-12-02")}


def test_resume_is_empty_after_fetching_missing_pages(spark, sf001):
    probes = spark.read.parquet(f"{sf001}/page_probes.parquet")
    pages = spark.read.parquet(f"{sf001}/registry_pages.parquet")
    missing = ingest.pages_to_resume(probes, pages)

    def transport(uf, page, params):
        return 200, '{"data": []}', None

    fetched = api.fetch_pages(missing, transport, tasks=4)
    start = pages.agg(F.max("fetch_id")).first()[0]
    fetched = fetched.withColumn("fetch_id", F.monotonically_increasing_id() + F.lit(start + 1))
    after = ingest.pages_to_resume(probes, pages.unionByName(fetched))
    assert missing.count() > 0 and after.count() == 0


def test_fetch_status_covers_plan_and_fetches(spark, sf001):
    probes = spark.read.parquet(f"{sf001}/page_probes.parquet")
    pages = spark.read.parquet(f"{sf001}/registry_pages.parquet")
    status = ingest.page_fetch_status(probes, pages)
    plan = api.plan_pages(probes).select("run_id", "page_number")
    fetched = pages.select("run_id", "page_number").distinct()
    assert status.count() == plan.union(fetched).distinct().count()
    assert status.where("succeeded AND records IS NULL").count() == 0
    assert status.where("NOT succeeded AND records IS NOT NULL").count() == 0


def test_fetching_retries_and_reports_lost_pages(spark):
    # Responses made up for the test.
    probes = spark.createDataFrame(
        [(1, "AL", 200, '{"searchPageFilter": {"totalPagina": 3}}')], "run_id long, uf string, http_status int, body string"
    ).withColumn("run_date", F.lit("2025-12-01").cast("date"))
    good, late = '{"data": [{"a": 1}, null, {"a": 2}]}', '{"data": [{"a": 9}]}'
    tries = [(1, 1, 500, None), (2, 1, None, None), (3, 1, 200, good), (4, 1, 200, late),
             (5, 2, 200, "<html>"), (6, 2, 500, None), (7, 2, 500, None), (8, 2, 200, late), (9, 4, 200, late)]
    pages = spark.createDataFrame(tries, "fetch_id long, page_number int, http_status int, body string").selectExpr(
        "*", "1L AS run_id", "'AL' AS uf", "timestamp_seconds(fetch_id) AS requested_at")
    attempts = ingest.successful_attempts(probes, pages, retries=2)
    assert {tuple(r) for r in attempts.collect()} == {(1, 1, 3, 3), (1, 2, None, None), (1, 3, None, None)}
    found = ingest.fetched_records(pages, attempts, on_error="skip").orderBy("element_index").collect()
    assert [tuple(r)[:5] for r in found] == [(1, 1, 0, 3, 3), (1, 1, 2, 3, 3)]
    with pytest.raises(RuntimeError, match="2 planned pages"):
        ingest.fetched_records(pages, attempts)


def test_fetching_in_waves_asks_again_only_for_failed_pages(spark, scratch_dir):
    plan = spark.createDataFrame([(1, "AL", p) for p in range(6)], "run_id long, uf string, page_number int")

    def transport(uf, page, params):
        # Page n succeeds at its attempt n; the last one never answers.
        if page == 5:
            raise TimeoutError("made up for the test")
        return (200, '{"data": []}', None) if params["attempt"] >= page else (500, None, "busy")

    def numbered(pages, attempt):
        return pages.withColumn("attempt", F.lit(attempt))

    first = ingest.fetch_in_waves(spark, plan, transport, scratch_dir, retries=0, with_request=numbered)
    assert first.count() == 6
    # Started again, it goes on after the wave that has landed.
    found = ingest.fetch_in_waves(spark, plan, transport, scratch_dir, retries=2, with_request=numbered)
    asked = sorted((r["page_number"], r["attempt"], r["http_status"]) for r in found.na.fill(0).collect())
    assert asked == [(0, 1, 200), (1, 1, 200), (2, 1, 500), (2, 2, 200), (3, 1, 500), (3, 2, 500), (3, 3, 200),
                     (4, 1, 500), (4, 2, 500), (4, 3, 500), (5, 1, 0), (5, 2, 0), (5, 3, 0)]
    assert sorted(r["page_number"] for r in ingest.lost_pages(plan, found).collect()) == [4, 5]
    assert ingest.fetch_in_waves(spark, plan.limit(0), transport, f"{scratch_dir}/none", with_request=numbered).count() == 0


def test_stored_pages_are_spread_before_they_are_parsed(spark):
    pages = spark.range(40).coalesce(1).selectExpr(
        "id AS fetch_id", "1L AS run_id", "'AL' AS uf", "int(id) AS page_number", "timestamp'2025-12-01' AS requested_at",
        "200 AS http_status", """'{"data": [{"a": 1}, {"a": 2}, 3]}' AS body""")
    probes = spark.createDataFrame([(1, "2025-12-01")], "run_id long, run_date string")
    found = ingest.ingest_records(pages, probes)
    assert found.count() == 80
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and "parseJson" not in plan[plan.index("RepartitionByExpression"):]
