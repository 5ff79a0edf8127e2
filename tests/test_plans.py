import pytest

from stationlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", ["silver_stations", "station_profile", "market_share", "bronze_scan",
                                  "ingest_audit", "distributor_switches", "plan_pages", "page_fetch_status"])
def test_core_jobs_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_silver_scan_reads_only_used_columns(spark, sf0001):
    plan = jobs.silver_stations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):]
    assert "latitude:string" not in read.split("latitude_ANP4C")[0]
    assert "source_page" not in read and "ingestion_date" not in read


def test_silver_dedup_combines_before_the_shuffle(spark, sf0001):
    plan = jobs.silver_stations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
