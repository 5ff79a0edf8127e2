import pytest

from stationlake import jobs
from stationlake.plans import  quality
from stationlake.plans.silver import EXPLODED_ROWS_SQL
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]

RECORD_BASED = {k: v for k, v in quality.QUALITY_SQL.items() if not k.endswith("_silver")}


@pytest.mark.parametrize("name", sorted(RECORD_BASED))
@pytest.mark.parametrize("folder", FOLDERS)
def test_record_reports(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), RECORD_BASED[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_collisions(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sql = f"""WITH e AS ({EXPLODED_ROWS_SQL})
      SELECT cnpj, produto_nome, data_obtencao_anp, count(*) AS "rows",
        count(DISTINCT tancagem_volume) AS capacities, count(DISTINCT ingestion_at) AS ingestions
      FROM e GROUP BY ALL HAVING count(*) >= 2"""
    got = jobs.dedup_collisions(spark, d)
    assert_same_rows(got, duck(d), sql)
    exploded = duck(d).sql(f"SELECT count(*) FROM ({EXPLODED_ROWS_SQL})").fetchall()[0][0]
    silver_rows = jobs.silver_stations(spark, d).count()
    assert got.selectExpr("sum(`rows` - 1)").first()[0] == exploded - silver_rows


def test_dashboard_slice_prunes_partitions(spark, sf001):
    df = jobs.dashboard_slice(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "AL" in plan
    assert df.where("uf <> 'AL' OR uf IS NULL").count() == 0
    assert df.count() == jobs.silver_stations(spark, sf001).where("uf = 'AL'").count()
