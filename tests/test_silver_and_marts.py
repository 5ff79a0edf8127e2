import pytest

from stationlake import jobs
from stationlake.plans.silver import SILVER_ROWS_SQL
from tests.compare import assert_same_rows, duck, shuffled_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_matches_reference(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(jobs.silver_stations(spark, d), duck(d), SILVER_ROWS_SQL, drop=("processed_at",))


def test_records_move_before_their_products_are_exploded(spark, sf001):
    """Each record with products is shuffled once, so no task sorts all rows of its input files."""
    clean = jobs.silver_stations(spark, sf001)
    clean.collect()
    assert shuffled_rows(clean) == spark.read.parquet(f"{sf001}/station_records.parquet").where("size(produtos) > 0").count()
