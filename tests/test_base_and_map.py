import pytest

from stationlake import jobs
from stationlake.plans import base, map_tiles
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("name", "sql"), [("distributor_base", base.DISTRIBUTOR_BASE_SQL), ("map_window", map_tiles.MAP_WINDOW_SQL)])
def test_results_match_reference(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


def test_station_moves_are_counted_on_both_sides(spark):
    # A made-up history: one station goes from x to y and back, another only changes its city.
    periods = spark.createDataFrame([("1", "x", "2025-01-01"), ("1", "y", "2025-01-05"), ("1", "x", "2025-01-09"), ("2", "x", "2025-01-05"),
                                     ("2", "x", "2025-01-07")], "cnpj string, distribuidora string, valid_from string")
    found = base.distributor_base(periods).orderBy("distribuidora", "dia").collect()
    assert [tuple(r) for r in found] == [
        ("x", "2025-01-01", 1, 0, 0, 1), ("x", "2025-01-05", 1, 0, 1, 1), ("x", "2025-01-09", 0, 1, 0, 2),
        ("y", "2025-01-05", 0, 1, 0, 1), ("y", "2025-01-09", 0, 0, 1, 0)]
