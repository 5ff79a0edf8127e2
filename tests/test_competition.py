"""Nearest competitors against all pairs."""
import math
import random

import pytest
from stationlake.functions.geo import EARTH_RADIUS_M
from stationlake.operators.spatial import nearest_of_other_kind
from stationlake.plans.competition import nearest_competitor
from stationlake.plans.silver import silver_stations


def _metres(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def _check(found, points):
    """``points`` maps ids to (kind, latitude, longitude)."""
    best = {i: min((_metres(p[1:], q[1:]) for q in points.values() if q[0] != p[0]), default=None) for i, p in points.items()}
    assert sorted(i for i, *_ in found) == sorted(i for i, d in best.items() if d is not None)
    for i, other, metres in found:
        assert points[i][0] != points[other][0]
        assert metres == pytest.approx(best[i], abs=0.02) == pytest.approx(_metres(points[i][1:], points[other][1:]), abs=0.02)


def test_nearest_of_another_kind(spark):
    """Across the date line and the poles, from a region of one kind, and at one place."""
    rng = random.Random(8)
    points = [("a", rng.uniform(-9, -8), rng.uniform(-37, -36)) for _ in range(150)]
    points += [("a", 10.0, 179.999), ("b", 10.0, -179.999), ("c", 89.99, 0.0), ("a", 89.99, 180.0), (None, -8.5, -36.5), ("b", -60.0, 100.0),
               (None, -60.0, 100.001), ("d", -60.0, 100.0), ("d", -60.0, 100.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, kind string, lat double, lon double")
    _check([tuple(r) for r in nearest_of_other_kind(table).collect()], dict(enumerate(points)))
    assert nearest_of_other_kind(table.where("kind = 'a'")).count() == 0
    assert nearest_of_other_kind(table.limit(0)).count() == 0
