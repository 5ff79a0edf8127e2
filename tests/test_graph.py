"""Components of long chains and stars: rounds must not depend on luck or length."""
import random

import pytest
from pyspark.sql import functions as F

from stationlake.operators.graph import connected_components


def _components(spark, n, pairs):
    got = connected_components(spark.range(n).withColumnRenamed("id", "node"),
                               spark.createDataFrame(pairs, "src long, dst long"))
    return {r["node"]: r["label"] for r in got.collect()}


def _chain(order):
    return list(zip(order, order[1:], strict=False))


@pytest.mark.parametrize("shape", ["shuffled", "falling"])
def test_long_chain_is_one_component(spark, shape):
    order = list(range(1000))
    if shape == "shuffled":
        random.Random(5).shuffle(order)
    else:
        order.reverse()
    assert set(_components(spark, 1000, _chain(order)).values()) == {0}


def test_separate_parts_loops_and_repeats(spark):
    got = _components(spark, 8, [(1, 2), (2, 1), (2, 2), (5, 7), (7, 6)])
    assert got == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5}


def test_no_edges(spark):
    none = spark.range(3).select(F.col("id").alias("src"), F.col("id").alias("dst")).where("false")
    got = connected_components(spark.range(3).withColumnRenamed("id", "node"), none)
    assert sorted(map(tuple, got.collect())) == [(0, 0), (1, 1), (2, 2)]
