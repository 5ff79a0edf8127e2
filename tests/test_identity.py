import math
import re

from stationlake import jobs
from stationlake.operators.graph import connected_components


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, n - 1)] + [("n0299", "n0299")],
                                  "src string, dst string")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"n0000"}


def test_identity_groups_match_union_find(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/station_records.parquet").select("cnpj", "codigoSIMP").collect()
    nodes, edges = set(), []
    for r in recs:
        a = "cnpj:" + re.sub("[^0-9]", "", r.cnpj) if r.cnpj is not None and re.sub("[^0-9]", "", r.cnpj) else None
        b = "simp:" + r.codigoSIMP if r.codigoSIMP is not None else None
        nodes.update(x for x in (a, b) if x)
        if a and b:
            edges.append((a, b))
    want = _components(nodes, edges)
    got = {r.node: (r.group_id, r.group_size) for r in jobs.station_identity_groups(spark, sf001).collect()}
    assert got == want
