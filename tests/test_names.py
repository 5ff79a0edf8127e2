"""Similar names against all pairs of names."""
import collections
import itertools
import random
import unicodedata

import pytest

from stationlake import jobs
from stationlake.operators.similar import similar_pairs
from stationlake.plans.names import similar_names


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(name):
    return "".join(c for c in unicodedata.normalize("NFD", name.strip()) if not unicodedata.combining(c))


def _all_pairs(silver, max_edits):
    stations = collections.defaultdict(set)
    for r in silver:
        for key in (("distribuidora", None, r["distribuidora"]), ("municipio", r["uf"], r["municipio"])):
            if key[2] is not None:
                stations[key] |= {r["cnpj"]} - {None}
    places = collections.defaultdict(list)
    for (field, uf, name), found in stations.items():
        places[field, uf].append((-len(found), name.encode(), name))
    for place, names in places.items():
        for (n, _, common), (m, _, rare) in itertools.combinations(sorted(names), 2):
            if abs(len(_plain(common)) - len(_plain(rare))) <= max_edits and (edits := _edits(_plain(common), _plain(rare))) <= max_edits:
                yield (*place, common, rare, -n, -m, edits)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_names_equal_all_pairs(spark, data_root, folder):
    silver = jobs.silver_stations(spark, f"{data_root}/{folder}").select("cnpj", "uf", "municipio", "distribuidora").collect()
    found = [tuple(r) for r in jobs.similar_names(spark, f"{data_root}/{folder}").collect()]
    assert found and collections.Counter(found) == collections.Counter(_all_pairs(silver, 1))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_odd_names(spark, max_edits):
    names = ["", "A", "Á", "B", "AB", "BA", "SAO JOAO", "SÃO JOÃO\t", " SAO JOAO", "SA JOAO", "SAO JOAOS", None, "\U0001f600", "\U0001f601A"]
    rows = spark.createDataFrame([(str(i % 5) if i % 7 else None, uf, name, "X") for i, name in enumerate(names * 2) for uf in ("AL", None)],
                                 "cnpj string, uf string, municipio string, distribuidora string")
    found = [tuple(r) for r in similar_names(rows, max_edits).collect()]
    assert collections.Counter(found) == collections.Counter(_all_pairs(rows.collect(), max_edits))


def test_similar_pairs_of_random_texts(spark):
    rng = random.Random(5)
    texts = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(150)})
    table = spark.createDataFrame([(1, t) for t in texts], "place int, text string")
    for most in (1, 3):
        found = [(*sorted((r["a"], r["b"])), r["edits"]) for r in similar_pairs(table, most).collect()]
        assert sorted(found) == sorted((a, b, e) for a, b in itertools.combinations(texts, 2) if (e := _edits(a, b)) <= most)
