"""Price index, survey reconciliation and local competition against plain loops over all rows."""
import collections
import datetime as dt
import math

import pytest

from stationlake import jobs
from stationlake.functions.geo import EARTH_RADIUS_M
from stationlake.plans import competition, prices
from tests.compare import shuffled_rows


def _prices(spark, tables):
    return prices.price_silver(spark.read.parquet(f"{tables}/price_surveys.parquet")).collect()


def _monday(day):
    return day - dt.timedelta(days=day.weekday())


def _weekly(rows, *place):
    """{(place..., product, week): {station: price}}"""
    weeks = collections.defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["data_coleta"]):
        weeks[(*(r[p] for p in place), r["produto_nome"], _monday(r["data_coleta"]))][r["cnpj"]] = r["preco_venda"]
    return weeks


def _index(rows):
    markets = collections.defaultdict(dict)
    for (uf, product, week), stations in _weekly(rows, "uf").items():
        markets[uf, product][week] = stations
    out = {}
    for market, weeks in markets.items():
        level = {}
        for week in sorted(weeks):
            base = next((b for b in sorted(level, reverse=True) if weeks[b].keys() & weeks[week].keys()), None)
            if base is None:
                level[week] = level[max(level)] if level else 100.0
                out[(*market, week)] = (0, None, level[week])
                continue
            same = weeks[base].keys() & weeks[week].keys()
            ratio = math.exp(sum(math.log(weeks[week][s] / weeks[base][s]) for s in same) / len(same))
            level[week] = level[base] * ratio
            out[(*market, week)] = (len(same), pytest.approx(ratio, rel=1e-9), pytest.approx(level[week], rel=1e-9))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_compares_the_same_stations(spark, data_root, folder):
    rows = _prices(spark, f"{data_root}/{folder}")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.price_index(spark, f"{data_root}/{folder}").collect()}
    assert found == _index(rows)


def test_index_skips_weeks_without_common_stations(spark):
    day = dt.date(2025, 6, 30)
    made_up = [("a", 0, 4.0), ("b", 1, 9.0), ("a", 2, 5.0), ("b", 2, 9.0), ("c", 3, 1.0), ("b", 4, 18.0), ("b", 4, 18.0)]
    rows = spark.createDataFrame([("AL", c, "P", day + dt.timedelta(7 * w + i), p) for i, (c, w, p) in enumerate(made_up[:6])],
                                 "uf string, cnpj string, produto_nome string, data_coleta date, preco_venda double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in prices.price_index(rows).collect()}
    assert found == _index(rows.collect())
    assert prices.price_index(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_station_is_reconciled(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    surveyed, registered = collections.defaultdict(list), collections.defaultdict(set)
    for r in _prices(spark, tables):
        surveyed[r["cnpj"]].append(r)
    for r in jobs.silver_stations(spark, tables).select("cnpj", "uf", "municipio").collect():
        digits = "".join(c for c in r["cnpj"] or "" if c in "0123456789")
        if len(digits) == 14:
            registered[digits].add((r["uf"], r["municipio"]))
    expected = {}
    for cnpj in surveyed.keys() | registered.keys():
        places = {(r["uf"], r["municipio"]) for r in surveyed[cnpj] if None not in (r["uf"], r["municipio"])}
        state = ("not_registered" if not registered.get(cnpj) else "not_surveyed" if not surveyed[cnpj]
                 else "matched" if places & registered[cnpj] else "place_differs")
        expected[cnpj] = (state, len(surveyed[cnpj]), max((r["data_coleta"] for r in surveyed[cnpj]), default=None))
    found = jobs.survey_reconciliation(spark, tables).collect()
    assert len(found) == len(expected)
    assert {r["cnpj"]: tuple(r)[1:] for r in found} == expected


def _metres(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def _check_competition(found, price_rows, places, reach):
    expected = {}
    for (product, week), stations in _weekly(price_rows).items():
        for cnpj, price in stations.items():
            if cnpj in places:
                near = [p for other, p in stations.items()
                        if other != cnpj and other in places and _metres(places[cnpj], places[other]) <= reach]
                expected[cnpj, product, week] = (
                    price, len(near), sum(p < price for p in near),
                    pytest.approx(sum(near) / len(near), rel=1e-9) if near else None, min(near, default=None))
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_competition_at_shared_places_and_across_the_date_line(spark):
    places = {"a": (0.0, 180.0), "b": (0.0, -179.99), "c": (0.0, 180.0), "d": (0.0, 180.0), "e": (50.0, 0.0), "f": (0.0, 179.0)}
    cost = {"a": 5.0, "b": 4.0, "c": 4.0, "d": 6.0, "e": 1.0, "f": 2.0, "unplaced": 1.0}
    profiles = spark.createDataFrame([(c, *p) for c, p in places.items()], "cnpj string, latitude_mapa double, longitude_mapa double")
    rows = spark.createDataFrame([(c, "P", dt.date(2025, 7, 1), p) for c, p in cost.items()],
                                 "cnpj string, produto_nome string, data_coleta date, preco_venda double")
    for reach in (1_500.0, 150_000.0):
        _check_competition(competition.local_price_competition(rows, profiles, reach).collect(), rows.collect(), places, reach)
    assert competition.local_price_competition(rows.limit(0), profiles).count() == 0


def test_competition_stores_no_pairs_of_stations(spark):
    """Six hundred stations that are all neighbours, each with a price of its own."""
    places = {f"{i:014d}": (i * 1e-5, i * 1e-5) for i in range(600)}
    profiles = spark.createDataFrame([(c, *p) for c, p in places.items()], "cnpj string, latitude_mapa double, longitude_mapa double")
    rows = spark.createDataFrame([(c, "G", dt.date(2025, 6, 2), 4 + i / 1000) for i, c in enumerate(places)],
                                 "cnpj string, produto_nome string, data_coleta date, preco_venda double")
    found = competition.local_price_competition(rows, profiles)
    assert {r["cnpj"]: (r["vizinhos"], r["mais_baratos"]) for r in found.collect()} == {c: (599, i) for i, c in enumerate(places)}
    assert 600 <= shuffled_rows(found) < 30 * 600
