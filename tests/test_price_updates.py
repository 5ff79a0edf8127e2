"""Deliveries merged into stored price tables against tables built at once, and forecasts against the latest price."""
import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.plans import price_updates, prices
from stationlake.plans.forecast import price_forecast

COLUMNS = ("price_id long, uf string, municipio string, cnpj string, produto string, dataColeta string, valorVenda string, "
           "unidadeMedida string")


def _rows(df, columns=None):
    return collections.Counter(tuple(round(v, 7) if isinstance(v, float) else v for v in r) for r in df.select(columns or df.columns).collect())


def _about(value):
    return value if value is None else pytest.approx(value, rel=1e-9)


def _check_delivery(spark, surveys, is_new, root):
    price_updates.build_price_tables(surveys.where(~is_new), root)
    before = {tuple(r)[:4]: (r["precos"], r["preco_medio"])
              for r in prices.price_by_city_week(prices.price_silver(surveys.where(~is_new))).collect()}
    tables = price_updates.price_tables(prices.price_silver(surveys))
    after = {tuple(r)[:4]: (r["precos"], r["preco_medio"]) for r in tables["price_by_city_week"].collect()}
    expected = {}
    for key in before.keys() | after.keys():
        (n, old), (m, new) = before.get(key, (None, None)), after.get(key, (None, None))
        if n != m or old != _about(new):
            expected[key] = (n, m, _about(old), _about(new))
    for _ in range(2):  # a delivery that comes again changes nothing more
        report = price_updates.update_prices(spark, surveys.where(is_new), root, f"{root}/stage").collect()
        assert len(report) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in report} == expected
        for name, table in tables.items():
            spark.catalog.refreshByPath(f"{root}/{name}")
            assert _rows(spark.read.parquet(f"{root}/{name}"), table.columns) == _rows(table)
    return expected


def test_a_delivery_equals_a_rebuild(spark, sf0001, scratch_dir):
    surveys = spark.read.parquet(f"{sf0001}/price_surveys.parquet")
    newest = surveys.approxQuantile("price_id", [0.9], 0.0)[0]
    assert _check_delivery(spark, surveys, F.col("price_id") > newest, scratch_dir)


def test_corrections_moves_and_invalid_rows(spark, scratch_dir):
    a, b = "1" * 14, "2" * 14
    made_up = [(1, "AL", "X", a, "30/06/2025", "5"), (2, "AL", "X", b, "01/07/2025", "6"), (3, "AL", "X", a, "07/07/2025", "5"),
               (4, None, "Y", a, "28/07/2025", "7"), (5, "AL", "X", b, "08/07/2025", "6"),
               # The delivery: a corrected price, one that moves to another city, an unchanged, an invalid and two new ones.
               (6, "AL", "X", a, "30/06/2025", "5,5"), (7, "SE", None, b, "01/07/2025", "6"), (8, "AL", "X", b, "08/07/2025", "6,00"),
               (9, "AL", "X", a, "07/07/2025", "n/d"), (10, "AL", "X", a, "14/07/2025", "8"), (11, "AL", "Z", b, "02/01/2024", "3")]
    surveys = spark.createDataFrame([(i, uf, city, c, "P", d, v, "L") for i, uf, city, c, d, v in made_up], COLUMNS)
    changed = _check_delivery(spark, surveys, F.col("price_id") > 5, f"{scratch_dir}/a")
    assert len(changed) == 4
    assert not _check_delivery(spark, surveys, F.col("price_id") == 9, f"{scratch_dir}/b")


def test_forecasts_are_no_worse_than_the_latest_price(spark, sf001):
    weeks = prices.price_by_city_week(prices.price_silver(spark.read.parquet(f"{sf001}/price_surveys.parquet"))).checkpoint()
    rows, last = weeks.collect(), weeks.agg(F.max("semana")).first()[0]
    for back in (4, 12):
        cut = last - dt.timedelta(7 * back)
        found = {tuple(r)[:4]: r["preco_previsto"] for r in price_forecast(weeks, cut).collect()}
        latest = {tuple(r)[:3]: r["preco_medio"] for r in sorted(rows, key=lambda r: r["semana"]) if r["semana"] <= cut}
        assert found.keys() == {(*k, cut + dt.timedelta(7 * ahead)) for k in latest for ahead in range(1, 5)}
        later = [(r["preco_medio"], found[tuple(r)[:4]], latest[tuple(r)[:3]]) for r in rows if tuple(r)[:4] in found]
        assert sum(abs(p - f) for p, f, _ in later) <= 1.05 * sum(abs(p - n) for p, _, n in later)
        blind = price_forecast(weeks.where(F.col("semana") <= F.lit(cut)), cut)
        assert {tuple(r)[:4]: pytest.approx(r["preco_previsto"]) for r in blind.collect()} == found


def test_forecasts_smooth_prices_that_return_to_a_level(spark):
    """Prices that swing around 5 are forecast near 5, not at their latest value."""
    monday = dt.date(2025, 1, 6)
    rows = [("AL", None, "P", monday + dt.timedelta(7 * w), 5.0 + (-1) ** w) for w in range(20)]
    weeks = spark.createDataFrame(rows, "uf string, municipio string, produto_nome string, semana date, preco_medio double")
    assert all(4.5 < r["preco_previsto"] < 5.5 for r in price_forecast(weeks).collect())
    assert [r["preco_previsto"] for r in price_forecast(weeks.limit(1), monday).collect()] == [pytest.approx(6.0)] * 4
    assert price_forecast(weeks.limit(0)).count() == 0
