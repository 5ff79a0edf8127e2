"""Prices and units on a few rows made up for the test."""
import datetime as dt

from stationlake.plans import prices, units

COLUMNS = ("price_id long, uf string, municipio string, cnpj string, produto string, dataColeta string, valorVenda string, "
           "unidadeMedida string")


def _prices(spark, rows):
    return spark.createDataFrame([(i, "al", " X ", c, "gasolina ", d, v, "R$ / litro") for i, c, d, v in rows], COLUMNS)


def test_latest_valid_price_wins_and_changes_add_up(spark):
    a = " 11.111.111/1111-11"
    raw = _prices(spark, [(1, a, "30/06/2025", "5,00"), (2, "1" * 14, "30/06/2025", "5.50"), (3, a, "30/06/2025", "n/d"),
                          (4, a, "07/07/2025", "6"), (5, a, "31/09/2025", "6"), (6, "1", "07/07/2025", "6"), (7, None, "07/07/2025", "6")])
    clean = prices.price_silver(raw)
    assert sorted((r["price_id"], r["preco_venda"]) for r in clean.collect()) == [(2, 5.5), (4, 6.0)]
    assert sorted(r["price_id"] for r in prices.rejected_prices(raw).collect()) == [3, 5, 6, 7]
    assert sorted((r["data_coleta"], r["variacao"]) for r in prices.station_price_history(clean).collect()) == [
        (dt.date(2025, 6, 30), None), (dt.date(2025, 7, 7), 0.5)]
    weeks = {r["semana"]: r["preco_medio_anterior"] for r in prices.price_by_city_week(clean).collect()}
    assert weeks == {dt.date(2025, 6, 30): None, dt.date(2025, 7, 7): 5.5}
    history = spark.createDataFrame([("1" * 14, dt.date(2025, 7, 1), None, "B")],
                                    "cnpj string, valid_from date, valid_to date, distribuidora string")
    brands = prices.price_by_distributor(clean, history).collect()
    assert {(r["mes"].month, r["distribuidora"], r["preco_medio"]) for r in brands} == {(6, None, 5.5), (7, "B", 6.0)}


def test_capacity_in_cubic_metres(spark):
    silver = spark.createDataFrame([("a", "AL", "X", "P", "L", 2000.0), ("b", "AL", "X", "Q", "M3", 6.0), ("b", "AL", "X", "R", "?", 1.0)],
                                   "cnpj string, uf string, municipio string, produto_nome string, unidade_medida_tancagem string, "
                                   "tancagem_volume double")
    spellings = spark.createDataFrame([(1, "l ", "wrong", 9.0), (2, " L", "litre", 0.001), (3, "m3", "m3", 1.0)],
                                      "unit_id long, spelling string, canonical_unit string, cubic_metres double")
    assert {(r["unidade_canonica"], r["capacidade_m3"]) for r in units.capacity_by_unit_normalised(silver, spellings).collect()} == {
        ("litre", 2.0), ("m3", 6.0), (None, None)}
    assert {r["produto_nome"]: r["percentual"] for r in units.product_mix_by_city(silver, spellings).collect()} == {
        "P": 25.0, "Q": 75.0, "R": None}
