"""Local competition between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.spatial import nearest_of_other_kind, pairs_within
from stationlake.plans.prices import weekly_station_prices

SAME_PLACE_M = 0.01  # nearer than this, two positions are one


def located(profiles: DataFrame) -> DataFrame:
    """Station profiles with a tax id and a position on the globe."""
    return profiles.where("cnpj IS NOT NULL AND latitude_mapa BETWEEN -90 AND 90 AND longitude_mapa BETWEEN -180 AND 180")


def nearest_competitor(profiles: DataFrame) -> DataFrame:
    """For every located station the nearest one of another distributor, however far away, and its distance.

    Stations without a distributor compete with all that have one.
    """
    stations = located(profiles)
    nearest = nearest_of_other_kind(stations.select(
        F.col("cnpj").alias("id"), F.col("distribuidora_principal").alias("kind"),
        F.col("latitude_mapa").alias("lat"), F.col("longitude_mapa").alias("lon")))
    brands = stations.select(F.col("cnpj").alias("station"), F.col("distribuidora_principal").alias("brand"))
    own = brands.toDF("id", "distribuidora")
    other = brands.toDF("nearest", "distribuidora_concorrente")
    return nearest.join(own, "id").join(other, "nearest").select(
        F.col("id").alias("cnpj"), "distribuidora", F.col("nearest").alias("cnpj_concorrente"), "distribuidora_concorrente",
        F.when(F.col("metres") < SAME_PLACE_M, 0.0).otherwise(F.col("metres")).alias("distancia_metros"))


def local_price_competition(prices: DataFrame, profiles: DataFrame, max_metres: float = 5_000.0) -> DataFrame:
    """Each station's weekly price beside those of all stations at most ``max_metres`` away.

    Stations with one position and price count together. Neighbours are added
    up as they are found, so what is stored grows with the prices, not with the
    pairs of stations.
    """
    week = ["produto_nome", "semana"]
    level = ["lat", "lon", *week, "preco"]
    stations = located(profiles).select("cnpj", F.col("latitude_mapa").alias("lat"), F.col("longitude_mapa").alias("lon"))
    priced = weekly_station_prices(prices).join(stations, "cnpj").checkpoint()
    levels = priced.groupBy(*level).agg(F.count("*").alias("n"))

    own, other, n = F.col("a.preco"), F.col("b.preco"), F.col("b.n")
    itself = (F.col("a.lat") == F.col("b.lat")) & (F.col("a.lon") == F.col("b.lon")) & (own == other)
    market = (pairs_within(levels, max_metres, week).groupBy(*(F.col(f"a.{c}").alias(c) for c in level)).agg(
        (F.sum(n) - 1).alias("vizinhos"), F.sum(F.when(other < own, n).otherwise(0)).alias("mais_baratos"),
        F.sum(F.when(itself, n - 1).otherwise(n) * other).alias("soma"),
        F.min(F.when(~itself | (n > 1), other)).alias("preco_minimo_vizinhos")))
    return priced.join(market, level).select(
        "cnpj", *week, "preco", "vizinhos", "mais_baratos",
        F.when(F.col("vizinhos") > 0, F.col("soma") / F.col("vizinhos")).alias("preco_medio_vizinhos"), "preco_minimo_vizinhos")
