"""Forecasts of weekly city prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 4  # weeks
TRIALS = 12  # earlier weeks from which forecasts are tried out
LATEST = 0.01  # a half-life in weeks so short that only the latest price counts
HALF_LIVES = (LATEST, 0.5, 1.0, 2.0, 4.0)
MARGIN = 1.02  # smoothing must beat the latest price by this factor


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def _level(known: Column, half_life: Column) -> Column:
    """Mean logarithm of the prices, each weighing half as much as one ``half_life`` weeks later."""
    last = F.array_max(F.transform(known, lambda w: w["semana"]))
    weights = F.transform(known, lambda w: F.struct(
        F.pow(F.lit(0.5), _days(last, w["semana"]) / 7 / half_life).alias("weight"), F.log(w["preco_medio"]).alias("price")))
    zero = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("price"))
    return F.aggregate(weights, zero, lambda total, w: F.struct(
        (total["weight"] + w["weight"]).alias("weight"), (total["price"] + w["weight"] * w["price"]).alias("price")),
        lambda total: total["price"] / total["weight"])


def _best_half_lives(series: DataFrame, last_week: dt.date) -> DataFrame:
    """(produto_nome, half_life): how far back to look, as would have served each product best so far."""
    trials = series.select("produto_nome", "weeks", F.explode(F.array(*(
        F.lit(last_week - dt.timedelta(7 * back)) for back in range(1, TRIALS + 1)))).alias("cut"))
    trials = trials.select(
        "produto_nome", F.filter("weeks", lambda w: w["semana"] <= F.col("cut")).alias("known"),
        F.filter("weeks", lambda w: (w["semana"] > F.col("cut")) & (_days(w["semana"], F.col("cut")) <= 7 * AHEAD)).alias("later"),
        F.explode(F.array(*map(F.lit, HALF_LIVES))).alias("half_life")).where("size(known) > 0 AND size(later) > 0")
    errors = (trials.withColumn("forecast", F.exp(_level(F.col("known"), F.col("half_life"))))
              .select("produto_nome", "half_life", F.explode("later.preco_medio").alias("price"), "forecast")
              .groupBy("produto_nome", "half_life").agg(F.avg(F.abs(F.col("price") - F.col("forecast"))).alias("error")))
    handicap = F.when(F.col("half_life") == LATEST, 1.0).otherwise(MARGIN)
    return errors.groupBy("produto_nome").agg(F.min_by("half_life", F.struct(F.col("error") * handicap, "half_life")).alias("half_life"))


def price_forecast(weeks: DataFrame, last_week: dt.date | None = None) -> DataFrame:
    """Mean price of every city and product in each of the four weeks after ``last_week``, a Monday.

    Later prices are not looked at. By default the last four weeks with prices
    are forecast, so that the result can be checked.

    A forecast is a mean of the past weeks in which recent ones weigh more. How
    much more is tried out for each product on the weeks before ``last_week``;
    where prices wander without returning, the latest one alone is best. All
    weeks of a city and product fit in one row, as there are no more of them
    than in the calendar, so only the errors are grouped across cities.
    """
    if last_week is None:
        greatest = weeks.agg(F.max("semana")).first()[0] or dt.date(1970, 1, 5)
        last_week = greatest - dt.timedelta(7 * AHEAD)
    key = ["uf", "municipio", "produto_nome"]
    series = weeks.where(F.col("semana") <= F.lit(last_week)).groupBy(*key).agg(
        F.collect_list(F.struct("semana", "preco_medio")).alias("weeks"))
    half_life = F.coalesce("half_life", F.lit(LATEST))
    coming = F.explode(F.array(*(F.lit(last_week + dt.timedelta(7 * ahead)) for ahead in range(1, AHEAD + 1))))
    return (series.join(_best_half_lives(series, last_week), "produto_nome", "left")
            .select(*key, F.exp(_level(F.col("weeks"), half_life)).alias("preco_previsto"))
            .select(*key, coming.alias("semana"), "preco_previsto"))
