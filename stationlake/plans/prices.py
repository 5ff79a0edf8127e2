"""Fuel prices from weekly surveys: cleaning, history and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.text import normalize_text, parse_date

PRICE = r"^[0-9]{1,4}([,.][0-9]{1,4})?\z"
PRICE_COLUMNS = ["cnpj", "produto_nome", "data_coleta", "uf", "municipio", "preco_venda", "unidade_medida", "price_id"]


def _cleaned(surveys: DataFrame) -> DataFrame:
    """Survey rows as they came (``raw``), beside their cleaned columns and ``valid``."""
    price = F.trim("valorVenda")
    value = F.when(price.rlike(PRICE), F.translate(price, ",", ".").try_cast("double"))
    df = surveys.select(
        F.struct("*").alias("raw"), F.regexp_replace("cnpj", "[^0-9]", "").alias("cnpj"),
        normalize_text("produto").alias("produto_nome"), parse_date("dataColeta").alias("data_coleta"),
        normalize_text("uf").alias("uf"), normalize_text("municipio").alias("municipio"), value.alias("preco_venda"),
        normalize_text("unidadeMedida").alias("unidade_medida"), "price_id")
    valid = ((F.length("cnpj") == 14) & (F.col("produto_nome") != "") & F.col("data_coleta").isNotNull()
             & (F.col("preco_venda") > 0))
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def price_silver(surveys: DataFrame) -> DataFrame:
    """One price per station, product and day: that of the latest valid delivery.

    The grouped maximum combines before the shuffle, so a station with very
    many deliveries is no hot key.
    """
    key = ["cnpj", "produto_nome", "data_coleta"]
    rest = ["uf", "municipio", "preco_venda", "unidade_medida"]
    return (_cleaned(surveys).where("valid").groupBy(*key).agg(F.max(F.struct("price_id", *rest)).alias("last"))
            .select(*key, "last.*").select(PRICE_COLUMNS))


def rejected_prices(surveys: DataFrame) -> DataFrame:
    """Survey rows without a usable station, product, date or price, unchanged."""
    return _cleaned(surveys).where("NOT valid").select("raw.*")


def station_price_history(prices: DataFrame) -> DataFrame:
    """Each price beside the one before it at the same station."""
    earlier = Window.partitionBy("cnpj", "produto_nome").orderBy("data_coleta")
    return prices.select(
        "cnpj", "produto_nome", "data_coleta", "preco_venda", F.lag("data_coleta").over(earlier).alias("data_anterior"),
        F.lag("preco_venda").over(earlier).alias("preco_anterior"),
        (F.col("preco_venda") - F.lag("preco_venda").over(earlier)).alias("variacao"))


def price_by_city_week(prices: DataFrame) -> DataFrame:
    """Prices per city, product and week (from Monday), with the mean of the week before."""
    place = ["uf", "municipio", "produto_nome"]
    weeks = prices.groupBy(*place, F.trunc("data_coleta", "week").alias("semana")).agg(
        F.count_distinct("cnpj").alias("postos"), F.count("*").alias("precos"), F.avg("preco_venda").alias("preco_medio"),
        F.min("preco_venda").alias("preco_minimo"), F.max("preco_venda").alias("preco_maximo"))
    before = Window.partitionBy(*place).orderBy("semana")
    last = F.when(F.lag("semana").over(before) == F.date_sub("semana", 7), F.lag("preco_medio").over(before))
    return weeks.withColumn("preco_medio_anterior", last)


def price_by_distributor(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Mean prices per distributor, state, product and month, beside the mean of the whole market.

    ``history`` holds the periods of each station; a price counts for the
    distributor of its day, and for none when no period covers it.
    """
    periods = history.select(F.col("cnpj").alias("station"), "valid_from", "valid_to",
                             F.col("distribuidora").alias("brand"))
    on_day = (F.col("cnpj") == F.col("station")) & (F.col("valid_from") <= F.col("data_coleta")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("data_coleta")))
    market = ["uf", "produto_nome", "mes"]
    months = (prices.join(periods, on_day, "left").withColumn("mes", F.trunc("data_coleta", "month"))
              .groupBy(F.col("brand").alias("distribuidora"), *market).agg(
                  F.count_distinct("cnpj").alias("postos"), F.count("*").alias("precos"), F.sum("preco_venda").alias("total")))
    whole = Window.partitionBy(*market)
    return months.select("distribuidora", *market, "postos", "precos", (F.col("total") / F.col("precos")).alias("preco_medio"),
                         (F.sum("total").over(whole) / F.sum("precos").over(whole)).alias("preco_medio_mercado"))


def weekly_station_prices(prices: DataFrame, *place: str) -> DataFrame:
    """The latest price of each station, product and week (from Monday), within each ``place`` if named."""
    return prices.groupBy(*place, "cnpj", "produto_nome", F.trunc("data_coleta", "week").alias("semana")).agg(
        F.max_by("preco_venda", "data_coleta").alias("preco"))


def price_index(prices: DataFrame) -> DataFrame:
    """Chained price index per state and product that compares each week with the same stations' earlier prices.

    The base of a week is the latest earlier week that shares a station with
    it. That is the latest of the weeks in which its stations were priced last,
    and the shared stations are those priced last in that very week. So one
    window over each station finds both, and no two weeks are joined.
    """
    market = ["uf", "produto_nome"]
    earlier = Window.partitionBy(*market, "cnpj").orderBy("semana")
    change = F.log("preco") - F.log(F.lag("preco").over(earlier))
    steps = (weekly_station_prices(prices, "uf")
             .select(*market, "semana", F.lag("semana").over(earlier).alias("base"), change.alias("change"))
             .groupBy(*market, "semana", "base").agg(F.count("change").alias("compared"), F.avg("change").alias("change"))
             .groupBy(*market, "semana").agg(F.max(F.struct("base", "compared", "change")).alias("step")))

    # A series has one entry for each week of the calendar at most, so it fits in a row.
    series = steps.groupBy(*market).agg(F.array_sort(F.collect_list(F.struct("semana", "step"))).alias("weeks"))

    def chained(done, week):
        base = F.array_position(F.col("weeks.semana"), week["step"]["base"])
        before = F.get(done, F.coalesce(base, F.size(done)).cast("int") - 1)
        return F.concat(done, F.array(F.coalesce(before * F.exp(F.coalesce(week["step"]["change"], F.lit(0.0))), F.lit(100.0))))

    levels = F.aggregate("weeks", F.array().cast("array<double>"), chained)
    rows = series.select(*market, F.explode(F.arrays_zip("weeks", levels.alias("levels"))).alias("row"))
    return rows.select(*market, "row.weeks.semana", F.col("row.weeks.step.compared").alias("postos_comparados"),
                       F.exp("row.weeks.step.change").alias("relacao"), F.col("row.levels").alias("indice"))


def survey_reconciliation(prices: DataFrame, silver: DataFrame) -> DataFrame:
    """Every surveyed or registered station, and whether survey and registry know it at the same place.

    Both tables are counted by station and place first, so a tax id with very
    many rows is no hot key, and are then grouped together instead of joined.
    """
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    surveyed = prices.select("cnpj", "uf", "municipio", "data_coleta", F.lit(False).alias("registered"))
    registered = silver.select(digits.alias("cnpj"), "uf", "municipio", F.lit(None).cast("date").alias("data_coleta"),
                               F.lit(True).alias("registered")).where(F.length("cnpj") == 14)
    places = surveyed.unionByName(registered).groupBy("cnpj", "uf", "municipio").agg(
        F.count_if(~F.col("registered")).alias("precos"), F.max("data_coleta").alias("ultima_coleta"),
        F.max("registered").alias("registered"))
    same = F.col("registered") & (F.col("precos") > 0) & F.col("uf").isNotNull() & F.col("municipio").isNotNull()
    stations = places.groupBy("cnpj").agg(
        F.sum("precos").alias("precos"), F.max("ultima_coleta").alias("ultima_coleta"),
        F.max("registered").alias("registered"), F.max(same).alias("same"))
    state = (F.when(~F.col("registered"), "not_registered").when(F.col("precos") == 0, "not_surveyed")
             .when(F.col("same"), "matched").otherwise("place_differs"))
    return stations.select("cnpj", state.alias("situacao"), "precos", "ultima_coleta")
