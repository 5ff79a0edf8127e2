"""Tank capacities in cubic metres, whatever unit they were declared in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.text import normalize_text


def unit_table(spellings: DataFrame) -> DataFrame:
    """The latest entry for each spelling, written as silver writes units; sizes that are no volume are NULL."""
    size = F.col("cubic_metres")
    usable = F.when((size > 0) & (size < float("inf")), size)
    return (spellings.groupBy(normalize_text("spelling").alias("unit"))
            .agg(F.max_by(F.struct("canonical_unit", usable.alias("cubic_metres")), "unit_id").alias("entry"))
            .select("unit", "entry.*"))


def with_cubic_metres(silver: DataFrame, spellings: DataFrame) -> DataFrame:
    """Silver with ``canonical_unit`` and ``capacity_m3``; NULL for units without an entry."""
    units = unit_table(spellings)
    return (silver.join(units, F.col("unidade_medida_tancagem") == F.col("unit"), "left")
            .withColumn("capacity_m3", F.col("tancagem_volume") * F.col("cubic_metres")))


def capacity_by_unit_normalised(silver: DataFrame, spellings: DataFrame) -> DataFrame:
    """Capacity as declared and in cubic metres, per canonical unit."""
    return with_cubic_metres(silver, spellings).groupBy(F.col("canonical_unit").alias("unidade_canonica")).agg(
        F.count("*").alias("rows"), F.count_distinct("cnpj").alias("qtd_postos"),
        F.sum("tancagem_volume").alias("capacidade_declarada"), F.sum("capacity_m3").alias("capacidade_m3"))


def product_mix_by_city(silver: DataFrame, spellings: DataFrame) -> DataFrame:
    """Each product's share of its city's capacity, in per cent."""
    products = with_cubic_metres(silver, spellings).groupBy("uf", "municipio", "produto_nome").agg(
        F.sum("capacity_m3").alias("capacidade_m3"))
    city = F.sum("capacidade_m3").over(Window.partitionBy("uf", "municipio"))
    return products.withColumn("percentual", F.when(city > 0, 100 * F.col("capacidade_m3") / city).otherwise(0.0))
