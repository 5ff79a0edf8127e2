"""Names that are probably other spellings of a commoner one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.similar import plain_text, similar_pairs


def name_counts(silver: DataFrame) -> DataFrame:
    """Stations of each distributor name, and of each city name within its state.

    ``place`` is where a name must be unique: the field, and the state of a city.
    """
    fields = F.array(F.struct(F.lit("distribuidora").alias("campo"), F.lit(None).cast("string").alias("uf"),
                              F.col("distribuidora").alias("nome")),
                     F.struct(F.lit("municipio").alias("campo"), F.col("uf"), F.col("municipio").alias("nome")))
    return (silver.select("cnpj", F.explode(fields).alias("f")).where("f.nome IS NOT NULL")
            .groupBy(F.struct("f.campo", "f.uf").alias("place"), F.col("f.nome").alias("nome"))
            .agg(F.count_distinct("cnpj").alias("postos")))


def similar_names(silver: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of distributor or city names at most ``max_edits`` edits apart, the commoner one first.

    Accents and white space at the ends do not count as edits, so names that
    differ in nothing else are 0 apart.
    """
    names = name_counts(silver).withColumn("text", plain_text(F.col("nome"))).checkpoint()
    texts = names.select("place", "text").distinct()
    alike = similar_pairs(texts, max_edits).unionByName(
        texts.select("place", F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("edits")))
    one = names.select("place", F.col("text").alias("a"), F.struct((-F.col("postos")).alias("order"), "nome").alias("one"))
    other = names.select("place", F.col("text").alias("b"), F.struct((-F.col("postos")).alias("order"), "nome").alias("other"))
    pairs = (alike.join(one, ["place", "a"]).join(other, ["place", "b"])
             .where((F.col("a") != F.col("b")) | (F.col("one") < F.col("other"))))
    common, rare = F.least("one", "other"), F.greatest("one", "other")
    return pairs.select("place.campo", "place.uf", common["nome"].alias("nome_comum"), rare["nome"].alias("nome_raro"),
                        (-common["order"]).alias("postos_comum"), (-rare["order"]).alias("postos_raro"),
                        F.col("edits").alias("distancia"))
