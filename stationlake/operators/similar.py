"""Pairs of nearly equal texts, found without comparing all of them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, without their combining marks."""
    return texts.map(lambda text: text and "".join(
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")))


def plain_text(text: Column) -> Column:
    """Text without white space of any kind at its ends and without accents."""
    return without_accents(F.regexp_replace(text, OUTER_SPACE, ""))


def _segment(size: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``parts`` even segments of a text with ``size`` code points."""
    start = F.floor(size * number / parts).cast("int")
    return start, (F.floor(size * (number + 1) / parts) - start).cast("int")


def similar_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """(place, a, b, edits): pairs of different texts of one ``place`` at most ``max_edits`` edits apart, each pair once.

    ``texts`` holds distinct (place, text). An edit inserts, deletes or replaces
    a code point. A text cut into one segment more than there are edits keeps
    at least one of them whole, moved by no more places than there are edits.
    So texts meet by an equi-join on place, length and segment, and only those
    that share a segment are compared in full.
    """
    parts = max_edits + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    sized = texts.select("place", "text", F.length("text").alias("size"))
    start, length = _segment(F.col("size"), F.col("number"), parts)
    kept = sized.withColumn("number", numbers).select(
        "place", "size", "number", F.substring(F.col("text"), start + 1, length).alias("segment"), F.col("text").alias("a"))

    # The shorter text of a pair (or either, if they are as long) is the one cut into segments.
    start, length = _segment(F.col("size"), F.col("number"), parts)
    moved = F.explode(F.sequence(start - max_edits, start + max_edits))
    looked_up = (sized.withColumnRenamed("size", "own")
                 .withColumn("size", F.explode(F.sequence(F.greatest(F.col("own") - max_edits, F.lit(0)), F.col("own"))))
                 .withColumn("number", numbers).withColumn("from", moved)
                 .where((F.col("from") >= 0) & (F.col("from") + length <= F.col("own")))
                 .select("place", "size", "number", F.substring(F.col("text"), F.col("from") + 1, length).alias("segment"),
                         F.col("text").alias("b")).distinct())
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    edits = F.levenshtein("a", "b", max_edits)
    return (kept.join(looked_up, ["place", "size", "number", "segment"]).where(once)
            .select("place", "a", "b", edits.alias("edits")).where("edits >= 0").distinct())
