"""Exact duplicates, found with two passes over a counting Bloom filter.

The first pass counts how often each filter bit is set; bits set twice make a
filter of hashes that may repeat. In the second pass a row whose bits are not
all in it is certainly unique and goes straight to the result. Only the other
rows are shuffled and grouped by their full SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768  # one bitmap of Spark's bitmap functions
MAX_BLOCKS = 8_192  # so the filter that is broadcast never exceeds 32 MB
BITS_PER_ROW = 32


def _bits(digest: Column) -> tuple[Column, Column, Column]:
    """A hash of the digest and its two bits within a filter block."""
    h = F.xxhash64(digest)
    return h, F.shiftrightunsigned(h, 15).bitwiseAND(BLOCK_BITS - 1), F.shiftrightunsigned(h, 34).bitwiseAND(BLOCK_BITS - 1)


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def _split_unique(keyed: DataFrame) -> DataFrame:
    """``keyed`` (row, digest) with ``maybe_repeated``; false only for digests that occur once.

    The filter has 32 bits for each row up to a fixed size. Beyond that more
    unique rows are taken for possible repeats and shuffled, which costs time
    and never changes the result.
    """
    blocks = max(1, min(MAX_BLOCKS, keyed.count() * BITS_PER_ROW // BLOCK_BITS))
    h, first, second = _bits(F.col("digest"))
    block = F.pmod(F.shiftrightunsigned(h, 49), F.lit(blocks))
    repeated = (keyed.select(block.alias("block"), F.explode(F.array(first, second)).alias("bit"))
                .groupBy("block", "bit").count().where("count > 1")
                .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    return (keyed.withColumn("block", block).join(F.broadcast(repeated), "block", "left")
            .withColumn("maybe_repeated", _is_set(F.col("bitmap"), first) & _is_set(F.col("bitmap"), second))
            .drop("block", "bitmap"))


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty. Of equal texts the
    greatest id stays (null ids are lowest; if all are null, all stay). Rows
    that repeat the winning id are all marked as kept. An empty table gives an
    empty result.
    """
    keyed = docs.select(F.col(id_column).alias("row"),
                        F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"))
    split = _split_unique(keyed)
    unique = split.where(~F.col("maybe_repeated")).select(
        F.col("row").alias(id_column), F.col("row").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    maybe = split.where("maybe_repeated").select("row", "digest")
    # Joined by another name, the groups are shuffled anew, which lets adaptive execution split a hot text.
    groups = maybe.groupBy("digest").agg(F.max("digest").alias("same"), F.max("row").alias("keep_id"),
                                         F.count("*").alias("group_size")).drop("digest")
    return unique.unionByName(maybe.join(groups, F.col("digest") == F.col("same")).select(
        F.col("row").alias(id_column), "keep_id", "group_size",
        F.col("row").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Exactly one whole row for every text, that with the greatest id, in the input's columns.

    Ties on the id are settled by the other columns in their order, so
    repeated rows leave one. All columns need an order (no maps).
    """
    rest = [c for c in docs.columns if c != id_column]
    keyed = docs.select(F.struct(id_column, *rest).alias("row"),
                        F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"))
    split = _split_unique(keyed)
    best = split.where("maybe_repeated").groupBy("digest").agg(F.max("row").alias("row"))
    kept = split.where(~F.col("maybe_repeated")).select("row").unionByName(best.select("row"))
    return kept.select("row.*").select(docs.columns)
