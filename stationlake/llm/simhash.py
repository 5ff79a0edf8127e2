"""Near duplicates by SimHash fingerprints, found through tables of distances to reference fingerprints.

The Hamming distances of two fingerprints to any third one differ by no more
than the fingerprints themselves do. So each fingerprint gets a row of
distances to fixed references, and a pair with a greater difference anywhere
in its rows is discarded.

The references also make the index. Each has all its set bits in one block of
the 64, so the distance to it, less the distance to zero, tells about that
block alone, and a few references tell nearly all its patterns apart.
Fingerprints with three differing bits or fewer agree on all but three blocks
at least, so they are looked up by what their rows say about the others.
"""

from __future__ import annotations

import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.blocks import LOWER_ASCII
from stationlake.llm.tables import with_text_columns
from stationlake.operators.graph import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3  # by which linked fingerprints differ
SEED = 42
REFERENCES = 8  # for each block
PIECE_BYTES = 1 << 20


def _pieces(data: bytes):
    """The words of a text, about a megabyte at a time, each piece with the last two words of the one before."""
    start, last = 0, []
    while start < len(data):
        end = start + PIECE_BYTES
        rest = data[end:end + PIECE_BYTES]
        while rest and not data[end - 1:end].isspace():  # on to the end of the word
            cut = rest.split(None, 1)[0] if not rest[:1].isspace() else b""
            end += len(cut)
            if len(cut) < len(rest):
                break
            rest = data[end:end + PIECE_BYTES]
        words = last + data[start:end].split()
        yield words
        start, last = end, words[1 - SHINGLE_WORDS:]


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text, signed: each bit as in more than half of its shingles' hashes.

    Shingles are three words in lower case (A-Z only), repeats included; a
    shorter text is one shingle, and one without words has fingerprint 0.
    """
    ones, total, few = np.zeros(64, np.int64), 0, []
    for words in _pieces((text or "").encode().translate(LOWER_ASCII)):
        if len(words) < SHINGLE_WORDS:
            few = words
            continue
        joined = b" ".join(words)
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(
            [0, *(x + 1 for x in spaces)], [*spaces[SHINGLE_WORDS - 1:], len(joined)], strict=False)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes) // 8
    if few and not total:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(few), SEED)).view(np.int64))
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (long)."""
    return with_text_columns(docs, text_column, "fingerprint long", lambda: lambda texts: [
        pa.array([fingerprint(x) for x in texts.to_pylist()], pa.int64())], keep)


def block_count(fingerprints: int) -> int:
    """Into how many blocks to part the bits, so that few unlike fingerprints meet under a key however many there are."""
    blocks = MOST_BITS + 2
    while comb(blocks, MOST_BITS) * fingerprints > 8 * 2 ** (64 * (blocks - MOST_BITS) / blocks):
        blocks += 1
    return blocks


def references(blocks: int) -> list[list[int]]:
    """For each block, reference fingerprints whose set bits all lie in it."""
    draw, edges = random.Random(SEED), [64 * b // blocks for b in range(blocks + 1)]
    return [[sum(1 << bit for bit in draw.sample(range(low, high), (high - low) // 2)) for _ in range(REFERENCES)]
            for low, high in zip(edges, edges[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def with_distances(prints: DataFrame, blocks: int) -> DataFrame:
    """``prints`` (fingerprint) with its row of distances and the keys that close fingerprints share."""
    groups = references(blocks)

    def distance(reference: int) -> Column:
        return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(reference)))).cast("byte")

    rows = prints.select("fingerprint", distance(0).alias("weight"), *(
        F.array(*map(distance, group)).alias(f"block{b}") for b, group in enumerate(groups)))
    told = [F.xxhash64(F.lit(b), F.transform(f"block{b}", lambda d: d - F.col("weight"))) for b in range(blocks)]
    rows = rows.select("fingerprint", F.concat(*(f"block{b}" for b in range(blocks))).alias("distances"),
                       F.array(*told).alias("told"))
    return rows.select("fingerprint", "distances", F.array(*(
        F.xxhash64(*(F.get("told", F.lit(b)) for b in agreed))
        for agreed in combinations(range(blocks), blocks - MOST_BITS))).alias("keys"))


def _close(a: str, b: str, count: int) -> Column:
    """No distance to a reference differs by more than the fingerprints may, and neither do they."""
    apart = F.greatest(*(F.abs(F.get(f"{a}.distances", F.lit(i)) - F.get(f"{b}.distances", F.lit(i))) for i in range(count)))
    return (apart <= MOST_BITS) & (F.bit_count(F.col(f"{a}.fingerprint").bitwiseXOR(F.col(f"{b}.fingerprint"))) <= MOST_BITS)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(fingerprint, label), distinct: equal labels for those that links of up to three bits connect.

    Those under a key are first compared with one of them, its leader, and
    follow the foremost leader that they are close to. What then still has
    different leaders under a key is compared pair by pair. So a crowd of close
    fingerprints is joined by about as many links as it has members, not by
    all its pairs, and no link is lost.
    """
    prints = prints.select("fingerprint").distinct().checkpoint()
    blocks = block_count(prints.count())
    count = blocks * REFERENCES
    keyed = with_distances(prints, blocks).select("fingerprint", "distances", F.explode("keys").alias("key")).checkpoint()
    first = keyed.groupBy("key").agg(F.min_by(F.struct("fingerprint", "distances"), F.xxhash64("fingerprint")).alias("first"),
                                     F.count("*").alias("members")).where("members > 1").select("key", "first.*")
    led = (keyed.alias("a").join(first.alias("b"), "key").where("a.fingerprint != b.fingerprint").where(_close("a", "b", count))
           .groupBy("a.fingerprint").agg(F.min_by("b.fingerprint", F.xxhash64("b.fingerprint")).alias("leader")).checkpoint())
    above = led.select(F.col("fingerprint").alias("leader"), F.col("leader").alias("above"))
    leaders = led.join(above, "leader", "left").select("fingerprint", F.coalesce("above", "leader").alias("leader"))

    followers = keyed.join(leaders, "fingerprint", "left").withColumn("leader", F.coalesce("leader", "fingerprint"))
    mixed = followers.groupBy("key").agg(F.min("leader").alias("low"), F.max("leader").alias("high")).where("low != high").select("key")
    apart = followers.join(mixed, "key").checkpoint()
    more = (apart.alias("a").join(apart.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.leader") < F.col("b.leader"))
                                  & _close("a", "b", count)).select(F.col("a.leader").alias("src"), F.col("b.leader").alias("dst")))
    links = led.select(F.col("fingerprint").alias("src"), F.col("leader").alias("dst")).unionByName(more).distinct().checkpoint()
    labels = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    return prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("label", "fingerprint").alias("label"))


def group_by_fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest id that links reach. Texts that are null
    or have no words share fingerprint 0 and are linked like any other. Rows
    without an id get the component of their fingerprint, null if no row there
    has an id. Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = with_fingerprints(source, keep=["id"]).checkpoint()
    # The least id of each fingerprint first, so that a crowd of copies is one row in the next step.
    least = (prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
             .join(link_fingerprints(prints), "fingerprint").checkpoint())
    found = least.select("fingerprint", "label").join(least.groupBy("label").agg(F.min("least").alias("component_id")), "label")
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
