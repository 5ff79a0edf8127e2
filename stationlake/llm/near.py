"""Near duplicates by the Jaccard similarity of word shingles, found by partitioning the universe of shingles.

Two sets with a similarity of at least 3/4 differ in at most a seventh of
their joint size. If shingles are hashed into more segments than that, some
segment holds the same shingles in both. So each set is indexed by its
segments, in size bands, and only sets that share one are compared. How many
segments a set needs depends on its size alone; which ones is decided by
their frequency in the corpus, so common passages cost nothing. Small sets that fill too
few segments are indexed by one-deletion neighbourhoods of their segments too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.blocks import (LOWER_ASCII, REQUESTS, SpanHashes, answers, count_keys, in_blocks, mix, request,
                                    word_codes)
from stationlake.llm.duplicates import drop_duplicates, mark_duplicates
from stationlake.llm.tables import text_slices
from stationlake.operators.graph import connected_components
from stationlake.session import work_dir

SHINGLE_WORDS = 5
SPARE = 1.25  # segments for each that must agree; the most frequent ones are then left out
SKETCH = 4  # 64-bit words

SEGMENTS = 1  # kind of mail

_EDGES = [1]
while _EDGES[-1] < 2 ** 40:
    _EDGES.append(-(-4 * _EDGES[-1] // 3))
BAND_EDGES = np.array(_EDGES)  # a set's partners lie in its own band and the two beside it


def shingle_sets(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and the text's number for each.

    Shingles are five words in lower case (A-Z only); a shorter text is one shingle.
    """
    codes, offsets = word_codes(texts, LOWER_ASCII)
    length = np.diff(offsets)
    each = np.where(length > 0, np.maximum(length - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(length)), each)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each) + offsets[:-1][doc]
    shingles = SpanHashes(codes)(start, np.minimum(start + SHINGLE_WORDS, offsets[1:][doc]))
    first = np.unique(mix(shingles + mix(doc.astype(np.uint64))), return_index=True)[1]
    return doc[first], shingles[first]


def most_different(a, b):
    """The greatest symmetric difference of similar sets of these sizes."""
    return (a + b) // 7


def signatures(doc: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, the set and class of each, and how many of its keys (the rarest) the set must keep there; 0 for all.

    A class compares the sets of one band with each other and with those of
    the next smaller band, so every set takes part in two.
    """
    band = np.searchsorted(BAND_EDGES, sizes, side="right") - 1
    found = []
    for larger in (0, 1):
        group = np.maximum(band + larger, 0)
        top = BAND_EDGES[group + 1] - 1
        allowed = most_different(sizes, np.minimum(4 * sizes // 3, top))
        segments = np.ceil(SPARE * (most_different(top, top) + 1)).astype(np.int64) * (sizes > 0)
        base = np.cumsum(segments) - segments
        salt = mix(group.astype(np.uint64) + np.uint64(1))
        element = mix(shingles + salt[doc])
        place = base[doc] + ((element >> np.uint64(32)) * segments[doc].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(int(segments.sum()), np.uint64)
        np.add.at(total, place, element)
        held = np.bincount(place, minlength=len(total))
        filled = np.flatnonzero(held)
        owner = np.repeat(np.arange(len(sizes)), segments)
        number = (np.arange(len(total)) - base[owner]).astype(np.uint64)
        tag = mix(salt[owner] + number)
        enough = np.bincount(owner[filled], minlength=len(sizes)) > allowed

        def add(keys, owners, needed=0):
            found.append((keys, owners, np.full(len(keys), larger), np.broadcast_to(needed, len(keys))))

        add(mix(total + tag)[filled], owner[filled], np.where(enough, allowed + 1, 0)[owner[filled]])
        # Too few segments are filled: one with a single difference must do for each that lacks.
        few = ~enough & (sizes > 0)
        if few.any():
            mine = filled[few[owner[filled]]]
            own = few[doc]
            less = mix(total[place[own]] - element[own] + tag[place[own]] + np.uint64(1))
            add(mix(total[mine] + tag[mine] + np.uint64(1)), owner[mine])
            add(less, doc[own])
            # A segment left empty by a deletion tells nothing; sets with too many such are indexed by each shingle.
            several = np.bincount(owner[held > 1], minlength=len(sizes)) + np.bincount(owner[filled], minlength=len(sizes))
            rest = (few & (several <= allowed))[doc]
            add(mix(element[rest] + np.uint64(2)), doc[rest])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _rarest(keys, owner, group, needed, steps):
    """Which keys stay: those that others share, and of each set's class only as many of the rarest as it needs."""
    place = 2 * owner + group
    order = np.lexsort((keys, steps, place))
    begins = np.flatnonzero(np.diff(place[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    stays = np.zeros(len(keys), bool)
    stays[order] = (steps[order] > 0) & ((needed[order] == 0) | (rank < needed[order]))
    return stays


def _sketches(doc, shingles, count):
    """For each set, whether an odd number of shingles falls on each bit. Sets differ at least where sketches do."""
    bits = 64 * SKETCH
    odd = np.bincount(doc * bits + (shingles % np.uint64(bits)).astype(np.int64), minlength=count * bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(count, SKETCH)


INDEXED = "id long, n_shingles long, sketch array<long>, keys array<long>, text string"


def _index(docs: DataFrame) -> DataFrame:
    """For each row of (id, text): its set's size, and where another set shares a key, its sketch, keys and text."""
    blocks, count = in_blocks(docs, "id", "text")
    by_block = blocks.groupBy("block")

    def keys_of(table):
        doc, shingles = shingle_sets(table["text"])
        sizes = np.bincount(doc, minlength=table.num_rows)
        keys, *parts = signatures(doc, shingles, sizes)
        distinct, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return doc, shingles, sizes, keys, parts, distinct, place, counts

    def ask(table: pa.Table) -> pa.Table:
        *_, distinct, _, counts = keys_of(table)
        return request(table["block"][0].as_py(), distinct, counts, count, narrow=True)

    def choose(table: pa.Table, mail: pa.Table) -> pa.Table:
        doc, shingles, sizes, keys, (owner, group, needed), _, place, _ = keys_of(table)
        stays = np.flatnonzero(_rarest(keys, owner, group, needed, answers(mail, SEGMENTS)[place])) if len(keys) else owner
        stays = stays[np.argsort(owner[stays], kind="stable")]
        ends = np.cumsum(np.bincount(owner[stays], minlength=len(sizes)))
        shared = np.diff(ends, prepend=0) > 0
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys[stays].view(np.int64)))
        sketches = _sketches(doc, shingles, len(sizes))
        return pa.table({"id": table["id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "sketch": pa.array([s if k else None for s, k in zip(sketches.tolist(), shared, strict=True)], pa.list_(pa.int64())),
                         "keys": lists,
                         "text": pa.array([t if k else None for t, k in zip(table["text"].to_pylist(), shared, strict=True)], pa.string())})

    mail = count_keys(by_block.applyInArrow(ask, REQUESTS), SEGMENTS, narrow=True)
    return by_block.cogroup(mail.groupBy("block")).applyInArrow(choose, INDEXED)


def _may_be_similar(a: str, b: str):
    """No two similar sets fail this."""
    apart = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(SKETCH)),
                F.lit(0))
    return 7 * apart <= F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")


def _verified(pairs: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """Those (src, dst) of ``pairs`` whose sets are similar."""
    texts = indexed.where("text is not null").select("id", "text")
    both = (pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("a")), "src")
            .join(texts.select(F.col("id").alias("dst"), F.col("text").alias("b")), "dst").select("src", "dst", "a", "b"))

    def verify(batches):
        for batch in batches:
            for part in text_slices(batch, "a", 1 << 20):
                (d1, s1), (d2, s2) = shingle_sets(part["a"]), shingle_sets(part["b"])
                doc, shingles = np.concatenate([d1, d2]), np.concatenate([s1, s2])
                first, times = np.unique(mix(shingles + mix(doc.astype(np.uint64))), return_index=True, return_counts=True)[1:]
                union = np.bincount(doc[first], minlength=part.num_rows)
                common = np.bincount(doc[first[times == 2]], minlength=part.num_rows)
                yield part.select(["src", "dst"]).filter(pa.array(100 * common >= percent * union))

    return both.mapInArrow(verify, "src long, dst long")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = 75) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` per cent (75 or more) are linked, and ``component_id`` is the
    smallest id that links reach. Ids are integers. Texts without words,
    and rows without an id, are linked with nothing. Repeated rows are copies.

    Identical texts are compared once. Sets that share a key are first
    compared with one leader of the key; what these links leave apart is then
    compared across components, so no link between components is lost while
    the pairs within one are not listed.
    """
    if percent < 75:
        raise ValueError("the index holds sets with a similarity of at least 75 per cent")
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = work_dir(spark, "near-duplicates")
    _index(drop_duplicates(source.where("id is not null"), "id")).write.parquet(folder)
    indexed = spark.read.parquet(folder)

    keyed = indexed.where("size(keys) > 0").select("id", F.explode(F.array_distinct("keys")).alias("key"))
    sets = indexed.where("size(keys) > 0").select("id", "n_shingles", "sketch")
    leaders = keyed.groupBy("key").agg(F.min_by("id", F.struct(F.xxhash64("id"), "id")).alias("leader"),
                                       F.max("key").alias("same")).drop("key")
    led = (keyed.join(leaders, F.col("key") == F.col("same")).where("id != leader")
           .select(F.col("leader").alias("src"), F.col("id").alias("dst")).distinct())
    near = (led.join(sets.alias("a"), F.col("src") == F.col("a.id")).join(sets.alias("b"), F.col("dst") == F.col("b.id"))
            .where(_may_be_similar("a", "b")).select("src", "dst"))
    links = _verified(near, indexed, percent).checkpoint()

    nodes = sets.select(F.col("id").alias("node"))
    labels = connected_components(nodes, links)
    # Keys under which components still meet. Those with the same members would only repeat the same pairs.
    mixed = (keyed.join(labels, F.col("id") == F.col("node")).groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.bit_xor(F.xxhash64("id")).alias("members"),
        F.count("*").alias("n")).where("low != high").groupBy("members", "n").agg(F.min("key").alias("key")))
    own = keyed.join(mixed.select("key"), "key").groupBy("id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    apart = own.join(sets, "id").join(labels, F.col("id") == F.col("node")).drop("node").checkpoint()
    # Each key takes the lesser ones along, so that a pair is compared under the first key it shares only.
    by_key = apart.select("id", "n_shingles", "sketch", "label", "keys", F.posexplode("keys").alias("place", "key")).select(
        "id", "n_shingles", "sketch", "label", "key", F.slice("keys", F.lit(1), F.col("place")).alias("lesser"))
    across = (by_key.alias("a").join(by_key.alias("b"), (F.col("a.key") == F.col("b.key")) & (
        F.col("a.label") < F.col("b.label")) & _may_be_similar("a", "b") & ~F.arrays_overlap("a.lesser", "b.lesser"))
        .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
    more = _verified(across, indexed, percent).checkpoint()
    if not more.isEmpty():
        labels = connected_components(nodes, links.unionByName(more))

    # Copies of a text follow the one that was compared.
    copies = mark_duplicates(source.where("id is not null"), "id").select("id", "keep_id")
    known = (copies.join(indexed.select(F.col("id").alias("keep_id"), "n_shingles"), "keep_id")
             .join(labels.withColumnRenamed("node", "keep_id"), "keep_id", "left")
             .withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "keep_id"))))
    least = known.where("label is not null").groupBy("label").agg(F.min("id").alias("least"), F.max("label").alias("same"))
    found = known.join(least.drop("label"), F.col("label") == F.col("same"), "left").select(
        "id", "n_shingles", F.coalesce("least", "id").alias("component_id"))
    lost = _without_id(source)
    return found.unionByName(lost).withColumnRenamed("id", id_column)


def _without_id(source: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes = np.bincount(shingle_sets(part["text"])[0], minlength=part.num_rows)
                nothing = pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([nothing, pa.array(sizes, pa.int64()), nothing],
                                                 names=["id", "n_shingles", "component_id"])
    return source.where("id is null").mapInArrow(count, "id long, n_shingles long, component_id long")
