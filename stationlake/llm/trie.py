"""The tree of shared beginnings of conversations, and the tokens that sharing them saves.

Conversations are sorted by their turns and dealt out in ranges, so that those
with a common beginning lie together. Each range encodes its turns with a
dictionary of its own and grows a ternary search tree, into which the median
conversation of each part goes first, so the tree stays balanced. One pass
from the last node to the first adds up members, leaves and savings.

A range is told how its first conversation begins like the last one before it
and its last one like the first behind it. What both ranges hold is counted as
new in the first only, so the sums of nodes on an edge just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import work_dir

RANGE_TURNS = 100_000
LISTED = 4096  # ids of ended conversations in one row

NODES = ("shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, part int, ended array<long>")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, the middle one first, then the middles of both halves, and so on."""
    spans = [(0, count)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Sequences of numbers. Node 0 is the root; the children of a node form a binary search tree behind ``equal``."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.low, self.equal, self.high = [0], [0], [0]

    def insert(self, path: list[int]) -> int:
        """The node at which ``path`` ends."""
        at = 0
        for turn in path:
            links, node = self.equal, at
            while found := links[node]:
                if turn == self.turn[found]:
                    break
                links, node = (self.low if turn < self.turn[found] else self.high), found
            else:
                found = links[node] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for each in (self.low, self.equal, self.high):
                    each.append(0)
            at = found
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def _in_common(a: list | None, b: list | None) -> int:
    """How many elements both begin with; -1 if one is missing."""
    return -1 if a is None or b is None else sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(a, b, strict=False)))


def _listed(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _grow(table: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of one range."""
    shard, before, after = (beside[c][0].as_py() for c in ("shard", "before", "after"))
    turns = pc.dictionary_encode(pc.list_flatten(table["path"]).combine_chunks())
    names, codes = turns.dictionary.to_pylist(), turns.indices.to_numpy(zero_copy_only=False)
    rank = np.empty(len(names), np.int64)
    rank[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    names.sort()
    codes, sizes = rank[codes], np.zeros(len(names), np.int64)
    sizes[codes] = pc.list_flatten(table["sizes"]).to_numpy()
    ends = np.cumsum(pc.list_value_length(table["path"]).to_numpy())
    rows = sorted(zip([x.tolist() for x in np.split(codes, ends[:-1])], table["id"].to_pylist(), strict=True))

    distinct, ended = [], []
    for path, conversation in rows:
        if not distinct or path != distinct[-1]:
            distinct.append(path)
            ended.append([])
        ended[-1].append(conversation)
    tree, at = TernaryTree(), {}
    for i in medians_first(len(distinct)):
        at[tree.insert(distinct[i])] = i
    first, last = ([names[t] for t in path] for path in (distinct[0], distinct[-1]))
    seen, shared = _in_common(before, first), _in_common(last, after)
    first_path, last_path = (tree.path(tree.insert(path)) for path in (distinct[0], distinct[-1]))
    old, edge = set(first_path[:seen + 1]), set(first_path[:seen + 1] + last_path[:shared + 1])
    goes_on = last_path[-1] if shared == len(last) else -1

    count = len(tree.turn)
    members, least = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node, i in at.items():
        members[node], least[node] = len(ended[i]), ended[i][0]
    members, least = members.tolist(), least.tolist()
    for node in range(count - 1, -1, -1):  # every node stands behind its parent
        if not tree.equal[node] and node != goes_on:
            leaves[node] = 1
        if node:
            parent = tree.parent[node]
            saved[node] += (members[node] - (node not in old)) * int(sizes[tree.turn[node]])
            children[parent] += node not in old
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            least[parent] = min(least[parent], least[node])

    keys = {}
    for node in sorted(edge):
        keys[node] = hashlib.md5(keys[tree.parent[node]] + names[tree.turn[node]]).digest() if node else b""
    found = [{"shard": shard, "key": keys.get(v), "parent_key": keys.get(tree.parent[v]) if v else None, "depth": tree.depth[v],
              "conv_id": least[v], "parent_conv_id": least[tree.parent[v]] if v else None, "n_convs": members[v],
              "n_children": children[v], "n_leaves": leaves[v], "saved_tokens": saved[v],
              "ends_sha256": None if v in keys else _listed(ended[at[v]] if v in at else [])} for v in range(count)]
    for v in edge & at.keys():
        ids = ended[at[v]]
        found += [{"shard": shard, "key": keys[v], "part": i, "ended": ids[i:i + LISTED]} for i in range(0, len(ids), LISTED)]
    return pa.Table.from_pylist(found, pa.schema([
        ("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()),
        *((c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        ("ends_sha256", pa.string()), ("part", pa.int32()), ("ended", pa.list_(pa.int64()))]))


def _hash_ended(batches):
    """One hash for each key from the ids in all its rows, which follow each other in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch["key"].to_pylist(), batch["ended"].to_pylist(), strict=True):
            text = ",".join(map(str, ids)).encode()
            if state and now == key:
                state.update(b"," + text)
            else:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                         names=["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(id, path, sizes): each conversation's turns as digests in order, and the bytes of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id"), F.struct(
        "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id")),
                                allowMissingColumns=True)
    return rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning is a sequence of the first ``depth`` turns (role and text); the
    empty one is the root. Its members are the conversations that start with
    it, and its children the beginnings with one turn more. A row holds:

    - ``conv_id``, the smallest member, and ``depth``, which together are unique
    - ``parent_conv_id``, the parent's conv_id (null at the root)
    - ``n_convs`` members, ``n_children``, and ``n_leaves``, the nodes without children from here on, itself included
    - ``saved_tokens``, the bytes of text that need not be stored or computed again when every node from here on is kept once
    - ``ends_sha256``, a hash of the ids of the members that end here, ascending and joined by commas

    Conversation ids are integers. Turns are ordered by ``turn``, null first, and ties
    by a hash of their content. A null role or text counts as empty, repeated rows as
    turns of their own, and rows without a conv_id not at all. ``conversations``
    may name ids (conv_id) without any turns, which end at the root. No
    conversations give no rows. The turns of one conversation are held in one
    task, as 24 bytes each; any number of copies is dealt out.
    """
    spark = turns.sparkSession
    paths, folder = _paths(turns, conversations), work_dir(spark, "trie")
    (paths.repartitionByRange(max(1, turns.count() // range_turns), "path", "id").sortWithinPartitions("path", "id")
     .withColumn("shard", F.spark_partition_id()).write.parquet(f"{folder}/paths"))
    stored = spark.read.parquet(f"{folder}/paths")
    order = Window.orderBy("shard")  # one row for each range
    beside = stored.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    stored.groupBy("shard").cogroup(beside.groupBy("shard")).applyInArrow(_grow, NODES).write.parquet(f"{folder}/nodes")

    nodes = spark.read.parquet(f"{folder}/nodes")
    inner, edge = nodes.where("key is null"), nodes.where("key is not null and ended is null")
    hashes = (nodes.where("ended is not null").select("key", "shard", "part", "ended").repartition("key")
              .sortWithinPartitions("key", "shard", "part").mapInArrow(_hash_ended, "key binary, ends_sha256 string"))
    merged = edge.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(
        F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("true_parent"))
    joined = (merged.join(names, "parent_key", "left").join(hashes, "key", "left")
              .withColumn("parent_conv_id", F.col("true_parent")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_listed([])))))
    # Each range looks up its own edge, so that no parent is a hot key.
    near = edge.select("shard", F.col("key").alias("parent_key")).join(names, "parent_key")
    return (inner.join(near, ["shard", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("true_parent", "parent_conv_id"))
            .select(RESULT).unionByName(joined.select(RESULT)))
