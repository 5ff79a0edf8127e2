"""Packing tokenised documents into training sequences of a fixed length.

The plan depends only on how many pieces there are of each length. Patterns of
one to three lengths that fill a sequence exactly are fitted to that histogram
by non-negative least squares and repeated as often as their rounded-down
weight allows; what is left is packed best-fit, longest piece first. Pieces
then take the places of their length in order, in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm.tables import giving_back, text_slices
from stationlake.session import checkpoint_root

CAPACITY = 2048
END_ID = 0
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 1_000
BAR = "|"
# A letter or digit, then only ASCII punctuation (but no bar) up to the word's end. İ is left out: its lower case ends in a mark.
PUNCTUATED = r"(?s)^(?P<stem>.*[0-9a-zÀ-ÖØ-öø-įı-ɏ])(?P<tail>[!-/:-@\[-`{}~]+)$"

PIECES = "piece int, start long, length long, ids_crc32 long, part int, ordinal long"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space, ignores case and parts letters from punctuation.

    Each distinct word of a slice is encoded once, without its case and apart
    from punctuation at its end; the first ones stay in a cache of bounded
    size. Ids are held as packed bytes, a few for each word. Words with a bar
    are encoded alone and as they are, for special tokens have bars.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.cache = Tokenizer.from_str(definition), {}
        apart = [self._ids([x])[0] for x in ("a", "b", ".", BAR)]
        if self._ids([f"A b. {BAR}"])[0] != [x for ids in apart for x in ids] or len(apart[-1]) != 1:
            raise ValueError("the tokenizer must drop white space, ignore case and part letters from punctuation")
        self.bar = apart[-1][0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its ids. Words are encoded in one text, with a bar after each, which costs less."""
        plain = [w for w in words if BAR not in w]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[first:first + WORDS_AT_ONCE]
            ids = np.array(self._ids(["".join(f"{w} {BAR} " for w in part)])[0], np.uint32)
            ends = np.flatnonzero(ids == self.bar)
            data, starts = ids.tobytes(), [0, *(ends[:-1] + 1).tolist()]
            yield from ((w, data[4 * a:4 * b]) for w, a, b in zip(part, starts, ends.tolist(), strict=True))
        others = [w for w in words if BAR in w]
        yield from ((w, np.array(ids, np.uint32).tobytes()) for w, ids in zip(others, self._ids(others), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin (and the last end)."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary
        words = pc.if_else(pc.match_substring(words, BAR), words, pc.ascii_lower(words))
        found = pc.extract_regex(words, PUNCTUATED)
        stems = pc.coalesce(pc.struct_field(found, "stem"), words)
        tails = pc.fill_null(pc.struct_field(found, "tail"), "")
        parts = pa.concat_arrays([stems, tails]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = dict(self._encode_words([w for w in distinct if w not in self.cache]))
        ids = pa.array([new[w] if w in new else self.cache[w] for w in distinct], pa.large_binary()).take(parts.indices)
        self.cache.update(islice(new.items(), CACHED_WORDS - len(self.cache)))
        whole = pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))
        joined = whole.take(coded.indices)
        _, ends, data = joined.buffers()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return (np.frombuffer(data or b"", np.uint32),
                np.frombuffer(ends, np.int64, len(joined) + 1)[offsets] // 4)


@cache
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One for each Python worker, so that its cached words serve all of the worker's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only contend for it
    return WordTokenizer(definition)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, whose ids are its text's and then the end id.

    ``tokenizer`` is the path of a tokenizers file on the machine that starts
    the job. A null text counts as empty and gives one piece with the end id.
    ``part`` and ``ordinal`` number the pieces of a length within a task, so
    the result must be stored before it is used twice.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        tokens, seen, part = _word_tokenizer(definition.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for rows in text_slices(batch, "text", 8 << 20):
                ids, offsets = tokens.encode(rows["text"])
                found = []
                for k in range(rows.num_rows):
                    own = np.append(ids[offsets[k]:offsets[k + 1]], END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        data = own[start:start + capacity]
                        found.append((k, piece, start, len(data), zlib.crc32(data.tobytes()), part, seen[len(data)]))
                        seen[len(data)] += 1
                at, *columns = map(np.array, zip(*found, strict=True))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "ordinal"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(giving_back(cut), f"id {source.schema['id'].dataType.simpleString()}, {PIECES}").withColumnRenamed("id", id_column)


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to three present lengths (0: none) that fill a sequence; the least of three is a multiple of 32."""
    first = np.arange(1, capacity + 1)
    pairs = np.column_stack([first, capacity - first, np.zeros_like(first)])[first * 2 >= capacity]
    triples = [np.column_stack([capacity - c - b, b, np.full_like(b, c)])
               for c in range(32, capacity // 3 + 1, 32) if len(b := np.arange(c, (capacity - c) // 2 + 1))]
    found = np.concatenate([pairs, *triples])
    return found[np.isin(found, [0, *lengths]).all(axis=1)]


def fit_patterns(counts: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of at least 0 by which the patterns come near to the counts, in the least squares sense.

    Multiplicative updates keep every weight positive and lower the error each round.
    """
    used = [(patterns[:, k], (patterns[:, k] > 0).astype(float)) for k in range(patterns.shape[1])]

    def gather(values):
        return sum(values[length] * on for length, on in used)

    weights, wanted = np.full(len(patterns), counts.sum() / max(1, len(patterns)) / 3), gather(counts.astype(float))
    for _ in range(rounds):
        made = sum(np.bincount(length, weights * on, len(counts)) for length, on in used)
        weights *= wanted / np.maximum(gather(made), 1e-9)
    return weights


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), which together use ``counts[length]`` of each length.

    Its work depends on the capacity and not on the number of pieces.
    """
    left, plan = counts.copy(), []
    patterns = _patterns(np.flatnonzero(counts), capacity)
    if len(patterns):
        weights = fit_patterns(counts, patterns).astype(np.int64)
        for k in np.argsort(-weights, kind="stable")[:np.count_nonzero(weights)]:
            lengths = tuple(int(x) for x in patterns[k] if x)
            times = min(int(weights[k]), *(int(left[x]) // n for x, n in Counter(lengths).items()))
            if times:
                plan.append((lengths, times))
                np.subtract.at(left, list(lengths), times)
    while left.any():
        room, used = capacity, Counter()
        free = left.copy()
        while room and len(fits := np.flatnonzero(free[:room + 1])):
            longest = int(fits[-1])
            n = min(int(free[longest]), room // longest)
            used[longest] += n
            free[longest] -= n
            room -= n * longest
        times = min(int(left[x]) // n for x, n in used.items())
        plan.append((tuple(used.elements()), times))
        for x, n in used.items():
            left[x] -= n * times
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: pieces of a length fill them by rank."""
    rows, taken, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece: the id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than a sequence are cut. Sequences are filled from 0
    without gaps. An empty table gives an empty result; repeated rows and null
    ids are packed like any others.
    """
    checkpoint_root(docs.sparkSession)
    pieces = cut_pieces(docs, tokenizer, capacity, id_column, text_column).checkpoint()
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                         ["length", "part"]).withColumn("rank", F.col("before") + F.col("ordinal"))
    kept = [id_column, "piece", "start", "length", "ids_crc32"]

    def place(batches):
        table = places.value
        keys = (table[:, 0] << 44) + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = table[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(row[:, 2] + rank - row[:, 1]),
                                              pa.array(row[:, 3])], names=[*kept, "sequence_id", "offset"])

    out = ranked.select(*kept, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema if f.name != "rank")
    return out.mapInArrow(place, f"{schema}, sequence_id long, offset long")
