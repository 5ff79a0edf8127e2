"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are reduced to lower-case words; every run of 13 consecutive words of a
benchmark item (or the whole of a shorter item) is a pattern. A document is
scanned once, and each hit is mapped back to its place in the original text. A
large benchmark is split into parts with an automaton each, whose hits are united.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.tables import with_text_columns

WINDOW_WORDS = 13
PART_BYTES = 1 << 20  # of benchmark text in one automaton, which takes about 600 times as much memory

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in UTF-8; ASCII that is no letter or digit separates."""
    return (text or "").encode().translate(_FOLD).split()


def _automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Patterns " w1 ... wn " of all items; each knows its number of words and the items that hold it."""
    automaton = ahocorasick.Automaton()
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            part = found[i:i + window]
            automaton.get(key := f" {b' '.join(part).decode('latin-1')} ", None) or automaton.add_word(
                key, (len(part), len(key), set()))
            if item is not None:
                automaton.get(key)[2].add(item)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _pieces(text: str, window: int, limit: int) -> Iterator[str]:
    """A text in pieces of about ``limit`` bytes that hold every run of ``window`` words."""
    if len(text.encode()) <= limit:
        yield text
        return
    found, start = words(text), 0
    while start < len(found):
        stop, size = start, 0
        while stop < len(found) and (size < limit or stop < start + window):
            size += len(found[stop]) + 1
            stop += 1
        yield b" ".join(found[start:stop]).decode()
        start = stop if stop == len(found) else stop - window + 1


def benchmark_parts(items: Iterable[tuple[str | None, str | None]], window: int,
                    limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """All items in lists that hold about ``limit`` bytes of text each."""
    part, size = [], 0
    for item, text in items:
        for piece in _pieces(text or "", window, limit):
            length = len(piece.encode())
            if part and size + length > limit:
                yield part
                part, size = [], 0
            part.append((item, piece))
            size += length
    if part:
        yield part


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, int, list[str], list[dict]]:
    """Number of words, words hit, items found and the hit passages, as spans of words and of characters of ``text``."""
    found = words(text)
    if not found or not len(automaton):
        return len(found), 0, [], []
    line = f" {b' '.join(found).decode('latin-1')} "
    hits = list(automaton.iter(line))
    if not hits:
        return len(found), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    change = np.zeros(len(found) + 1, np.int64)
    for end, (n, length, _) in hits:
        first = np.searchsorted(spaces, end - length + 1)
        change[first] += 1
        change[first + n] -= 1
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))
    places = [m.span() for m in WORD.finditer(text)]
    spans = [{"first": int(a), "last": int(b), "start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return len(found), int(covered.sum()), sorted(set().union(*(x[2] for _, x in hits))), spans


def _scan_part(docs: DataFrame, items: list[tuple[str | None, str | None]], text: str, keep: list[str],
               window: int) -> DataFrame:
    """``docs`` with what ``scan`` finds of some items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    span = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])

    def prepare():
        automaton = _automaton(shared.value, window)

        def compute(texts):
            counts, hit, found, spans = zip(*(scan(automaton, x) for x in texts.to_pylist()), strict=True)
            return [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), pa.array(found, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(span))]
        return compute

    return with_text_columns(docs, text, "n_words long, n_hit long, items array<string>, "
                             "spans array<struct<first: int, last: int, start: int, end: int>>", prepare, keep)


def _united(hits: DataFrame) -> DataFrame:
    """One row per text from its hits in several parts (``key``, ``part``, ``items``, ``spans``); no word counts twice."""
    once = hits.groupBy("key", "part").agg(F.first("items").alias("items"), F.first("spans").alias("spans"))
    before = Window.partitionBy("key").orderBy("first", "last")
    runs = (once.select("key", F.explode("spans").alias("span")).select("key", "span.*")
            .withColumn("reached", F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.count_if(F.col("reached").isNull() | (F.col("first") > F.col("reached"))).over(
                before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "run").agg(*(f(c).alias(c) for f, c in (
                (F.min, "first"), (F.max, "last"), (F.min, "start"), (F.max, "end"))))
            .groupBy("key").agg(F.sum(F.col("last") - F.col("first")).alias("n_hit"),
                                F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    items = once.groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return runs.join(items, "key")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       keep: list[str] | None = None, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted texts of item ids) and ``spans`` of the hits.

    ``benchmark`` has ``item_id`` and ``text``. Up to ``part_bytes`` of its
    text are sent to every task at once. A larger one goes in parts: each scans
    all documents, and their hits are united by text.
    Null or wordless texts have no words and no hits, items without words
    match nothing, and items without an id count as hits but are not listed.
    Repeated items count once.
    """
    new = ["n_words", "n_hit", "items", "spans"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    rows = (tuple(r) for r in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator())
    parts = benchmark_parts(rows, window, part_bytes)
    first, second = next(parts, []), next(parts, None)
    if second is None:
        return _scan_part(docs, first, text_column, kept, window).withColumn(
            "spans", F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    text = F.col(text_column)
    texts = docs.select(F.sha2(text, 256).alias("key"), text.alias("text"))
    hits = None
    for number, part in enumerate(chain([first, second], parts)):
        found = _scan_part(texts, part, "text", ["key"], window).where("n_hit > 0").select(
            "key", F.lit(number).alias("part"), "items", "spans")
        hits = found if hits is None else hits.unionByName(found)
    counted = docs.select(F.struct(*kept).alias("row"), F.sha2(text, 256).alias("key"),
                          F.coalesce(F.regexp_count(text, F.lit(WORD.pattern)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>"), F.array().cast("array<struct<start: int, end: int>>")
    return counted.join(_united(hits), "key", "left").select(
        "row.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none[0]).alias("items"), F.coalesce("spans", none[1]).alias("spans"))


def is_contaminated():
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
