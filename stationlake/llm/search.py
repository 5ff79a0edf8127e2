"""Ranked lexical search over posting lists that are blocked by the similarity of their documents.

Documents with like words are laid side by side and cut into cells. A posting
list is thereby cut into blocks of similar documents, one for each cell where
its term occurs. A cell's summary holds, for every term, the greatest
contribution that any of its documents can make. As all lists are cut alike,
one summary serves the blocks of all terms. What a query could score at best
from a summary is exact, so blocks are skipped only when no document in them
can reach the ranking; all other documents are scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stationlake.llm.blocks import word_codes
from stationlake.llm.tables import text_slices, with_text_columns

CELL_DOCS = 64
PIVOTS = 256  # documents by whose likeness the others are ordered
DIMENSIONS = 256
SLICE_BYTES = 1 << 20  # of text that a task works on at once
PART_CELLS = 1 << 23  # queries x different terms that are searched for at once, as one matrix

# Terms are runs of ASCII letters and digits and of all other characters; only A-Z are lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

CELLS = "ids binary, terms binary, best binary, counts binary, places binary, gains binary"


@dataclass
class SearchIndex:
    """Stored cells, the number of documents with any term and the number of all their terms."""

    cells: DataFrame
    documents: int
    length: int


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For every different term of each text: the text's place, the term and how often it occurs; and the texts' lengths."""
    codes, offsets = word_codes(texts, _FOLD)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((codes, doc))
    codes, doc = codes[order], doc[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1]))) if len(codes) else np.zeros(0, int)
    return doc[first], codes[first], np.diff(np.append(first, len(codes))), np.diff(offsets)


def _directions(texts: pa.Array) -> np.ndarray:
    """Each text as a unit vector of its terms, hashed to a few dimensions."""
    doc, codes, times, _ = _term_counts(texts)
    place = doc * DIMENSIONS + (codes >> np.uint64(40)).astype(np.int64) % DIMENSIONS
    dense = np.bincount(place, np.sqrt(times), len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)


def _in_order_of_likeness(docs: DataFrame, documents: int) -> DataFrame:
    """(id, text) of each partition, sorted by the three pivot documents that are most like each."""
    every = max(1, documents // PIVOTS)
    chosen = docs.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).limit(2 * PIVOTS)
    rows = with_text_columns(chosen, "text", "direction array<double>",
                             lambda: lambda texts: [pa.array(_directions(texts).tolist(), pa.list_(pa.float64()))], ["id"], SLICE_BYTES)
    pivots = np.array([r["direction"] for r in rows.collect()]).reshape(-1, DIMENSIONS)
    pivots = np.pad(pivots, ((0, max(0, 3 - len(pivots))), (0, 0)))
    pivots -= pivots.mean(axis=0)
    shared = docs.sparkSession.sparkContext.broadcast(pivots)

    def nearest(texts):
        likeness = _directions(texts) @ shared.value.T
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :3]
        return [pa.array(best @ np.array([1 << 40, 1 << 20, 1]), pa.int64())]

    return with_text_columns(docs, "text", "near long", lambda: nearest, limit=SLICE_BYTES).sortWithinPartitions("near").drop("near")


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> SearchIndex:
    """Index the whole text of every row that has an id (an integer) and store the cells as Parquet in a new ``folder``.

    Up to 512 documents, chosen by a hash of the id, serve as pivots for the
    order of the others; that order changes the speed and never a result. Null
    texts and texts without terms are in no posting list.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    lengths = with_text_columns(docs, "text", "n long", lambda: lambda texts: [pa.array(np.diff(word_codes(texts, _FOLD)[1]), pa.int64())], [], SLICE_BYTES)
    documents, length = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def cells(batches):
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                for at in range(0, part.num_rows, CELL_DOCS):
                    rows = part.slice(at, CELL_DOCS)
                    doc, terms, times, n = _term_counts(rows["text"])
                    if not len(terms):
                        continue
                    worth = 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * n * documents // length)[doc])
                    order = np.argsort(terms, kind="stable")
                    distinct, first, counts = np.unique(terms[order], return_index=True, return_counts=True)
                    packed = (rows["id"].to_numpy(), distinct, np.maximum.reduceat(worth[order], first).astype(np.int32),
                              counts.astype(np.uint8), doc[order].astype(np.uint8), worth[order].astype(np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed],
                                                     names=["ids", "terms", "best", "counts", "places", "gains"])

    _in_order_of_likeness(docs, documents).mapInArrow(cells, CELLS).write.parquet(folder)
    return SearchIndex(docs.sparkSession.read.parquet(folder), documents, length)


def _parts(queries: Iterator) -> Iterator[tuple[list, list[Counter], np.ndarray]]:
    """The queries' ids, their terms with repeats and all different terms, as many at a time as one matrix may hold."""
    ids, wanted, terms = [], [], set()
    for row in queries:
        counts = Counter(word_codes(pa.array([row["text"]]), _FOLD)[0].tolist())
        if ids and (len(ids) + 1) * len(terms | counts.keys()) > PART_CELLS:
            yield ids, wanted, np.array(sorted(terms), np.uint64)
            ids, wanted, terms = [], [], set()
        ids.append(row["id"])
        wanted.append(counts)
        terms |= counts.keys()
    if terms:
        yield ids, wanted, np.array(sorted(terms), np.uint64)


def _found(terms: np.ndarray, cell: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which of a cell's terms are among the sorted ``terms``, and where there."""
    held = np.frombuffer(cell, np.uint64)
    slot = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
    here = np.flatnonzero(terms[slot] == held)
    return here, slot[here]


def _document_frequencies(index: SearchIndex, terms: np.ndarray) -> np.ndarray:
    shared = index.cells.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for held, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                here, slot = _found(shared.value, held)
                total[slot] += np.frombuffer(counts, np.uint8)[here]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["slot", "df"])

    found = np.zeros(len(terms), np.int64)
    for row in (index.cells.select("terms", "counts").mapInArrow(count, "slot long, df long").groupBy("slot").agg(F.sum("df").alias("df"))
                .toLocalIterator()):
        found[row["slot"]] = row["df"]
    return found


class _Ranking:
    """The best documents so far for each of several queries: highest score first, then the least id."""

    def __init__(self, queries: int, top: int):
        self.scores, self.ids = np.zeros((queries, top)), np.full((queries, top), np.iinfo(np.int64).max)

    def open_to(self, bounds: np.ndarray) -> np.ndarray:
        """The queries whose ranking a document with these scores could enter. An equal score may, by its id."""
        return np.flatnonzero((bounds > 0) & (bounds >= self.scores[:, -1]))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``ids`` with a row of scores for each of ``queries``."""
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        ids = np.where(scores > 0, ids, np.iinfo(np.int64).max)
        order = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = (np.take_along_axis(x, order, axis=1) for x in (scores, ids))


def _search_part(index: SearchIndex, wanted: list[Counter], terms: np.ndarray, top: int) -> DataFrame:
    """(query, doc_id, score) with the best documents of every partition."""
    found = _document_frequencies(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for df in found.tolist()])
    place = {t: i for i, t in enumerate(terms.tolist())}
    entries = np.array([(place[t], q, n * weights[place[t]]) for q, counts in enumerate(wanted) for t, n in counts.items()], np.int64)
    shared = index.cells.sparkSession.sparkContext.broadcast((terms, entries, len(wanted)))

    def rank(batches):
        terms, entries, queries = shared.value
        # Every sum stays below 2 ** 53, where doubles hold integers exactly.
        matrix = np.zeros((len(terms), queries))
        matrix[entries[:, 0], entries[:, 1]] = entries[:, 2]
        ranking = _Ranking(queries, top)
        for batch in batches:
            cells = [(_found(terms, held), np.frombuffer(best, np.int32)) for held, best in zip(
                batch["terms"].to_pylist(), batch["best"].to_pylist(), strict=True)]
            bounds = np.array([best[here].astype(float) @ matrix[slot] for (here, slot), best in cells])
            for c in np.argsort(-bounds.sum(axis=1), kind="stable"):
                open_queries = ranking.open_to(bounds[c])
                if not len(open_queries):
                    continue
                here, slot = cells[c][0]
                ids, counts, places, gains = (np.frombuffer(batch[name][int(c)].as_py(), kind) for name, kind in (
                    ("ids", np.int64), ("counts", np.uint8), ("places", np.uint8), ("gains", np.int32)))
                row = np.full(len(counts), -1)
                row[here] = np.arange(len(here))
                row = np.repeat(row, counts)
                known = row >= 0
                documents = np.zeros((len(here), len(ids)))
                documents[row[known], places[known]] = gains[known]
                ranking.add(open_queries, matrix[np.ix_(slot, open_queries)].T @ documents, ids)
        query, rank = np.nonzero(ranking.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ranking.ids[query, rank]),
                                          pa.array(ranking.scores[query, rank].astype(np.int64))], names=["query", "doc_id", "score"])

    return index.cells.mapInArrow(rank, "query long, doc_id long, score long")


def search(index: SearchIndex, queries: DataFrame, id_column: str = "item_id", text_column: str = "text", top: int = 20) -> DataFrame:
    """For each query its ``top`` highest-scoring documents: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    A score adds up, over the query's terms with repeats, the term's weight by
    its rarity times a contribution that rises with its count in the document
    and falls with the document's length. Equal scores rank by the lesser id;
    documents without any of the terms are left out. Repeated rows of one
    query count once, queries that share an id are ranked apart, and queries
    without terms find nothing.

    Queries pass through the driver, as many at a time as fit a matrix of 64
    MB with their different terms; each such part reads the index twice.
    """
    spark = queries.sparkSession
    schema = StructType([StructField(id_column, queries.schema[id_column].dataType), StructField("rank", IntegerType()),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    result = spark.createDataFrame([], schema)
    texts = queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    if not index.length:
        return result
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for ids, wanted, terms in _parts(texts.toLocalIterator()):
        names = spark.createDataFrame(list(enumerate(ids)), StructType([StructField("query", LongType()), schema[id_column]]))
        best = _search_part(index, wanted, terms, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        result = result.unionByName(best.join(names, "query").select(schema.names))
    return result
