"""Documents in blocks, and a compact way to ask how often a block's keys occur in the whole corpus.

A block holds about two megabytes of text and is worked on as arrays. To
compare blocks, each sends its distinct hash keys, packed by key range; every
range is counted once, and the counts go back in the order in which the keys
were sent. A key reaches its range at most once from each block, so frequent
ones add no skew, and texts are shuffled only into their block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
LEAST_BLOCKS = 64

REQUESTS = "block int, bucket int, keys binary, counts binary"
MAIL = "block int, kind int, bucket int, data binary"

_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a sequence of 64-bit values, equal for equal spans."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
        self.inverse = np.cumprod(np.full(len(values) + 1, _INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def word_codes(texts: pa.ChunkedArray | pa.Array, fold: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the texts, and where each text's words begin (and the last end).

    Words are parted by ASCII white space. ``fold`` maps bytes before that.
    """
    parts = [(x or "").encode() for x in texts.to_pylist()]
    data = b"\n".join([*parts, b""])
    data = np.frombuffer(data.translate(fold) if fold else data, np.uint8)
    edges = np.flatnonzero(np.diff(~_IS_SPACE[data], prepend=False, append=False))
    codes = SpanHashes(_BYTE_CODES[data])(edges[::2], edges[1::2])
    return codes, np.searchsorted(edges[::2], np.cumsum([0, *(len(x) + 1 for x in parts)]))


def in_blocks(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """(block, id, text) of every row, and the number of blocks, which follows the amount of text."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    return docs.select(F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).cast("int").alias("block"),
                       F.col(id_column).alias("id"), F.col(text_column).alias("text")), blocks


def request(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int, narrow: bool = False) -> pa.Table:
    """The rows that ask for the corpus-wide counts of sorted distinct ``keys`` that a block holds ``counts`` times.

    ``narrow`` sends half of each key. Different keys are then sometimes
    counted together, so a count can be too high but never too low.
    """
    edges = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))
    sent = keys.astype(np.uint32) if narrow else keys
    filled = np.flatnonzero(np.diff(edges))

    def pack(values):
        return pa.array([values[edges[b]:edges[b + 1]].tobytes() for b in filled], pa.binary())

    return pa.table({"block": pa.array(np.full(len(filled), block), pa.int32()), "bucket": pa.array(filled, pa.int32()),
                     "keys": pack(sent), "counts": pack(counts.astype(np.uint32))})


def count_keys(requests: DataFrame, kind: int, narrow: bool = False) -> DataFrame:
    """Answers to all requests as mail for their blocks: for each key a byte that rises with its count, 0 for once."""
    width = np.uint32 if narrow else np.uint64

    def count(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, width) for x in table["keys"].to_pylist()]
        held = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(rows), return_inverse=True)
        steps = np.ceil(8 * np.log2(np.bincount(place, held)))[place].astype(np.uint8)
        ends = np.cumsum([0, *map(len, rows)])
        return pa.table({"block": table["block"], "kind": pa.array(np.full(len(rows), kind), pa.int32()),
                         "bucket": table["bucket"],
                         "data": pa.array([steps[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return requests.groupBy("bucket").applyInArrow(count, MAIL)


def answers(mail: pa.Table, kind: int) -> np.ndarray:
    """What ``count_keys`` found for the keys of a block's request, in their order."""
    rows = sorted((b, d) for k, b, d in zip(*(mail[c].to_pylist() for c in ("kind", "bucket", "data"))) if k == kind)
    return np.frombuffer(b"".join(d for _, d in rows), np.uint8)
