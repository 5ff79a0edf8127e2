"""Long passages that occur more than once, found by recompression.

Each round names runs of equal symbols and then pairs of neighbours, starting
from words. Names come from the content alone, so they hold across the whole
corpus and equal passages get equal symbols but near their edges. For every
symbol we keep how far its existence depends on the words around it. A window
of words is filed under the highest symbol that depends on no word outside the
window. If that symbol occurs once in the corpus, so does the window; only
windows under shared symbols are compared by their own fingerprints.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.llm.blocks import REQUESTS, SpanHashes, answers, count_keys, in_blocks, mix, request, word_codes

WINDOW_WORDS = 35
ROUNDS = 8

SYMBOLS, WINDOWS = 1, 2  # kinds of mail


def _name_runs(codes, name, start, end, left, right, doc):
    """Replace each run of one symbol by a symbol named after it and its length."""
    n = len(name)
    first = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])]))
    last = np.append(first[1:], n) - 1
    length = last - first + 1
    named = np.where(length > 1, mix(name[first] + length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), name[first])
    # That a neighbour differs is often plain from one word; else it depends on all that the neighbour does.
    begin, stop = start[first], end[last]
    before, after = np.maximum(begin - 1, 0), np.minimum(stop, len(codes) - 1)
    plain_left = codes[before] != codes[end[first] - 1]
    plain_right = codes[after] != codes[start[last]]
    lefts = np.minimum(left[first], np.where(plain_left, begin - 1, np.concatenate([[-1], left])[first]))
    rights = np.maximum(right[last], np.where(plain_right, stop + 1, np.append(right, len(codes) + 1)[last + 1]))
    return named, begin, stop, lefts, rights, doc[first]


def _name_pairs(level, name, start, end, left, right, doc):
    """Join each symbol of the left half of the alphabet with a following one of the right half."""
    opens = (mix(name + np.uint64(level)) >> np.uint64(63)) == 0
    joined = np.append(opens[:-1] & ~opens[1:] & (doc[1:] == doc[:-1]), False)
    second = np.concatenate([[False], joined[:-1]])
    # A symbol left alone depends on the neighbour with which it might have been joined.
    lefts = np.where(opens | second, left, np.concatenate([[-1], left[:-1]]))
    rights = np.where(opens, np.append(right[1:], right[-1] + 1), right)
    kept = np.flatnonzero(~second)
    partner = kept + joined[kept]
    pair = mix(name[kept] * np.uint64(3) + mix(name[partner]))
    return (np.where(joined[kept], pair, name[kept]), start[kept], end[partner], lefts[kept],
            np.where(joined[kept], right[partner], rights[kept]), doc[kept])


def interior_symbols(codes: np.ndarray, offsets: np.ndarray,
                     window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all windows, and for each a key of the highest symbol that the window alone determines.

    The third array tells occurrences of one symbol apart: it changes where
    neighbouring windows use different ones.
    """
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.arange(len(codes))
    windows = places[offsets[1:][doc] - places >= window]
    if not len(windows):
        return windows, np.zeros(0, np.uint64), windows
    symbols = (codes, places, places + 1, places, places + 1, doc)
    chosen, lefts, rights = codes[windows], windows.copy(), windows + 1
    for level in range(ROUNDS):
        symbols = _name_pairs(level, *_name_runs(codes, *symbols))
        name, _, _, left, right, _ = symbols
        # Both ends of what symbols depend on rise from one to the next, so the first that starts late enough is best.
        candidate = np.cumsum(np.bincount(np.maximum(left + 1, 0), minlength=len(codes) + 1))[windows]
        inside = candidate < len(name)
        candidate = np.minimum(candidate, len(name) - 1)
        inside &= right[candidate] <= windows + window
        for target, values in ((chosen, name), (lefts, left), (rights, right)):
            np.copyto(target, values[candidate], where=inside)
    return windows, mix(chosen ^ SpanHashes(codes)(lefts, rights)), lefts


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(keys, return_inverse=True, return_counts=True)


def _symbol_keys(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct symbol keys, each window's place among them, and how often each begins to be used."""
    begins = np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (places[1:] != places[:-1])])[:len(symbols)]
    keys, place, counts = _distinct(symbols[begins])
    return keys, place[np.cumsum(begins) - 1] if len(place) else place, counts


def _candidates(codes, offsets, mail, window):
    """Starts and fingerprints of the windows whose symbol is shared."""
    windows, symbols, places = interior_symbols(codes, offsets, window)
    _, place, _ = _symbol_keys(symbols, places)
    windows = windows[answers(mail, SYMBOLS)[place] > 0] if len(windows) else windows
    return windows, SpanHashes(codes)(windows, windows + window)


def mark_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``.

    Words are parted by ASCII white space. A word is removed if it lies in a
    window of ``window`` words whose sequence starts at any other place of the
    input too, in the same document or another; ``kept`` holds the other words
    with one space between them. Null and empty texts have no words. Repeated
    rows count as copies of each other, so long ones lose all their words.
    """
    blocks, count = in_blocks(docs, id_column, text_column)
    by_block = blocks.groupBy("block")

    def ask_symbols(table: pa.Table) -> pa.Table:
        _, symbols, places = interior_symbols(*word_codes(table["text"]), window)
        keys, _, counts = _symbol_keys(symbols, places)
        return request(table["block"][0].as_py(), keys, counts, count, narrow=True)

    def ask_windows(table: pa.Table, mail: pa.Table) -> pa.Table:
        _, prints = _candidates(*word_codes(table["text"]), mail, window)
        keys, _, counts = _distinct(prints)
        return request(table["block"][0].as_py(), keys, counts, count)

    def remove(table: pa.Table, mail: pa.Table) -> pa.Table:
        codes, offsets = word_codes(table["text"])
        windows, prints = _candidates(codes, offsets, mail, window)
        if len(windows):
            windows = windows[answers(mail, WINDOWS)[_distinct(prints)[1]] > 0]
        change = np.bincount(windows, minlength=len(codes) + 1) - np.bincount(windows + window, minlength=len(codes) + 1)
        stays = np.cumsum(change)[:len(codes)] == 0
        kept = [b" ".join(compress((x or "").encode().split(), stays[a:b].tolist()))
                for x, a, b in zip(table["text"].to_pylist(), offsets, offsets[1:])]
        words = np.diff(offsets)
        left = np.diff(np.concatenate([[0], np.cumsum(stays)])[offsets])
        return pa.table({"id": table["id"], "n_words": pa.array(words, pa.int64()),
                         "n_removed": pa.array(words - left, pa.int64()),
                         "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                         "kept": pa.array([x.decode() for x in kept], pa.string())})

    symbols = count_keys(by_block.applyInArrow(ask_symbols, REQUESTS), SYMBOLS, narrow=True)
    windows = count_keys(by_block.cogroup(symbols.groupBy("block")).applyInArrow(ask_windows, REQUESTS), WINDOWS)
    mail = symbols.unionByName(windows)
    schema = f"id {blocks.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, kept string"
    return by_block.cogroup(mail.groupBy("block")).applyInArrow(remove, schema).withColumnRenamed("id", id_column)
