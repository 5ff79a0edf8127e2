"""Fingerprint groups, ranked search and the conversation tree against brute-force versions, on rows made up for the test."""
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from stationlake.llm import search, simhash, trie
from stationlake.session import work_dir


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Nulls, blanks, copies, families of near copies and long texts."""
    rng = random.Random(3)
    found = [None, "", " \n", "One", "one", "a b", "A B c", "a b c", "x " * 300, "--- !", "é ü\x0b" * 9, "long " + "w v u " * 9000]
    for size in (4, 30, 300, 900):
        base = [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(size)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(size)] = rng.choice("xyz") + str(rng.randrange(99))
            found.append(" ".join(words))
    return found


def _docs(spark, texts):
    """With a column whose name clashes with a new one."""
    return spark.createDataFrame([(i, x, "kept", "kept") for i, x in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, id string").repartition(3)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups(spark, texts):
    prints = [_fingerprint(x) for x in texts]
    found = simhash.group_by_fingerprint(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in found] == [
        (f"{p:016x}", g) for p, g in zip(prints, _components(prints), strict=True)]


def test_fingerprints_of_texts_in_pieces(monkeypatch, texts):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 40)
    for text in [*texts[:-1], "y" * 100 + " a", "a " + "z" * 200]:
        assert simhash.fingerprint(text) % 2 ** 64 == _fingerprint(text)


def test_close_fingerprints_are_linked_across_leaders(spark):
    """Crowds of fingerprints around a few centres, some only reached through others."""
    rng = random.Random(5)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(60):
            value = centre
            for _ in range(rng.randrange(7)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    labels = {r["fingerprint"] % 2 ** 64: r["label"] for r in simhash.link_fingerprints(rows).collect()}
    want = defaultdict(set)
    for p, g in zip(prints, _components(prints), strict=True):
        want[g].add(labels[p])
    assert all(len(x) == 1 for x in want.values()) and len(want) == len(set(labels.values()))


def test_more_fingerprints_make_more_blocks():
    assert simhash.block_count(0) == simhash.block_count(10 ** 7) == 5 < simhash.block_count(10 ** 9) < simhash.block_count(10 ** 11)
    for blocks in (5, 6, 7):
        groups = simhash.references(blocks)
        assert len(groups) == blocks and all(a & b == 0 for i, g in enumerate(groups) for h in groups[:i] for a in g for b in h)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _ranked(texts, queries, top):
    terms = {i: Counter(TERM.findall(_lower(x))) for i, x in enumerate(texts) if TERM.search(x or "")}
    length = {i: sum(t.values()) for i, t in terms.items()}
    total, df = sum(length.values()), Counter(t for x in terms.values() for t in x)
    for item, text in queries:
        scores = {}
        for i, own in terms.items():
            m = 75 + 25 * length[i] * len(terms) // total
            scores[i] = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
                            for t in TERM.findall(_lower(text)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(best))


@pytest.mark.parametrize("cells", [1 << 23, 300])
def test_ranked_search(spark, texts, monkeypatch, cells):
    monkeypatch.setattr(search, "PART_CELLS", cells)
    rng = random.Random(4)
    queries = [(0, "A b, C! a"), (1, None), (2, "..."), (3, "nowhere"), (4, "w"), (5, "É ü"), (6, texts[-1][:4000]),
               *((10 + i, " ".join(rng.sample(texts[-1 - i].split(), 9))) for i in range(0, 24, 2) if len(texts[-1 - i].split()) > 9)]
    bench = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    index = search.build_index(_docs(spark, texts), work_dir(spark, "search"))
    found = search.search(index, bench, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(texts, queries, 7))


def _nodes(conversations):
    """Brute force over {id: [(role, text)]}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, held in members.items():
        ended = ",".join(str(c) for c in held if len(conversations[c]) == len(node))
        yield (held[0], len(node), members[node[:-1]][0] if node else None, len(held), children[node], leaves[node], saved[node],
               hashlib.sha256(ended.encode()).hexdigest())


@pytest.mark.parametrize("range_turns", [100_000, 60, 9])
def test_conversation_tree(spark, range_turns):
    """Chat turns made up for the test: copies, extensions, a crowd with one beginning, a long conversation and empty ones."""
    rng = random.Random(6)
    turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["hé", "yes", "no", "", "more " * 3])) for _ in range(7)]
    talks = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(60)}
    talks |= {c: turns[:4] for c in range(60, 100)} | {c: turns[:c % 7] for c in range(100, 130)} | {200: turns * 30, 201: turns * 30 + turns[:1]}
    rows = [(c, k if k else None, r or None, t or None, "x") for c, path in talks.items() for k, (r, t) in enumerate(path)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    found = trie.prefix_trie(table, spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long"), range_turns)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, _nodes(talks)))


def test_empty_tables(spark, texts):
    none = _docs(spark, texts).where("doc_id < 0")
    assert simhash.group_by_fingerprint(none).count() == 0
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(search.build_index(none, work_dir(spark, "search")), items).count() == 0
    full = search.build_index(_docs(spark, texts), work_dir(spark, "search"))
    assert search.search(full, items.where("item_id = 0")).count() == 0
    assert trie.prefix_trie(none.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")).count() == 0
