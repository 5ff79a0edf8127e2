"""The corpus pipeline and each of its stages, and the columns that the corpus jobs derive from their operators."""
import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from stationlake.llm import near, queries
from stationlake.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _overlap(texts, items):
    """Brute force: for each text its words, those inside benchmark windows, and the items whose windows occur."""
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    for doc, text in texts:
        words, found = _words(text), set()
        hit = [False] * len(words)
        for size in sizes:
            for i in range(len(words) - size + 1):
                if held := windows.get(tuple(words[i:i + size])):
                    hit[i:i + size] = [True] * size
                    found |= held
        yield (doc, len(words), sum(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
               sum(hit) > 0 and 20 * sum(hit) >= len(words))


def test_benchmark_overlap_of_all_documents(spark, sf0001):
    docs, items = (read_table(spark, sf0001, t) for t in ("documents", "benchmark"))
    found = queries.benchmark_overlap(spark, sf0001).orderBy("doc_id").collect()
    want = _overlap(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert list(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize(("job", "folds", "held"), [(queries.toxicity_scores, 3, 1), (queries.document_languages, 4, 2)])
def test_held_out_documents(spark, sf0001, job, folds, held):
    found = job(spark, sf0001).collect()
    assert len(found) == read_table(spark, sf0001, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) and 0 <= r["score"] <= 1 for r in found)


def test_stages(spark, sf0001):
    """Each stage drops what its operator finds and leaves the other rows as they are."""
    docs = read_table(spark, sf0001, "documents")
    rows = {r["doc_id"]: r for r in docs.collect()}

    def kept(stage):
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns
        found = found.collect()
        assert all(rows[r["doc_id"]] == r for r in found)
        return sorted(r["doc_id"] for r in found)

    toxic = {r["doc_id"] for r in queries.toxicity_scores(spark, sf0001).where("predicted = 1").collect()}
    assert toxic and kept(corpus_pipeline.drop_toxic) == sorted(rows.keys() - toxic)
    assert kept(corpus_pipeline.drop_copies) == sorted({(r["text"] or ""): i for i, r in sorted(rows.items())}.values())
    groups = near.group_near_duplicates(docs).collect()
    assert kept(corpus_pipeline.drop_near_copies) == sorted({r["component_id"] for r in groups})
    copied = {r["doc_id"] for r in queries.benchmark_overlap(spark, sf0001).where("contaminated").collect()}
    assert kept(corpus_pipeline.drop_benchmark_copies) == sorted(rows.keys() - copied)


def test_whole_pipeline(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert max(r["offset"] + r["length"] for r in pieces) <= 2048
