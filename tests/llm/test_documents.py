"""Document operators against brute-force versions, on small rows made up for the test."""
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm import contamination, duplicates, language, near, packing, repeats, toxicity
from stationlake.llm.tables import giving_back, sample_texts

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, x, "kept") for i, x in enumerate(texts)], "doc_id long, text string, digest string")


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, blanks, copies, periodic and long texts, and families of near copies."""
    rng = random.Random(1)
    texts = [None, "", " \n", "A b C", "a B c", "x " * 200, "x " * 35, "ab " * 50 + "cd", "ab cd " * 40, "é ü\x0b" * 30, "long " + "w v u " * 9000]
    for size in (3, 5, 7, 9, 12, 18, 40, 90, 200):
        base = [rng.choice("abcdefghij") + str(rng.randrange(99)) for _ in range(size)]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(size)] = rng.choice("xyz") + str(rng.randrange(99))
            texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, digest string")


def _repeats(texts, size):
    words = [SPACED.findall(x or "") for x in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        yield len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("size", [6, 35])
def test_repeated_passages(spark, odd_texts, size):
    found = repeats.mark_repeats(_docs(spark, odd_texts), window=size).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found] == list(_repeats(odd_texts, size))


def test_exact_duplicates(spark, odd_texts):
    texts = [*odd_texts, *odd_texts[:6], "only once"]
    groups = defaultdict(list)
    for i, x in enumerate(texts):
        groups[x or ""].append(i)
    marks = {r["doc_id"]: tuple(r)[1:4] for r in duplicates.mark_duplicates(_docs(spark, texts)).collect()}
    assert marks == {i: (max(groups[x or ""]), len(groups[x or ""]), i == max(groups[x or ""])) for i, x in enumerate(texts)}
    docs = _docs(spark, texts)
    left = duplicates.drop_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def _near(texts):
    sets, group = [], list(range(len(texts)))
    for x in texts:
        w = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates(spark, odd_texts):
    found = near.group_near_duplicates(_docs(spark, odd_texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == _near(odd_texts)


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    bench = spark.createDataFrame([(1, item), (10, "Short item!"), (2, item), (3, None), (4, "..."), (None, "nameless one")],
                                  "item_id long, text string")
    texts = ["Zero, ONE-two three\nfour five six seven eight nine ten eleven twelve thirteen, end", "a short  ITEM é", None, "", "shorts item",
             "nameless one"]
    found = contamination.find_contamination(_docs(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in found] == [
        (15, 13, ["1", "2"]), (4, 2, ["10"]), (0, 0, []), (0, 0, []), (2, 0, []), (2, 2, [])]
    assert [texts[0][s["start"]:s["end"]] for s in found[0]["spans"]] == [texts[0][6:-5]]


def test_benchmark_in_parts(spark):
    rng = random.Random(2)
    pool = [" ".join(rng.choice("abcdé") + str(rng.randrange(40)) for _ in range(60)) for _ in range(12)]
    bench = spark.createDataFrame([*((i, x) for i, x in enumerate(pool)), (3, None), (None, pool[0][:90]), (99, " ".join(pool[:4])), (98, "a1 b2")],
                                  "item_id long, text string")
    texts = [None, "", "- -", "a1, B2!", *pool, pool[0], "x " + ", ".join(pool[2:5]) + " y"]
    texts += [f"x {p[k:k + 120]} y; {q[k:]}" for k in (0, 30, 75) for p, q in zip(pool, pool[1:], strict=False)]
    docs = _docs(spark, texts)
    whole, parts = (contamination.find_contamination(docs, bench, part_bytes=size).orderBy("doc_id") for size in (1 << 20, 500))
    assert parts.collect() == whole.collect()
    assert parts.dtypes == whole.dtypes


def test_packing(spark, odd_texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(_docs(spark, odd_texts), TOKENIZER).collect()
    pieces = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    want = {}
    for i, x in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k): (s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))}
    assert pieces == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(parts[-1]) <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1


def test_token_ids_of_odd_words():
    text = ("It's. ISN'T, a|b. a|. | <|endoftext|> x<|endoftext|>. <|ENDOFTEXT|>, É. ×. a÷. 1,2.. İ. K. a\xa0b. "
            "ΟΣ. x̸. don' 's. ''s `~. ǀ!. x²; \x00. ñ!!'t a.b. ¿a?")
    whole, texts = Tokenizer.from_file(TOKENIZER), [text, None, "", " ", *text.split(" ")]
    with open(TOKENIZER, encoding="utf-8") as file:
        tokens = packing.WordTokenizer(file.read())
    for _ in range(2):  # the second time from the cache
        ids, at = tokens.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [
            whole.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_plans_use_every_piece_and_fill_sequences():
    counts = np.random.default_rng(0).integers(0, 900, 2049)
    counts[0] = 0
    plan, used = packing.plan_sequences(counts), np.zeros(2049, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, list(lengths), times)
    assert (used == counts).all()
    assert sum(t for _, t in plan) <= 1.01 * max((counts * np.arange(2049)).sum() / 2048, counts[1025:].sum())


def test_language_of_held_out_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train_language_model(docs.where("doc_id % 4 != 0"))
    found = language.identify_language(docs.where("doc_id % 4 = 0 and length(text) > 50"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.identify_language(_docs(spark, [None, "", "12 !?"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def _toxic_found(spark, tables):
    """For each label and language of the held-out third: how many texts there are, and how many were found toxic."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model, labelled = toxicity.train_toxicity_model(docs.where("doc_id % 3 != 0"), labels), docs.join(labels, "doc_id")
    rows = toxicity.score_toxicity(labelled.where("doc_id % 3 = 0"), model).groupBy("toxic", "lang").agg(
        F.count("*").alias("texts"), F.sum(toxicity.is_toxic().cast("int")).alias("found")).collect()
    return model, {(r["toxic"], r["lang"]): (r["texts"], r["found"]) for r in rows if r["toxic"] is not None}


def test_toxicity_of_held_out_text(spark, data_root):
    model, found = _toxic_found(spark, os.path.join(data_root, "sf0.1"))
    assert {lang for _, lang in found} == {"de", "en", "es", "fr"}
    for (toxic, lang), (texts, hits) in found.items():
        assert hits > 0.7 * texts if toxic else hits < (0.01 if lang == "en" else 0.02) * texts, (toxic, lang, texts, hits)
    assert sum(h for (t, _), (_, h) in found.items() if not t) < 0.01 * sum(n for (t, _), (n, _) in found.items() if not t)
    odd = toxicity.score_toxicity(_docs(spark, [None, "", "9"]), model).collect()
    assert all(0 <= r["score"] < toxicity.THRESHOLD for r in odd)


def test_toxicity_learned_from_few_rows(spark, sf001):
    _, found = _toxic_found(spark, sf001)
    texts, hits = found[1, "en"]
    assert hits > 0.7 * texts
    assert sum(h for (t, _), (_, h) in found.items() if not t) <= 2


def test_samples_hold_different_texts_of_every_label(spark):
    texts = ["copy"] * 50 + [f"text {i}" for i in range(20)] + ["rare"]
    docs = _docs(spark, texts).withColumn("label", F.when(F.col("text") == "rare", "b").otherwise("a"))
    found = sample_texts(docs, docs.select("label", F.xxhash64("text").alias("h")), 30).collect()
    assert sorted((r["label"], r["text"]) for r in found) == sorted({("b" if x == "rare" else "a", x) for x in texts})
    assert len(sample_texts(docs, docs.select("label", F.xxhash64("text").alias("h")), 5).collect()) == 6


def test_language_learned_from_few_texts_of_it(spark):
    """Words made up for the test: one language has a single text among many of another."""
    docs = spark.createDataFrame([(f"bara bere {i} biri boro", "x") for i in range(900)] + [("sztchka pzhtrik", "y"), (None, "y"), ("12", "z")],
                                 "text string, lang string")
    model = language.train_language_model(docs, rows=40)
    assert model.languages == ["x", "y"]


def test_telling_words_of_few_labelled_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    telling = toxicity.train_toxicity_model(docs.where("doc_id % 3 != 0"), labels).toxic.decode().split()
    assert {"clown", "idiot", "loser", "moron", "pathetic", "scum", "trash", "worthless"} <= set(telling)


def test_scoring_sends_each_text_once(spark, monkeypatch):
    docs, sent = _docs(spark, ["a b", None]), []
    send = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *rest: sent.append(self.schema.simpleString()) or send(self, *rest))
    scored = toxicity.score_toxicity(docs, toxicity.ToxicityModel(b" a b ", b" c d ", np.zeros(4)))
    assert [(r["doc_id"], r["text"], r["score"]) for r in scored.collect()] == [(0, "a b", 0.5), (1, None, 0.5)]
    assert [x.count("text:string") for x in sent] == [1]


def test_memory_is_given_back_after_the_last_batch(monkeypatch):
    steps = []
    pool = type("Pool", (), {"release_unused": lambda self: steps.append("given back")})
    monkeypatch.setattr(pa, "default_memory_pool", pool)
    for x in giving_back(lambda batches: (2 * x for x in batches))([1, 2]):
        steps.append(x)
    assert steps == [2, 4, "given back"]


def test_empty_tables(spark, empty):
    assert repeats.mark_repeats(empty).count() == near.group_near_duplicates(empty).count() == 0
    assert duplicates.mark_duplicates(empty).count() == duplicates.drop_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, TOKENIZER).count() == 0
    assert language.train_language_model(empty.withColumn("lang", F.lit("x"))) is None
    assert toxicity.train_toxicity_model(empty, empty.select("doc_id", F.lit(1).alias("toxic"))) is None
    assert language.identify_language(_docs(spark, ["a"]), None).first()["lang_pred"] == "und"
    assert toxicity.score_toxicity(_docs(spark, ["a"]), None).first()["score"] == 0
