"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams; a linear
softmax layer names the language. Both are trained by stochastic gradient
descent in numpy on a bounded sample of labelled texts. Since the model is
linear in the mean, prediction adds up one precomputed score row per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tables import sample_texts, utf8_bytes, with_text_columns

BUCKETS = 1 << 15
ORDERS = (2, 3, 4)
UNKNOWN = "und"

# Lower-case ASCII letters; every other ASCII byte separates words, longer UTF-8 bytes stay.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each order, the bucket of the n-gram at every byte; ``BUCKETS`` where a text ends too soon."""
    folded, found = _FOLD[data], []
    ends = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for n in ORDERS:
        h = np.full(len(data), n, np.uint32)
        for k in range(n):
            h[:len(data) - k] += (folded[k:] + np.uint32(k + 1)) * _FACTORS[k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        found.append(np.where(ends >= n, h >> np.uint32(17), np.uint32(BUCKETS)).astype(np.int32))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per bucket, the last one zero; one column per language
    sharpness: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text (as an index) and its calibrated probability."""
        data, offsets = utf8_bytes(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            for buckets in ngram_buckets(data, offsets):
                total[filled] += np.add.reduceat(self.scores[buckets], offsets[filled], axis=0, dtype=np.float64)
                count[filled] += np.add.reduceat(buckets < BUCKETS, offsets[filled], dtype=np.int64)
        logits = self.sharpness * total / np.maximum(count, 1)[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        return odds.argmax(axis=1), odds.max(axis=1)


def gram_counts(texts: pa.Array) -> list[pa.Array]:
    """The distinct buckets of each whole text's n-grams, and how many fall into each."""
    found = []
    for text in texts.to_pylist():
        data = np.frombuffer((text or "").encode(), np.uint8)
        buckets = np.concatenate(ngram_buckets(data, np.array([0, len(data)])))
        found.append(np.unique(buckets[buckets < BUCKETS], return_counts=True))
    return [pa.array([x[k] for x in found], pa.list_(kind)) for k, kind in ((0, pa.int32()), (1, pa.int64()))]


def fit(grams: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16, epochs: int = 6, rate: float = 4.0,
        seed: int = 0) -> LanguageModel | None:
    """Train on the ``gram_counts`` of labelled texts; a tenth of them sets the sharpness of the probabilities. None without labels."""
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    inputs, weights = rng.normal(0, 0.1, (BUCKETS + 1, dimensions)), np.zeros((dimensions, len(languages)))
    inputs[BUCKETS] = 0
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(grams))
    held, order = order[:len(order) // 10], order[len(order) // 10:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(order):
            ids, counts = grams[i]
            if not len(ids):
                continue
            share = counts / counts.sum()
            mean = share @ inputs[ids]
            odds = np.exp((z := mean @ weights) - z.max())
            error = odds / odds.sum()
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            inputs[ids] -= step * share[:, None] * back
    scores = (inputs @ weights).astype(np.float32)
    model = LanguageModel(languages, scores, 1.0)
    model.sharpness = _calibrate(scores, [grams[i] for i in held], target[held])
    return model


def _calibrate(scores: np.ndarray, grams: list, target: np.ndarray) -> float:
    """The factor on the logits that makes held-out texts likeliest."""
    rows = [(c / c.sum()) @ scores[g] for g, c in grams if len(g)]
    if not rows:
        return 1.0
    z, y = np.array(rows), target[[i for i, (g, _) in enumerate(grams) if len(g)]]

    def loss(k):
        s = k * z
        top = s.max(axis=1)
        return np.mean(top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(y)), y])
    return float(min((0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4), key=loss))


def train_language_model(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                         rows: int = 500) -> LanguageModel | None:
    """Fit on the whole of at most ``rows`` different texts of each language, chosen by hash.

    Tasks count their n-grams, so that the driver gets some ten thousand numbers
    for a text, however long it is.
    """
    known = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(label_column).cast("string").alias("label"), F.xxhash64(text_column).alias("h"))
    sample = with_text_columns(sample_texts(labelled, known, rows, text_column), "text", "buckets array<int>, times array<long>",
                               lambda: gram_counts, ["label", "h"], limit=1 << 20).orderBy("h", "label").collect()
    return fit([(np.array(r["buckets"]), np.array(r["times"])) for r in sample], [r["label"] for r in sample])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                      keep: list[str] | None = None, least: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole of each text.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts when there was nothing to learn from. Predictions with a probability
    under ``least`` are rejected: ``und`` with that probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def compute(texts):
            if model is None:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
            best, score = model.predict(texts)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names = np.array([*model.languages, UNKNOWN], object)
            best = np.where(letters & (score >= least), best, len(model.languages))
            return [pa.array(names[best], pa.string()), pa.array(np.where(letters, score, 0.0))]
        return compute

    return with_text_columns(docs, text_column, "lang_pred string, score double", prepare, keep, limit=1 << 20)
