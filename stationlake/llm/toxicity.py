"""Toxic text, told by how well two compression dictionaries fit it.

One zstandard dictionary is learned from ordinary text. The other holds the
same and, before it, what toxic text uses far more often. A window of text
that the second one compresses better speaks like the toxic examples. A
logistic curve fitted on other labelled rows turns what all windows save, and
how many telling words the whole text holds, into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tables import sample_texts, with_text_columns

WINDOW_BYTES = 96
OVERLAP_BYTES = 16  # longer than most words, so that one cut at an edge is whole in the next window
THRESHOLD = 0.7
LEAST_LOG_RATIO = 1.5  # how telling a word must be at least, at the lower end of what its texts allow
BOUND = 1.64  # standard errors, so that one side of the range holds 95 %

_NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes  # the telling words and word beginnings, separated by spaces
    weights: np.ndarray  # for a constant and the three features of ``features``


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        compression_level=12, window_log=18, min_match=5, strategy=zstandard.STRATEGY_BTOPT,
        write_content_size=0, write_checksum=0)
    dictionary = zstandard.ZstdCompressionDict(content or b" " * 8, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _fold(text: str | None) -> str:
    return f" {_NO_LETTERS.sub(' ', (text or '').lower())} "


def window_gains(folded: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> list[int]:
    """For each window of the whole text, the bytes that the toxic dictionary saves over the ordinary one."""
    data = folded.encode()
    step = WINDOW_BYTES - OVERLAP_BYTES
    windows = (data[i:i + WINDOW_BYTES] for i in range(0, max(1, len(data) - OVERLAP_BYTES), step))
    return [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows]


def features(gains: list[int], words: list[str], telling: frozenset[str]) -> tuple[float, float, float]:
    """The mean saving over all windows, and the number and the share of telling words, both on a log scale.

    Many weak signs across a long text count as much as a few strong ones.
    """
    hits = sum(w in telling or w[:5] in telling or w[:4] in telling for w in words)
    return (sum(g for g in gains if g > 0) / len(gains), float(np.log1p(hits)),
            float(np.log1p(100 * hits / (len(words) + 20))))


def _contents(sample: DataFrame, text: str, most: int = 2000, common: int = 6000) -> tuple[bytes, bytes]:
    """Dictionary contents: common ordinary words, and what is far more frequent in toxic text.

    The latter are words and their first four or five letters, so inflected
    forms that are rare themselves add up. Each counts once for each pair of neighbours, so copies of one text add nothing.
    The ratio of the frequencies must be high even at its lower confidence
    bound, which rests on the number of texts. So the same words pass however
    many rows are labelled, once there are enough to tell.
    """
    words = F.split(F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" ")), " +")
    around = F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda i: F.struct(
        F.element_at("words", i).alias("word"),
        F.xxhash64(F.element_at("words", i - 1), F.element_at("words", i + 1)).alias("around")))
    uses = (sample.select("toxic", "h", words.alias("words")).where(F.size("words") > 2)
            .select("toxic", "h", F.explode(around).alias("use")).select("toxic", "h", "use.*")
            .select("toxic", "h", "around", F.explode(F.array_distinct(F.array(
                "word", F.substring("word", 1, 5), F.substring("word", 1, 4)))).alias("word"))
            .groupBy("toxic", "word", "around").agg(F.min("h").alias("h"))
            .groupBy("toxic", "word", "h").count()
            .groupBy("word").agg(*(F.sum(F.when(F.col("toxic") == kind, value).otherwise(0)).alias(name) for kind, value, name in (
                (1, F.col("count"), "bad"), (0, F.col("count"), "good"), (1, F.lit(1), "bad_texts"), (0, F.lit(1), "good_texts"))))
            .checkpoint())
    total = uses.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("b"), F.coalesce(F.sum("good"), F.lit(0)).alias("g")).first()
    ratio = (F.col("bad") + 0.5) / (total["b"] + 1) / ((F.col("good") + 0.5) / (total["g"] + 1))
    error = F.sqrt(1 / (F.col("bad_texts") + 0.5) + 1 / (F.col("good_texts") + 0.5))
    toxic = (uses.where("bad > 0").withColumn("least", F.log(ratio) - BOUND * error)
             .where(F.col("least") > LEAST_LOG_RATIO).orderBy(F.desc("least"), "word").limit(most).collect())
    ordinary = uses.where("good > 0").orderBy(F.desc("good"), "word").limit(common).collect()
    # The end of a dictionary is cheapest to refer to, so the most telling words stand last.
    def join(rows):
        return f" {' '.join(r['word'] for r in reversed(rows))} ".encode()

    return join(ordinary), join(toxic)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton's method with a slight ridge."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (p - y) + 0.01 * w)
    return w


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", rows: int = 6000) -> ToxicityModel | None:
    """Learn from at most ``rows`` different texts with label 1 and as many with label 0, chosen by hash.

    ``labels`` holds ids and labels. Two thirds of the sample fill the
    dictionaries, the rest fits the curve. None if either label is missing there.
    """
    known = (docs.where(F.col(text_column).isNotNull()).select(id_column, F.xxhash64(text_column).alias("h"))
             .join(labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("label")), id_column))
    sample = sample_texts(docs, known, rows, text_column).withColumnRenamed("label", "toxic").checkpoint()
    learning = F.pmod("h", F.lit(3)) != 0
    ordinary, toxic = _contents(sample.where(learning), "text")
    draft = ToxicityModel(ordinary, toxic, np.zeros(4))
    rest = _with_features(sample.where(~learning), draft, "text", ["toxic"]).collect()
    y = np.array([r["toxic"] for r in rest])
    if len(set(y)) < 2:
        return None
    draft.weights = _fit_logistic(np.array([r["features"] for r in rest]), y)
    return draft


def _with_features(docs: DataFrame, model: ToxicityModel, text: str, keep: list[str], name: str = "features") -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        ordinary, toxic = _compressor(shared.value.ordinary), _compressor(shared.value.toxic + shared.value.ordinary)
        telling = frozenset(shared.value.toxic.decode().split())
        return lambda texts: [pa.array([features(window_gains(x, ordinary, toxic), x.split(), telling)
                                        for x in map(_fold, texts.to_pylist())], pa.list_(pa.float64()))]

    return with_text_columns(docs, text, f"{name} array<double>", prepare, keep)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts score like a text without any telling window. When
    there was nothing to learn from, every score is 0.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    if model is None:
        return docs.select(*columns, F.lit(0.0).alias("score"))
    w = [float(x) for x in model.weights]
    z = sum((F.get("score", F.lit(i)) * w[i + 1] for i in range(3)), F.lit(w[0]))
    return _with_features(docs, model, text_column, columns, "score").select(*columns, (1 / (1 + F.exp(-z))).alias("score"))


def is_toxic() -> Column:
    return F.col("score") >= THRESHOLD
