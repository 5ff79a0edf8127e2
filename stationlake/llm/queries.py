"""Corpus jobs over the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes the session and the folder that holds the tables as
``<name>.parquet``, reads its whole table and returns one row per document,
page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import contamination, duplicates, html, language, near, packing, repeats, search, simhash, toxicity, urls, warc
from stationlake.session import work_dir
from stationlake.sources.tables import read_table

URL_ALLOW = ["org/", "com/fr/"]
URL_BLOCK = ["example.org/es/", "example.org/en/1", "com/de/"]


def _fold(folds: int):
    """A stable part of the documents, from 0 to ``folds`` - 1."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur elsewhere too."""
    return repeats.mark_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return duplicates.mark_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates to which every document belongs."""
    return near.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel | None:
    """Learned from the labelled documents outside fold 1 of 3."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train_toxicity_model(docs.where(_fold(3) != 1), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` marks those whose labels were not used."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir), keep=["doc_id"])
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         toxicity.is_toxic().cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL alone."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_ALLOW, URL_BLOCK).drop("url")


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    folder = work_dir(spark, "warc")
    pages = read_table(spark, tables_dir, "pages")
    return warc.read_records(warc.write_archives(pages, folder), folder)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = contamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2,048 ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html.extract_text(read_table(spark, tables_dir, "pages"), keep=["page_id"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; ``held_out`` marks fold 2 of 4, which the model has not seen."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(_fold(4) != 2))
    return language.identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of close fingerprints that it belongs to."""
    return simhash.group_by_fingerprint(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item the 20 documents that match its words best."""
    index = search.build_index(read_table(spark, tables_dir, "documents"), work_dir(spark, "search"))
    return search.search(index, read_table(spark, tables_dir, "benchmark"))
