"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables. All but the last return whole documents in
their own columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import contamination, duplicates, near, packing, toxicity
from stationlake.llm.queries import toxicity_model, word_tokenizer
from stationlake.session import work_dir
from stationlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that do not read like those labelled toxic."""
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.where(~toxicity.is_toxic()).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all without an id."""
    groups = near.group_near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that do not consist of benchmark passages for a twentieth or more."""
    found = contamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~contamination.is_contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents. Each result is stored, so a lost executor repeats one stage at most."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
