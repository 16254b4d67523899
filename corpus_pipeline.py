"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before
has kept; ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import decontamination, near_duplicates, packing, surrogates, toxicity
from keyledger.llm.queries import SURROGATE_KEY, read
from keyledger.operators.stored import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids`` (doc_id); a document without an id stays."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below 0.3."""
    field = toxicity.fit_on_sample(docs, read(spark, folder, "labels"))
    return without(docs, stored(toxicity.score(docs, field).where("score >= 0.3").select("doc_id"), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id are dropped only if they repeat each other's text.
    """
    groups = near_duplicates.near_duplicates(docs)
    return without(docs, groups.where("doc_id != class_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no benchmark item."""
    leaks = decontamination.find_leaks(docs, read(spark, folder, "benchmark"))
    return without(docs, stored(leaks.select("doc_id"), "leaks"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates; every document stays."""
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
