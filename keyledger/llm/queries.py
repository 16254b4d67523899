"""Corpus operators applied to stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyledger.llm.bbit_minhash import near_copies
from keyledger.llm.decontamination import find_leaks
from keyledger.llm.filter_audit import audit_filters
from keyledger.llm.language_id import held_out_languages
from keyledger.llm.licenses import find_licenses
from keyledger.llm.near_duplicates import near_duplicates
from keyledger.llm.packing import packed_pieces
from keyledger.llm.surrogates import replace_personal_data
from keyledger.llm.token_counts import corpus_token_counts
from keyledger.llm.toxicity import held_out_toxicity
from keyledger.llm.url_rules import judge
from keyledger.llm.vector_search import nearest_embeddings

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Decides the surrogates of stored corpora; pass another one to keep them secret.
SURROGATE_KEY = "corpus"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(read(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    return held_out_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    return held_out_languages(read(spark, folder, "documents"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return packed_pieces(read(spark, folder, "documents"))


def surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(read(spark, folder, "documents"), SURROGATE_KEY)


def duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and links of every document among near duplicates."""
    return near_duplicates(read(spark, folder, "documents"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors for every fiftieth vector."""
    return nearest_embeddings(read(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page."""
    return judge(read(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the corpus by source and language."""
    return corpus_token_counts(read(spark, folder, "documents"))


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are near copies of each other, and the one of each group that stays."""
    return near_copies(read(spark, folder, "documents"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What quality filters remove in every order, for each language."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
