"""Token totals by source, language and tokenizer version, kept by signed changes.

A batch of changes holds inserts, deletes and revised texts. Its documents
are counted once and added up to signed totals, which are appended to the
ledger under the batch's name. Totals are the sum over all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.tokenizing import byte_bpe, tokenizer_folder
from keyledger.session import run_folder

KEYS = ["source", "lang", "tokenizer"]
SIDE = "struct<source: string, lang: string, text: string>"
LEDGER = "batch string, attempt string, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(texts: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` by its number of ``tokens``; a null text has none."""
    folder = tokenizer_folder(tokenizer_dir)
    schema = ", ".join(f"`{n}` {t}" for n, t in texts.drop("text").dtypes) + ", tokens long"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(folder)
        for batch in batches:
            tokens = [len(encoder.encode(text or "")) for text in batch.text]
            yield batch.drop(columns="text").assign(tokens=tokens)

    return texts.mapInPandas(count, schema)


def signed_changes(changes: DataFrame) -> DataFrame:
    """One row per added (+1) or removed (-1) text.

    ``changes`` has ``old`` and ``new``, each a struct of source, lang and
    text, or null: an insert has no old, a delete no new, a revision both.
    """
    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("doc")),
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("doc")),
    )
    return (
        changes.select(F.explode(sides).alias("side"))
        .where("side.doc is not null")
        .select("side.sign", "side.doc.source", "side.doc.lang", "side.doc.text")
    )


class TokenLedger:
    """Appends signed totals by batch to a folder and adds them up.

    Every attempt to commit a batch carries a name of its own, and only one
    attempt of a batch counts. So a batch committed again, or by two runs at
    once, changes nothing. An attempt's rows are one file, visible as a whole.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k"):
        self.spark, self.folder, self.tokenizer = spark, folder, tokenizer
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(self.folder)

    def commit(self, batch: str, changes: DataFrame, tokenizer_dir: str | None = None) -> None:
        """Add a batch of changes, unless it has been committed before."""
        if not self._rows().where(F.col("batch") == batch).isEmpty():
            return
        (
            count_tokens(signed_changes(changes), tokenizer_dir)
            .withColumn("tokenizer", F.lit(self.tokenizer))
            .groupBy(*KEYS)
            .agg(F.sum("sign").cast("long").alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
            .select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "docs", "tokens")
            .coalesce(1)
            .write.mode("append")
            .parquet(self.folder)
        )

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; empty groups are left out."""
        first = F.min("attempt").over(Window.partitionBy("batch"))
        return (
            self._rows()
            .withColumn("first", first)
            .where("attempt = first")
            .groupBy(*KEYS)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs != 0 or tokens != 0")
        )


def corpus_token_counts(docs: DataFrame) -> DataFrame:
    """Totals of a new ledger after the whole corpus has been inserted."""
    ledger = TokenLedger(docs.sparkSession, run_folder(docs.sparkSession, "token_counts"))
    new = F.struct("source", "lang", "text").cast(SIDE)
    ledger.commit("corpus", docs.select(F.lit(None).cast(SIDE).alias("old"), new.alias("new")))
    return ledger.totals()
