"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyledger.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The written table cuts the lineage and outlives lost executors, so what
    follows neither recomputes ``df`` nor sees it change.
    """
    location = run_folder(df.sparkSession, job)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
