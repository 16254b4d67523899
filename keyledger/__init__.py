"""keyledger: build large keyed tables on Spark and keep them current.

The package reads delimited and fixed-width drop files, generates
reproducible test tables, joins, sorts and reshapes tables, validates
primary keys, loads Parquet or JDBC tables, and applies daily change drops
as idempotent upserts, in batch or through Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built on
Spark's public API, so it composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
