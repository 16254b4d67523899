"""Seeded pseudo-random values that do not depend on partitioning.

``rand(seed)`` changes with the number and order of input partitions, so
generated tables and shuffles use a hash of ``(seed, name, id)`` instead:
the value of a row depends only on its own id. The MD5 form is portable:
other SQL engines with ``md5`` compute the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, name: str, *ids: Column | str) -> Column:
    """A non-negative 60-bit ``bigint`` from ``md5(seed:name:id...)``.

    The first fifteen hex digits of the digest are read as an unsigned
    integer, so the result lies in ``[0, 2**60)``.
    """
    parts = [F.lit(str(seed)), F.lit(name)] + [
        (F.col(i) if isinstance(i, str) else i).cast("string") for i in ids
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_draw(seed: int | str, name: str, modulus: int, *ids: Column | str) -> Column:
    """A value in ``[0, modulus)`` drawn from the seeded hash of ``ids``."""
    return seeded_hash(seed, name, *ids) % F.lit(int(modulus))
