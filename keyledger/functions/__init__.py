"""Column expressions shared by the sources, operators and sinks."""

from keyledger.functions.hashing import seeded_draw, seeded_hash
from keyledger.functions.numeric import is_integer, is_number, nan_to_null, round_to_long
from keyledger.functions.ordering import sort_columns

__all__ = [
    "is_integer",
    "is_number",
    "nan_to_null",
    "round_to_long",
    "seeded_draw",
    "seeded_hash",
    "sort_columns",
]
