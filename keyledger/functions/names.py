"""Column names and value spellings of the keyed tables and their drops."""

from __future__ import annotations

# Record key of every keyed table.
KEY = "ID"

# Measure columns of the first base extract, in file order.
LEFT_MEASURES = ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J"]

# Measure columns of the second base extract, in file order.
RIGHT_MEASURES = ["Z", "Y", "X", "W", "V", "U", "T", "S", "R", "Q"]

# The twenty measures of the joined target and of every drop, in table order.
MEASURES = LEFT_MEASURES + RIGHT_MEASURES

# Columns of the joined target table.
TARGET_COLUMNS = [KEY] + MEASURES

# Bookkeeping columns of the landed delta log.
DROP_DATE = "drop_date"
LINE_NO = "line_no"
LOADED_AT = "loaded_at"

# Spellings that drop files use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN", "nan"]

# Spellings that fixed-width drop files use for a missing value.
FWF_NULL_TOKENS = ["", "NaN"]

# File suffixes the drop loaders accept.
DELIMITED_SUFFIX = "csv"
FIXED_WIDTH_SUFFIX = "fwf"
