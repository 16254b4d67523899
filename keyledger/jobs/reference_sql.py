"""Reference SQL for the jobs, in DuckDB's dialect, over the stored tables as views.

Each constant states in plain SQL what one job returns, so tests can run
it on a single-node engine over the same Parquet files and compare the two
results row for row. ``ORACLES`` maps job names to their statement. Jobs
with approximate results (sketches) or side effects only have no entry.
"""

from __future__ import annotations

from keyledger.functions.names import LEFT_MEASURES, MEASURES, RIGHT_MEASURES

RUN_DATE = "2024-06-14"
AS_OF = "2024-06-30"
SEED = "42"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _to_long(c: str) -> str:
    """Round half away from zero into BIGINT; NULL and NaN become NULL."""
    return f"CAST(round({_nan_null(c)}) AS BIGINT)"


def _hash(name: str, expr: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{SEED}', '{name}', {expr})), 1, 15))::BIGINT"


def _list(cols, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


LEFT = _list(LEFT_MEASURES)
RIGHT = _list(RIGHT_MEASURES)
ALL = _list(MEASURES)
ROUNDED = ", ".join(f"{_to_long(m)} AS {m}" for m in MEASURES)
ALL_ID = "ID, " + ALL

TARGET_CTE = (
    f"target AS (SELECT l.ID, {_list(LEFT_MEASURES, 'l.')}, {_list(RIGHT_MEASURES, 'r.')} "
    "FROM base_left l JOIN base_right r ON l.ID = r.ID)"
)


def _day_winners(where: str, name: str = "drop_rows") -> str:
    return (
        f"{name} AS (SELECT * FROM delta_rows WHERE {where} AND ID IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY ID ORDER BY drop_date DESC, line_no DESC, loaded_at DESC) = 1)"
    )


SELECTED_COLUMNS = "SELECT ID, C, A FROM base_left"

DELTA_WITHOUT_LEFT_MEASURES = f"SELECT drop_date, line_no, loaded_at, ID, {RIGHT} FROM delta_rows"

RENAMED_BASE_RIGHT = "SELECT ID AS key, " + ", ".join(
    f"{m} AS v{i}" for i, m in enumerate(RIGHT_MEASURES, start=1)
) + " FROM base_right"

ARRIVAL_ROW_INDEX = (
    "SELECT row_number() OVER (ORDER BY loaded_at, drop_date, line_no) - 1 AS row_index, "
    "drop_date, line_no, loaded_at, ID FROM delta_rows"
)

ZEROED_LEFT = (
    "SELECT ID AS row_label, ID, "
    + ", ".join(f"0::BIGINT AS {m}" for m in LEFT_MEASURES)
    + " FROM base_left"
)

CONFORMED_DELTA = f"SELECT drop_date, line_no, loaded_at, ID, {ROUNDED} FROM delta_rows"

DELTA_JOIN_LEFT = (
    "SELECT d.drop_date, d.line_no, d.loaded_at, d.ID, "
    + ", ".join(f"d.{m} AS {m}_x" for m in LEFT_MEASURES)
    + ", "
    + _list(RIGHT_MEASURES, "d.")
    + ", "
    + ", ".join(f"b.{m} AS {m}_y" for m in LEFT_MEASURES)
    + " FROM delta_rows d JOIN base_left b ON d.ID IS NOT DISTINCT FROM b.ID"
)

TARGET = f"WITH {TARGET_CTE} SELECT * FROM target"

JOIN_CARDINALITY = (
    "SELECT (SELECT count(*) FROM base_left) AS n_left, (SELECT count(*) FROM base_right) AS n_right, "
    "(SELECT count(*) FROM base_left l JOIN base_right r ON l.ID = r.ID) AS n_joined"
)

UNMATCHED_BASE_KEYS = (
    "SELECT ID, 'left_only' AS side FROM base_left l "
    "WHERE ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM base_right r WHERE r.ID = l.ID) "
    "UNION ALL SELECT ID, 'right_only' AS side FROM base_right r "
    "WHERE ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM base_left l WHERE l.ID = r.ID)"
)

DELTA_BY_A_DESC = (
    f"SELECT row_number() OVER (ORDER BY {_nan_null('A')} DESC NULLS LAST, drop_date, line_no, loaded_at) AS pos, "
    "drop_date, line_no, loaded_at, ID, A FROM delta_rows"
)

LEFT_BY_A_B_ID = (
    "SELECT row_number() OVER (ORDER BY A ASC NULLS LAST, B DESC NULLS LAST, ID) AS pos, ID, A, B FROM base_left"
)

LEFT_BY_ID = f"SELECT row_number() OVER (ORDER BY ID) AS pos, ID, {LEFT} FROM base_left"

TOP_100_BY_A = (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY A DESC NULLS LAST, ID) AS rank, ID, A FROM base_left) "
    "WHERE rank <= 100"
)

FIRST_5_ARRIVED = (
    f"SELECT * FROM (SELECT row_number() OVER (ORDER BY loaded_at, drop_date, line_no) AS pos, "
    f"drop_date, line_no, loaded_at, ID, {ALL} FROM delta_rows) WHERE pos <= 5"
)

SEEDED_SHUFFLE = (
    f"SELECT row_number() OVER (ORDER BY {_hash('shuffle', 'ID')}, ID) - 1 AS pos, ID, {LEFT} FROM base_left"
)

DELTA_ROW_COUNT = "SELECT count(*) AS n FROM delta_rows"

DELTA_ROW_STATUS = (
    "SELECT drop_date, line_no, loaded_at, ID, CASE WHEN ID IS NULL THEN 'null_id' "
    "WHEN copy_rank > 1 THEN 'repeat' WHEN line_no < last_line THEN 'superseded' ELSE 'ok' END AS status "
    "FROM (SELECT drop_date, line_no, loaded_at, ID, "
    "row_number() OVER (PARTITION BY drop_date, line_no, ID ORDER BY loaded_at) AS copy_rank, "
    "max(line_no) OVER (PARTITION BY drop_date, ID) AS last_line FROM delta_rows)"
)

REPEATED_KEYS_PER_DAY = (
    "SELECT drop_date, ID, count(DISTINCT line_no) AS n, max(line_no) AS last_line_no "
    "FROM delta_rows WHERE ID IS NOT NULL GROUP BY drop_date, ID HAVING count(DISTINCT line_no) >= 2"
)

DEDUPED_DELTA = (
    "SELECT drop_date, line_no, min(loaded_at) AS first_loaded_at, arg_max_null(ID, loaded_at) AS ID, "
    + ", ".join(f"arg_max_null({m}, loaded_at) AS {m}" for m in MEASURES)
    + " FROM delta_rows GROUP BY drop_date, line_no"
)

LATEST_ROW_PER_KEY = (
    f"SELECT ID, drop_date, line_no, {ALL} FROM delta_rows WHERE ID IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY ID ORDER BY drop_date DESC, line_no DESC, loaded_at DESC) = 1"
)

CHANGE_HISTORY = (
    f"SELECT ID, drop_date, line_no, {ALL}, lead(drop_date) OVER (PARTITION BY ID ORDER BY drop_date) "
    f"AS next_drop_date FROM (SELECT * FROM delta_rows WHERE ID IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY drop_date, ID ORDER BY line_no DESC, loaded_at DESC) = 1)"
)

_DAY_KEYS = (
    f"WITH {TARGET_CTE}, k AS (SELECT DISTINCT drop_date, ID FROM delta_rows WHERE ID IS NOT NULL), "
    "flagged AS (SELECT k.drop_date, k.ID, t.ID IS NOT NULL AS hit FROM k LEFT JOIN target t ON k.ID = t.ID) "
)

UPDATES_AND_INSERTS_PER_DAY = (
    _DAY_KEYS
    + "SELECT drop_date, count(*) FILTER (WHERE hit) AS updates, count(*) FILTER (WHERE NOT hit) AS inserts "
    "FROM flagged GROUP BY drop_date"
)

ACTION_PER_DAY_KEY = (
    _DAY_KEYS + "SELECT drop_date, ID, CASE WHEN hit THEN 'update' ELSE 'insert' END AS action FROM flagged"
)

DAY_COUNTS = (
    "WITH c AS (SELECT drop_date, count(*) AS rows, count(*) FILTER (WHERE ID IS NULL) AS null_ids, "
    "count(DISTINCT loaded_at) AS publications FROM delta_rows GROUP BY drop_date), "
    f"g AS (SELECT drop_date, count(*) - 1 AS extra FROM delta_rows "
    f"GROUP BY drop_date, line_no, loaded_at, ID, {ALL}) "
    "SELECT c.drop_date, c.rows, c.null_ids, c.publications, "
    "(SELECT sum(extra) FROM g WHERE g.drop_date = c.drop_date)::BIGINT AS repeated FROM c"
)

PUBLICATIONS = (
    "SELECT drop_date, loaded_at, count(*) AS rows, "
    "CAST(date_diff('day', drop_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late, "
    "loaded_at > min(loaded_at) OVER (PARTITION BY drop_date) AS republished "
    "FROM delta_rows GROUP BY drop_date, loaded_at"
)

LATEST_PUBLICATION_ROWS = (
    f"SELECT drop_date, line_no, ID, {ALL} FROM delta_rows d "
    "WHERE loaded_at = (SELECT max(loaded_at) FROM delta_rows e WHERE e.drop_date = d.drop_date)"
)

REPEATED_DELTA_KEYS = (
    "SELECT drop_date, line_no, count(*) AS n FROM delta_rows GROUP BY drop_date, line_no HAVING count(*) > 1"
)

DAY_UPSERT = (
    f"WITH {TARGET_CTE}, {_day_winners(f'drop_date = DATE {RUN_DATE!r}')} "
    "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM drop_rows) "
    f"UNION ALL SELECT ID, {ROUNDED} FROM drop_rows"
)

TWO_DAYS_UPSERT = (
    f"WITH {TARGET_CTE}, drop_rows AS (SELECT * FROM delta_rows WHERE ID IS NOT NULL "
    f"AND drop_date BETWEEN DATE {RUN_DATE!r} - 1 AND DATE {RUN_DATE!r} "
    "QUALIFY row_number() OVER (PARTITION BY ID ORDER BY drop_date DESC, line_no DESC, loaded_at DESC) = 1) "
    "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM drop_rows) "
    f"UNION ALL SELECT ID, {ROUNDED} FROM drop_rows"
)

STRICT_DAY_UPSERT = (
    f"WITH {TARGET_CTE}, d AS (SELECT * FROM delta_rows WHERE drop_date = DATE {RUN_DATE!r} "
    "QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY loaded_at DESC) = 1), "
    "bad AS (SELECT count(*) AS n FROM (SELECT ID FROM d GROUP BY ID HAVING count(*) > 1 OR ID IS NULL)), "
    "applied AS (SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM d WHERE ID IS NOT NULL) "
    f"UNION ALL SELECT ID, {ROUNDED} FROM d) "
    "SELECT * FROM target WHERE (SELECT n FROM bad) > 0 "
    "UNION ALL SELECT * FROM applied WHERE (SELECT n FROM bad) = 0"
)

PARTIAL_DAY_UPSERT = (
    f"WITH {TARGET_CTE}, {_day_winners(f'drop_date = DATE {RUN_DATE!r}')}, "
    "t AS (SELECT row_number() OVER (ORDER BY ID) - 1 AS row_label, * FROM target) "
    "SELECT t.row_label, t.ID, "
    f"CASE WHEN d.ID IS NOT NULL THEN {_to_long('d.A')} ELSE t.A END AS A, "
    f"CASE WHEN d.ID IS NOT NULL THEN {_to_long('d.B')} ELSE t.B END AS B, "
    + _list(LEFT_MEASURES[2:] + RIGHT_MEASURES, "t.")
    + " FROM t LEFT JOIN drop_rows d ON t.ID = d.ID "
    f"UNION ALL SELECT NULL::BIGINT, d.ID, {_to_long('d.A')}, {_to_long('d.B')}, "
    + ", ".join("NULL::BIGINT" for _ in LEFT_MEASURES[2:] + RIGHT_MEASURES)
    + " FROM drop_rows d WHERE d.ID NOT IN (SELECT ID FROM target)"
)

TARGET_AS_OF = (
    f"WITH {TARGET_CTE}, {_day_winners(f'drop_date <= DATE {AS_OF!r}', 'latest')} "
    "SELECT *, NULL::DATE AS drop_date FROM target WHERE ID NOT IN (SELECT ID FROM latest) "
    f"UNION ALL SELECT ID, {ROUNDED}, drop_date FROM latest"
)

NEWEST_TARGET = (
    f"WITH {TARGET_CTE}, {_day_winners('TRUE', 'latest')} "
    "SELECT *, NULL::DATE AS drop_date FROM target WHERE ID NOT IN (SELECT ID FROM latest) "
    f"UNION ALL SELECT ID, {ROUNDED}, drop_date FROM latest"
)

NEWEST_TARGET_WITHOUT_DATE = (
    f"WITH {TARGET_CTE}, {_day_winners('TRUE', 'latest')} "
    "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM latest) "
    f"UNION ALL SELECT ID, {ROUNDED} FROM latest"
)

_KEY_SPACE = "(SELECT (4 * (max(ID) + 1)) // 3 FROM base_left)"

_GENERATED_DROP = (
    f"g AS (SELECT pos, {_hash(f'key:{RUN_DATE}', 'pos')} % {_KEY_SPACE} AS ID "
    "FROM (SELECT unnest(range(100)) AS pos))"
)

GENERATED_DROP_FILE = (
    f"WITH {_GENERATED_DROP} SELECT ID AS row_label, ID, "
    + ", ".join(f"0.0::DOUBLE AS {m}" for m in MEASURES)
    + " FROM g"
)

GENERATED_DROP_UPSERT = (
    f"WITH {TARGET_CTE}, {_GENERATED_DROP} "
    "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM g) "
    "UNION ALL SELECT DISTINCT ID, " + ", ".join(f"0::BIGINT AS {m}" for m in MEASURES) + " FROM g"
)

GENERATED_DELTA = (
    f"SELECT pos, {_hash('key', 'pos')} % {_KEY_SPACE} AS ID, "
    + ", ".join(f"0.0::DOUBLE AS {m}" for m in MEASURES)
    + " FROM (SELECT unnest(range(100)) AS pos)"
)

_GENERATED_IDS = "ids AS (SELECT unnest(range((SELECT count(*) FROM base_left))) AS ID)"



def _random_order(name: str) -> str:
    """``pos`` and ``ID`` of a generated table: four Feistel rounds, repeated while beyond the table."""
    drawn = lambda i: f"{_hash(f'{name}:{i}', f'r{i}')} % side"
    return (
        "WITH RECURSIVE size AS (SELECT count(*) AS n, ceil(sqrt(count(*)))::BIGINT AS side FROM base_left), "
        "walk AS (SELECT unnest(range(n)) AS pos, pos AS ID, true AS beyond FROM size UNION ALL "
        "SELECT pos, r3 * side + r4, r3 * side + r4 >= n FROM (SELECT pos, n, side, ID % side AS r0, "
        f"(ID // side + {drawn(0)}) % side AS r1, (r0 + {drawn(1)}) % side AS r2, "
        f"(r1 + {drawn(2)}) % side AS r3, (r2 + {drawn(3)}) % side AS r4 FROM walk, size WHERE beyond)) "
        "SELECT pos, ID FROM walk WHERE NOT beyond"
    )


GENERATED_BASE_JOIN = (
    "SELECT ID, "
    + ", ".join(f"{_hash(m, 'ID')} % 100 AS {m}" for m in MEASURES)
    + f", l.pos AS pos_left, r.pos AS pos_right FROM ({_random_order('order:left')}) l "
    + f"JOIN ({_random_order('order:right')}) r USING (ID)"
)

GENERATED_TARGET = (
    f"WITH {_GENERATED_IDS} SELECT ID, "
    + ", ".join(f"{_hash(m, 'ID')} % 100 AS {m}" for m in MEASURES)
    + " FROM ids"
)

GENERATED_LEFT_FILE = (
    "SELECT pos AS row_label, ID, "
    + ", ".join(f"{_hash(m, 'ID')} % 100 AS {m}" for m in LEFT_MEASURES)
    + f" FROM ({_random_order('order:left')})"
)

LABELLED_LEFT = f"SELECT row_number() OVER (ORDER BY ID) - 1 AS row_label, ID, {LEFT} FROM base_left"

LABELLED_TARGET = f"WITH {TARGET_CTE} SELECT row_number() OVER (ORDER BY ID) - 1 AS row_label, * FROM target"

TARGET_WITH_POSITION = f"WITH {TARGET_CTE} SELECT *, row_number() OVER (ORDER BY ID) AS pos FROM target"

FIRST_5_TARGET = f"WITH {TARGET_CTE} SELECT * FROM target ORDER BY ID LIMIT 5"

TARGET_RANKED_DESC = f"WITH {TARGET_CTE} SELECT *, row_number() OVER (ORDER BY ID DESC) AS rank FROM target"

KEYS_AND_ROWS_PER_DAY = (
    "SELECT drop_date, count(DISTINCT ID) AS keys, count(*) AS rows FROM delta_rows GROUP BY drop_date"
)

RUNNING_DAY_COUNTS = (
    "SELECT drop_date, count(*) AS rows, max(loaded_at) AS last_loaded_at FROM delta_rows GROUP BY drop_date"
)

ORACLES = {
    "select_columns": SELECTED_COLUMNS,
    "drop_columns_matching": DELTA_WITHOUT_LEFT_MEASURES,
    "rename_columns": RENAMED_BASE_RIGHT,
    "with_row_index": ARRIVAL_ROW_INDEX,
    "assign_columns": ZEROED_LEFT,
    "conform_to_schema": CONFORMED_DELTA,
    "merge_inner": DELTA_JOIN_LEFT,
    "merge_on_index": TARGET,
    "join_row_count": JOIN_CARDINALITY,
    "base_key_reconciliation": UNMATCHED_BASE_KEYS,
    "sort": DELTA_BY_A_DESC,
    "sort_multi_key": LEFT_BY_A_B_ID,
    "set_index": LEFT_BY_ID,
    "nlargest": TOP_100_BY_A,
    "head": FIRST_5_ARRIVED,
    "shuffle_rows": SEEDED_SHUFFLE,
    "row_count": DELTA_ROW_COUNT,
    "delta_quarantine": DELTA_ROW_STATUS,
    "drop_duplicate_keys_report": REPEATED_KEYS_PER_DAY,
    "dedupe_drop_rows": DEDUPED_DELTA,
    "latest_delta_per_key": LATEST_ROW_PER_KEY,
    "target_history": CHANGE_HISTORY,
    "upsert_change_summary": UPDATES_AND_INSERTS_PER_DAY,
    "delta_update_insert_split": ACTION_PER_DAY_KEY,
    "drop_row_counts": DAY_COUNTS,
    "approx_distinct_keys_per_drop": KEYS_AND_ROWS_PER_DAY,
    "late_drop_report": PUBLICATIONS,
    "publish_dated_drop": LATEST_PUBLICATION_ROWS,
    "validate_primary_key": REPEATED_DELTA_KEYS,
    "upsert": DAY_UPSERT,
    "apply_day_in_place": TWO_DAYS_UPSERT,
    "upsert_strict": STRICT_DAY_UPSERT,
    "upsert_partial_columns": PARTIAL_DAY_UPSERT,
    "target_as_of_date": TARGET_AS_OF,
    "initial_load": TARGET,
    "daily_etl": GENERATED_DROP_UPSERT,
    "daily_drop_generation": GENERATED_DROP_FILE,
    "generate_base_tables": GENERATED_BASE_JOIN,
    "generate_daily_delta": GENERATED_DELTA,
    "bootstrap_base_files": GENERATED_LEFT_FILE,
    "load_base_files": GENERATED_TARGET,
    "csv_sink": LABELLED_LEFT,
    "export_keyed_table_csv": LABELLED_TARGET,
    "read_join_sort_workload": TARGET_WITH_POSITION,
    "indexed_join_workload": FIRST_5_TARGET,
    "unindexed_join_nlargest_workload": TARGET_RANKED_DESC,
}


# ---------------------------------------------------------------------------
# Drop files, parsed in SQL from the lines table ``drop_lines``.
# ---------------------------------------------------------------------------

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_CSV_NULLS = "('', 'NA', 'N/A', 'null', 'NaN', 'nan')"
_FWF_NULLS = "('', 'NaN')"
DROP_COLUMNS = ["ID", *MEASURES]


def _suffix(path: str = "path") -> str:
    return f"regexp_extract({path}, '\\.([^./]*)$', 1)"


def _clean_lines(suffix: str) -> str:
    return (
        "clean AS (SELECT path, line_no, line FROM (SELECT path, line_no, "
        "CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') "
        "ELSE regexp_replace(line, '\\r$', '') END AS line FROM drop_lines "
        f"WHERE {_suffix()} = '{suffix}') WHERE line <> '')"
    )


def _unquote(x: str) -> str:
    return f"trim(regexp_replace(trim({x}), '^\"(.*)\"$', '\\1'))"


def _delimited_parsed(sep: str | None) -> str:
    """CTEs ``clean, hdr, dat`` for .csv files: header names and cleaned fields per data line."""
    sep_expr = "CASE WHEN contains(line, ';') THEN ';' ELSE ',' END" if sep is None else f"'{sep}'"
    cleaned = f"CASE WHEN {_unquote('x')} IN {_CSV_NULLS} THEN NULL ELSE {_unquote('x')} END"
    return (
        _clean_lines("csv")
        + f", hdr AS (SELECT path, sep, list_transform(string_split(line, sep), lambda x: {_unquote('x')}) AS names "
        f"FROM (SELECT path, line, {sep_expr} AS sep FROM clean WHERE line_no = 1)), "
        "dat AS (SELECT c.path, c.line_no, h.names, "
        f"list_transform(string_split(c.line, h.sep), lambda x: {cleaned}) AS f "
        "FROM clean c JOIN hdr h ON c.path = h.path WHERE c.line_no > 1), "
        "chk AS (SELECT *, CASE WHEN coalesce(list_position(names, 'ID'), 0) > 0 "
        "THEN f[list_position(names, 'ID')] END AS id_text FROM dat), "
        "judged AS (SELECT *, (len(f) <> len(names) "
        f"OR list_bool_or(list_transform(f, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '{_NUMBER}'))) "
        f"OR (id_text IS NOT NULL AND (NOT regexp_full_match(id_text, '{_INTEGER}') "
        "OR TRY_CAST(id_text AS BIGINT) IS NULL))) AS bad FROM chk)"
    )


def _bound(name: str, kind: str) -> str:
    pos = f"list_position(names, '{name}')"
    return f"TRY_CAST(CASE WHEN coalesce({pos}, 0) > 0 THEN f[{pos}] END AS {kind}) AS {name}"


def _has_all(cols) -> str:
    return " AND ".join(f"list_contains(names, '{c}')" for c in cols)


def _delimited_rows(sep: str | None, columns, required=None, label: bool = False) -> str:
    req = list(columns if required is None else required)
    typed = ", ".join(_bound(c, "BIGINT" if c == "ID" else "DOUBLE") for c in columns)
    lab = (
        f"CASE WHEN regexp_full_match(f[1], '{_INTEGER}') THEN TRY_CAST(f[1] AS BIGINT) END AS row_label, "
        if label
        else ""
    )
    return (
        f"WITH {_delimited_parsed(sep)} SELECT path, line_no, {lab}{typed} FROM judged "
        f"WHERE NOT bad AND {_has_all(req)}"
    )


def _fwf_parsed() -> str:
    """CTEs for .fwf files: inferred runs, header names, and cleaned named fields per data line."""
    return (
        "sample AS (SELECT path, line_no, CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), "
        "'^' || chr(65279), '') ELSE regexp_replace(line, '\\r$', '') END AS line FROM drop_lines "
        f"WHERE {_suffix()} = 'fwf' AND line_no <= 100), "
        "occ AS (SELECT DISTINCT path, pos FROM (SELECT path, line, unnest(range(length(line))) AS pos FROM sample "
        "WHERE length(line) > 0) WHERE substr(line, pos + 1, 1) <> ' '), "
        "runs AS (SELECT path, min(pos) AS start, max(pos) + 1 AS stop FROM (SELECT path, pos, "
        "pos - row_number() OVER (PARTITION BY path ORDER BY pos) AS grp FROM occ) GROUP BY path, grp), "
        "layout AS (SELECT r.path, r.start, r.stop, coalesce(trim(substr(s.line, r.start + 1, r.stop - r.start)), '') AS name, "
        "row_number() OVER (PARTITION BY r.path ORDER BY r.start) - 1 AS col_index "
        "FROM runs r LEFT JOIN sample s ON s.path = r.path AND s.line_no = 1), "
        "names AS (SELECT path, list_sort(list(name) FILTER (WHERE name <> '')) AS names FROM layout GROUP BY path), "
        + _clean_lines("fwf").replace("clean AS", "fclean AS")
        + ", cells AS (SELECT c.path, c.line_no, l.name, "
        f"CASE WHEN trim(substr(c.line, l.start + 1, l.stop - l.start)) IN {_FWF_NULLS} THEN NULL "
        "ELSE trim(substr(c.line, l.start + 1, l.stop - l.start)) END AS v "
        "FROM fclean c JOIN layout l ON c.path = l.path WHERE c.line_no > 1 AND l.name <> ''), "
        "fwide AS (SELECT path, line_no, "
        + ", ".join(f"max(v) FILTER (WHERE name = '{c}') AS {c}" for c in DROP_COLUMNS)
        + ", bool_or(name <> 'ID' AND v IS NOT NULL AND NOT regexp_full_match(v, "
        f"'{_NUMBER}')) AS bad_value FROM cells GROUP BY path, line_no), "
        "fjudged AS (SELECT w.*, (bad_value OR ID IS NULL OR NOT regexp_full_match(ID, "
        f"'{_INTEGER}') OR TRY_CAST(ID AS BIGINT) IS NULL) AS bad FROM fwide w JOIN names n ON w.path = n.path "
        f"WHERE n.names = {_sorted_list(DROP_COLUMNS)})"
    )


def _sorted_list(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in sorted(cols)) + "]"


def _fwf_rows() -> str:
    typed = ", ".join(
        f"TRY_CAST({c} AS {'BIGINT' if c == 'ID' else 'DOUBLE'}) AS {c}" for c in DROP_COLUMNS
    )
    return f"SELECT path, line_no, {typed} FROM fjudged WHERE NOT bad"


CSV_REQUESTED_COLUMNS = _delimited_rows(",", ["ID", "A", "Q"])

CSV_LABELLED_FILES = (
    _delimited_rows(",", DROP_COLUMNS, label=True)
    + " AND path IN (SELECT path FROM hdr WHERE names[1] = '')"
)

CSV_BOUND_BY_NAME = _delimited_rows(",", DROP_COLUMNS)

FWF_ROWS = f"WITH {_fwf_parsed()} {_fwf_rows()}"

FWF_LAYOUT = f"WITH {_fwf_parsed()} SELECT path, col_index::INTEGER AS col_index, start::INTEGER AS start, stop::INTEGER AS stop, name FROM layout"

ROWS_BY_SUFFIX = (
    f"WITH {_delimited_parsed(',')}, {_fwf_parsed()} "
    f"SELECT path, line_no, {', '.join(_bound(c, 'BIGINT' if c == 'ID' else 'DOUBLE') for c in DROP_COLUMNS)} "
    f"FROM judged WHERE NOT bad AND {_has_all(DROP_COLUMNS)} UNION ALL {_fwf_rows()}"
)

_AUTO_SEP_ROWS = (
    f"WITH {_delimited_parsed(None)}, {_fwf_parsed()}, rows AS ("
    f"SELECT path, line_no, {', '.join(_bound(c, 'BIGINT' if c == 'ID' else 'DOUBLE') for c in DROP_COLUMNS)} "
    f"FROM judged WHERE NOT bad AND {_has_all(DROP_COLUMNS)} UNION ALL {_fwf_rows()}), "
    "dated AS (SELECT path, line_no, TRY_CAST(regexp_extract(path, 'new_data_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) "
    f"AS drop_date, {ALL_ID} FROM rows) "
)

INGESTED_DROP_ROWS = _AUTO_SEP_ROWS + "SELECT * FROM dated"

BACKFILLED_TARGET = (
    _AUTO_SEP_ROWS.replace("WITH ", f"WITH {TARGET_CTE}, ", 1)
    + ", win AS (SELECT * FROM dated WHERE ID IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY ID ORDER BY drop_date DESC, line_no DESC, path DESC) = 1) "
    "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM win) "
    f"UNION ALL SELECT ID, {ROUNDED} FROM win"
)


def day_file_upsert(run_date: str = RUN_DATE) -> str:
    """The target after upserting the rows of ``new_data_<run_date>.csv`` files."""
    return (
        f"WITH {TARGET_CTE}, {_delimited_parsed(None)}, rows AS ("
        f"SELECT path, line_no, {', '.join(_bound(c, 'BIGINT' if c == 'ID' else 'DOUBLE') for c in DROP_COLUMNS)} "
        f"FROM judged WHERE NOT bad AND {_has_all(DROP_COLUMNS)} "
        f"AND path LIKE '%new_data_{run_date}.csv'), "
        "win AS (SELECT * FROM rows WHERE ID IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY ID ORDER BY line_no DESC, path DESC) = 1) "
        "SELECT * FROM target WHERE ID NOT IN (SELECT ID FROM win) "
        f"UNION ALL SELECT ID, {ROUNDED} FROM win"
    )


DAY_FILE_UPSERT = day_file_upsert()

CSV_COLUMN_TYPES = (
    f"WITH {_delimited_parsed(None)}, cells AS (SELECT path, unnest(range(len(f))) AS i, unnest(f) AS v "
    "FROM dat WHERE len(f) = len(names)), kinds AS (SELECT path, i, count(v) AS n, "
    f"count(v) FILTER (WHERE regexp_full_match(v, '{_INTEGER}')) AS n_int, "
    f"count(v) FILTER (WHERE regexp_full_match(v, '{_NUMBER}')) AS n_num FROM cells GROUP BY path, i), "
    "cols AS (SELECT path, unnest(range(len(names))) AS i, unnest(names) AS name FROM hdr) "
    "SELECT c.path, c.i::INTEGER AS col_index, c.name, CASE WHEN coalesce(k.n, 0) = 0 THEN 'double' "
    "WHEN k.n_int = k.n THEN 'bigint' WHEN k.n_num = k.n THEN 'double' ELSE 'string' END AS type "
    "FROM cols c LEFT JOIN kinds k ON c.path = k.path AND c.i = k.i"
)

FILE_CHECKS = (
    f"WITH {_delimited_parsed(None)}, {_fwf_parsed()}, "
    "files AS (SELECT DISTINCT path, regexp_extract(path, '\\.([^./]*)$', 1) AS suffix FROM drop_lines), "
    "allclean AS (SELECT path, line_no FROM (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM drop_lines) "
    "WHERE line <> '' AND line_no > 1), "
    "datacount AS (SELECT path, count(*) AS n FROM allclean GROUP BY path), "
    "csvnames AS (SELECT path, list_sort(list_filter(names, lambda x: x <> '')) AS names FROM hdr), "
    "allnames AS (SELECT * FROM csvnames UNION ALL SELECT * FROM names), "
    "badcount AS (SELECT path, count(*) FILTER (WHERE bad) AS n FROM judged GROUP BY path "
    "UNION ALL SELECT path, count(*) FILTER (WHERE bad) AS n FROM fjudged GROUP BY path), "
    "st AS (SELECT f.path, f.suffix, CASE WHEN f.suffix NOT IN ('csv', 'fwf') THEN 'unknown_suffix' "
    f"WHEN a.names IS NULL OR a.names <> {_sorted_list(DROP_COLUMNS)} THEN 'header_mismatch' ELSE 'ok' END AS status "
    "FROM files f LEFT JOIN allnames a ON f.path = a.path) "
    "SELECT st.path, st.suffix, st.status, coalesce(d.n, 0)::BIGINT AS data_lines, "
    "CASE WHEN st.status = 'ok' THEN coalesce(b.n, 0) END::BIGINT AS bad_lines "
    "FROM st LEFT JOIN datacount d ON st.path = d.path LEFT JOIN badcount b ON st.path = b.path"
)

ORACLES.update(
    {
    }
)

_WINNERS = (
    f"{TARGET_CTE}, w AS (SELECT ID, drop_date, {ROUNDED} FROM delta_rows WHERE ID IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY ID, drop_date ORDER BY line_no DESC, loaded_at DESC) = 1)"
)


def _as_of(day: str, name: str) -> str:
    """The target after all drops up to ``day``."""
    return (
        f"{name}_w AS (SELECT * FROM w WHERE drop_date <= DATE {day!r} QUALIFY row_number() OVER (PARTITION BY ID ORDER BY drop_date DESC) = 1), "
        f"{name} AS (SELECT {ALL_ID}, NULL::DATE AS drop_date FROM target WHERE ID NOT IN (SELECT ID FROM {name}_w) "
        f"UNION ALL SELECT {ALL_ID}, drop_date FROM {name}_w)"
    )


WITHDRAWN_ROWS = (
    f"WITH {_WINNERS}, gone AS (SELECT ID FROM w GROUP BY ID HAVING max(drop_date) = DATE {RUN_DATE!r}), "
    f"{_as_of('2024-06-13', 'old')} "
    "SELECT gone.ID, CASE WHEN old.ID IS NULL THEN 'delete' ELSE 'restore' END AS action, old.drop_date, "
    + _list(MEASURES, "old.") + " FROM gone LEFT JOIN old ON gone.ID = old.ID"
)

CHANGED_ROWS = (
    f"WITH {_WINNERS}, {_as_of('2024-05-31', 'old')}, {_as_of('2024-06-30', 'now')}, "
    "d AS (SELECT now.*, CASE WHEN old.ID IS NULL THEN 'insert' ELSE 'update' END AS change, list_filter(["
    + ", ".join(f"CASE WHEN old.ID IS NULL OR old.{m} IS DISTINCT FROM now.{m} THEN '{m}' END" for m in MEASURES)
    + "], lambda x: x IS NOT NULL) AS changed FROM now LEFT JOIN old ON old.ID = now.ID) "
    f"SELECT ID, change, changed, {ALL} FROM d WHERE len(changed) > 0"
)

TOTALS_BY_DAY = (
    f"WITH {_WINNERS}, days AS (SELECT DISTINCT drop_date FROM delta_rows), "
    "s AS (SELECT ID, drop_date, lead(drop_date) OVER (PARTITION BY ID ORDER BY drop_date) AS until, "
    "row_number() OVER (PARTITION BY ID ORDER BY drop_date) = 1 AND ID NOT IN (SELECT ID FROM target) AS fresh, "
    f"{ALL} FROM w), "
    "spans AS (SELECT drop_date AS since, until, " + ALL + " FROM s UNION ALL SELECT NULL, f.d, " + _list(MEASURES, "t.")
    + " FROM target t LEFT JOIN (SELECT ID, min(drop_date) AS d FROM w GROUP BY ID) f ON f.ID = t.ID), "
    "tot AS (SELECT days.drop_date, count(*) AS rows, " + ", ".join(f"coalesce(sum({m}), 0)::BIGINT AS {m}" for m in MEASURES)
    + " FROM days JOIN spans ON (since IS NULL OR since <= days.drop_date) AND (until IS NULL OR until > days.drop_date) GROUP BY ALL), "
    "acts AS (SELECT drop_date, count(*) FILTER (WHERE fresh) AS inserts, count(*) FILTER (WHERE NOT fresh) AS updates FROM s GROUP BY ALL) "
    f"SELECT tot.drop_date, rows, coalesce(inserts, 0) AS inserts, coalesce(updates, 0) AS updates, {ALL} "
    "FROM tot LEFT JOIN acts ON acts.drop_date = tot.drop_date"
)

ORACLES.update(
    {
        "withdraw_drop": WITHDRAWN_ROWS,
        "target_changes_between": CHANGED_ROWS,
        "daily_target_totals": TOTALS_BY_DAY,
    }
)

TARGET_AS_FIXED_WIDTH = (
    f"WITH {TARGET_CTE} SELECT {ALL_ID}, concat("
    + ", ".join(f"lpad(coalesce({c}::VARCHAR, ''), 20, ' ')" for c in ["ID", *MEASURES])
    + ") AS line FROM target"
)

_QUOTED = [f'"{c}"' for c in ["ID", *MEASURES]]

DAY_UPSERT_SCRIPT = (
    f"WITH {_day_winners(f'drop_date = DATE {RUN_DATE!r}', 'd')}, r AS (SELECT ID, {ROUNDED} FROM d), "
    "n AS (SELECT count(*) AS n FROM r), "
    "v AS (SELECT row_number() OVER (ORDER BY ID) + 1 AS line_no, '(' || concat_ws(', ', "
    + ", ".join(f"coalesce({c}::VARCHAR, 'NULL')" for c in ["ID", *MEASURES])
    + ") || ')' AS text FROM r) "
    f"SELECT 1::BIGINT AS line_no, 'INSERT INTO newtable ({', '.join(_QUOTED)}) VALUES' AS line FROM n WHERE n > 0 "
    "UNION ALL SELECT line_no, text || CASE WHEN line_no = n + 1 THEN '' ELSE ',' END FROM v, n "
    "UNION ALL SELECT n + 2, 'ON CONFLICT (\"ID\") DO UPDATE SET "
    + ", ".join(f"{c} = EXCLUDED.{c}" for c in _QUOTED)
    + ";' FROM n WHERE n > 0"
)

ORACLES.update({"fixed_width_exchange": TARGET_AS_FIXED_WIDTH, "postgres_upsert_script": DAY_UPSERT_SCRIPT})
