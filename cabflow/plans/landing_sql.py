"""Reference SQL (DuckDB) describing the landed-line jobs.

Built once at import from the declared column list so every query binds the
same columns in the same order.
"""

from cabflow.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN
from cabflow.schemas import TRIP_COLUMNS

_GREEN_ONLY = {"Trip_type"}
_DUCK_KIND = {"int": ("INTEGER", INTEGER_PATTERN), "double": ("DOUBLE", DECIMAL_PATTERN),
              "float": ("FLOAT", DECIMAL_PATTERN), "timestamp_ntz": ("TIMESTAMP", TIMESTAMP_PATTERN)}

# Lines with text (one trailing CR removed), byte size and path parts.
LINES_CTE = r"""
lines AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text, strlen(line) + 1 AS nbytes,
           split_part(source_file, '/', 1) AS service,
           CAST(NULLIF(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 1), '') AS INTEGER) AS source_year,
           CAST(NULLIF(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 2), '') AS INTEGER) AS source_month
    FROM trip_lines
)"""

# Download attempts with received bytes and completeness; current and first versions.
STATUS_CTE = """
sizes AS (SELECT delivery_id, SUM(nbytes) AS nbytes, COUNT(*) AS nlines FROM lines GROUP BY 1),
status AS (
    SELECT d.*, CAST(COALESCE(s.nbytes, 0) AS BIGINT) AS bytes,
           (d.http_status = 200 AND COALESCE(COALESCE(s.nbytes, 0) = d.content_length, FALSE)) AS complete
    FROM file_deliveries d LEFT JOIN sizes s USING (delivery_id)
),
current_version AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) AS n
        FROM status WHERE complete) WHERE n = 1
),
first_version AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY landed_at, delivery_id) AS n
        FROM status WHERE complete) WHERE n = 1
)"""


def _layout_cte() -> str:
    cols = []
    for name, _ in TRIP_COLUMNS:
        cond = "service = 'Green'" if name in _GREEN_ONLY else "service IN ('Yellow', 'Green')"
        cols.append(f"CASE WHEN {cond} THEN list_position(names, '{name.lower()}') END AS p_{name}")
    return f"""
layouts AS (
    SELECT delivery_id, len(names) AS header_fields, {", ".join(cols)}
    FROM (SELECT delivery_id, split_part(source_file, '/', 1) AS service,
                 list_transform(string_split(text, ','), lambda x: lower(trim(regexp_replace(trim(x), '^' || chr(65279), '')))) AS names
          FROM lines WHERE line_no = 1)
)"""


LAYOUT_CTE = _layout_cte()


def _bound_cte(source: str) -> str:
    raws = []
    for name, _ in TRIP_COLUMNS:
        raws.append(f"CASE WHEN NOT malformed THEN NULLIF(trim(fields[p_{name}]), '') END AS r_{name}")
    return f"""
bound AS (
    SELECT *, {", ".join(raws)}
    FROM (SELECT l.*, y.* EXCLUDE (delivery_id), string_split(l.text, ',') AS fields,
                 len(string_split(l.text, ',')) <> y.header_fields AS malformed
          FROM {source} l JOIN layouts y USING (delivery_id)
          WHERE l.line_no > 1 AND l.text <> '')
)"""


def _typed_cte(measure: str = "double") -> str:
    typed, errors, reasons = [], [], []
    for name, kind in TRIP_COLUMNS:
        k = measure if kind == "double" else kind
        duck, pattern = _DUCK_KIND[k]
        typed.append(f"CASE WHEN regexp_full_match(r_{name}, '{pattern[1:-1]}') THEN TRY_CAST(r_{name} AS {duck}) END AS {name}")
    for name, _ in TRIP_COLUMNS:
        req = "service = 'Green'" if name in _GREEN_ONLY else "TRUE"
        bad = f"(r_{name} IS NOT NULL AND {name} IS NULL)"
        errors.append(f"CASE WHEN {bad} THEN 'type:{name}' END")
        reasons.append(f"CASE WHEN {req} AND r_{name} IS NULL THEN 'null:{name}' WHEN {bad} THEN 'type:{name}' END")
    return f"""
typed0 AS (SELECT *, {", ".join(typed)} FROM bound),
typed AS (
    SELECT *,
           CASE WHEN malformed THEN CAST([] AS VARCHAR[]) ELSE list_filter([{", ".join(errors)}], lambda x: x IS NOT NULL) END AS errors,
           CASE WHEN malformed THEN ['malformed'] ELSE list_filter([{", ".join(reasons)}], lambda x: x IS NOT NULL) END AS reasons
    FROM typed0
)"""


def bound_sql(source: str) -> str:
    return LAYOUT_CTE + "," + _bound_cte(source)


def typed_sql(source: str, measure: str = "double") -> str:
    return LAYOUT_CTE + "," + _bound_cte(source) + "," + _typed_cte(measure)


def _current_lines(version: str = "current_version") -> str:
    return f"""
chosen AS (SELECT * FROM lines WHERE delivery_id IN (SELECT delivery_id FROM {version}))"""


TRIP_NAMES = ", ".join(n for n, _ in TRIP_COLUMNS)

# Valid typed rows of the current versions, in published column order.
VALID_ROWS_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines() + "," + typed_sql("chosen")
                  + f"""
SELECT service, {TRIP_NAMES}, source_year, source_month FROM typed WHERE len(reasons) = 0
""")

# Valid typed rows of the first complete delivery of each path.
FIRST_VALID_ROWS_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines("first_version") + ","
                        + typed_sql("chosen")
                        + f"""
SELECT service, {TRIP_NAMES}, source_year, source_month FROM typed WHERE len(reasons) = 0
""")

# Reasons of the first complete deliveries' rejected lines.
FIRST_REJECTED_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines("first_version") + ","
                      + typed_sql("chosen")
                      + """
SELECT line_id, source_file, line_no, reasons FROM typed WHERE len(reasons) > 0
""")

# Every data line of every delivery, typed, with its type errors.
TYPED_ALL_SQL = ("WITH " + LINES_CTE + "," + typed_sql("lines") + f"""
SELECT line_id, service, {", ".join(n if n != "Trip_type" else "CASE WHEN service = 'Green' THEN Trip_type END AS Trip_type" for n, _ in TRIP_COLUMNS)},
       malformed, errors
FROM typed
""")

# Rejection reasons per current file, with valid lines.
QUARANTINE_REPORT_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines() + "," + typed_sql("chosen")
                         + """
, reasons AS (
    SELECT source_file, unnest(CASE WHEN len(reasons) = 0 THEN ['valid'] ELSE reasons END) AS reason FROM typed
)
SELECT source_file, reason, COUNT(*) AS lines FROM reasons GROUP BY 1, 2
""")

# Header-bound text fields of the current versions.
MERGED_FIELDS_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines() + "," + bound_sql("chosen")
                     + f"""
SELECT service, source_file, line_no, {", ".join(f"r_{n} AS {n}" for n, _ in TRIP_COLUMNS)}, malformed FROM bound
""")

# Valid Yellow rows of the current versions with single-precision measures.
REFERENCE_SHAPE_SQL = ("WITH " + LINES_CTE + "," + STATUS_CTE + "," + _current_lines() + ","
                       + typed_sql("chosen", "float")
                       + f"""
SELECT {", ".join(n for n, _ in TRIP_COLUMNS if n != "Trip_type")}
FROM typed WHERE len(reasons) = 0 AND service = 'Yellow'
""")
