"""Reports over landed downloads: inventory, landing status, field splitting,
typing, quarantine counts, header drift, backfill needs and corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.paths import service_of, source_month, source_year
from cabflow.functions.text import header_name, line_bytes
from cabflow.operators.conform import conform, header_layouts
from cabflow.plans import landing_sql as S
from cabflow.schemas import SERVICE_COLUMNS, TRIP_COLUMNS
from cabflow.session import bounded_broadcast
from cabflow.sources.download import month_manifest
from cabflow.sources.landed import (
    delivery_status, file_deliveries, selected_lines, trip_lines, with_text,
)

# Backfill range: services and inclusive months (year, month).
BACKFILL_SERVICES = ("Yellow", "Green")
BACKFILL_FIRST = (2024, 1)
BACKFILL_LAST = (2024, 6)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed download: path, service, source year and month, bytes and lines."""
    lines = trip_lines(spark, root)
    inv = (lines.groupBy("delivery_id")
           .agg(F.min("source_file").alias("path"), F.sum(line_bytes(F.col("line"))).alias("bytes"),
                F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("landed_at")))
    p = F.col("path")
    return inv.select("delivery_id", "path", service_of(p).alias("service"), source_year(p).alias("year"),
                      source_month(p).alias("month"), "bytes", "lines", "landed_at")


FILE_INVENTORY_SQL = "WITH " + S.LINES_CTE + """
SELECT delivery_id, min(source_file) AS path, split_part(min(source_file), '/', 1) AS service,
       min(source_year) AS year, min(source_month) AS month, CAST(SUM(nbytes) AS BIGINT) AS bytes,
       COUNT(*) AS lines, min(landed_at) AS landed_at
FROM lines GROUP BY 1
"""


def landing_status(spark: SparkSession, root: str) -> DataFrame:
    """Per download attempt: landed whole ('ok'), short ('size_mismatch'), 'missing' or 'error'."""
    s = delivery_status(file_deliveries(spark, root), trip_lines(spark, root))
    return s.select("delivery_id", "source_file", "url", "http_status",
                    F.col("content_length").alias("expected_bytes"), "bytes", "status")


LANDING_STATUS_SQL = "WITH " + S.LINES_CTE + "," + S.STATUS_CTE + """
SELECT delivery_id, source_file, url, http_status, content_length AS expected_bytes, bytes,
       CASE WHEN http_status = 404 THEN 'missing' WHEN http_status <> 200 THEN 'error'
            WHEN bytes IS DISTINCT FROM content_length THEN 'size_mismatch' ELSE 'ok' END AS status
FROM status
"""


def split_csv_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line split at commas, flagged when its field count differs from its header's."""
    lines = with_text(trip_lines(spark, root))
    headers = (lines.filter(F.col("line_no") == 1)
               .select("delivery_id", F.size(F.split("text", ",", -1)).alias("header_fields")))
    headers = bounded_broadcast(headers, headers.count())
    fields = F.split(F.col("text"), ",", -1)
    out = lines.join(headers, "delivery_id", "left").select(
        "line_id", "delivery_id", "line_no", "text", fields.alias("fields"), "header_fields",
        (F.col("line_no") == 1).alias("is_header"))
    malformed = ((F.col("line_no") != 1) & (F.col("text") != "")
                 & ~F.coalesce(F.size("fields") == F.col("header_fields"), F.lit(False)))
    return out.withColumn("malformed", malformed)


SPLIT_CSV_FIELDS_SQL = "WITH " + S.LINES_CTE + """
, h AS (SELECT delivery_id, CAST(len(string_split(text, ',')) AS INTEGER) AS header_fields FROM lines WHERE line_no = 1)
SELECT l.line_id, l.delivery_id, l.line_no, l.text, string_split(l.text, ',') AS fields, h.header_fields,
       l.line_no = 1 AS is_header,
       (l.line_no <> 1 AND l.text <> '' AND NOT COALESCE(len(string_split(l.text, ',')) = h.header_fields, FALSE)) AS malformed
FROM lines l LEFT JOIN h USING (delivery_id)
"""


def apply_trip_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every landed data line cast to the declared types, with the columns that failed to parse."""
    typed = conform(selected_lines(spark, root, "all"), header_layouts(trip_lines(spark, root)))
    return typed.select("line_id", "service", *[n for n, _ in TRIP_COLUMNS], "malformed", "errors")


APPLY_TRIP_SCHEMA_SQL = S.TYPED_ALL_SQL


def _current_typed(spark: SparkSession, root: str, measure_type: str = "double") -> DataFrame:
    lines = selected_lines(spark, root, "current")
    return conform(lines, header_layouts(trip_lines(spark, root)), measure_type)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the current files per rejection reason, with valid lines as 'valid'."""
    typed = _current_typed(spark, root)
    reason = F.explode(F.when(F.col("valid"), F.array(F.lit("valid"))).otherwise(F.col("reasons")))
    return (typed.select("source_file", reason.alias("reason"))
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines")))


QUARANTINE_REPORT_SQL = S.QUARANTINE_REPORT_SQL


def header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's header against its service's declared columns."""
    headers = with_text(trip_lines(spark, root).filter(F.col("line_no") == 1))
    first = (headers.groupBy("source_file")
             .agg(F.min(F.struct("delivery_id", "text")).alias("h"))
             .select("source_file", service_of(F.col("source_file")).alias("service"), F.col("h.text").alias("text")))
    declared = F.when(F.col("service") == "Green", F.array(*[F.lit(n) for n, _ in SERVICE_COLUMNS["Green"]])) \
                .when(F.col("service") == "Yellow", F.array(*[F.lit(n) for n, _ in SERVICE_COLUMNS["Yellow"]]))
    raw = F.split(F.col("text"), ",", -1)
    names = F.transform(raw, header_name)
    lowered = F.transform(names, F.lower)
    out = first.select("source_file", "service", raw.alias("_raw"), names.alias("_names"),
                       lowered.alias("_lower"), declared.alias("_declared"))
    positions = F.transform("_declared", lambda c: F.array_position(F.col("_lower"), F.lower(c)))
    return out.select(
        "source_file", "service", F.size("_raw").alias("header_columns"),
        F.filter("_declared", lambda c: ~F.array_contains(F.col("_lower"), F.lower(c))).alias("missing"),
        F.filter("_names", lambda n: ~F.exists("_declared", lambda c: F.lower(c) == F.lower(n))).alias("extra"),
        F.forall("_declared", lambda c: F.array_contains(F.col("_raw"), c)).alias("exact_names"),
        (F.forall(positions, lambda p: p > 0) & (positions == F.array_sort(positions))
         & (F.size(F.array_distinct(positions)) == F.size(positions))).alias("same_order"))


def _declared_list(service: str) -> str:
    return "[" + ", ".join(f"'{n}'" for n, _ in SERVICE_COLUMNS[service]) + "]"


HEADER_DRIFT_REPORT_SQL = "WITH " + S.LINES_CTE + f"""
, h AS (
    SELECT source_file, arg_min(text, delivery_id) AS text FROM lines WHERE line_no = 1 GROUP BY 1
), p AS (
    SELECT source_file, split_part(source_file, '/', 1) AS service, string_split(text, ',') AS raw,
           list_transform(string_split(text, ','), lambda x: trim(regexp_replace(trim(x), '^' || chr(65279), ''))) AS names,
           CASE split_part(source_file, '/', 1) WHEN 'Green' THEN {_declared_list("Green")}
                WHEN 'Yellow' THEN {_declared_list("Yellow")} END AS declared
    FROM h
), q AS (
    SELECT *, list_transform(names, lambda x: lower(x)) AS lowered FROM p
), r AS (
    SELECT *, list_transform(declared, lambda c: COALESCE(list_position(lowered, lower(c)), 0)) AS positions FROM q
)
SELECT source_file, service, CAST(len(raw) AS INTEGER) AS header_columns,
       list_filter(declared, lambda c: NOT list_contains(lowered, lower(c))) AS missing,
       list_filter(names, lambda n: NOT list_contains(list_transform(declared, lambda c: lower(c)), lower(n))) AS extra,
       list_bool_and(list_transform(declared, lambda c: list_contains(raw, c))) AS exact_names,
       (list_bool_and(list_transform(positions, lambda x: x > 0)) AND positions = list_sort(positions)
        AND len(list_distinct(positions)) = len(positions)) AS same_order
FROM r
"""


def _month_grid(spark: SparkSession, services, first, last) -> DataFrame:
    months = []
    y, m = first
    while (y, m) <= tuple(last):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if not months:
        raise ValueError(f"empty month range {first}..{last}")
    rows = [(s, yy, mm) for s in services for yy, mm in months]
    return spark.createDataFrame(rows, "service string, year int, month int")


def backfill_plan(spark: SparkSession, root: str, services=BACKFILL_SERVICES,
                  first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    """Files and service months in range that still lack a complete landed download."""
    for s in services:
        if s not in SERVICE_COLUMNS:
            raise ValueError(f"unknown service {s!r}")
    status = delivery_status(file_deliveries(spark, root), trip_lines(spark, root))
    p = F.col("source_file")
    files = (status.select("service", source_year(p).alias("year"), source_month(p).alias("month"),
                           "source_file", "complete")
             .groupBy("service", "year", "month", "source_file")
             .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("complete").cast("int")).alias("any_complete")))
    grid = _month_grid(spark, services, first, last)
    in_range = files.join(grid, ["service", "year", "month"], "left_semi")
    incomplete = (in_range.filter(F.col("any_complete") == 0)
                  .select("service", "year", "month", "source_file", F.lit("incomplete").alias("reason"), "attempts"))
    absent = (grid.join(files, ["service", "year", "month"], "left_anti")
              .select("service", "year", "month", F.lit(None).cast("string").alias("source_file"),
                      F.lit("absent").alias("reason"), F.lit(0).cast("bigint").alias("attempts")))
    return incomplete.unionByName(absent)


BACKFILL_PLAN_SQL = "WITH " + S.LINES_CTE + "," + S.STATUS_CTE + """
, grid AS (
    SELECT s.service, CAST(2024 AS INTEGER) AS year, CAST(m.m AS INTEGER) AS month
    FROM (VALUES ('Yellow'), ('Green')) s(service), range(1, 7) m(m)
), files AS (
    SELECT service,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
           source_file, COUNT(*) AS attempts, bool_or(complete) AS any_complete
    FROM status GROUP BY 1, 2, 3, 4
)
SELECT f.service, f.year, f.month, f.source_file, 'incomplete' AS reason, f.attempts
FROM files f JOIN grid g USING (service, year, month) WHERE NOT f.any_complete
UNION ALL
SELECT g.service, g.year, g.month, CAST(NULL AS VARCHAR), 'absent', CAST(0 AS BIGINT)
FROM grid g WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.service = g.service AND f.year = g.year AND f.month = g.month)
"""


def delivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines added and withdrawn between the first and latest complete versions of a file.

    Both versions' data lines are counted per distinct text in one aggregate;
    the per-text difference is then summed per file. A text repeated many
    times folds to one row per task before the shuffle.
    """
    deliveries = file_deliveries(spark, root)
    lines = trip_lines(spark, root)
    status = delivery_status(deliveries, lines).filter("complete")
    w_first = Window.partitionBy("source_file").orderBy(F.asc("landed_at"), F.asc("delivery_id"))
    w_last = Window.partitionBy("source_file").orderBy(F.desc("landed_at"), F.desc("delivery_id"))
    ranked = status.select("source_file", "delivery_id",
                           F.row_number().over(w_first).alias("a"), F.row_number().over(w_last).alias("z"),
                           F.count(F.lit(1)).over(Window.partitionBy("source_file")).alias("n"))
    ranked = ranked.filter((F.col("n") >= 2) & ((F.col("a") == 1) | (F.col("z") == 1)))
    pairs = (ranked.groupBy("source_file")
             .agg(F.max(F.when(F.col("a") == 1, F.col("delivery_id"))).alias("first_delivery_id"),
                  F.max(F.when(F.col("z") == 1, F.col("delivery_id"))).alias("latest_delivery_id")))
    sides = ranked.select("delivery_id", F.when(F.col("a") == 1, F.lit(1)).otherwise(F.lit(0)).alias("is_first"))
    sides = bounded_broadcast(sides, deliveries.count())
    data = with_text(lines).filter((F.col("line_no") > 1) & (F.col("text") != ""))
    tagged = data.join(sides, "delivery_id", "inner")
    per_text = (tagged.groupBy("source_file", "text")
                .agg(F.sum("is_first").alias("f"), F.sum(1 - F.col("is_first")).alias("l")))
    diffs = (per_text.groupBy("source_file")
             .agg(F.sum(F.greatest(F.col("l") - F.col("f"), F.lit(0))).alias("added"),
                  F.sum(F.greatest(F.col("f") - F.col("l"), F.lit(0))).alias("withdrawn")))
    return (pairs.join(diffs, "source_file", "left")
            .select("source_file", "first_delivery_id", "latest_delivery_id",
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("withdrawn", F.lit(0)).cast("bigint").alias("withdrawn")))


DELIVERY_CORRECTIONS_SQL = "WITH " + S.LINES_CTE + "," + S.STATUS_CTE + """
, c AS (
    SELECT source_file, delivery_id, ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY landed_at, delivery_id) AS a,
           ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) AS z,
           COUNT(*) OVER (PARTITION BY source_file) AS n
    FROM status WHERE complete
), pairs AS (
    SELECT source_file, max(CASE WHEN a = 1 THEN delivery_id END) AS first_delivery_id,
           max(CASE WHEN z = 1 THEN delivery_id END) AS latest_delivery_id
    FROM c WHERE n >= 2 GROUP BY 1
), t AS (
    SELECT p.source_file, l.text, SUM(CASE WHEN l.delivery_id = p.first_delivery_id THEN 1 ELSE 0 END) AS f,
           SUM(CASE WHEN l.delivery_id = p.latest_delivery_id THEN 1 ELSE 0 END) AS l
    FROM pairs p JOIN lines l ON l.delivery_id IN (p.first_delivery_id, p.latest_delivery_id)
    WHERE l.line_no > 1 AND l.text <> ''
    GROUP BY 1, 2
)
SELECT p.source_file, p.first_delivery_id, p.latest_delivery_id,
       CAST(COALESCE(SUM(greatest(t.l - t.f, 0)), 0) AS BIGINT) AS added,
       CAST(COALESCE(SUM(greatest(t.f - t.l, 0)), 0) AS BIGINT) AS withdrawn
FROM pairs p LEFT JOIN t USING (source_file) GROUP BY 1, 2, 3
"""


def monthly_file_manifest(spark: SparkSession, root: str, first: tuple[int, int] = (2019, 1), last: tuple[int, int] = (2024, 12),
                          base_url: str = "https://s3.amazonaws.com/nyc-tlc/trip+data/") -> DataFrame:
    """The monthly files of a range that the download log has never seen, with
    the address to fetch them from and the path to land them at."""
    name = F.element_at(F.split("source_file", "/"), -1)
    logged = file_deliveries(spark, root).select(
        F.split("source_file", "/")[0].alias("service"), F.regexp_extract(name, r"(\d{4})-\d{2}", 1).try_cast("int").alias("year"),
        F.regexp_extract(name, r"\d{4}-(\d{2})", 1).try_cast("int").alias("month")).distinct()
    return (month_manifest(spark, list(SERVICE_COLUMNS), first, last, base_url).join(logged, ["service", "year", "month"], "left_anti")
            .select("service", "year", "month", "url", F.col("source_file").alias("landing_path")))


MONTHLY_FILE_MANIFEST_SQL = """
WITH months AS (
  SELECT s.service, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         lower(s.service) || '_tripdata_' || strftime(d, '%Y-%m') || '.csv' AS name, strftime(d, '%Y-%m') AS label
  FROM (VALUES ('Yellow'), ('Green')) s(service), generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(d))
SELECT service, year, month, 'https://s3.amazonaws.com/nyc-tlc/trip+data/' || name AS url, service || '/' || name AS landing_path
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM file_deliveries f WHERE split_part(f.source_file, '/', 1) = m.service AND contains(split_part(f.source_file, '/', -1), m.label))
"""
