"""Jobs that turn landed CSV lines into published trip datasets.

* ``merge_service_files``  header-bound text fields, one merged CSV per service;
* ``csv_to_parquet``       validated trips as Parquet, rejects quarantined;
* ``csv_to_avro``          validated trips as Avro records;
* ``publish_trip_formats`` both formats from one validation pass;
* ``verify_published_outputs`` both formats reconciled with their source;
* ``backfill_months``      load or reload the months of a range;
* ``reference_schema_parquet`` Yellow in the 16-column single-precision shape.

Each job writes into ``out_root`` (a fresh folder under the session's shared
checkpoint folder when not given) and returns what it reads back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.conform import bind_fields, conform, header_layouts
from cabflow.operators.fingerprint import compare_copies, month_fingerprints
from cabflow.operators.publish import (
    FORMATS, empty_month, empty_quarantine, publication_rows, publish_rows, published_months, read_published, valid_trips, write_quarantine,
)
from cabflow.plans import landing_sql as S
from cabflow.schemas import (
    PARTITION_COLUMNS, SERVICE_COLUMNS, TRIP_COLUMN_NAMES, YELLOW_COLUMNS,
    struct_type,
)
from cabflow.session import bounded_broadcast, dealt, work_dir
from cabflow.sinks.files import read_csv, read_parquet, write_csv, write_parquet
from cabflow.sources.landed import path_parts, selected_lines, trip_lines
from cabflow.streaming.ingest import ingested_trips

SERVICES = tuple(SERVICE_COLUMNS)
BACKFILL_FIRST = (2024, 1)
BACKFILL_LAST = (2024, 6)


def validated_lines(spark: SparkSession, root: str, version: str = "current",
                    measure_type: str = "double") -> DataFrame:
    """Typed and validated data lines of the chosen deliveries, with path parts."""
    lines = selected_lines(spark, root, version)
    typed = conform(lines, header_layouts(trip_lines(spark, root)), measure_type)
    return path_parts(typed.drop("service"))


def _out(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root or work_dir(spark, name)


def merged_fields(spark: SparkSession, root: str) -> DataFrame:
    """Header-bound text fields of every data line of the current versions."""
    lines = selected_lines(spark, root, "current")
    bound = bind_fields(lines, header_layouts(trip_lines(spark, root)))
    return bound.select("service", "source_file", "line_no",
                        *[F.col(f"_raw_{n}").alias(n) for n in TRIP_COLUMN_NAMES], "malformed")


def _merged_type(service: str):
    cols = [("source_file", "string"), ("line_no", "int")]
    cols += [(n, "string") for n, _ in SERVICE_COLUMNS[service]]
    t = struct_type(cols)
    return t.add("malformed", "boolean")


def merge_service_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge each service's current landed files into one CSV dataset per service.

    Columns bind by trimmed, case-insensitive header name; header and empty
    lines are dropped; repeated lines are kept; a line with the wrong field
    count keeps its place with null fields and ``malformed`` set.
    """
    out = _out(spark, out_root, "merge_service_files")
    fields = merged_fields(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for service in SERVICES:
            cols = ["source_file", "line_no", *[n for n, _ in SERVICE_COLUMNS[service]], "malformed"]
            write_csv(fields.filter(F.col("service") == service).select(*cols), f"{out}/csv/{service}")
    finally:
        fields.unpersist()
    parts = []
    for service in SERVICES:
        df = read_csv(spark, f"{out}/csv/{service}", _merged_type(service))
        parts.append(df.select(F.lit(service).alias("service"), "source_file", "line_no",
                               *[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n)
                                 for n in TRIP_COLUMN_NAMES], "malformed"))
    return parts[0].unionByName(parts[1])


MERGE_SERVICE_FILES_SQL = S.MERGED_FIELDS_SQL


def _publish(spark: SparkSession, root: str, out: str, formats, quarantine: bool = True) -> None:
    typed = publication_rows(validated_lines(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_rows(valid_trips(typed), out, formats)
        if quarantine:
            write_quarantine(typed, out)
    finally:
        typed.unpersist()


def csv_to_parquet(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate the current landed files and write valid trips as Parquet per service."""
    out = _out(spark, out_root, "csv_to_parquet")
    _publish(spark, root, out, ["parquet"])
    return read_published(spark, out, "parquet")


CSV_TO_PARQUET_SQL = S.VALID_ROWS_SQL


def csv_to_avro(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate the current landed files and write valid trips as Avro records per service."""
    out = _out(spark, out_root, "csv_to_avro")
    _publish(spark, root, out, ["avro"])
    return read_published(spark, out, "avro").drop("Passenger_count")


CSV_TO_AVRO_SQL = S.VALID_ROWS_SQL.replace(", Passenger_count,", ",", 1)


def published_counts(spark: SparkSession, out: str, formats=FORMATS) -> DataFrame:
    """Rows per service, format and source month, read back from the outputs."""
    parts = [read_published(spark, out, fmt).withColumn("format", F.lit(fmt)) for fmt in formats]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (allrows.groupBy("service", "format", *PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows")))


def publish_trip_formats(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish every service in Parquet and Avro from one validation pass; rows per month and format."""
    out = _out(spark, out_root, "publish_trip_formats")
    _publish(spark, root, out, FORMATS)
    return published_counts(spark, out)


def published_month_inventory(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Trips, bytes and data files of every published month, by service and format."""
    out = _out(spark, out_root, "published_month_inventory")
    _publish(spark, root, out, FORMATS)
    stored = []
    for fmt in FORMATS:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out}/{fmt}").select("path", "length")
        place = F.regexp_extract("path", r"/([^/]+)/source_year=\d+/source_month=\d+/[^/]+$", 1)
        stored.append(files.select(place.alias("service"), F.lit(fmt).alias("format"), "length", *[
            F.regexp_extract("path", rf"/{c}=(\d+)/", 1).cast("int").alias(c) for c in PARTITION_COLUMNS]))
    keys = ["service", "format", *PARTITION_COLUMNS]
    sizes = stored[0].unionByName(stored[1]).groupBy(*keys).agg(F.sum("length").alias("bytes"), F.count("*").alias("files"))
    return published_counts(spark, out).join(sizes, keys).select(*keys, "rows", "bytes", "files")


PUBLISH_TRIP_FORMATS_SQL = ("WITH v AS (" + S.VALID_ROWS_SQL + ")"
                            + """
SELECT service, f.format, source_year, source_month, COUNT(*) AS rows
FROM v, (VALUES ('parquet'), ('avro')) f(format) GROUP BY 1, 2, 3, 4
""")


def reconcile(source: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """Multiset differences between source rows and each output, per service.

    Months are compared by fingerprint, over the columns that the format has; only
    the rows of months that differ are compared one by one, null equal to null.
    """
    parts = []
    for fmt, out in outputs.items():
        columns = [c for c in TRIP_COLUMN_NAMES if fmt == "parquet" or c != "Passenger_count"]
        months = compare_copies(source, out, columns)
        parts.append(months.groupBy("service", F.lit(fmt).alias("format")).agg(*[
            F.sum(c).cast("bigint").alias(name) for c, name in (("other_trips", "rows"), ("missing", "missing"), ("unexpected", "unexpected"))]))
    return reduce(DataFrame.unionByName, parts)


def streamed_and_current(spark: SparkSession, root: str, stream_out: str, out_root: str | None = None) -> DataFrame:
    """Publish the current release and compare the stream's copy of the trips with
    it, month by month. Each copy keeps its fingerprints beside it."""
    out = _out(spark, out_root, "current_release")
    copies = {out: csv_to_parquet(spark, root, out), stream_out: ingested_trips(spark, stream_out)}
    prints = []
    for path, trips in copies.items():
        write_parquet(month_fingerprints(trips).coalesce(1), f"{path}/fingerprints")
        prints.append(read_parquet(spark, f"{path}/fingerprints"))
    months = compare_copies(*copies.values(), TRIP_COLUMN_NAMES, *prints)
    return months.select("service", *PARTITION_COLUMNS, F.col("other_trips").alias("streamed_trips"), "current_trips", "missing", "unexpected",
                         F.col("other_fingerprint").alias("streamed_fingerprint"), "current_fingerprint")


def verify_published_outputs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish both formats, read them back and count rows missing from or unexpected in each."""
    out = _out(spark, out_root, "verify_published_outputs")
    typed = publication_rows(validated_lines(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_rows(valid_trips(typed), out, FORMATS)
        write_quarantine(typed, out)
        outputs = {fmt: read_published(spark, out, fmt) for fmt in FORMATS}
        # One row per service and format: small enough to keep once computed.
        result = reconcile(valid_trips(typed), outputs)
        rows = result.collect()
    finally:
        typed.unpersist()
    return spark.createDataFrame(rows, result.schema)


VERIFY_PUBLISHED_OUTPUTS_SQL = ("WITH v AS (" + S.VALID_ROWS_SQL + ")"
                                + """
SELECT service, f.format, COUNT(*) AS rows, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS unexpected
FROM v, (VALUES ('parquet'), ('avro')) f(format) GROUP BY 1, 2
""")


def _month_list(first, last) -> list[tuple[int, int]]:
    months, (y, m) = [], first
    while (y, m) <= tuple(last):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if not months:
        raise ValueError(f"empty month range {first}..{last}")
    return months


def backfill(spark: SparkSession, root: str, out_root: str, services=SERVICES,
             first=BACKFILL_FIRST, last=BACKFILL_LAST, replace: bool = False, formats=FORMATS) -> DataFrame:
    """Load every service month in range that a format lacks, or all of them with ``replace``.

    Returns the (service, source_year, source_month) months that were loaded into
    any format. Months outside the range are never written, nor are those that a
    format already has. A reloaded month without a valid line becomes empty.
    Rejected lines of the loaded months go to the quarantine.
    """
    for s in services:
        if s not in SERVICE_COLUMNS:
            raise ValueError(f"unknown service {s!r}")
    wanted = {(s, *month) for s in services for month in _month_list(first, last)}
    published = {fmt: {(s, *month) for s in services for month in published_months(spark, out_root, fmt, s)} for fmt in formats}
    todo = {fmt: wanted if replace else wanted - published[fmt] for fmt in formats}
    # The months to load are bounded by the requested range.
    months = sorted(set().union(*todo.values()))
    schema = "service string, source_year int, source_month int"
    loaded = spark.createDataFrame(months, schema)
    if months:
        keys = ["service", *PARTITION_COLUMNS]
        typed = publication_rows(validated_lines(spark, root).join(bounded_broadcast(loaded, len(months)), keys, "left_semi"))
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = valid_trips(typed)
            filled = {tuple(r) for r in valid.select(*keys).distinct().collect()}
            for fmt in formats:
                if todo[fmt]:
                    own = spark.createDataFrame(sorted(todo[fmt]), schema)
                    publish_rows(valid.join(F.broadcast(own), keys, "left_semi"), out_root, [fmt], services)
                for service, year, month in sorted((todo[fmt] & published[fmt]) - filled):
                    empty_month(valid, out_root, service, fmt, year, month)
            write_quarantine(typed, out_root)
            rejected = {tuple(r) for r in typed.where("not valid").select(*keys).distinct().collect()}
            empty_quarantine(typed, out_root, set(months) - rejected)
        finally:
            typed.unpersist()
    return loaded


def backfill_months(spark: SparkSession, root: str, out_root: str | None = None, replace: bool = True) -> DataFrame:
    """Backfill Yellow and Green for 2024-01..2024-06 and return the published dataset."""
    out = _out(spark, out_root, "backfill_months")
    backfill(spark, root, out, replace=replace)
    return read_published(spark, out, "parquet")


BACKFILL_MONTHS_SQL = ("WITH v AS (" + S.VALID_ROWS_SQL + ")"
                       + "SELECT * FROM v WHERE source_year = 2024 AND source_month BETWEEN 1 AND 6")


def reference_schema_parquet(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Yellow trips as Parquet in the 16-column, all-required, single-precision shape.

    Measures are parsed from the text straight to single precision. Only
    valid rows are written, so no column holds a null; ``coalesce`` with a
    default lets Spark mark each column non-nullable and never changes a value.
    """
    out = _out(spark, out_root, "reference_schema_parquet")
    typed = validated_lines(spark, root, measure_type="float")
    rows = typed.filter(F.col("valid") & (F.col("service") == "Yellow"))
    defaults = {"int": F.lit(0), "double": F.lit(0.0).cast("float"),
                "timestamp_ntz": F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")}
    cols = [F.coalesce(F.col(n), defaults[k]).alias(n) for n, k in YELLOW_COLUMNS]
    path = f"{out}/parquet/Yellow"
    write_parquet(rows.select(*cols), path)
    return read_parquet(spark, path)


REFERENCE_SCHEMA_PARQUET_SQL = S.REFERENCE_SHAPE_SQL



def export_xlsx_shards(spark: SparkSession, root: str, out_root: str | None = None,
                       max_rows: int | None = None) -> DataFrame:
    """Export every Yellow and Green trip to spreadsheet workbooks, one service per workbook.

    Each task writes its own rows, so the export is as parallel as the scan;
    the returned table lists every workbook with its data rows.
    """
    from cabflow.sinks.xlsx import MAX_DATA_ROWS, export_xlsx
    from cabflow.sources.tables import trips

    out = _out(spark, out_root, "export_xlsx_shards")
    manifest = export_xlsx(dealt(trips(spark, root)), f"{out}/xlsx", "service", max_rows or MAX_DATA_ROWS)
    manifest.write.mode("overwrite").parquet(f"{out}/workbooks")
    return spark.read.parquet(f"{out}/workbooks")


def published_weekday_hour_profile(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """From landed CSV lines to an answer: validate the current files, publish
    them as Parquet, read the published trips back and profile them per
    service, pickup weekday and hour (trips, mean distance, revenue in cents)."""
    from cabflow.operators.profiles import time_profile

    published = csv_to_parquet(spark, root, out_root)
    return time_profile(published, "dow_hour").select(
        "service", F.col("pickup_dow").cast("int"), F.col("pickup_hour").cast("int"),
        "trips", "avg_distance", "total_cents")


PUBLISHED_WEEKDAY_HOUR_PROFILE_SQL = ("WITH v AS (" + S.VALID_ROWS_SQL + ")"
                                      + """
SELECT service, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
       AVG(Trip_distance) AS avg_distance,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM v GROUP BY 1, 2, 3
""")
