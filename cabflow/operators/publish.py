"""Publishing validated trips as Parquet and Avro, and reading them back.

Layout under an output root::

    <root>/parquet/<Service>/source_year=YYYY/source_month=M/part-*.parquet
    <root>/avro/<Service>/source_year=YYYY/source_month=M/part-*.avro
    <root>/quarantine/service=<Service>/source_year=YYYY/source_month=M/part-*.parquet

Each service is its own dataset (Yellow and Green are never merged in
storage). Partitions are the month in the *file name*, so a stray pickup
time never moves a row to another month and a rerun of a month replaces
exactly that month (dynamic partition overwrite).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import (
    PARTITION_COLUMNS, SERVICE_COLUMNS, SERVICE_RECORD, TRIP_COLUMN_NAMES, avro_record_schema,
    avro_record_type, service_table_type,
)
from cabflow.sinks.files import read_avro, read_if_exists, read_parquet, write_avro, write_parquet

FORMATS = ("parquet", "avro")


def valid_trips(typed: DataFrame) -> DataFrame:
    """Valid typed lines as published trip rows."""
    return typed.filter("valid").select("service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS)


def publication_rows(typed: DataFrame) -> DataFrame:
    """The columns that publishing and the quarantine need, so that keeping the
    rows for several writes keeps nothing else; valid lines go without their text."""
    return typed.select("service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS, "valid", "line_id", "delivery_id", "source_file",
                        "line_no", F.when(~F.col("valid"), F.col("text")).alias("text"), "reasons")


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Rejected lines with their reasons, for the quarantine output."""
    return typed.filter(~F.col("valid")).select(
        "service", "line_id", "delivery_id", "source_file", "line_no", "text", "reasons", *PARTITION_COLUMNS)


def dataset_path(out_root: str, fmt: str, service: str) -> str:
    return f"{out_root.rstrip('/')}/{fmt}/{service}"


def write_service(rows: DataFrame, out_root: str, service: str, fmt: str) -> None:
    """Write one service's rows in one format, partitioned by source month."""
    part = rows.filter(F.col("service") == service)
    if fmt == "parquet":
        cols = [n for n, _ in SERVICE_COLUMNS[service]]
        write_parquet(part.select(*cols, *PARTITION_COLUMNS), dataset_path(out_root, fmt, service), PARTITION_COLUMNS)
    elif fmt == "avro":
        cols = SERVICE_RECORD[service]
        write_avro(part.select(*cols, *PARTITION_COLUMNS), dataset_path(out_root, fmt, service),
                   avro_record_schema(service), PARTITION_COLUMNS)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def publish_rows(rows: DataFrame, out_root: str, formats=FORMATS, services=tuple(SERVICE_COLUMNS)) -> None:
    """Write valid trip rows for every service and format.

    Callers that write more than one dataset from the same input persist
    ``rows`` first so the input is read and validated once.
    """
    for service in services:
        for fmt in formats:
            write_service(rows, out_root, service, fmt)


def write_quarantine(typed: DataFrame, out_root: str) -> None:
    write_parquet(rejected_lines(typed), f"{out_root.rstrip('/')}/quarantine", ("service", *PARTITION_COLUMNS))


def empty_month(rows: DataFrame, out_root: str, service: str, fmt: str, year: int, month: int) -> None:
    """Replace one published month by an empty one, after a correction that left no valid trip."""
    path = f"{dataset_path(out_root, fmt, service)}/source_year={year}/source_month={month}"
    if fmt == "parquet":
        write_parquet(rows.limit(0).select(*[n for n, _ in SERVICE_COLUMNS[service]]), path)
    else:
        write_avro(rows.limit(0).select(*SERVICE_RECORD[service]), path, avro_record_schema(service))


def empty_quarantine(typed: DataFrame, out_root: str, months: set[tuple[str, int, int]]) -> None:
    """Clear the quarantine of months that no longer have a rejected line."""
    rows = rejected_lines(typed).limit(0).drop("service", *PARTITION_COLUMNS)
    for service, year, month in sorted(months):
        write_parquet(rows, f"{out_root.rstrip('/')}/quarantine/service={service}/source_year={year}/source_month={month}")


def replace_months(typed: DataFrame, out_root: str, months: set[tuple[str, int, int]], formats=FORMATS) -> dict[tuple[str, int, int], int]:
    """Publish service months anew from all their typed lines, in every format, and
    quarantine their rejected lines. What a month no longer has disappears.
    Returns the valid rows of each month that has any."""
    keys = ["service", *PARTITION_COLUMNS]
    counts = {tuple(r)[:3]: (r["valid"], r["rejected"]) for r in
              typed.groupBy(*keys).agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected")).collect()}
    rows = {month: valid for month, (valid, _) in counts.items() if valid}
    publish_rows(valid_trips(typed), out_root, formats, sorted({service for service, _, _ in rows}))
    write_quarantine(typed, out_root)
    for month in sorted(months - set(rows)):
        for fmt in formats:
            empty_month(valid_trips(typed), out_root, month[0], fmt, *month[1:])
    empty_quarantine(typed, out_root, {month for month in months if not counts.get(month, (0, 0))[1]})
    return rows


def read_service(spark: SparkSession, out_root: str, fmt: str, service: str) -> DataFrame | None:
    """A published dataset read back with the full trip columns and ``service``
    (null for columns the format or service does not carry); None if absent."""
    path = dataset_path(out_root, fmt, service)
    if fmt == "parquet":
        df = read_if_exists(read_parquet, spark, path, service_table_type(service))
    else:
        df = read_if_exists(read_avro, spark, path, avro_record_type(service))
    return None if df is None else as_trips(df, service)


def as_trips(df: DataFrame, service: str) -> DataFrame:
    """A service's stored rows with every trip column; those it doesn't carry are null."""
    cols = [F.col(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in SERVICE_COLUMNS["Green"]]
    return df.select(F.lit(service).alias("service"), *cols, *PARTITION_COLUMNS)


def read_published(spark: SparkSession, out_root: str, fmt: str, services=tuple(SERVICE_COLUMNS)) -> DataFrame:
    parts = [d for d in (read_service(spark, out_root, fmt, s) for s in services) if d is not None]
    if not parts:
        raise FileNotFoundError(f"nothing published under {out_root} as {fmt}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_months(spark: SparkSession, out_root: str, fmt: str, service: str) -> set[tuple[int, int]]:
    """(source_year, source_month) already published, from the names of the files; empty when nothing is."""
    df = read_service(spark, out_root, fmt, service)
    names = df.inputFiles() if df is not None else []
    found = (re.search(r"/source_year=(\d+)/source_month=(\d+)/", name) for name in names)
    return {(int(m[1]), int(m[2])) for m in found if m}
