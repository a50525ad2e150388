"""Landed CSV downloads, one row per line, and the download log.

``trip_lines`` holds every landed download line by line (``line_no`` 1 is the
header); ``file_deliveries`` logs every download attempt with the size the
server announced. A delivery is *complete* when it answered HTTP 200 and the
UTF-8 bytes of its lines, plus one terminator each, equal the announced size.
A landing path's *current version* is its latest complete delivery.

Per-delivery tables have one row per download attempt, so their size is
bounded by the download log, never by the line count; they are broadcast to
the line scans after that bound is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.paths import service_of, source_month, source_year
from cabflow.functions.text import line_bytes, strip_cr
from cabflow.session import bounded_broadcast, dealt
from cabflow.sources.tables import read_table


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_lines")


def file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_deliveries")


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line with one trailing carriage return removed."""
    return lines.withColumn("text", strip_cr(F.col("line")))


def delivery_sizes(lines: DataFrame) -> DataFrame:
    """Bytes and line count of every delivery present in the line table."""
    return (lines.groupBy("delivery_id")
            .agg(F.sum(line_bytes(F.col("line"))).alias("bytes"), F.count(F.lit(1)).alias("lines")))


def delivery_status(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every download attempt with received bytes, completeness and a status.

    status: 'missing' for HTTP 404, 'error' for any other non-200 answer,
    'size_mismatch' for a 200 whose bytes differ from the announced size, and
    'ok' otherwise.
    """
    sizes = delivery_sizes(lines)
    d = deliveries.join(sizes, "delivery_id", "left")
    received = F.coalesce(F.col("bytes"), F.lit(0).cast("bigint"))
    complete = (F.col("http_status") == 200) & F.coalesce(received == F.col("content_length"), F.lit(False))
    status = (F.when(F.col("http_status") == 404, "missing")
              .when(F.col("http_status") != 200, "error")
              .when(~F.coalesce(received == F.col("content_length"), F.lit(False)), "size_mismatch")
              .otherwise("ok"))
    return d.select(*deliveries.columns, received.alias("bytes"),
                    F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
                    complete.alias("complete"), status.alias("status"))


def _pick_complete(status: DataFrame, latest: bool) -> DataFrame:
    order = [F.desc("landed_at"), F.desc("delivery_id")] if latest else [F.asc("landed_at"), F.asc("delivery_id")]
    w = Window.partitionBy("source_file").orderBy(*order)
    return (status.filter("complete").withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") == 1).drop("_n"))


def current_deliveries(status: DataFrame) -> DataFrame:
    """The latest complete delivery of each landing path."""
    return _pick_complete(status, latest=True)


def first_deliveries(status: DataFrame) -> DataFrame:
    """The earliest complete delivery of each landing path."""
    return _pick_complete(status, latest=False)


def selected_lines(spark: SparkSession, root: str, version: str = "current") -> DataFrame:
    """Landed lines of the chosen deliveries.

    version: 'current' keeps each path's latest complete delivery, 'first' its
    earliest complete delivery, 'all' every delivery in the line table. The
    session may name a number of partitions for them (``session.dealt``).
    """
    lines = trip_lines(spark, root)
    if version == "all":
        return dealt(lines)
    deliveries = file_deliveries(spark, root)
    status = delivery_status(deliveries, lines)
    chosen = current_deliveries(status) if version == "current" else first_deliveries(status)
    if version not in ("current", "first"):
        raise ValueError(f"unknown version {version!r}")
    keep = bounded_broadcast(chosen.select("delivery_id"), deliveries.count())
    return dealt(lines.join(keep, "delivery_id", "left_semi"))


def path_parts(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``service``, ``source_year`` and ``source_month`` read from the landing path."""
    p = F.col(path_col)
    return df.withColumns({"service": service_of(p), "source_year": source_year(p), "source_month": source_month(p)})
