"""Landed CSV files read straight from storage, as the line table layout.

``list_files`` inventories a service's landed ``*.csv`` files (path, size,
modification time, source year and month) without reading their contents.
``scan_lines`` reads files as text into the line layout the rest of the
package uses (``line_id, delivery_id, source_file, landed_at, line_no,
line``). Only ``\\n`` separates lines, so a carriage return stays part of its
line and byte counts match the file.

Line numbers are assigned without grouping a file's lines anywhere: rows
keep their order within each input split, so each split's rows are counted
in one small aggregate (one row per split), a running sum over a file's
splits gives each split's first line number, and every row adds its
position within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.paths import source_month, source_year
from cabflow.session import bounded_broadcast


def _relative(path_col):
    """The last two path segments: '<Service>/<file name>'."""
    return F.substring_index(path_col, "/", -2)


def _split_bound(spark: SparkSession, paths: list[str]) -> int:
    """An upper bound on the number of input splits of a text scan of ``paths``.

    Spark never cuts a file into pieces smaller than the lesser of
    ``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.openCostInBytes``,
    so each file gives at most ``ceil(size / that)`` splits (at least one).
    Only the file listing is read.
    """
    def conf_bytes(key: str, default: str) -> int:
        v = spark.conf.get(key, default).strip().lower()
        for unit, mult in (("k", 1 << 10), ("m", 1 << 20), ("g", 1 << 30)):
            if v.endswith(unit + "b") or v.endswith(unit):
                return int(float(v.rstrip("b").rstrip(unit)) * mult)
        return int(v.rstrip("b"))

    unit = max(1, min(conf_bytes("spark.sql.files.maxPartitionBytes", "128m"),
                      conf_bytes("spark.sql.files.openCostInBytes", "4m")))
    sizes = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.greatest(F.ceil(F.col("length") / F.lit(unit)), F.lit(1)).alias("n")))
    return int(sizes.agg(F.sum("n")).first()[0] or 0)


def list_files(spark: SparkSession, landing_root: str, service: str | None = None) -> DataFrame:
    """One row per landed CSV file: ``path, source_file, bytes, modified, year, month``."""
    pattern = f"{landing_root.rstrip('/')}/{service or '*'}"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(pattern)
             .select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified")))
    rel = _relative(F.col("path"))
    return files.select("path", rel.alias("source_file"), "bytes", "modified",
                        source_year(rel).alias("year"), source_month(rel).alias("month"))


def scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of landed CSV files in the line table layout.

    ``delivery_id`` identifies a file (a hash of its path), ``line_id`` a line
    (a hash of path and line number), and ``landed_at``
    is the file's modification time on the wall clock of the session zone.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.col("_metadata.file_modification_time").alias("modified"),
                   F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("path", "block").agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    # One row per input split, bounded from the file sizes.
    splits = bounded_broadcast(splits, _split_bound(spark, paths))
    lines = raw.join(splits, ["path", "block"])
    line_no = (F.col("offset") + F.col("_id") - F.col("first_id") + 1).cast("int")
    delivery = F.xxhash64("path")
    return lines.select(F.xxhash64("path", line_no).alias("line_id"), delivery.alias("delivery_id"),
                        _relative(F.col("path")).alias("source_file"),
                        F.col("modified").cast("timestamp_ntz").alias("landed_at"), line_no.alias("line_no"), "line")


def merge_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Merge landed CSV files into header-bound text columns, one row per data line.

    Columns bind by trimmed, case-insensitive header name, so months with
    reordered, renamed-case or extra columns merge into one dataset; a line
    whose field count differs from its header's is kept with ``malformed``.
    """
    from cabflow.operators.conform import bind_fields, header_layouts
    from cabflow.schemas import TRIP_COLUMN_NAMES

    lines = scan_lines(spark, paths)
    bound = bind_fields(lines, header_layouts(lines))
    return bound.select("service", "source_file", "line_no",
                        *[F.col(f"_raw_{n}").alias(n) for n in TRIP_COLUMN_NAMES], "malformed")
