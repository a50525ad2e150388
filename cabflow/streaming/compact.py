"""Merging the many small files of the streaming ingest into few per month.

The stream may go on adding files, so its own are never touched. A compaction copies
the trips of all files that it hasn't taken yet, together with what earlier ones hold
of the same months, and compares them before they count:

    <out>/compacted/<name>/<format>/<Service>/source_year=.../   merged files of one run
    <out>/compactions/number=<n>/                                what run n has taken and where it put it

The record of a run is a single file, written last. Readers take the newest place of
each month and the stream's files that no record names, so every trip counts once at
any moment; a run that was interrupted has no record, and the next one starts over.
Replaced files are left for the storage's own clean-up.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.fingerprint import MONTH_KEYS, compare_copies
from cabflow.operators.publish import FORMATS, as_trips, publish_rows, read_published
from cabflow.schemas import PARTITION_COLUMNS, SERVICE_COLUMNS, TRIP_COLUMN_NAMES, avro_record_type
from cabflow.sinks.files import AVRO_FORMAT, read_if_exists, read_parquet, write_parquet
from cabflow.streaming.ingest import ingested_schema

TARGET_BYTES = 128 << 20
RECORD = ("format string, service string, source_year int, source_month int, rows long, files_before long, files_after long, "
          "path string, taken array<string>, number int")


def compact(spark: SparkSession, out: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge what the stream under ``out`` has added since the last compaction. Each
    month gets about as many files as its size needs, and never more than before.
    Raises if the merged trips differ from the stream's, and then changes nothing."""
    records = _records(spark, out)
    number = (records.agg(F.max("number")).first()[0] or 0) + 1
    found = [row for fmt in FORMATS for row in _merge(spark, out, fmt, records, number, target_bytes)]
    if found:
        write_parquet(spark.createDataFrame(found, RECORD).coalesce(1), f"{out}/compactions", ("number",))


def compacted_months(spark: SparkSession, out: str) -> DataFrame:
    """The newest state of every month: its trips, data files before and after, and place."""
    newest = F.max_by(F.struct("rows", "files_before", "files_after", "path"), "number").alias("newest")
    return _records(spark, out).where("rows > 0").groupBy("service", "format", *PARTITION_COLUMNS).agg(newest).select("service", "format", *PARTITION_COLUMNS, "newest.*")


def compacted_trips(spark: SparkSession, out: str, fmt: str) -> DataFrame:
    """All trips that the stream has ingested so far, from merged files where there are any."""
    taken = {path for r in _records(spark, out).where(F.col("format") == fmt).select("taken").collect() for path in r["taken"] or ()}
    return _all_rows([_merged(spark, compacted_months(spark, out).where(F.col("format") == fmt).collect(), fmt),
                      _streamed(spark, out, fmt, [f for f in _files(spark, out, fmt) if f not in taken])], spark)


def _records(spark: SparkSession, out: str) -> DataFrame:
    schema = spark.createDataFrame([], RECORD).schema
    found = read_if_exists(read_parquet, spark, f"{out}/compactions", schema)
    return spark.createDataFrame([], schema) if found is None else found


def _all_rows(parts: list[DataFrame | None], spark: SparkSession) -> DataFrame:
    empty = as_trips(spark.createDataFrame([], avro_record_type("Green")), "Green")
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None] or [empty])


def _files(spark: SparkSession, out: str, fmt: str) -> list[str]:
    """The files that the stream has committed, one name for each."""
    if fmt == "parquet":
        data = [read_if_exists(read_parquet, spark, f"{out}/ingested", ingested_schema(spark))]
    else:
        data = [read_if_exists(spark.read.format(AVRO_FORMAT).schema(avro_record_type(s)).load, f"{out}/avro/{s}") for s in SERVICE_COLUMNS]
    return sorted(name for df in data if df is not None for name in df.inputFiles())


def _streamed(spark: SparkSession, out: str, fmt: str, files: list[str]) -> DataFrame | None:
    """The trips in some of the stream's files."""
    if fmt == "parquet":
        return spark.read.schema(ingested_schema(spark)).parquet(*files).where("outcome = 'valid'").select("service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS) if files else None
    own = {s: [f for f in files if f"/avro/{s}/" in f] for s in SERVICE_COLUMNS}
    parts = [as_trips(spark.read.format(AVRO_FORMAT).schema(avro_record_type(s)).option("basePath", f"{out}/avro/{s}").load(names), s) for s, names in own.items() if names]
    return _all_rows(parts, spark) if parts else None


def _merged(spark: SparkSession, months: list, fmt: str) -> DataFrame | None:
    """The trips of some months, from where compactions have put them."""
    parts = []
    for path in sorted({m["path"] for m in months}):
        own = spark.createDataFrame([tuple(m[k] for k in MONTH_KEYS) for m in months if m["path"] == path], "service string, source_year int, source_month int")
        parts.append(read_published(spark, path, fmt).join(F.broadcast(own), MONTH_KEYS, "left_semi"))
    return _all_rows(parts, spark) if parts else None


def _held(rows: DataFrame) -> dict[tuple, tuple[int, int]]:
    """Trips and data files of every month."""
    found = rows.withColumn("file", F.input_file_name()).groupBy(*MONTH_KEYS).agg(F.count("*"), F.count_distinct("file"))
    return {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}


def _merge(spark: SparkSession, out: str, fmt: str, records: DataFrame, number: int, target_bytes: int) -> list[tuple]:
    taken = {path for r in records.where(F.col("format") == fmt).select("taken").collect() for path in r["taken"] or ()}
    files = [f for f in _files(spark, out, fmt) if f not in taken]
    if not files:
        return []
    new = _streamed(spark, out, fmt, files)
    touched = _held(new)
    earlier = [m for m in compacted_months(spark, out).where(F.col("format") == fmt).collect() if tuple(m[k] for k in MONTH_KEYS) in touched]
    rows = _all_rows([new, _merged(spark, earlier, fmt)], spark)
    before = _held(rows)
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] / max(1, sum(n for n, _ in touched.values()))
    place = f"{out}/compacted/{uuid.uuid4().hex}"
    report = []
    if before:
        wanted = [(*month, max(1, min(held, math.ceil(n * size / target_bytes)))) for month, (n, held) in before.items()]
        shares = spark.createDataFrame(wanted, "service string, source_year int, source_month int, files int")
        # Rows are dealt by their values, so that a task that runs again deals them alike.
        part = F.pmod(F.xxhash64(*TRIP_COLUMN_NAMES), F.col("files"))
        dealt = rows.join(F.broadcast(shares), MONTH_KEYS).withColumn("part", part).repartition(sum(w[-1] for w in wanted), *MONTH_KEYS, "part")
        publish_rows(dealt.drop("files", "part"), place, [fmt], sorted({w[0] for w in wanted}))
        merged = read_published(spark, place, fmt)
        if compare_copies(rows, merged).where("missing + unexpected > 0").count():
            raise RuntimeError(f"merged {fmt} trips under {place} differ from the stream's")
        report = [(fmt, *month, n, before[month][1], held, place, None, number) for month, (n, held) in _held(merged).items()]
    return [*report, (fmt, None, None, None, 0, 0, 0, None, files, number)]
