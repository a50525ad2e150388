"""Continuous ingest of landed downloads with Structured Streaming.

Queries, each with its own checkpoint under ``<out>/_checkpoints``:

``deliveries``  every download attempt with its outcome. One stateful step decides
                which delivery of a landing path is ingested: the first complete
                one. Its state holds one entry per path, so it grows with the number
                of files, not lines. All other outputs follow this decision;
``lines``       the ingested deliveries' lines, bound by header name, typed and
                validated; valid trips and rejected lines (with reasons) are
                appended to one Parquet dataset. It has no partition folders: a
                stream that starts on an empty dataset doesn't see those of later
                files;
``avro_<S>``    valid trips of a service re-streamed from that Parquet output
                into Avro records;
``counts``      lines per delivery, outcome and pickup hour, appended as each
                delivery arrives; readers add them up.

A trigger takes all manifests that have landed. Of several complete deliveries of
a path in one trigger, the one that landed first is ingested; one that an earlier
trigger ingested stays. A restart resumes from the checkpoints and never
reprocesses a committed file. A delivery is read by row groups, which are dealt to
all tasks, in a small Python step; everything after it runs in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark import cloudpickle

from cabflow.functions.storage import filesystem
from cabflow.functions.timeparts import hour_start
from cabflow.functions.paths import service_of
from cabflow.functions.text import strip_cr
from cabflow.operators.conform import bind_with_layout, layout_column_names, layout_columns, type_fields
from cabflow.schemas import PARTITION_COLUMNS, SERVICE_RECORD, TRIP_COLUMN_NAMES, avro_record_schema
from cabflow.sources.landed import path_parts
from cabflow.sources.landing import LINES_TYPE, MANIFEST_TYPE, attempt_complete, manifests_root
from cabflow.sinks.files import AVRO_FORMAT

INGESTED_COLUMNS = ["outcome", "service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS,
                    "delivery_id", "line_id", "source_file", "line_no", "text", "reasons"]

_LAYOUT_FIELDS = [T.StructField(n, T.IntegerType()) for n in layout_column_names()]
JUDGED_TYPE = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("source_file", T.StringType()),
                            T.StructField("lines_path", T.StringType()), T.StructField("outcome", T.StringType())])
PIECE_TYPE = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("source_file", T.StringType()),
                           T.StructField("lines_path", T.StringType()), T.StructField("file", T.StringType()),
                           T.StructField("row_group", T.IntegerType()), T.StructField("header", T.StringType())])
EXPANDED_TYPE = T.StructType(LINES_TYPE.fields + _LAYOUT_FIELDS)
COUNT_TYPE = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("service", T.StringType()),
                           T.StructField("outcome", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
                           T.StructField("lines", T.LongType())])

# The Python steps run on executors, which may not have this package
# installed; pickling this module by value ships the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _judge(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Each new attempt of a landing path with its outcome, in landing order."""
    attempts = pd.concat(batches).sort_values(["landed_at", "delivery_id"])
    complete = attempts["complete"].astype(bool)
    first = complete & (complete.cumsum() == 1) & (not state.exists)
    if complete.any():
        state.update((True,))
    outcome = complete.map({True: "repeat", False: "incomplete"}).mask(first, "ingested")
    yield attempts.assign(outcome=outcome)[["delivery_id", "source_file", "lines_path", "outcome"]]


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The row groups of each delivery's files, each with the delivery's header line (line 1)."""
    import pyarrow.dataset as ds

    for deliveries in batches:
        for d in deliveries.itertuples(index=False):
            fs, local = filesystem(d.lines_path)
            data = ds.dataset(local, filesystem=fs, format="parquet")
            head = data.to_table(columns=["line"], filter=ds.field("line_no") == 1).column("line").to_pylist()
            pieces = [(d.delivery_id, d.source_file, d.lines_path, fragment.path, group.id, head[0] if head else None)
                      for fragment in data.get_fragments() for group in fragment.row_groups]
            yield pd.DataFrame(pieces, columns=[f.name for f in PIECE_TYPE.fields])


def _expand_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each row group, with the delivery's layout columns on every row."""
    import pyarrow.parquet as pq

    names = [f.name for f in LINES_TYPE.fields if f.name != "delivery_id"]
    carried = ["delivery_id"] + [f.name for f in _LAYOUT_FIELDS]
    for pieces in batches:
        for _, piece in pieces.iterrows():
            fs, _ = filesystem(piece["lines_path"])
            with fs.open_input_file(piece["file"]) as source:
                for batch in pq.ParquetFile(source).iter_batches(65_536, row_groups=[piece["row_group"]], columns=names):
                    yield batch.to_pandas().assign(**{c: piece[c] for c in carried})


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up ``lines`` over equal values of the other columns, within a task."""
    total = None
    for batch in batches:
        keys = [name for name in batch.schema.names if name != "lines"]
        parts = [pa.Table.from_batches([batch])] + ([total] if total else [])
        sums = pa.concat_tables(parts, promote_options="default").group_by(keys).aggregate([("lines", "sum")])
        total = sums.select([*keys, "lines_sum"]).rename_columns([*keys, "lines"])
    if total:
        yield from total.to_batches()


def judged_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Every attempt that lands, as 'ingested' (the first complete delivery of its
    path), 'repeat' (a later complete one) or 'incomplete'."""
    manifests = spark.readStream.schema(MANIFEST_TYPE).parquet(manifests_root(landing))
    attempts = manifests.select("delivery_id", "source_file", "landed_at", "lines_path", attempt_complete().alias("complete"))
    return attempts.groupBy("source_file").applyInPandasWithState(
        _judge, JUDGED_TYPE, "taken boolean", "append", GroupStateTimeout.NoTimeout)


def validated_stream(spark: SparkSession, out: str) -> DataFrame:
    """Lines of ingested deliveries, typed and validated, as ingested rows."""
    chosen = spark.readStream.schema(JUDGED_TYPE).parquet(_root(out, "deliveries")).where("outcome = 'ingested'")
    pieces = chosen.mapInPandas(_row_groups, PIECE_TYPE)
    layouts = pieces.select("delivery_id", "lines_path", "file", "row_group",
                            *layout_columns(strip_cr(F.col("header")), service_of(F.col("source_file"))))
    dealt_out = layouts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines = dealt_out.mapInPandas(_expand_lines, EXPANDED_TYPE)
    typed = path_parts(type_fields(bind_with_layout(lines)).drop("service"))
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected"))
    keep_text = F.when(~F.col("valid"), F.col("text"))
    return typed.select(outcome.alias("outcome"), "service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS,
                        "delivery_id", "line_id", "source_file", "line_no", keep_text.alias("text"), "reasons")


def _root(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _ckpt(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/_checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_deliveries_query(spark: SparkSession, landing: str, out: str, available_now: bool = True,
                           interval: str = "1 minute") -> StreamingQuery:
    """Start the query that decides which deliveries of the landing area are ingested."""
    w = (judged_deliveries(spark, landing).writeStream.format("parquet")
         .option("checkpointLocation", _ckpt(out, "deliveries")).option("path", _root(out, "deliveries")))
    return _trigger(w, available_now, interval).start()


def start_lines_query(spark: SparkSession, out: str, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Start the query that validates the lines of ingested deliveries."""
    w = (validated_stream(spark, out).writeStream.format("parquet")
         .option("checkpointLocation", _ckpt(out, "lines")).option("path", _root(out, "ingested")))
    return _trigger(w, available_now, interval).start()


def ingested_schema(spark: SparkSession):
    return spark.createDataFrame([], _ingested_ddl()).schema


def _ingested_ddl() -> str:
    from cabflow.schemas import TRIP_COLUMNS
    cols = ["outcome string", "service string"] + [f"{n} {k}" for n, k in TRIP_COLUMNS]
    cols += ["source_year int", "source_month int", "delivery_id bigint", "line_id bigint",
             "source_file string", "line_no int", "text string", "reasons array<string>"]
    return ", ".join(cols)


def read_ingested_stream(spark: SparkSession, out: str) -> DataFrame:
    """Validated lines re-streamed from the committed Parquet output."""
    return spark.readStream.schema(ingested_schema(spark)).parquet(_root(out, "ingested"))


def start_downstream_queries(spark: SparkSession, out: str, available_now: bool = True,
                             interval: str = "1 minute") -> list[StreamingQuery]:
    """Start the Avro and count queries that follow the Parquet output.

    Counts need no shuffle and no state: every task appends what it counted.
    """
    queries = []
    for service, fields in SERVICE_RECORD.items():
        rows = (read_ingested_stream(spark, out).where((F.col("outcome") == "valid") & (F.col("service") == service))
                .select(*fields, *PARTITION_COLUMNS))
        w = (rows.writeStream.format(AVRO_FORMAT).option("avroSchema", avro_record_schema(service))
             .option("checkpointLocation", _ckpt(out, f"avro_{service}")).partitionBy(*PARTITION_COLUMNS)
             .option("path", _root(out, f"avro/{service}")))
        queries.append(_trigger(w, available_now, interval).start())
    hour = F.when(F.col("outcome") == "valid", hour_start("tpep_pickup_datetime"))
    lines = read_ingested_stream(spark, out).select("delivery_id", "service", "outcome", hour.alias("hour_start"),
                                                    F.lit(1).cast("long").alias("lines"))
    w = (lines.mapInArrow(_count_lines, COUNT_TYPE).writeStream.format("parquet")
         .option("checkpointLocation", _ckpt(out, "counts")).option("path", _root(out, "counts")))
    queries.append(_trigger(w, available_now, interval).start())
    return queries


def start_ingest(spark: SparkSession, landing: str, out: str, interval: str = "1 minute") -> list[StreamingQuery]:
    """Start all queries, to run side by side until they are stopped."""
    return [start_deliveries_query(spark, landing, out, False, interval), start_lines_query(spark, out, False, interval),
            *start_downstream_queries(spark, out, False, interval)]


def run_ingest_once(spark: SparkSession, landing: str, out: str) -> None:
    """Process everything landed so far and stop (a scheduled or restarted run)."""
    start_deliveries_query(spark, landing, out).awaitTermination()
    start_lines_query(spark, out).awaitTermination()
    for q in start_downstream_queries(spark, out):
        q.awaitTermination()


def hourly_pickups(spark: SparkSession, out: str) -> DataFrame:
    """Current valid trip count per service and pickup hour."""
    counts = spark.read.schema(COUNT_TYPE).parquet(_root(out, "counts")).where("outcome = 'valid'")
    return counts.groupBy("service", "hour_start").agg(F.sum("lines").alias("trips"))


def ingested_trips(spark: SparkSession, out: str) -> DataFrame:
    """Valid trips appended by the stream, in published column order."""
    df = spark.read.schema(ingested_schema(spark)).parquet(_root(out, "ingested"))
    return df.filter(F.col("outcome") == "valid").select("service", *TRIP_COLUMN_NAMES, *PARTITION_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines of ingested deliveries with their reasons."""
    df = spark.read.schema(ingested_schema(spark)).parquet(_root(out, "ingested"))
    return df.filter(F.col("outcome") == "rejected").select("line_id", "source_file", "line_no", "reasons")


def file_audit(spark: SparkSession, out: str) -> DataFrame:
    """Every attempt seen by the stream: 'ingested', 'repeat' or 'incomplete', with line counts."""
    deliveries = spark.read.schema(JUDGED_TYPE).parquet(_root(out, "deliveries")).drop("lines_path")

    def lines(outcome: str):
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("lines"))), F.lit(0))
    counts = (spark.read.schema(COUNT_TYPE).parquet(_root(out, "counts")).groupBy("delivery_id")
              .agg(lines("valid").alias("valid_lines"), lines("rejected").alias("rejected_lines")))
    return deliveries.join(counts, "delivery_id", "left").fillna(0, ["valid_lines", "rejected_lines"])
