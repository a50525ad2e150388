"""The landing area: where downloads arrive, as the streaming ingest reads them.

Layout under a landing root::

    <landing>/lines/delivery_id=<id>/part-*.parquet       the lines of one landed download
    <landing>/manifests/delivery_id=<id>/part-*.parquet   one row per download attempt

A download is landed in two steps: its lines first, then its manifest row,
so a manifest that names a lines folder is never ahead of its data. Failed
attempts land a manifest only. The manifest records what the downloader
knows when it finishes: the HTTP answer, the announced size and the bytes
it received (each line's UTF-8 bytes plus its terminator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_TYPE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
])

MANIFEST_TYPE = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("received_bytes", T.LongType()),
    T.StructField("lines_path", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
])

_MANIFEST_COLUMNS = [f.name for f in MANIFEST_TYPE.fields]


def lines_root(landing: str) -> str:
    return f"{landing.rstrip('/')}/lines"


def manifests_root(landing: str) -> str:
    return f"{landing.rstrip('/')}/manifests"


def lines_path(landing: str, delivery_id: int) -> str:
    return f"{lines_root(landing)}/delivery_id={delivery_id}"


def land_lines(lines: DataFrame, landing: str, delivery_id: int) -> str:
    """Write one download's lines (``line_id, source_file, landed_at, line_no, line``)."""
    path = lines_path(landing, delivery_id)
    lines.select(*[f.name for f in LINES_TYPE.fields if f.name != "delivery_id"]).write.mode("overwrite").parquet(path)
    return path


def land_manifest(manifest: DataFrame, landing: str, delivery_id: int) -> None:
    """Write one download attempt's manifest row; this publishes the attempt."""
    cols = [F.col(c).cast(t.dataType) if c in manifest.columns else F.lit(None).cast(t.dataType).alias(c)
            for c, t in zip(_MANIFEST_COLUMNS, MANIFEST_TYPE.fields)]
    (manifest.select(*cols).drop("delivery_id").coalesce(1)
     .write.mode("overwrite").parquet(f"{manifests_root(landing)}/delivery_id={delivery_id}"))


def attempt_complete() -> F.Column:
    """A landed attempt is complete when it answered 200 and every announced byte arrived."""
    return (F.col("http_status") == 200) & F.coalesce(F.col("received_bytes") == F.col("content_length"), F.lit(False))
