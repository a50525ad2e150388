"""Monthly source files: the URL list, and a distributed downloader.

``month_manifest`` expands services and a month range into one row per
monthly file (``<service>_tripdata_YYYY-MM.csv`` under a base URL) with its
landing path ``<Service>/<file name>``. ``fetch_files`` downloads the
requested URLs on the executors, a few per task, streaming each body into
the landing area (see ``cabflow.sources.landing``) line by line: the lines
go to a Parquet folder under a temporary name that is renamed when the body
is complete, then the attempt's manifest row is written. It returns one
status row per request: 'ok', 'size_mismatch' (fewer or more bytes than
announced), 'missing' (HTTP 404 or no such file) or 'error'.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.storage import filesystem
from cabflow.schemas import SERVICE_COLUMNS

DEFAULT_TIMEOUT_S = 1000
READ_CHUNK = 1 << 20
LINE_BATCH = 65_536
# Line ids are unique across downloads: delivery id times this, plus the line number,
# which is a 32-bit integer and so never reaches the next download's ids.
LINE_ID_STRIDE = 1 << 31

STATUS_TYPE = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("expected_bytes", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("status", T.StringType()),
])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def month_manifest(spark: SparkSession, services, first: tuple[int, int], last: tuple[int, int],
                   base_url: str) -> DataFrame:
    """One row per service and month in ``first..last`` (inclusive):
    ``service, year, month, url, source_file``."""
    for s in services:
        if s not in SERVICE_COLUMNS:
            raise ValueError(f"unknown service {s!r}")
    if tuple(first) > tuple(last):
        raise ValueError(f"reversed month range {first}..{last}")
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    start = F.make_date(F.lit(first[0]), F.lit(first[1]), F.lit(1))
    end = F.make_date(F.lit(last[0]), F.lit(last[1]), F.lit(1))
    months = svc.select("service", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("d"))
    name = F.format_string("%s_tripdata_%04d-%02d.csv", F.lower("service"), F.year("d"), F.month("d"))
    return months.select("service", F.year("d").alias("year"), F.month("d").alias("month"),
                         F.concat_ws("/", F.lit(base_url.rstrip("/")), name).alias("url"),
                         F.concat_ws("/", F.col("service"), name).alias("source_file"))


def _first_line_id(delivery_id: int) -> int:
    """Where the line ids of a download begin.

    Delivery ids beyond 32 bits leave no room for a line number in a 64-bit id; their
    downloads begin at a place among the negative ids that depends on a hash, so that
    two of them practically never overlap.
    """
    if -(1 << 32) <= delivery_id < 1 << 32:
        return delivery_id * LINE_ID_STRIDE
    place = int.from_bytes(hashlib.blake2b(str(delivery_id).encode(), digest_size=8).digest())
    return place % ((1 << 63) - LINE_ID_STRIDE) - (1 << 63)


def _fetch(landing: str, timeout_s: int):
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import http.client
        import urllib.error
        import urllib.request

        import pyarrow as pa
        import pyarrow.fs
        import pyarrow.parquet as pq

        fs, base = filesystem(landing)
        line_schema = pa.schema([("line_id", pa.int64()), ("source_file", pa.string()),
                                 ("landed_at", pa.timestamp("us")), ("line_no", pa.int32()), ("line", pa.string())])
        manifest_schema = pa.schema([("service", pa.string()), ("source_file", pa.string()), ("url", pa.string()),
                                     ("requested_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                                     ("http_status", pa.int32()), ("content_length", pa.int64()),
                                     ("received_bytes", pa.int64()), ("lines_path", pa.string())])
        for req in batches:
            out = []
            for r in req.itertuples(index=False):
                did, requested = int(r.delivery_id), dt.datetime.now()
                first_id = _first_line_id(did)
                status, code, expected, received, nlines, lines_path, tmp = "error", None, None, None, None, None, None
                try:
                    with urllib.request.urlopen(r.url, timeout=timeout_s) as resp:
                        code = getattr(resp, "status", None) or 200
                        cl = resp.headers.get("Content-Length")
                        expected = int(cl) if cl is not None else None
                        run = uuid.uuid4().hex[:12]
                        folder = f"delivery_id={did}"
                        tmp = f"{base.rstrip('/')}/lines/_incoming-{did}-{run}"
                        fs.create_dir(tmp, recursive=True)
                        landed_at = None
                        received, nlines, pending, buf = 0, 0, [], b""
                        writer = pq.ParquetWriter(fs.open_output_stream(f"{tmp}/part-00000.parquet"), line_schema)

                        def flush(rows):
                            if rows:
                                writer.write_table(pa.Table.from_pylist(rows, schema=line_schema))

                        while True:
                            chunk = resp.read(READ_CHUNK)
                            if not chunk:
                                break
                            received += len(chunk)
                            buf += chunk
                            *complete, buf = buf.split(b"\n")
                            for raw in complete:
                                nlines += 1
                                pending.append({"line_id": first_id + nlines, "source_file": r.source_file,
                                                "landed_at": None, "line_no": nlines,
                                                "line": raw.decode("utf-8", errors="replace")})
                            if len(pending) >= LINE_BATCH:
                                flush(pending)
                                pending = []
                        if buf:
                            nlines += 1
                            pending.append({"line_id": first_id + nlines, "source_file": r.source_file,
                                            "landed_at": None, "line_no": nlines, "line": buf.decode("utf-8", errors="replace")})
                        flush(pending)
                        writer.close()
                        landed_at = dt.datetime.now()
                        if fs.get_file_info(f"{base.rstrip('/')}/lines/{folder}").type != pa.fs.FileType.NotFound:
                            # An earlier try landed there and stays; the manifest names this one's folder.
                            folder = f"{folder}-{run}"
                        fs.move(tmp, f"{base.rstrip('/')}/lines/{folder}")
                        lines_path = f"{landing.rstrip('/')}/lines/{folder}"
                        status = "ok" if expected is None or expected == received else "size_mismatch"
                except urllib.error.HTTPError as e:
                    code, status = e.code, ("missing" if e.code == 404 else "error")
                except urllib.error.URLError as e:
                    missing = isinstance(e.reason, FileNotFoundError) or "No such file" in str(e.reason)
                    code, status = (404, "missing") if missing else (None, "error")
                except FileNotFoundError:
                    code, status = 404, "missing"
                except (OSError, http.client.HTTPException):
                    # The connection broke or timed out: give up this file, keep the others.
                    status, received, nlines = "error", None, None
                    if tmp and fs.get_file_info(tmp).type != pa.fs.FileType.NotFound:
                        fs.delete_dir(tmp)
                manifest = pa.Table.from_pylist([{
                    "service": r.service, "source_file": r.source_file, "url": r.url, "requested_at": requested,
                    "landed_at": landed_at if lines_path else None, "http_status": code, "content_length": expected,
                    "received_bytes": received if lines_path else None, "lines_path": lines_path}], schema=manifest_schema)
                mdir = f"{base.rstrip('/')}/manifests/delivery_id={did}"
                fs.create_dir(mdir, recursive=True)
                pq.write_table(manifest, fs.open_output_stream(f"{mdir}/part-00000.parquet"))
                out.append((did, r.service, r.source_file, r.url, code, expected, received, nlines, status))
            yield pd.DataFrame(out, columns=[f.name for f in STATUS_TYPE.fields])

    return fetch_partition


def fetch_files(requests: DataFrame, landing: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                parallelism: int | None = None) -> DataFrame:
    """Download ``requests(delivery_id, service, source_file, url)`` into ``landing``.

    Lazy: downloads happen when the returned status table is computed, so
    materialise it once (write or cache it) and read the result from there.
    """
    n = parallelism or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reqs = requests.select("delivery_id", "service", "source_file", "url").repartition(n, "url")
    return reqs.mapInPandas(_fetch(landing, timeout_s), STATUS_TYPE)
