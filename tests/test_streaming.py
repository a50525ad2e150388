"""Streaming ingest over a landing area built from made-up downloads."""

import datetime as dt
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.schemas import GREEN_COLUMNS, YELLOW_COLUMNS
from cabflow.session import work_dir
from cabflow.sources.landed import delivery_sizes
from cabflow.sources.landing import land_lines, land_manifest
from cabflow.streaming import compact
from cabflow.streaming.ingest import (_row_groups, file_audit, hourly_pickups, ingested_trips, quarantined_lines, run_ingest_once,
                                      start_ingest)

YH = ",".join(n for n, _ in YELLOW_COLUMNS) + "\r"
GH = ",".join(n for n, _ in GREEN_COLUMNS)
ROW = "1,2024-01-07 23:18:13,2024-01-07 23:20:38,1,0.32,107,138,1,1,5.10,1.00,0.50,1.00,1.07,0.00,8.67"
BAD = "x" + ROW[1:]
LINES_DDL = "line_id bigint, source_file string, landed_at timestamp_ntz, line_no int, line string"
MANIFEST_DDL = ("delivery_id bigint, service string, source_file string, url string, requested_at timestamp_ntz, "
                "landed_at timestamp_ntz, http_status int, content_length bigint, received_bytes bigint, lines_path string")
YF, GF = "Yellow/yellow_tripdata_2024-01_00000.csv", "Green/green_tripdata_2024-01_00000.csv"


def _land(spark, landing, did, service, path, status, lines, short_by=0, hour=None):
    t = dt.datetime(2024, 2, 1) + dt.timedelta(hours=hour or did)
    lines_path, received, announced = None, None, None
    if lines is not None:
        df = spark.createDataFrame([(did * 100 + i, path, t, i, x) for i, x in enumerate(lines, 1)], LINES_DDL)
        lines_path = land_lines(df, landing, did)
        received = delivery_sizes(df.withColumn("delivery_id", df["line_id"] * 0)).first()["bytes"]
        announced = received + short_by
    row = (did, service, path, f"https://example.invalid/{path}", t, t if lines else None, status, announced,
           received, lines_path)
    land_manifest(spark.createDataFrame([row], MANIFEST_DDL), landing, did)
    time.sleep(0.05)


def test_first_complete_delivery_is_ingested_once_across_restarts(spark):
    landing, out = work_dir(spark, "test-landing"), work_dir(spark, "test-stream")
    # Made-up downloads: a failure, a complete file with one bad line, a repeat with other lines.
    _land(spark, landing, 1, "Yellow", YF, 503, None)
    _land(spark, landing, 2, "Yellow", YF, 200, [YH, ROW + "\r", BAD + "\r", "\r"])
    _land(spark, landing, 3, "Yellow", YF, 200, [YH, ROW, ROW, ROW])
    run_ingest_once(spark, landing, out)
    assert ingested_trips(spark, out).count() == 1
    # After a restart: a truncated download, then the complete one.
    _land(spark, landing, 4, "Green", GF, 200, [GH, ROW + ",1"], short_by=7)
    _land(spark, landing, 5, "Green", GF, 200, [GH, ROW + ",1", ROW + ",2", ROW + ","])
    run_ingest_once(spark, landing, out)
    run_ingest_once(spark, landing, out)

    trips = ingested_trips(spark, out).collect()
    assert sorted((r["service"], r["Trip_type"]) for r in trips) == [("Green", 1), ("Green", 2), ("Yellow", None)]
    assert all((r["source_year"], r["source_month"]) == (2024, 1) for r in trips)
    q = {(r["source_file"], r["line_no"]): r["reasons"] for r in quarantined_lines(spark, out).collect()}
    assert q == {(YF, 3): ["type:VendorID"], (GF, 4): ["null:Trip_type"]}
    audit = {r["delivery_id"]: (r["outcome"], r["valid_lines"], r["rejected_lines"]) for r in file_audit(spark, out).collect()}
    assert audit == {1: ("incomplete", 0, 0), 2: ("ingested", 1, 1), 3: ("repeat", 0, 0),
                     4: ("incomplete", 0, 0), 5: ("ingested", 2, 1)}
    hourly = {(r["service"], r["hour_start"]): r["trips"] for r in hourly_pickups(spark, out).collect()}
    assert hourly == {("Yellow", dt.datetime(2024, 1, 7, 23)): 1, ("Green", dt.datetime(2024, 1, 7, 23)): 2}
    avro = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(out + "/avro/Green")
    assert avro.count() == 2


def test_the_earliest_of_several_complete_deliveries_wins_while_the_stream_runs(spark):
    landing, out = work_dir(spark, "test-landing"), work_dir(spark, "test-stream")
    # Made-up downloads of one path: the manifest that is written last landed first.
    _land(spark, landing, 1, "Yellow", YF, 200, [YH, ROW, ROW], hour=9)
    _land(spark, landing, 2, "Yellow", YF, 200, [YH, ROW, BAD, BAD], hour=3)
    queries = start_ingest(spark, landing, out, interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        audit = {r["delivery_id"]: (r["outcome"], r["valid_lines"], r["rejected_lines"]) for r in file_audit(spark, out).collect()}
        assert audit == {1: ("repeat", 0, 0), 2: ("ingested", 1, 2)}
        _land(spark, landing, 3, "Green", GF, 200, [GH, ROW + ",1"])
        for q in queries:
            q.processAllAvailable()
        assert {r["service"]: r["trips"] for r in hourly_pickups(spark, out).collect()} == {"Yellow": 1, "Green": 1}
    finally:
        for q in queries:
            q.stop()


def test_compaction_loses_and_doubles_no_trip(spark, monkeypatch):
    """Made-up downloads, merged twice with an interrupted run in between."""
    landing, out = work_dir(spark, "test-landing"), work_dir(spark, "test-compact")
    for k in range(3):
        _land(spark, landing, k + 1, "Yellow", YF.replace("00000", f"0000{k}"), 200, [YH, ROW, ROW, BAD])
        run_ingest_once(spark, landing, out)

    def trips():
        rows = {fmt: compact.compacted_trips(spark, out, fmt).groupBy("service").count().collect() for fmt in ("parquet", "avro")}
        assert sorted(rows["parquet"]) == sorted(rows["avro"])
        return {r["service"]: r["count"] for r in rows["parquet"]}

    def months():
        return {(r["service"], r["format"]): (r["rows"], r["files_before"], r["files_after"]) for r in compact.compacted_months(spark, out).collect()}
    assert trips() == {"Yellow": 6}
    compact.compact(spark, out)
    held = ingested_trips(spark, out).select(F.input_file_name()).distinct().count()
    assert months() == {("Yellow", "parquet"): (6, held, 1), ("Yellow", "avro"): (6, held, 1)} and trips() == {"Yellow": 6} and held > 1
    _land(spark, landing, 4, "Yellow", YF.replace("00000", "00009"), 200, [YH, ROW])
    _land(spark, landing, 5, "Green", GF, 200, [GH, ROW + ",1"])
    run_ingest_once(spark, landing, out)
    before = months()
    with monkeypatch.context() as broken:
        broken.setattr(compact, "write_parquet", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact.compact(spark, out)
    assert months() == before and trips() == {"Yellow": 7, "Green": 1}
    for _ in range(2):
        compact.compact(spark, out)
        assert months() == {("Yellow", "parquet"): (7, 2, 1), ("Yellow", "avro"): (7, 2, 1), ("Green", "parquet"): (1, 1, 1), ("Green", "avro"): (1, 1, 1)}
        assert trips() == {"Yellow": 7, "Green": 1}


def test_a_large_delivery_is_read_in_pieces(tmp_path):
    lines = pa.table({"line_no": range(1, 11), "line": [f"line {n}" for n in range(1, 11)]})
    pq.write_table(lines, tmp_path / "part-0.parquet", row_group_size=4)
    delivery = pd.DataFrame({"delivery_id": [1], "source_file": [YF], "lines_path": [str(tmp_path)], "outcome": ["ingested"]})
    [pieces] = _row_groups(iter([delivery]))
    assert pieces["row_group"].tolist() == [0, 1, 2]
    assert set(pieces["header"]) == {"line 1"}
