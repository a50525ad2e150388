"""Publishing: reruns, backfills, file formats and the 16-column required shape."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabflow.operators.publish import read_published
from cabflow.plans import publishing
from cabflow.session import work_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


def test_publish_rerun_changes_nothing(spark, small_root):
    out = work_dir(spark, "test-publish")
    first = _sorted(publishing.publish_trip_formats(spark, small_root, out))
    data = _sorted(read_published(spark, out, "parquet"))
    second = _sorted(publishing.publish_trip_formats(spark, small_root, out))
    assert first == second
    assert _sorted(read_published(spark, out, "parquet")) == data
    by = {(r["service"], r["source_year"], r["source_month"], r["format"]): r["rows"] for r in first}
    for (svc, y, m, fmt), n in by.items():
        assert by[(svc, y, m, "avro" if fmt == "parquet" else "parquet")] == n


def test_backfill_loads_only_unpublished_months_unless_replacing(spark, small_root):
    out = work_dir(spark, "test-backfill")
    loaded = publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 2))
    assert {(r["service"], r["source_month"]) for r in loaded.collect()} == {
        (s, m) for s in ("Yellow", "Green") for m in (1, 2)}
    jan_feb = _sorted(read_published(spark, out, "parquet"))
    loaded = publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 3))
    assert {(r["service"], r["source_month"]) for r in loaded.collect()} == {("Yellow", 3), ("Green", 3)}
    loaded = publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 3))
    assert loaded.count() == 0
    after = read_published(spark, out, "parquet")
    assert _sorted(after.filter(F.col("source_month") <= 2)) == jan_feb
    after_rows = _sorted(after)
    publishing.backfill(spark, small_root, out, first=(2024, 3), last=(2024, 3), replace=True)
    assert _sorted(read_published(spark, out, "parquet")) == after_rows


def test_output_files_are_parquet_and_avro(spark, small_root):
    out = work_dir(spark, "test-formats")
    publishing.publish_trip_formats(spark, small_root, out)
    pq_files = glob.glob(_local(out) + "/parquet/Yellow/source_year=*/source_month=*/*.parquet")
    avro_files = glob.glob(_local(out) + "/avro/Green/source_year=*/source_month=*/*.avro")
    assert pq_files and avro_files
    with open(pq_files[0], "rb") as f:
        assert f.read(4) == b"PAR1"
    with open(avro_files[0], "rb") as f:
        assert f.read(4) == b"Obj\x01"
    yellow_cols = pq.read_schema(pq_files[0]).names
    assert "Trip_type" not in yellow_cols and "Passenger_count" in yellow_cols
    assert os.path.isdir(_local(out) + "/quarantine")


def test_reference_shape_is_required_single_precision(spark, small_root):
    out = work_dir(spark, "test-reference")
    df = publishing.reference_schema_parquet(spark, small_root, out)
    files = glob.glob(_local(out) + "/parquet/Yellow/*.parquet")
    schema = pq.read_schema(files[0])
    assert len(schema) == 16 and not any(f.nullable for f in schema)
    assert str(schema.field("Fare_amount").type) == "float"
    assert df.count() > 0


def test_backfill_loads_what_one_format_lacks(spark, small_root):
    out = work_dir(spark, "test-backfill-format")
    publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 2), formats=("parquet",))
    publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 2))
    counts = {tuple(r)[:4]: r["rows"] for r in publishing.published_counts(spark, out).collect()}
    assert len(counts) == 8
    assert all(counts[(s, "avro", y, m)] == n for (s, _, y, m), n in counts.items())


def test_reloading_a_month_without_valid_lines_empties_it(spark, small_root, monkeypatch):
    out = work_dir(spark, "test-backfill-empty")
    publishing.backfill(spark, small_root, out, first=(2024, 1), last=(2024, 3))
    whole = publishing.validated_lines
    monkeypatch.setattr(publishing, "validated_lines", lambda *a: whole(*a).where("source_month != 2"))
    publishing.backfill(spark, small_root, out, first=(2024, 2), last=(2024, 3), replace=True)
    for fmt in publishing.FORMATS:
        assert {r[0] for r in read_published(spark, out, fmt).select("source_month").distinct().collect()} == {1, 3}


def test_inventory_matches_the_files(spark, small_root):
    out = work_dir(spark, "test-inventory")
    rows = publishing.published_month_inventory(spark, small_root, out).collect()
    counts = {tuple(r)[:4]: r["rows"] for r in publishing.published_counts(spark, out).collect()}
    assert {(r["service"], r["format"], r["source_year"], r["source_month"]): r["rows"] for r in rows} == counts
    for r in rows:
        files = glob.glob(f"{_local(out)}/{r['format']}/{r['service']}/source_year={r['source_year']}/source_month={r['source_month']}/part-*")
        assert (len(files), sum(map(os.path.getsize, files))) == (r["files"], r["bytes"])
