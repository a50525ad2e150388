"""Monthly URL lists and the distributed downloader, over file:// URLs."""

import os

import pyarrow.dataset as ds
import pytest

from cabflow.session import work_dir
from cabflow.sources.download import fetch_files, month_manifest


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def test_month_manifest_formats_months_across_a_year_boundary(spark):
    rows = month_manifest(spark, ["Yellow", "Green"], (2019, 9), (2020, 2), "https://example.invalid/trip-data/").collect()
    yellow = sorted((r["year"], r["month"], r["url"], r["source_file"]) for r in rows if r["service"] == "Yellow")
    assert len(rows) == 12 and len(yellow) == 6
    assert yellow[0] == (2019, 9, "https://example.invalid/trip-data/yellow_tripdata_2019-09.csv",
                         "Yellow/yellow_tripdata_2019-09.csv")
    assert yellow[1][2].endswith("2019-10.csv") and yellow[-1][2].endswith("2020-02.csv")
    with pytest.raises(ValueError):
        month_manifest(spark, ["Blue"], (2019, 1), (2019, 2), "x")
    with pytest.raises(ValueError):
        month_manifest(spark, ["Yellow"], (2020, 2), (2019, 2), "x")


def test_fetch_lands_lines_and_manifests(spark):
    server, landing = _local(work_dir(spark, "test-server")), work_dir(spark, "test-download")
    os.makedirs(server)
    # Made-up file content with CRLF endings and no final newline.
    body = "VendorID,x\r\n1,straße\r\n2,b"
    with open(os.path.join(server, "yellow_tripdata_2024-01.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(body)
    reqs = spark.createDataFrame(
        [(1, "Yellow", "Yellow/yellow_tripdata_2024-01.csv", f"file://{server}/yellow_tripdata_2024-01.csv"),
         (2, "Yellow", "Yellow/yellow_tripdata_2024-02.csv", f"file://{server}/yellow_tripdata_2024-02.csv")],
        "delivery_id bigint, service string, source_file string, url string")
    status = {r["delivery_id"]: r for r in fetch_files(reqs, landing).collect()}
    assert status[1]["status"] == "ok" and status[1]["bytes"] == len(body.encode("utf-8")) == status[1]["expected_bytes"]
    assert status[1]["lines"] == 3
    assert status[2]["status"] == "missing" and status[2]["http_status"] == 404
    lines = ds.dataset(_local(landing) + "/lines/delivery_id=1", format="parquet").to_table().to_pylist()
    assert [x["line"] for x in sorted(lines, key=lambda x: x["line_no"])] == ["VendorID,x\r", "1,straße\r", "2,b"]
    manifests = spark.read.parquet(landing + "/manifests").collect()
    by = {r["delivery_id"]: r for r in manifests}
    assert by[1]["received_bytes"] == len(body.encode("utf-8")) and by[1]["lines_path"]
    assert by[2]["received_bytes"] is None and by[2]["lines_path"] is None


def test_a_broken_connection_leaves_the_other_files(spark, tmp_path):
    """The second of three made-up responses times out in mid-body."""
    import urllib.request

    class Response:
        status, headers = 200, {"Content-Length": "6"}

        def __init__(self, url):
            self.parts = [b"a\nb", b"\nc\n"] if "bad" not in url else [b"a\n", None]

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def read(self, size):
            part = self.parts.pop(0) if self.parts else b""
            if part is None:
                raise TimeoutError("timed out")
            return part

    import pandas as pd

    from cabflow.sources import download
    original = urllib.request.urlopen
    urllib.request.urlopen = lambda url, timeout: Response(url)
    try:
        requests = pd.DataFrame({"delivery_id": [1, 2, 3], "service": "Yellow", "source_file": ["a", "b", "c"], "url": ["x://1", "x://bad", "x://3"]})
        [status] = download._fetch(str(tmp_path), 1)(iter([requests]))
    finally:
        urllib.request.urlopen = original
    assert status["status"].tolist() == ["ok", "error", "ok"]
    assert sorted(p.name for p in (tmp_path / "lines").iterdir()) == ["delivery_id=1", "delivery_id=3"]


def test_large_delivery_ids_land_with_distinct_line_ids(spark, tmp_path):
    """Made-up ids around the largest that leave room for line numbers, and at both ends of 64 bits."""
    (tmp_path / "a.csv").write_text("x\n1\n2\n")
    ids = [0, 1, (1 << 32) - 1, 1 << 32, 10**10, (1 << 40) + 1, (1 << 63) - 1, -(1 << 63)]
    requests = spark.createDataFrame([(k, "Yellow", "Yellow/a.csv", f"file://{tmp_path}/a.csv") for k in ids],
                                     "delivery_id bigint, service string, source_file string, url string")
    landing = work_dir(spark, "test-large-ids")
    assert {(r["delivery_id"], r["status"], r["lines"]) for r in fetch_files(requests, landing).collect()} == {(k, "ok", 3) for k in ids}
    line_ids = [r["line_id"] for r in spark.read.parquet(landing + "/lines").collect()]
    assert len(line_ids) == len(set(line_ids)) == 3 * len(ids)
