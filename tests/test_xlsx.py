"""Workbook export: row limits, escaping, nulls and a full read-back."""

import datetime as dt
import glob
import xml.etree.ElementTree as ET
import zipfile

from cabflow.plans.publishing import export_xlsx_shards
from cabflow.session import work_dir
from cabflow.sinks.xlsx import export_xlsx

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _read(path):
    with zipfile.ZipFile(_local(path)) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    rows = []
    for row in root.find(NS + "sheetData").findall(NS + "row"):
        cells = []
        for c in row.findall(NS + "c"):
            v = c.find(NS + "v")
            cells.append(v.text if v is not None else ("".join(c.itertext()) if len(c) else None))
        rows.append(cells)
    return rows


def test_small_limit_escaping_and_nulls(spark):
    # Made-up rows with text that needs escaping and a null in every kind of column.
    rows = [("a", i, float(i) / 4, dt.datetime(2024, 3, 10, 2, 30, i % 60), f"<&> {i} \x01")
            for i in range(7)] + [("b", None, None, None, None)]
    df = spark.createDataFrame(rows, "service string, n int, x double, ts timestamp_ntz, s string").repartition(2)
    out = work_dir(spark, "test-xlsx")
    manifest = export_xlsx(df, out, "service", max_rows=3).collect()
    assert sum(r["rows"] for r in manifest) == 8
    assert all(1 <= r["rows"] <= 3 for r in manifest)
    assert len({r["workbook"] for r in manifest}) == len(manifest)
    seen = []
    for r in manifest:
        sheet = _read(r["workbook"])
        assert sheet[0] == ["service", "n", "x", "ts", "s"]
        assert len(sheet) - 1 == r["rows"]
        assert {row[0] for row in sheet[1:]} == {r["service"]}
        seen += sheet[1:]
    a = sorted(x for x in seen if x[0] == "a")
    assert a[0][1:] == ["0", "0.0", "2024-03-10 02:30:00", "<&> 0 "]
    assert [x for x in seen if x[0] == "b"] == [["b", None, None, None, None]]


def test_export_all_trips(spark, small_root):
    out = work_dir(spark, "test-xlsx-trips")
    m = export_xlsx_shards(spark, small_root, out, max_rows=1000).collect()
    from cabflow.sources.tables import trips
    counts = {r["service"]: r["count"] for r in trips(spark, small_root).groupBy("service").count().collect()}
    for svc, n in counts.items():
        assert sum(r["rows"] for r in m if r["service"] == svc) == n
    total = 0
    for r in m:
        total += len(_read(r["workbook"])) - 1
    assert total == sum(counts.values())
    assert not glob.glob(_local(out) + "/xlsx/*/.*.tmp")
