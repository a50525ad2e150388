"""Reading landed CSV files from storage into the line layout."""

import os

from cabflow.operators.conform import conform, header_layouts
from cabflow.schemas import YELLOW_COLUMNS
from cabflow.session import work_dir
from cabflow.sources.csv_files import list_files, scan_lines

HEADER = ",".join(n for n, _ in YELLOW_COLUMNS)
ROW = "1,2024-01-07 23:18:13,2024-01-07 23:20:38,1,0.32,107,138,1,1,5.10,1.00,0.50,1.00,1.07,0.00,8.67"


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def test_files_scan_into_numbered_lines(spark):
    base = work_dir(spark, "test-csv")
    folder = os.path.join(_local(base), "Yellow")
    os.makedirs(folder)
    # Made-up landed files: CRLF endings, a blank line, a non-ASCII junk line and many rows.
    a = (HEADER + "\r\n" + ROW + "\r\n\r\nstraße,x\r\n").encode("utf-8")
    b = (HEADER + "\n" + "\n".join([ROW] * 5000) + "\n").encode("utf-8")
    with open(os.path.join(folder, "yellow_tripdata_2024-01_00000.csv"), "wb") as f:
        f.write(a)
    with open(os.path.join(folder, "yellow_tripdata_2024-02_00000.csv"), "wb") as f:
        f.write(b)
    inv = {r["source_file"]: r for r in list_files(spark, base, "Yellow").collect()}
    assert inv["Yellow/yellow_tripdata_2024-01_00000.csv"]["bytes"] == len(a)
    assert inv["Yellow/yellow_tripdata_2024-02_00000.csv"]["month"] == 2
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several splits per file
    try:
        lines = scan_lines(spark, [base + "/Yellow"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in lines:
        by_file.setdefault(r["source_file"], []).append(r)
    fa = sorted(by_file["Yellow/yellow_tripdata_2024-01_00000.csv"], key=lambda r: r["line_no"])
    assert [r["line"] for r in fa] == [HEADER + "\r", ROW + "\r", "\r", "straße,x\r"]
    assert sum(len(r["line"].encode("utf-8")) + 1 for r in fa) == len(a)
    fb = sorted(by_file["Yellow/yellow_tripdata_2024-02_00000.csv"], key=lambda r: r["line_no"])
    assert [r["line_no"] for r in fb] == list(range(1, 5002)) and fb[0]["line"] == HEADER
    df = scan_lines(spark, [base + "/Yellow"])
    typed = conform(df, header_layouts(df))
    assert typed.filter("valid").count() == 5001 and typed.filter("not valid").count() == 1


def test_merge_files_binds_reordered_headers(spark):
    from cabflow.sources.csv_files import merge_files

    base = work_dir(spark, "test-merge")
    folder = os.path.join(_local(base), "Yellow")
    os.makedirs(folder)
    names = HEADER.split(",")
    values = ROW.split(",")
    order = list(reversed(range(len(names))))
    # Made-up files: the second month lists its columns in reverse with lower-case names.
    with open(os.path.join(folder, "yellow_tripdata_2024-01.csv"), "w") as f:
        f.write(HEADER + "\n" + ROW + "\n")
    with open(os.path.join(folder, "yellow_tripdata_2024-02.csv"), "w") as f:
        f.write(",".join(names[i].lower() for i in order) + "\n" + ",".join(values[i] for i in order) + "\n")
    rows = merge_files(spark, [base + "/Yellow"]).collect()
    assert len(rows) == 2
    assert all(r["PULocationID"] == "107" and r["Total_amount"] == "8.67" and not r["malformed"] for r in rows)
