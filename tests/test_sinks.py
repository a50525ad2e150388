"""CSV sink round trip: what the merge writes reads back unchanged."""

import glob

from cabflow.session import work_dir
from cabflow.sinks.files import read_csv, write_csv


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values: quotes, backslashes, padding, commas, non-ASCII text and nulls.
    rows = [("a", 1, '"quoted, text"'), ("b", 2, "  padded  "), ("c", 3, "back\\slash"), ("d", 4, None),
            ("e", 5, "straße →")]
    schema = "k string, n int, s string"
    df = spark.createDataFrame(rows, schema)
    out = work_dir(spark, "test-csv-sink")
    write_csv(df, out, shards=2)
    parts = glob.glob(_local(out) + "/part-*.csv")
    assert parts and all(open(p, encoding="utf-8").readline().strip() == "k,n,s" for p in parts)
    back = sorted(read_csv(spark, out, df.schema).collect())
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])
