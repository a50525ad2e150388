"""Header binding, strict parsing and validation on hand-written landed lines.

All lines here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.operators.conform import conform, header_layouts
from cabflow.schemas import TRIP_COLUMNS, YELLOW_COLUMNS

YELLOW_HEADER = ",".join(n for n, _ in YELLOW_COLUMNS)
GOOD = "1,2024-01-07 23:18:13,2024-01-07 23:20:38,1,0.32,107,138,1,1,5.10,1.00,0.50,1.00,1.07,0.00,8.67"
LANDED = dt.datetime(2024, 2, 1, 0, 0)


def _lines(spark, rows, path="Yellow/yellow_tripdata_2024-01_00000.csv", delivery=1):
    data = [(delivery * 1000 + i, delivery, path, LANDED, i, line) for i, line in enumerate(rows, start=1)]
    return spark.createDataFrame(
        data, "line_id bigint, delivery_id bigint, source_file string, landed_at timestamp_ntz, line_no int, line string")


def _typed(spark, rows, **kw):
    lines = _lines(spark, rows, **kw)
    return conform(lines, header_layouts(lines)).orderBy("line_no").collect()


def test_good_line_types_every_column(spark):
    [r] = _typed(spark, [YELLOW_HEADER, GOOD])
    assert r["valid"] and r["reasons"] == [] and r["errors"] == []
    assert r["VendorID"] == 1 and r["Total_amount"] == 8.67
    assert r["tpep_pickup_datetime"] == dt.datetime(2024, 1, 7, 23, 18, 13)
    assert r["Trip_type"] is None


def test_header_bound_by_name_with_bom_case_padding_and_extra_columns(spark):
    names = [n for n, _ in YELLOW_COLUMNS]
    values = GOOD.split(",")
    order = list(reversed(range(len(names))))
    header = "\ufeff " + ",".join(names[i].upper() + "  " for i in order) + ",congestion_surcharge"
    line = ",".join(f" {values[i]} " for i in order) + ",2.50"
    [r] = _typed(spark, [header + "\r", line + "\r"])
    assert r["valid"], r["reasons"]
    assert r["VendorID"] == 1 and r["PULocationID"] == 107 and r["Fare_amount"] == 5.10


def test_malformed_line_gets_only_that_reason(spark):
    short = GOOD.rsplit(",", 1)[0]
    longer = GOOD + ",9"
    rows = _typed(spark, [YELLOW_HEADER, short, longer])
    assert [r["reasons"] for r in rows] == [["malformed"], ["malformed"]]
    assert all(r["VendorID"] is None and r["errors"] == [] for r in rows)


def test_strict_parsing_reasons_in_declared_order(spark):
    bad = GOOD.split(",")
    bad[0] = ""                      # empty VendorID
    bad[1] = "2024-02-30 08:15:00"   # no such day
    bad[9] = "$8.00"                 # currency sign
    bad[10] = "12..50"
    bad[3] = "1.0"                   # not an integer
    [r] = _typed(spark, [YELLOW_HEADER, ",".join(bad)])
    assert r["reasons"] == ["null:VendorID", "type:tpep_pickup_datetime", "type:Passenger_count",
                            "type:Fare_amount", "type:Extra"]
    assert r["errors"] == ["type:tpep_pickup_datetime", "type:Passenger_count", "type:Fare_amount", "type:Extra"]


def test_other_bad_shapes(spark):
    for field, value in [(1, "13/05/2024 10:00"), (9, "NA"), (9, "abc"), (9, "1e5"), (9, "NaN"), (5, "+-3")]:
        bad = GOOD.split(",")
        bad[field] = value
        [r] = _typed(spark, [YELLOW_HEADER, ",".join(bad)])
        assert not r["valid"], value


def test_signed_and_padded_numbers_parse(spark):
    ok = GOOD.split(",")
    ok[9], ok[15], ok[5] = " -5.10 ", ".5", "+107"
    [r] = _typed(spark, [YELLOW_HEADER, ",".join(ok)])
    assert r["valid"] and r["Fare_amount"] == -5.10 and r["Total_amount"] == 0.5 and r["PULocationID"] == 107


def test_blank_lines_and_header_only_file_give_no_rows(spark):
    assert _typed(spark, [YELLOW_HEADER, "", "\r"]) == []
    assert _typed(spark, [YELLOW_HEADER]) == []


def test_repeated_header_is_never_valid_and_repeats_are_kept(spark):
    rows = _typed(spark, [YELLOW_HEADER, GOOD, YELLOW_HEADER, GOOD])
    assert [r["valid"] for r in rows] == [True, False, True]
    assert "type:VendorID" in rows[1]["reasons"]


def test_quoted_comma_in_extra_column_is_split_like_the_source(spark):
    header = YELLOW_HEADER + ",store_and_fwd_flag"
    [r] = _typed(spark, [header, GOOD + ',"x, y"'])
    assert r["reasons"] == ["malformed"]


def test_green_requires_trip_type(spark):
    header = YELLOW_HEADER + ",Trip_type "
    rows = _typed(spark, [header, GOOD + ",1", GOOD + ","], path="Green/green_tripdata_2024-01_00000.csv")
    assert rows[0]["valid"] and rows[0]["Trip_type"] == 1
    assert rows[1]["reasons"] == ["null:Trip_type"]


def test_missing_required_column_is_rejected_as_null(spark):
    header = ",".join(n for n, _ in YELLOW_COLUMNS if n != "Extra")
    line = ",".join(v for i, v in enumerate(GOOD.split(",")) if i != 10)
    [r] = _typed(spark, [header, line])
    assert r["reasons"] == ["null:Extra"]


def test_valid_plus_rejected_equals_data_lines(spark, root):
    from cabflow.sources.landed import trip_lines
    lines = trip_lines(spark, root)
    typed = conform(lines, header_layouts(lines))
    counts = typed.groupBy("valid").count().collect()
    data = lines.filter((F.col("line_no") > 1) & (F.regexp_replace("line", r"\r\z", "") != "")).count()
    assert sum(r["count"] for r in counts) == data


def test_enforce_required_modes(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from cabflow.operators.conform import enforce_required

    lines = _lines(spark, [YELLOW_HEADER, GOOD, "x" + GOOD[1:], GOOD])
    typed = conform(lines, header_layouts(lines))
    valid, rejected = enforce_required(typed)
    assert (valid.count(), rejected.count()) == (2, 1)
    strict, _ = enforce_required(typed, on_error="fail")
    with pytest.raises((PySparkException, CapturedException)):
        strict.count()
    clean = typed.filter("valid")
    assert enforce_required(clean, on_error="fail")[0].count() == 2


def test_a_filter_on_valid_lines_does_not_parse_them_again(spark, capsys):
    lines = _lines(spark, [YELLOW_HEADER, GOOD])
    setting = "spark.sql.debug.maxToStringFields"
    spark.conf.set(setting, 1000)
    try:
        conform(lines, header_layouts(lines)).filter("valid").explain()
    finally:
        spark.conf.unset(setting)
    plan = capsys.readouterr().out
    assert 0 < plan.count("RLIKE") <= len(TRIP_COLUMNS)
