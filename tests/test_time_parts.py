"""Wall-clock time parts do not depend on the session time zone."""

import datetime as dt

import pytest

from cabflow.functions.timeparts import day_name_of, dow_of, hour_of, hour_start, time_of_day, week_ending

# Calendar edges: year boundary, week edges, leap day, New York's skipped and repeated hours.
EDGES = [
    (dt.datetime(2019, 12, 31, 23, 59, 59), 23, 2, dt.date(2020, 1, 5)),
    (dt.datetime(2020, 1, 5, 23, 59, 59), 23, 7, dt.date(2020, 1, 5)),
    (dt.datetime(2020, 1, 6, 0, 0, 0), 0, 1, dt.date(2020, 1, 12)),
    (dt.datetime(2020, 2, 29, 12, 0, 0), 12, 6, dt.date(2020, 3, 1)),
    (dt.datetime(2020, 3, 8, 2, 30, 0), 2, 7, dt.date(2020, 3, 8)),
    (dt.datetime(2020, 11, 1, 1, 30, 0), 1, 7, dt.date(2020, 11, 1)),
    (None, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_calendar_edges(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e[0],) for e in EDGES], "ts timestamp_ntz")
        rows = df.select("ts", hour_of("ts").alias("h"), dow_of("ts").alias("d"), week_ending("ts").alias("w"),
                         time_of_day("ts").alias("t"), day_name_of("ts").alias("n"),
                         hour_start("ts").alias("hs")).collect()
        for r, (ts, h, d, w) in zip(rows, EDGES):
            assert (r["h"], r["d"], r["w"]) == (h, d, w)
            if ts is None:
                assert r["t"] is None and r["n"] is None and r["hs"] is None
            else:
                assert r["t"] == ts.strftime("%H:%M:%S")
                assert r["n"] == ts.strftime("%A")
                assert r["hs"] == ts.replace(minute=0, second=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reports_identical_under_utc(spark, small_root):
    from cabflow.plans.time_reports import trips_by_weekday_hour, trips_with_time_parts
    old = spark.conf.get("spark.sql.session.timeZone")
    a = sorted(trips_by_weekday_hour(spark, small_root).collect())
    b = sorted(trips_with_time_parts(spark, small_root).collect())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        assert sorted(trips_by_weekday_hour(spark, small_root).collect()) == a
        assert sorted(trips_with_time_parts(spark, small_root).collect()) == b
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_durations_ignore_clock_changes(spark):
    import datetime as dt
    from cabflow.functions.timeparts import micros_between
    starts = [dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 11, 3, 0, 30), dt.datetime(1970, 1, 1), dt.datetime(2024, 3, 10, 3)]
    ends = [dt.datetime(2024, 3, 10, 2, 30, 0, 1), dt.datetime(2024, 11, 3, 2, 30), dt.datetime(2088, 7, 1, 5, 0, 0, 999_999), dt.datetime(2024, 3, 10, 1)]
    rows = spark.createDataFrame([*zip(starts, ends), (None, ends[0])], "a timestamp_ntz, b timestamp_ntz").select(micros_between("a", "b"))
    assert [r[0] for r in rows.collect()] == [(b - a) // dt.timedelta(microseconds=1) for a, b in zip(starts, ends)] + [None]
