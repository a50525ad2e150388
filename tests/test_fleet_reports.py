"""Occupied cabs and zone demand, on small made-up tables with stated answers and on whole ones."""

import datetime as dt

from cabflow.operators.weather import clean_weather
from cabflow.plans import fleet_reports
from cabflow.sinks.files import AVRO_FORMAT
from tests.oracle import assert_matches_sql, duck, duck_types, spark_types


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def test_cabs_in_overlapping_touching_and_long_trips(spark):
    rows = [("yellow", at(10, 1, 30), at(10, 1, 45)), ("yellow", at(10, 1, 45), at(10, 2)),  # the first ends as the second begins
            ("yellow", at(10, 1, 50), at(10, 5, 30)), ("yellow", at(10, 1, 50), at(10, 1, 50)), ("yellow", at(10, 4), at(10, 3)),
            ("green", at(10, 2), at(10, 3))]
    found = fleet_reports.occupied_cabs(spark.createDataFrame(rows, "service string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"))
    assert sorted((r["service"], r["hour_start"], r["peak_cabs"], round(r["mean_cabs"], 6)) for r in found.collect()) == [
        ("green", at(10, 2), 1, 1.0), ("yellow", at(10, 1), 2, round(40 / 60, 6)), ("yellow", at(10, 2), 1, 1.0),
        ("yellow", at(10, 3), 1, 1.0), ("yellow", at(10, 4), 1, 1.0), ("yellow", at(10, 5), 1, 0.5)]


def test_zone_demand_fills_quiet_hours(spark):
    trips = spark.createDataFrame([(7, at(10, 2, 59)), (7, at(10, 2)), (7, at(10, 4)), (8, at(11, 9))], "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    weather = clean_weather(spark.createDataFrame([(at(10, 3), " Rain ", 4.5, 1.0, None)] * 2, "obs_hour timestamp_ntz, condition string, temp_c double, precip_mm double, wind_kph double"))
    found = fleet_reports.zone_demand(trips, weather, at(10, 1), at(10, 4)).orderBy("hour_start")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (at(10, 1), 0, None, None, None, 1, 7, None, None, None, None), (at(10, 2), 2, 0, None, None, 2, 7, None, None, None, None),
        (at(10, 3), 0, 2, None, None, 3, 7, "rain", 4.5, 1.0, None), (at(10, 4), 1, 0, None, None, 4, 7, None, None, None, None)]


def test_cabs_match_reference_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        assert_matches_sql(fleet_reports.occupied_cabs_by_hour(spark, root), fleet_reports.OCCUPIED_CABS_SQL, root)


def test_demand_matches_reference_sql(spark, small_root, odd_root, tmp_path):
    for k, root in enumerate((small_root, odd_root)):
        found = fleet_reports.zone_demand_dataset(spark, root, f"{tmp_path}/{k}")
        con = duck(root)
        con.execute(f"CREATE TABLE expected AS {fleet_reports.ZONE_DEMAND_SQL}")
        con.execute(f"CREATE VIEW found AS SELECT * FROM '{tmp_path}/{k}/parquet/*.parquet'")
        assert spark_types(found) == duck_types(con.sql("FROM expected"))
        assert con.sql("SELECT count(*) FROM expected").fetchall()[0][0] > 4_368
        assert not con.sql("(FROM expected EXCEPT ALL FROM found) UNION ALL (FROM found EXCEPT ALL FROM expected)").fetchall()
        avro = spark.read.format(AVRO_FORMAT).load(f"{tmp_path}/{k}/avro")
        assert avro.dtypes == found.dtypes and avro.agg({"pickups": "sum"}).first() == found.agg({"pickups": "sum"}).first()
