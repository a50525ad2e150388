"""Monthly refresh of the published trips, and comparing copies by fingerprint."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.operators.fingerprint import compare_copies, month_fingerprints
from cabflow.operators.publish import read_published
from cabflow.plans import publishing, refresh
from cabflow.session import work_dir
from tests.oracle import assert_matches_sql

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,Passenger_count,Trip_distance,PULocationID,DOLocationID,RateCodeID,Payment_type,Fare_amount,Extra,MTA_tax,Improvement_surcharge,Tip_amount,Tolls_amount,Total_amount"
DOWNLOADS = [  # made up: a file, its correction without one trip and with no rejects, and one without any valid line
    (1, "01", dt.datetime(2024, 2, 3), [5, 6, "bad"]),
    (2, "02", dt.datetime(2024, 2, 9), [7]),
    (3, "01", dt.datetime(2024, 3, 1), [5]),
    (4, "02", dt.datetime(2024, 4, 5), ["bad"]),
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    lines, deliveries = [], []
    for key, month, landed_at, fares in DOWNLOADS:
        path = f"Yellow/yellow_tripdata_2024-{month}_00001.csv"
        text = [HEADER] + [f"1,2024-{month}-02 08:00:00,2024-{month}-02 08:10:00,1,2.5,10,20,1,1,{fare},0,0.5,0.3,0,0,9.8" for fare in fares]
        lines += [(key * 100 + k, key, path, landed_at, k + 1, line) for k, line in enumerate(text)]
        deliveries.append((key, "Yellow", path, "https://trips.test/x", landed_at, landed_at, 200, sum(len(t) + 1 for t in text)))
    spark.createDataFrame(lines, "line_id long, delivery_id long, source_file string, landed_at timestamp_ntz, line_no int, line string").write.parquet(f"{root}/trip_lines.parquet")
    spark.createDataFrame(deliveries, "delivery_id long, service string, source_file string, url string, requested_at timestamp_ntz, landed_at timestamp_ntz, "
                          "http_status int, content_length long").write.parquet(f"{root}/file_deliveries.parquet")
    return root


def fares(spark, out, fmt):
    return sorted((r["source_month"], r["Fare_amount"]) for r in read_published(spark, out, fmt).collect())


def test_only_changed_months_are_republished(spark, landed):
    out = work_dir(spark, "test-refresh")
    runs = [dt.datetime(2024, m, 1) for m in (3, 4, 5)]
    refresh.refresh(spark, landed, out, runs[0])
    assert fares(spark, out, "parquet") == fares(spark, out, "avro") == [(1, 5.0), (1, 6.0), (2, 7.0)]
    files = {f for f in read_published(spark, out, "parquet").inputFiles() if "source_month=2" in f}
    refresh.refresh(spark, landed, out, runs[1])
    assert fares(spark, out, "parquet") == fares(spark, out, "avro") == [(1, 5.0), (2, 7.0)]
    assert files == {f for f in read_published(spark, out, "parquet").inputFiles() if "source_month=2" in f}
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
    found = refresh.refresh_published_months(spark, landed, out)
    assert sorted(tuple(r) for r in found.collect()) == [
        (runs[0], "Yellow", 2024, 1, 1, 2), (runs[0], "Yellow", 2024, 2, 1, 1), (runs[1], "Yellow", 2024, 1, 1, 1), (runs[2], "Yellow", 2024, 2, 1, 0)]
    assert fares(spark, out, "parquet") == fares(spark, out, "avro") == [(1, 5.0)]
    files = read_published(spark, out, "parquet").inputFiles()
    refresh.refresh_published_months(spark, landed, out)
    assert files == read_published(spark, out, "parquet").inputFiles()


def test_months_are_dealt_evenly_however_their_lines_lie(spark):
    # Made up: four files of very unequal length, all in one partition, and one file of a month that didn't change.
    files = [(1, "Yellow/a", "Yellow", 2024, 1, 900), (2, "Yellow/b", "Yellow", 2024, 1, 100), (3, "Yellow/c", "Yellow", 2024, 2, 40),
             (4, "Green/d", "Green", 2024, 1, 250), (5, "Green/e", "Green", 2024, 2, 70)]
    versions = spark.createDataFrame(files, "delivery_id long, source_file string, service string, source_year int, source_month int, lines long")
    lines = versions.select("delivery_id", F.explode(F.sequence(F.lit(1), F.col("lines").cast("int"))).alias("line_no")).coalesce(1)
    months = {("Yellow", 2024, 1): 1000, ("Yellow", 2024, 2): 40, ("Green", 2024, 1): 250}
    found = refresh.lines_by_month(lines, versions, months, task_lines=100).withColumn("task", F.spark_partition_id())
    tasks = (found.join(versions, "delivery_id").groupBy("task")
             .agg(F.count("*").alias("rows"), F.countDistinct("service", "source_month").alias("months")).collect())
    assert len(tasks) == 11 + 1 + 3 and {t["months"] for t in tasks} == {1} and max(t["rows"] for t in tasks) <= 100
    assert found.distinct().count() == sum(t["rows"] for t in tasks) == 1290


def test_matches_reference_sql_and_last_release(spark, small_root):
    out = work_dir(spark, "test-refresh-all")
    assert_matches_sql(refresh.refresh_published_months(spark, small_root, out), refresh.REFRESHED_MONTHS_SQL, small_root)
    months = compare_copies(publishing.csv_to_parquet(spark, small_root), read_published(spark, out, "parquet"))
    assert months.where("current_fingerprint != other_fingerprint").count() == 0 < months.count()


def test_reload_clears_old_rejects(spark, landed):
    out = work_dir(spark, "test-rejects")
    refresh.refresh(spark, landed, out, dt.datetime(2024, 3, 1))
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    publishing.backfill(spark, landed, out, ("Yellow",), (2024, 1), (2024, 1), replace=True)
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def test_fingerprints_see_every_change_but_not_the_order(spark, small_root):
    trips = publishing.valid_trips(publishing.validated_lines(spark, small_root)).where("service = 'Green'").cache()
    def prints(df):
        return {tuple(r)[:3]: r["fingerprint"] for r in month_fingerprints(df).collect()}
    whole = prints(trips)
    assert prints(trips.repartition(7).orderBy(F.desc("Total_amount"))) == whole
    one = trips.limit(1)
    [row] = one.collect()
    month = (row["service"], row["source_year"], row["source_month"])
    swapped = one.withColumns({"VendorID": F.lit(None).cast("int"), "Trip_type": F.col("VendorID")})
    for changed in (trips.unionByName(one), trips.exceptAll(one), trips.exceptAll(one).unionByName(swapped),
                    trips.exceptAll(one).unionByName(one.withColumn("Extra", F.col("Extra") + 0.01))):
        assert {k for k, v in prints(changed).items() if whole[k] != v} == {month}
