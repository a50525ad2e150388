"""Month summaries and value shifts against plain computations over all trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.plans import month_profiles
from cabflow.sources.tables import trips


def whole_trips(spark, root) -> pd.DataFrame:
    rides = trips(spark, root).withColumn("minutes", month_profiles._minutes()).drop("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return rides.toPandas()


def test_ranges_come_close_to_exact_answers(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        rides = whole_trips(spark, root)
        found = month_profiles.month_range_trip_profiles(spark, root).collect()
        months = rides.groupby("service").source_month.nunique()
        assert len(found) == sum(n * (n + 1) // 2 for n in months)
        for r in found:
            own = rides[(rides.service == r["service"]) & (rides.source_month >= r["first_month"]) & (rides.source_month <= r["last_month"])]
            timed = np.sort(own.minutes[(own.minutes > 0) & (own.minutes <= 1440)])
            assert r["trips"] == len(own)
            assert r["routes"] == pytest.approx(len(own[["PULocationID", "DOLocationID"]].drop_duplicates()), rel=0.05)
            for q, value in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
                low, high = np.searchsorted(timed, value, "left"), np.searchsorted(timed, value, "right")
                assert low - 0.01 * len(timed) - 1 <= q * len(timed) <= high + 0.01 * len(timed) + 1


def test_a_new_month_leaves_other_summaries_alone(spark, small_root, tmp_path):
    rides, path = trips(spark, small_root), tmp_path / "summaries"
    month_profiles.store_month_summaries(rides.where("source_month < '2024-03'"), str(path))
    before = {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    month_profiles.store_month_summaries(rides.where("source_month = '2024-03'"), str(path))
    after = {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    assert len(before) == 4 and len(after) == 6 and before.items() <= after.items()


def test_a_month_without_times_has_no_quantiles(spark, small_root, tmp_path):
    rides = trips(spark, small_root).where("source_month = '2024-02'").withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    month_profiles.store_month_summaries(rides, str(tmp_path / "s"))
    found = month_profiles.range_profiles(spark.read.schema(month_profiles.SUMMARY_SCHEMA).parquet(str(tmp_path / "s"))).collect()
    assert len(found) == 2 and all(r["trips"] > 0 and r["p50_minutes"] is None and r["p90_minutes"] is None for r in found)


def plain_shift(now: pd.Series, before: pd.Series, is_code: bool) -> float:
    if is_code:
        shares = [s.astype(float).fillna(-1e9).value_counts(normalize=True) for s in (now, before)]
        return shares[0].sub(shares[1], fill_value=0).abs().sum() / 2
    values = np.unique(np.concatenate([now.dropna(), before.dropna()]))
    at_or_below = [np.searchsorted(np.sort(s.dropna()), values, "right") / len(s) for s in (now, before)]
    return float(np.abs(at_or_below[0] - at_or_below[1]).max(initial=0))


def test_shifts_match_plain_computation(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        rides = whole_trips(spark, root)
        found = {(r["service"], r["source_month"], r["column_name"]): r["shift"] for r in month_profiles.monthly_value_drift(spark, root).collect()}
        expected = {}
        for service, own in rides.groupby("service"):
            months = sorted(own.source_month.dropna().unique())
            for before, now in zip(months, months[1:]):
                for c in [*month_profiles.MEASURES, "minutes", *month_profiles.CODES]:
                    if service == "green" or c != "Trip_type":
                        sides = [own[own.source_month == m][c] for m in (now, before)]
                        expected[service, now, c] = plain_shift(*sides, c in month_profiles.CODES)
        assert found == pytest.approx(expected, abs=1e-12) and len(found) > 100


def test_odd_values_have_their_place(spark, small_root):
    """Made-up distances: the second month trades one infinite value for NaN, which ranks above it."""
    columns = trips(spark, small_root).schema
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([("1", v) for v in (1.0, None, inf, inf)] + [("2", v) for v in (1.0, None, inf, nan)] + [("4", v) for v in (-3.0, -3.5, -3.5, None)], "m string, d double")
    given = {"service": F.lit("yellow"), "source_month": F.col("m"), "Trip_distance": F.col("d")}
    rides = rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])
    found = {(r["source_month"], r["column_name"]): r["shift"] for r in month_profiles.value_drift(rides).collect()}
    assert (found["2", "Trip_distance"], found["4", "Trip_distance"]) == (0.25, 0.75)
    assert len(found) == 30 and sum(found.values()) == 1.0
