"""Hourly weather prepared for joining to trips.

The feed repeats some rows; repeated rows of an hour are identical, so they
are folded with ``distinct`` and the result is checked to hold one row per
hour before any join relies on it. The feed holds one row per hour of the
period it covers (about 8,800 a year), a bound that does not grow with trip
volume, so it is broadcast after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import bounded_broadcast

WEATHER_FIELDS = ["condition", "temp_c", "precip_mm"]


def clean_weather(weather: DataFrame) -> DataFrame:
    """One row per observed hour: repeats folded, condition trimmed and lower-cased."""
    return (weather.distinct()
            .select("obs_hour", F.lower(F.trim("condition")).alias("condition"),
                    "temp_c", "precip_mm", "wind_kph"))


def check_one_per_hour(weather: DataFrame) -> None:
    """Raise when some hour still has more than one distinct observation."""
    clash = weather.groupBy("obs_hour").count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"weather feed has conflicting rows for hour {clash[0]['obs_hour']}")


def weather_for_join(weather: DataFrame) -> DataFrame:
    """Checked, de-duplicated weather, broadcast when its size fits."""
    w = clean_weather(weather)
    check_one_per_hour(w)
    return bounded_broadcast(w, w.count())


def attach_weather(trips: DataFrame, weather: DataFrame, fields: list[str] = WEATHER_FIELDS) -> DataFrame:
    """Left-join the weather of the pickup hour and of the drop-off hour.

    ``trips`` must carry ``pickup_hour_start`` and ``dropoff_hour_start``;
    an hour with no observation gives nulls and the row count never changes.
    """
    out = trips
    for prefix in ("pickup", "dropoff"):
        side = weather.select(F.col("obs_hour").alias(f"_{prefix}_obs"),
                              *[F.col(f).alias(f"{prefix}_{f}") for f in fields])
        out = out.join(side, out[f"{prefix}_hour_start"] == side[f"_{prefix}_obs"], "left").drop(f"_{prefix}_obs")
    return out
