"""Trip profiles over wall-clock time parts of the pickup.

Each profile is one aggregation: rows are projected to their key parts, the
distance and the total in whole cents, then counted and summed with a
map-side partial aggregate, so a hot key costs one row per task in the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import cents
from cabflow.functions.timeparts import day_name_of, dow_of, hour_of, week_ending

# Group keys of each profile grain.
GRAINS: dict[str, list[str]] = {
    "hour": ["pickup_hour"],
    "dow": ["pickup_dow", "day_name"],
    "dow_hour": ["pickup_dow", "pickup_hour"],
    "week": ["week_ending"],
}


def time_profile(trips: DataFrame, grain: str, ts_col: str = "tpep_pickup_datetime",
                 by: tuple[str, ...] = ("service",)) -> DataFrame:
    """Trips, mean distance and total cents per ``by`` keys and time grain."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    parts = {
        "pickup_hour": hour_of(ts_col),
        "pickup_dow": dow_of(ts_col),
        "day_name": day_name_of(ts_col),
        "week_ending": week_ending(ts_col),
    }
    keys = list(by) + GRAINS[grain]
    return (trips
            .select(*by, *[parts[k].alias(k) for k in GRAINS[grain]],
                    "Trip_distance", cents("Total_amount").alias("_cents"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("Trip_distance").alias("avg_distance"),
                 F.sum("_cents").alias("total_cents")))
