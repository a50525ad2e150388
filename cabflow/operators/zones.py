"""Zone lookups attached to trips.

The zone table is a fixed-size lookup (one row per taxi zone), so it is
broadcast after its row count is checked; trips never shuffle for it.
Where a report only needs counts, trips are aggregated by zone id first and
the lookup is joined to the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRS = ["borough", "zone", "service_zone"]


def zone_side(zones: DataFrame, prefix: str, attrs: list[str] = _ATTRS) -> DataFrame:
    """Zone attributes renamed with a prefix and keyed by ``<prefix>_location_id``."""
    return zones.select(F.col("location_id").alias(f"_{prefix}_id"),
                        *[F.col(a).alias(f"{prefix}_{a}") for a in attrs])


def attach_zones(trips: DataFrame, zones: DataFrame, attrs: list[str] = _ATTRS,
                 pickup_col: str = "PULocationID", dropoff_col: str = "DOLocationID") -> DataFrame:
    """Left-join pickup and drop-off zone attributes; unknown ids get nulls."""
    pu = zone_side(zones, "pickup", attrs)
    do = zone_side(zones, "dropoff", attrs)
    out = (trips.join(pu, trips[pickup_col] == pu["_pickup_id"], "left")
           .join(do, trips[dropoff_col] == do["_dropoff_id"], "left"))
    return out.drop("_pickup_id", "_dropoff_id")


def attach_pickup_borough(df: DataFrame, zones: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    pu = zone_side(zones, "pickup", ["borough"])
    return df.join(pu, df[id_col] == pu["_pickup_id"], "left").drop("_pickup_id")
