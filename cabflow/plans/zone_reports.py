"""Trip reports by taxi zone, borough and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.money import cents
from cabflow.functions.timeparts import hour_of, hour_start, micros_between
from cabflow.operators.zones import attach_pickup_borough, attach_zones
from cabflow.plans.trip_sql import TRIPS_CTE
from cabflow.schemas import TRIP_COLUMN_NAMES
from cabflow.sources.tables import trips, zones_for_join

_THREE_HOURS_US = 3 * 3_600_000_000


def trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with pickup and drop-off borough, zone and service zone."""
    zones = zones_for_join(spark, root)
    out = attach_zones(trips(spark, root), zones)
    return out.select("service", *TRIP_COLUMN_NAMES, "source_month",
                      "pickup_borough", "pickup_zone", "pickup_service_zone",
                      "dropoff_borough", "dropoff_zone", "dropoff_service_zone")


TRIPS_WITH_ZONES_SQL = TRIPS_CTE + """
SELECT t.service, t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.Passenger_count,
       t.Trip_distance, t.PULocationID, t.DOLocationID, t.RateCodeID, t.Payment_type, t.Fare_amount,
       t.Extra, t.MTA_tax, t.Improvement_surcharge, t.Tip_amount, t.Tolls_amount, t.Total_amount,
       t.Trip_type, t.source_month,
       p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
LEFT JOIN taxi_zones d ON t.DOLocationID = d.location_id
"""


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs per service."""
    zones = zones_for_join(spark, root)
    pairs = (trips(spark, root).select("service", "PULocationID", "DOLocationID", cents("Total_amount").alias("c"))
             .groupBy("service", "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("c").alias("total_cents")))
    named = attach_zones(pairs, zones, ["borough"])
    return (named.groupBy("service", "pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").alias("trips"), F.sum("total_cents").alias("total_cents")))


BOROUGH_FLOW_MATRIX_SQL = TRIPS_CTE + """
SELECT t.service, p.borough AS pickup_borough, d.borough AS dropoff_borough, COUNT(*) AS trips,
       CAST(SUM(CAST(ROUND(t.Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
LEFT JOIN taxi_zones d ON t.DOLocationID = d.location_id
GROUP BY 1, 2, 3
"""


def top_pickup_zones_per_borough(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough over both services."""
    zones = zones_for_join(spark, root)
    counts = trips(spark, root).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    named = counts.join(zones, counts["PULocationID"] == zones["location_id"], "inner")
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc("location_id"))
    return (named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("borough", F.col("rank").cast("int"), "location_id", "zone", "trips"))


TOP_PICKUP_ZONES_PER_BOROUGH_SQL = TRIPS_CTE + """
, c AS (SELECT PULocationID, COUNT(*) AS trips FROM trips GROUP BY 1),
r AS (
    SELECT z.borough, z.location_id, z.zone, c.trips,
           ROW_NUMBER() OVER (PARTITION BY z.borough ORDER BY c.trips DESC, z.location_id) AS rank
    FROM c JOIN taxi_zones z ON c.PULocationID = z.location_id
)
SELECT borough, CAST(rank AS INTEGER) AS rank, location_id, zone, trips FROM r WHERE rank <= 5
"""


def top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` pickup and drop-off zone pairs with the most trips over both services.

    The global top-k is a per-partition top-k merged on one task, so only
    ``k`` rows per partition leave the aggregation.
    """
    pairs = (trips(spark, root).select("PULocationID", "DOLocationID", cents("Total_amount").alias("c"))
             .groupBy("PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips"), F.avg("c").alias("avg_total_cents")))
    top = pairs.orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID")).limit(k)
    w = Window.orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "PULocationID", "DOLocationID", "trips", "avg_total_cents")


TOP_ROUTES_SQL = TRIPS_CTE + """
, p AS (
    SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
           AVG(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS avg_total_cents
    FROM trips GROUP BY 1, 2
), r AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS rank FROM p
)
SELECT CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips, avg_total_cents FROM r WHERE rank <= 20
"""


def airport_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Trips from, to and between airport zones per service and pickup month."""
    zones = zones_for_join(spark, root).select(
        "location_id", F.coalesce(F.col("service_zone") == "Airport", F.lit(False)).alias("airport"))
    t = trips(spark, root).select(
        "service", F.year("tpep_pickup_datetime").alias("pickup_year"),
        F.month("tpep_pickup_datetime").alias("pickup_month"), "PULocationID", "DOLocationID",
        "Fare_amount", cents("Total_amount").alias("c"))
    pu = zones.select(F.col("location_id").alias("_pu"), F.col("airport").alias("pu_airport"))
    do = zones.select(F.col("location_id").alias("_do"), F.col("airport").alias("do_airport"))
    t = (t.join(pu, t["PULocationID"] == pu["_pu"], "left").join(do, t["DOLocationID"] == do["_do"], "left"))
    a = F.coalesce(F.col("pu_airport"), F.lit(False))
    b = F.coalesce(F.col("do_airport"), F.lit(False))
    direction = (F.when(a & b, "both").when(a, "from_airport").when(b, "to_airport"))
    return (t.withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .groupBy("service", "pickup_year", "pickup_month", "direction")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("Fare_amount").alias("avg_fare"),
                 F.sum("c").alias("total_cents")))


AIRPORT_TRIPS_MONTHLY_SQL = TRIPS_CTE + """
, f AS (
    SELECT t.*, COALESCE(p.service_zone = 'Airport', FALSE) AS a, COALESCE(d.service_zone = 'Airport', FALSE) AS b
    FROM trips t
    LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
    LEFT JOIN taxi_zones d ON t.DOLocationID = d.location_id
)
SELECT service, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CASE WHEN a AND b THEN 'both' WHEN a THEN 'from_airport' ELSE 'to_airport' END AS direction,
       COUNT(*) AS trips, AVG(Fare_amount) AS avg_fare,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM f WHERE a OR b GROUP BY 1, 2, 3, 4
"""


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose zones are missing from the lookup or marked unknown there."""
    zones = zones_for_join(spark, root).select(
        "location_id", (F.col("borough") == "Unknown").alias("unknown"))
    counts = (trips(spark, root).groupBy("service", "source_month", "PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("n")))
    pu = zones.select(F.col("location_id").alias("_pu"), F.col("unknown").alias("pu_unknown"))
    do = zones.select(F.col("location_id").alias("_do"), F.col("unknown").alias("do_unknown"))
    c = counts.join(pu, counts["PULocationID"] == pu["_pu"], "left").join(do, counts["DOLocationID"] == do["_do"], "left")

    def n_if(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return (c.groupBy("service", "source_month")
            .agg(F.sum("n").alias("trips"),
                 n_if(F.col("_pu").isNull()).alias("unmatched_pickups"),
                 n_if(F.col("_do").isNull()).alias("unmatched_dropoffs"),
                 n_if(F.col("pu_unknown")).alias("unknown_pickups"),
                 n_if(F.col("do_unknown")).alias("unknown_dropoffs")))


UNKNOWN_ZONE_TRIPS_SQL = TRIPS_CTE + """
SELECT t.service, t.source_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE p.location_id IS NULL) AS unmatched_pickups,
       COUNT(*) FILTER (WHERE d.location_id IS NULL) AS unmatched_dropoffs,
       COUNT(*) FILTER (WHERE p.borough = 'Unknown') AS unknown_pickups,
       COUNT(*) FILTER (WHERE d.borough = 'Unknown') AS unknown_dropoffs
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
LEFT JOIN taxi_zones d ON t.DOLocationID = d.location_id
GROUP BY 1, 2
"""


def hourly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per zone and wall-clock hour, split by service."""
    t = trips(spark, root).select("service", "PULocationID", hour_start("tpep_pickup_datetime").alias("hour_start"))
    return (t.groupBy("PULocationID", "hour_start")
            .agg(F.count_if(F.col("service") == "yellow").alias("yellow_pickups"),
                 F.count_if(F.col("service") == "green").alias("green_pickups")))


HOURLY_ZONE_DEMAND_SQL = TRIPS_CTE + """
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       COUNT(*) FILTER (WHERE service = 'yellow') AS yellow_pickups,
       COUNT(*) FILTER (WHERE service = 'green') AS green_pickups
FROM trips GROUP BY 1, 2
"""


def zone_hour_rank(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones for each hour of day, with their share of the hour."""
    c = (trips(spark, root).select(hour_of("tpep_pickup_datetime").cast("int").alias("pickup_hour"), "PULocationID")
         .groupBy("pickup_hour", "PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("pickup_hour").orderBy(F.desc("trips"), F.asc("PULocationID"))
    ranked = (c.withColumn("rank", F.row_number().over(w))
              .withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_hour"))))
    return (ranked.filter(F.col("rank") <= k)
            .select("pickup_hour", F.col("rank").cast("int"), "PULocationID", "trips", "share"))


ZONE_HOUR_RANK_SQL = TRIPS_CTE + """
, c AS (
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, PULocationID, COUNT(*) AS trips
    FROM trips GROUP BY 1, 2
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY pickup_hour ORDER BY trips DESC, PULocationID) AS rank,
           trips / CAST(SUM(trips) OVER (PARTITION BY pickup_hour) AS DOUBLE) AS share
    FROM c
)
SELECT pickup_hour, CAST(rank AS INTEGER) AS rank, PULocationID, trips, share FROM r WHERE rank <= 5
"""


def fare_per_mile_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Fare charged per mile per service and pickup borough."""
    t = trips(spark, root).filter((F.col("Trip_distance") > 0) & (F.col("Trip_distance") <= 100)
                                  & (F.col("Fare_amount") > 0))
    t = attach_pickup_borough(t.select("service", "PULocationID", "Fare_amount", "Trip_distance"),
                              zones_for_join(spark, root))
    return (t.groupBy("service", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("Fare_amount") / F.sum("Trip_distance")).alias("fare_per_mile")))


FARE_PER_MILE_BY_BOROUGH_SQL = TRIPS_CTE + """
SELECT t.service, p.borough AS pickup_borough, COUNT(*) AS trips,
       SUM(t.Fare_amount) / SUM(t.Trip_distance) AS fare_per_mile
FROM trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
WHERE t.Trip_distance > 0 AND t.Trip_distance <= 100 AND t.Fare_amount > 0
GROUP BY 1, 2
"""


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Trips ending in their pickup zone, per service and pickup borough."""
    c = (trips(spark, root).groupBy("service", "PULocationID")
         .agg(F.count(F.lit(1)).alias("trips"),
              F.count_if(F.col("DOLocationID") == F.col("PULocationID")).alias("round_trips")))
    c = attach_pickup_borough(c, zones_for_join(spark, root))
    return (c.groupBy("service", "pickup_borough")
            .agg(F.sum("trips").alias("trips"), F.sum("round_trips").alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


ROUND_TRIP_SHARE_SQL = TRIPS_CTE + """
SELECT t.service, p.borough AS pickup_borough, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE t.DOLocationID = t.PULocationID) AS round_trips,
       COUNT(*) FILTER (WHERE t.DOLocationID = t.PULocationID) / CAST(COUNT(*) AS DOUBLE) AS share
FROM trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
GROUP BY 1, 2
"""


def service_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and Green pickups per pickup borough and source month, with Green's share."""
    c = (trips(spark, root).groupBy("source_month", "PULocationID")
         .agg(F.count_if(F.col("service") == "yellow").alias("y"),
              F.count_if(F.col("service") == "green").alias("g")))
    c = attach_pickup_borough(c, zones_for_join(spark, root))
    return (c.groupBy("pickup_borough", "source_month")
            .agg(F.sum("y").alias("yellow_pickups"), F.sum("g").alias("green_pickups"))
            .withColumn("green_share", F.col("green_pickups") / (F.col("yellow_pickups") + F.col("green_pickups"))))


SERVICE_SHARE_BY_BOROUGH_SQL = TRIPS_CTE + """
SELECT p.borough AS pickup_borough, t.source_month,
       COUNT(*) FILTER (WHERE t.service = 'yellow') AS yellow_pickups,
       COUNT(*) FILTER (WHERE t.service = 'green') AS green_pickups,
       COUNT(*) FILTER (WHERE t.service = 'green') / CAST(COUNT(*) AS DOUBLE) AS green_share
FROM trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
GROUP BY 1, 2
"""


def route_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean travel time and distance per zone pair and pickup hour, trips of up to 3 hours."""
    t = trips(spark, root).select(
        "PULocationID", "DOLocationID", hour_of("tpep_pickup_datetime").cast("int").alias("pickup_hour"),
        micros_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("us"), "Trip_distance")
    t = t.filter((F.col("us") > 0) & (F.col("us") <= _THREE_HOURS_US))
    return (t.groupBy("PULocationID", "DOLocationID", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), (F.avg("us") / F.lit(60_000_000.0)).alias("avg_minutes"),
                 F.avg("Trip_distance").alias("avg_distance")))


ROUTE_TRAVEL_TIMES_SQL = TRIPS_CTE + """
, d AS (
    SELECT PULocationID, DOLocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us, Trip_distance
    FROM trips
)
SELECT PULocationID, DOLocationID, pickup_hour, COUNT(*) AS trips, AVG(us) / 60000000.0 AS avg_minutes,
       AVG(Trip_distance) AS avg_distance
FROM d WHERE us > 0 AND us <= 10800000000 GROUP BY 1, 2, 3
"""


def weekly_borough_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per service, pickup week and pickup-to-drop-off borough pair.

    Weeks run Monday to Sunday and are labelled by their closing Sunday (wall
    clock). Trips are first counted per zone pair and week, so the zone
    lookup joins one row per pair instead of one per trip.
    """
    from cabflow.functions.timeparts import week_ending

    pairs = (trips(spark, root)
             .select("service", week_ending("tpep_pickup_datetime").alias("week_ending"),
                     "PULocationID", "DOLocationID", cents("Total_amount").alias("c"))
             .groupBy("service", "week_ending", "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("c").alias("total_cents")))
    named = attach_zones(pairs, zones_for_join(spark, root), ["borough"])
    return (named.groupBy("service", "week_ending", "pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").alias("trips"), F.sum("total_cents").alias("total_cents")))


WEEKLY_BOROUGH_FLOWS_SQL = TRIPS_CTE + """
SELECT t.service,
       CAST(t.tpep_pickup_datetime AS DATE) + CAST(7 - isodow(t.tpep_pickup_datetime) AS INTEGER) AS week_ending,
       p.borough AS pickup_borough, d.borough AS dropoff_borough, COUNT(*) AS trips,
       CAST(SUM(CAST(ROUND(t.Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.location_id
LEFT JOIN taxi_zones d ON t.DOLocationID = d.location_id
GROUP BY 1, 2, 3, 4
"""
