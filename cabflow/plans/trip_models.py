"""Predictive models over trips, trained and scored with Spark ML.

Each model trains on the months before the latest one and scores the
latest month, so scores never see the outcome they predict. Features are
assembled from built-in column expressions; categorical ids are one-hot
encoded (``handleInvalid='keep'`` gives ids unseen in training their own slot).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timeparts import dow_of, hour_of, hour_start, minutes_between
from cabflow.operators.weather import clean_weather
from cabflow.plans.weather_reports import hour_span
from cabflow.session import bounded_broadcast
from cabflow.sources.tables import trips, weather_hourly

TRAIN_MONTHS = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05"]
SCORE_MONTH = "2024-06"
FORECAST_START = dt.datetime(2024, 1, 1, 0, 0)
FORECAST_END = dt.datetime(2024, 6, 30, 23, 0)
FORECAST_FROM = dt.datetime(2024, 6, 1, 0, 0)


def _trip_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "is_green": (F.col("service") == "green").cast("double"),
        "minutes": minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "hour": hour_of("tpep_pickup_datetime"),
        "dow": dow_of("tpep_pickup_datetime"),
    })


def _one_hot(cols: list[str]) -> OneHotEncoder:
    return OneHotEncoder(inputCols=cols, outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep")


def fare_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the metered fare of standard-rate trips from distance, duration, time and zones.

    A linear model on distance, duration, service and one-hot hour, weekday,
    pickup and drop-off zone, trained on January to May and scored on June.
    """
    t = _trip_features(trips(spark, root))
    eligible = t.filter((F.col("RateCodeID") == 1) & (F.col("Fare_amount") > 0) & (F.col("Trip_distance") > 0)
                        & (F.col("Trip_distance") <= 100) & (F.col("minutes") >= 1) & (F.col("minutes") <= 180))
    cats = ["hour", "dow", "PULocationID", "DOLocationID"]
    assemble = VectorAssembler(inputCols=["Trip_distance", "minutes", "is_green"] + [f"{c}_vec" for c in cats],
                               outputCol="features")
    model = Pipeline(stages=[_one_hot(cats), assemble,
                             LinearRegression(featuresCol="features", labelCol="Fare_amount",
                                              predictionCol="predicted_fare", regParam=0.01, elasticNetParam=0.0)])
    fitted = model.fit(eligible.filter(F.col("source_month").isin(TRAIN_MONTHS)))
    scored = fitted.transform(eligible.filter(F.col("source_month") == SCORE_MONTH))
    return scored.select("service", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                         "Trip_distance", "Fare_amount", "predicted_fare")


def tip_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a card-paid trip is tipped, from features known before payment.

    Logistic regression on service, one-hot pickup hour, weekday and zones,
    distance, duration and fare; never the tip or the total.
    """
    t = _trip_features(trips(spark, root))
    eligible = (t.filter((F.col("Payment_type") == 1) & (F.col("Fare_amount") > 0))
                .withColumn("tipped", F.col("Tip_amount") > 0)
                .withColumn("label", F.col("tipped").cast("double"))
                .withColumn("minutes_c", F.least(F.greatest(F.col("minutes"), F.lit(0.0)), F.lit(240.0)))
                .withColumn("distance_c", F.least(F.greatest(F.col("Trip_distance"), F.lit(0.0)), F.lit(100.0)))
                .withColumn("fare_c", F.least(F.col("Fare_amount"), F.lit(500.0))))
    cats = ["hour", "dow", "PULocationID", "DOLocationID"]
    assemble = VectorAssembler(inputCols=["is_green", "distance_c", "minutes_c", "fare_c"] + [f"{c}_vec" for c in cats],
                               outputCol="features")
    model = Pipeline(stages=[_one_hot(cats), assemble,
                             LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                                                maxIter=100, probabilityCol="prob")])
    fitted = model.fit(eligible.filter(F.col("source_month").isin(TRAIN_MONTHS)))
    scored = fitted.transform(eligible.filter(F.col("source_month") == SCORE_MONTH))
    return scored.select("service", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "Fare_amount", "tipped",
                         vector_to_array("prob")[1].alias("probability"))


def hourly_demand(spark: SparkSession, root: str, start: dt.datetime = FORECAST_START,
                  end: dt.datetime = FORECAST_END) -> DataFrame:
    """Pickups per service and wall-clock hour over a span, hours without trips as 0."""
    counts = (trips(spark, root).select("service", hour_start("tpep_pickup_datetime").alias("hour_start"))
              .groupBy("service", "hour_start").agg(F.count(F.lit(1)).alias("trips")))
    hours = hour_span(spark, start, end).withColumnRenamed("obs_hour", "hour_start")
    grid = (hours.withColumn("service", F.lit("yellow"))
            .unionByName(hours.withColumn("service", F.lit("green"))))
    return (grid.join(counts, ["service", "hour_start"], "left")
            .select("service", "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


# Pseudo-hours of baseline demand that pull a weather factor towards 1, so a
# condition seen in few training hours cannot swing the forecast.
WEATHER_SHRINK_HOURS = 24.0


def hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast June's hourly pickups per service from calendar and weather.

    The model is multiplicative: the training mean for the same weekday and
    hour of day, times a factor for the hour's weather condition (missing
    weather is its own condition). A factor is the ratio of observed to
    baseline trips over the training hours with that condition, shrunk
    towards 1 by ``WEATHER_SHRINK_HOURS`` pseudo-hours. Everything is fitted
    on hours before June, by aggregates and joins over one row per hour.
    """
    demand = hourly_demand(spark, root)
    weather = clean_weather(weather_hourly(spark, root)).select("obs_hour", "condition")
    weather = bounded_broadcast(weather, weather.count())
    d = (demand.join(weather, demand["hour_start"] == weather["obs_hour"], "left")
         .select("service", "hour_start", "trips",
                 dow_of("hour_start").alias("dow"), hour_of("hour_start").alias("hour"),
                 F.coalesce("condition", F.lit("missing")).alias("cond")))
    cutoff = F.lit(FORECAST_FROM.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    train = d.filter(F.col("hour_start") < cutoff)
    base = train.groupBy("service", "dow", "hour").agg(F.avg("trips").alias("base"))
    level = base.groupBy("service").agg(F.avg("base").alias("level"))
    with_base = train.join(base, ["service", "dow", "hour"])
    factors = (with_base.groupBy("service", "cond").agg(F.sum("trips").alias("obs"), F.sum("base").alias("exp"))
               .join(level, "service")
               .select("service", "cond", ((F.col("obs") + F.lit(WEATHER_SHRINK_HOURS) * F.col("level"))
                                           / (F.col("exp") + F.lit(WEATHER_SHRINK_HOURS) * F.col("level"))).alias("factor")))
    june = d.filter(F.col("hour_start") >= cutoff)
    scored = (june.join(base, ["service", "dow", "hour"], "left").join(factors, ["service", "cond"], "left"))
    pred = F.coalesce("base", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return scored.select("service", "hour_start", "trips", F.greatest(pred, F.lit(0.0)).alias("predicted_trips"))
