"""Listener segmentation by hour-of-day listening profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from playmart.plans.plays import play_times
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources import inputs
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields

SEGMENT_CENTRES = Table(
    "listener_segment_centres",
    fields(segment="int", users="bigint", centre="array<double>"),
)

# K-means can converge to a poor local optimum, so run it with several seeds.
_SEEDS = (1, 2, 3)
# Every iteration lowers the cost, so convergence is guaranteed.
_MAX_ITERATIONS = 2**31 - 1
_HOURS = range(24)


def build_hourly_profiles(events: DataFrame) -> DataFrame:
    """Return each user's total `plays` and `profile`, the share of plays in each of 24 hours."""
    shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    play_hours = play_times(events).select("user_id", F.hour("ts").alias("hour"))
    return play_hours.groupBy("user_id").agg(
        count("*").alias("plays"), expr(f"array({shares})").alias("profile")
    )


def segment_listeners(
    warehouse: Warehouse, events: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Cluster the users, store the centres, and return each user's segment and distance.

    A centre is the mean profile of its members, and `distance` is squared Euclidean.
    """
    members = _assign_segments(materialize(build_hourly_profiles(events)), num_segments)
    mean = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
    centres = members.groupBy("segment").agg(
        count("*").alias("users"), mean.alias("centre")
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance = expr(
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
    )
    broadcast_centres = broadcast(warehouse.publish(SEGMENT_CENTRES, centres))
    return members.join(broadcast_centres, "segment").select(
        "user_id", "plays", "segment", distance.alias("distance")
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` column. With at most `num_segments` distinct profiles, each gets its own."""
    distinct_profiles = profiles.select("profile").distinct().take(num_segments + 1)
    if len(distinct_profiles) <= num_segments:
        rows = enumerate(sorted(profile for (profile,) in distinct_profiles))
        segment_lookup = create_small_dataframe(
            profiles.sparkSession, rows, "segment int, profile array<double>"
        )
        return profiles.join(segment_lookup, "profile")

    points = profiles.withColumn("features", array_to_vector("profile"))
    params = {"k": num_segments, "maxIter": _MAX_ITERATIONS, "predictionCol": "segment"}
    estimators = (KMeans(seed=seed, **params) for seed in _SEEDS)
    models = run_concurrently(
        profiles.sparkSession, (partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by hour-of-day listening profile."""
    return segment_listeners(
        Warehouse.scratch(spark), inputs.activity_log(spark, data_dir)
    )
