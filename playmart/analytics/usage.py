"""Service usage analytics by time, concurrency and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    inline,
    lit,
    sequence,
    struct,
    timestamp_add,
)

from playmart.functions.text import extract_device, extract_player
from playmart.functions.times import (
    HOUR,
    calendar_fields,
    hour_start,
    interval_literal,
    time_bucket,
)
from playmart.plans.plays import SESSION_KEYS, is_play, plays_with_length
from playmart.plans.star import read_songplays
from playmart.sources import inputs


def weekly_pattern(facts: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by weekday, hour and level, with all subtotals.

    `rolled_up` is the grouping ID bitmask: 4 for weekday, 2 for hour and 1 for level. Facts are
    pre-aggregated per user, weekday, hour and level because the cube expands each row eightfold.
    """
    calendar_df = facts.withColumns(calendar_fields("start_time"))
    user_counts_df = calendar_df.groupBy("weekday", "hour", "level", "user_id").count()
    cube_df = user_counts_df.cube("weekday", "hour", "level").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("plays"),
        count_distinct("user_id").alias("listeners"),
    )
    return cube_df.select("rolled_up", "weekday", "hour", "level", "plays", "listeners")


def hourly_peaks(events: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent plays, the time of the peak and the plays started.

    Plays are split at hour boundaries so each hour's running total is independent. Deltas are summed
    per timestamp first, so window partition size is bounded by timestamp resolution, not traffic.
    """
    start = col("ts")
    end = col("end")
    hour = col("hour_start")
    segments_df = (
        plays_with_length(events, named=False)
        .filter("length IS NOT NULL")
        .select(start, timestamp_add("SECOND", ceil("length"), start).alias("end"))
        .withColumn(
            "later",
            explode(
                sequence(lit(0), time_bucket(end, HOUR) - time_bucket(start, HOUR))
            ),
        )
        .withColumn("hour_start", timestamp_add("HOUR", "later", hour_start(start)))
        .filter(hour < end)
    )
    start_event = struct(
        greatest(start, hour).alias("at"),
        lit(1).alias("change"),
        (col("later") == 0).alias("is_start"),
    )
    end_event = struct(
        end.alias("at"), lit(-1).alias("change"), lit(False).alias("is_start")
    )
    running_total = F.sum("change").over(Window.partitionBy(hour).orderBy("at"))
    return (
        segments_df.select(hour, inline(array(start_event, end_event)))
        .filter(col("at") < hour + interval_literal(HOUR))
        .groupBy(hour, "at")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("started"))
        .withColumn("running", running_total)
        .groupBy(hour)
        .agg(
            F.max("running").alias("peak"),
            F.min(struct(-col("running"), "at"))["at"].alias("peak_at"),
            F.sum("started").alias("started"),
        )
    )


def usage_by_device(events: DataFrame) -> DataFrame:
    """Count distinct actions, users, plays and errors per player and device type."""
    actions_df = events.select(
        *SESSION_KEYS, "ts", "page", "status", "user_agent"
    ).distinct()
    # Pre-aggregate by user and user agent so there are far fewer strings to parse.
    user_counts_df = actions_df.groupBy("user_agent", "user_id").agg(
        count("*").alias("actions"),
        count_if(is_play()).alias("plays"),
        count_if(col("status") >= 400).alias("errors"),
    )
    group_keys = extract_player("user_agent").alias("player"), extract_device(
        "user_agent"
    ).alias("device")
    return (
        user_counts_df.groupBy(*group_keys)
        .agg(
            F.sum("actions").alias("actions"),
            count_distinct("user_id").alias("users"),
            F.sum("plays").alias("plays"),
            F.sum("errors").alias("errors"),
        )
        .withColumn("error_rate", col("errors") / col("actions"))
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and subscription level, with all subtotals."""
    return weekly_pattern(
        read_songplays(spark, data_dir, "start_time", "user_id", "level")
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent plays per hour, for capacity planning."""
    return hourly_peaks(inputs.activity_log(spark, data_dir))


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts, play counts and error rates per player and device type."""
    return usage_by_device(inputs.activity_log(spark, data_dir))
