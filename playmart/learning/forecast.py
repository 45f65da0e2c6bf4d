"""Forecast hourly plays from the weekly and daily seasonality of listening history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    hour,
    lit,
    timestamp_add,
    try_divide,
)

from playmart.functions.times import (
    WEEK,
    to_date,
    hour_start,
    timestamp_literal,
    interval_literal,
    weekday,
)
from playmart.plans.plays import play_times
from playmart.sources import inputs
from playmart.sources.scratch import materialize

# Exponential decay factor applied to a day's weight per week of age.
WEEKLY_DECAY = 0.9
# Weight of the weekday-specific hourly profile. The rest goes to the more stable overall profile.
WEEKDAY_PROFILE_WEIGHT = 0.3

_HOURS_PER_WEEK = 168


def hourly_plays(events: DataFrame) -> DataFrame:
    """Count distinct `plays` per clock hour, omitting hours with no plays."""
    by_hour = play_times(events).groupBy(hour_start("ts").alias("hour_start"))
    return by_hour.agg(count("*").alias("plays"))


def forecast_week(hourly_counts: DataFrame, start: date) -> DataFrame:
    """Return a `forecast` for each hour of the week from `start`, using only earlier data.

    The forecast is the weekday's recency-weighted mean volume times the hour's share of a day.
    Days with no plays are treated as gaps in the log and excluded.
    """
    calendar_cols = {"weekday": weekday("hour_start"), "hour": hour("hour_start")}
    day = to_date("hour_start")
    history = (
        hourly_counts.filter(col("hour_start") < timestamp_literal(start))
        .withColumns(
            {
                **calendar_cols,
                "weight": F.pow(WEEKLY_DECAY, datediff(lit(start), day) / 7),
            }
        )
        .withColumn("volume", col("weight") * col("plays"))
    )
    daily_totals = history.groupBy(day, "weekday", "weight").agg(
        F.sum("volume").alias("volume")
    )
    mean_volume = try_divide(F.sum("volume"), F.sum("weight"))
    weekday_stats = daily_totals.groupBy("weekday").agg(
        mean_volume.alias("mean"), F.sum("volume").alias("of_day")
    )
    hour_totals = history.groupBy("hour").agg(F.sum("volume").alias("of_hour"))
    weekday_hour_totals = history.groupBy("weekday", "hour").agg(
        F.sum("volume").alias("of_cell")
    )

    overall_profile = try_divide("of_hour", daily_totals.agg(F.sum("volume")).scalar())
    weekday_profile = coalesce(try_divide("of_cell", "of_day"), overall_profile)
    volume = coalesce("mean", daily_totals.agg(mean_volume).scalar())
    forecast = volume * (
        WEEKDAY_PROFILE_WEIGHT * weekday_profile
        + (1 - WEEKDAY_PROFILE_WEIGHT) * overall_profile
    )
    return (
        hourly_counts.sparkSession.range(0, _HOURS_PER_WEEK, 1, 1)
        .select(
            timestamp_add("HOUR", "id", timestamp_literal(start)).alias("hour_start")
        )
        .withColumns(calendar_cols)
        .join(weekday_stats, "weekday", "left")
        .join(hour_totals, "hour", "left")
        .join(weekday_hour_totals, ["weekday", "hour"], "left")
        .fillna(0, ["of_hour", "of_cell"])
        .select("hour_start", coalesce(forecast, lit(0.0)).alias("forecast"))
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 13)
) -> DataFrame:
    """Return a week's hourly forecast with actual and previous-week play counts."""
    hourly_counts = materialize(hourly_plays(inputs.activity_log(spark, data_dir)))
    previous_week = hourly_counts.select(
        (col("hour_start") + interval_literal(WEEK)).alias("hour_start"),
        col("plays").alias("previous_week_plays"),
    )
    return (
        forecast_week(hourly_counts, start)
        .join(hourly_counts, "hour_start", "left")
        .join(previous_week, "hour_start", "left")
        .fillna(0, ["plays", "previous_week_plays"])
        .select("hour_start", "plays", "previous_week_plays", "forecast")
    )
