"""Listener reports: activity, habits, retention and the upgrade funnel.

Windows partitioned by user run only after the log is aggregated to daily or weekly grain, so very
active accounts do not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    hour,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from playmart.functions.times import to_date, from_epoch_ms, seconds_between, week_start
from playmart.operators.joins import lookup
from playmart.operators.ranking import exact_medians
from playmart.plans.inventory import union_all
from playmart.plans.plays import distinct_plays, all_not_null, is_play, play_records
from playmart.session import create_small_dataframe
from playmart.sources import inputs
from playmart.sources.scratch import materialize

# 2100-01-01 in epoch milliseconds. Registrations before 1970 or from 2100 on are clock errors.
_MAX_REGISTRATION_MS = 4_102_444_800_000

# Stages of the upgrade funnel. `Submit Upgrade` is truncated to `Submit Upg` on load.
UPGRADE_STAGES = {
    "free_play": "page = 'NextSong' AND level = 'free'",
    "offer": "page = 'Upgrade'",
    "submit": "page = 'Submit Upg'",
    "paid_play": "page = 'NextSong' AND level = 'paid'",
}


def get_listening_days(events: DataFrame) -> DataFrame:
    """Return each `user_id` and `day` with a play, plus the user's previous and next active day."""
    days = play_records(events, "user_id", "ts").select(
        "user_id", to_date("ts").alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    return days.distinct().withColumns(
        {
            "day_before": lag("day").over(user_window),
            "day_after": lead("day").over(user_window),
        }
    )


def rolling_activity(events: DataFrame) -> DataFrame:
    """Count exact distinct listeners per day and over the 7- and 28-day windows ending that day.

    Each active day is forward-filled until the user's next one. A user then appears at most once
    per date, so plain sums can replace a distinct count over every window.
    """
    fill_days = least(datediff("day_after", "day"), lit(28)).alias("lasts")
    is_new = isnull("day_before").alias("new")
    interval_counts = (
        get_listening_days(events).groupBy("day", fill_days, is_new).count()
    )

    def count_users_where(condition: str) -> Column:
        return F.sum(expr(f"IF({condition}, count, 0)"))

    return (
        interval_counts.withColumn("age", expr("explode(sequence(0, lasts - 1))"))
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            count_users_where("age = 0").alias("daily_users"),
            count_users_where("age < 7").alias("weekly_users"),
            count_users_where("age < 28").alias("monthly_users"),
            count_users_where("age = 0 AND new").alias("new_users"),
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active days and the longest gap between them."""
    gap_days = datediff("day", "day_before") - 1
    is_streak_start = col("day_before").isNull() | (gap_days > 0)
    streak_start = F.max(when(is_streak_start, col("day"))).over(
        Window.partitionBy("user_id").orderBy("day")
    )
    longest_streak = F.min(struct(datediff("start", "day").alias("back"), "start"))
    return (
        get_listening_days(events)
        .withColumn("start", streak_start)
        .groupBy("user_id")
        .agg(
            count_if(is_streak_start).alias("streaks"),
            (1 - longest_streak["back"]).alias("longest_days"),
            longest_streak["start"].alias("longest_start"),
            coalesce(F.max(gap_days), lit(0)).alias("longest_break"),
        )
    )


def listening_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user's play volume, variety, top artist and peak hour.

    Ties are broken by the smallest value.
    """

    def most_played(column: str) -> Column:
        return F.min(struct(-col("plays"), column))[column]

    plays = distinct_plays(events)
    content_stats = (
        plays.groupBy("user_id", "artist")
        .agg(count("*").alias("plays"), count_distinct("song").alias("songs"))
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("songs").alias("songs"),
            count("*").alias("artists"),
            most_played("artist").alias("top_artist"),
            (F.max("plays") / F.sum("plays")).alias("top_artist_share"),
        )
    )
    time_stats = (
        plays.groupBy("user_id", to_date("ts").alias("day"), hour("ts").alias("hour"))
        .agg(
            count("*").alias("plays"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
        .repartition("user_id")
        .withColumn("plays", F.sum("plays").over(Window.partitionBy("user_id", "hour")))
        .groupBy("user_id")
        .agg(
            count_distinct("day").alias("active_days"),
            F.min("first").alias("first_play"),
            F.max("last").alias("last_play"),
            most_played("hour").alias("top_hour"),
        )
    )
    return content_stats.join(time_stats, "user_id").select(
        *(
            "user_id",
            "plays",
            "songs",
            "artists",
            "active_days",
            "first_play",
            "last_play",
        ),
        *("top_artist", "top_artist_share", "top_hour"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention for each cohort, defined by registration week."""
    registration = col("registration")
    valid_registration = when(
        registration.between(0, _MAX_REGISTRATION_MS - 1), registration
    )
    user_window = Window.partitionBy("user_id")
    week_offset = expr("CAST(datediff(week, cohort_week) div 7 AS int) AS week_offset")
    cohort_counts = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", when(is_play(), week_start("ts")).alias("week"))
        .agg(F.min(valid_registration).alias("registered"))
        .withColumns(
            {
                "cohort_week": week_start(
                    from_epoch_ms(F.min("registered").over(user_window))
                ),
                "stands_for_user": row_number().over(user_window.orderBy("week")) == 1,
            }
        )
        .groupBy("cohort_week", week_offset)
        .agg(
            count_if("stands_for_user").alias("users"), count("*").alias("active_users")
        )
    )
    return (
        cohort_counts.withColumn(
            "cohort_users", F.sum("users").over(Window.partitionBy("cohort_week"))
        )
        .filter(col("week_offset") >= 0)
        .select("cohort_week", "week_offset", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def funnel(events: DataFrame, stages: Mapping[str, str] = UPGRADE_STAGES) -> DataFrame:
    """Compute the user count, conversion rate and median time to convert for each funnel stage.

    `stages` maps stage names to SQL conditions, in funnel order. A user reaches a stage at their
    first matching event strictly after reaching the previous stage.
    """
    valid_events = events.filter(all_not_null("user_id", "ts"))
    stage_dfs: list[DataFrame] = []
    for step, condition in enumerate(stages.values(), 1):
        stage_events = valid_events.filter(condition).select("user_id", "ts")
        if stage_dfs:
            previous_stage = stage_dfs[-1].selectExpr("user_id", "ts AS since")
            stage_events = lookup(stage_events, previous_stage, ["user_id"]).filter(
                "ts > since"
            )
        else:
            stage_events = stage_events.withColumn(
                "since", lit(None).cast("timestamp_ntz")
            )
        first_events = stage_events.groupBy("user_id", "since").agg(
            F.min("ts").alias("ts")
        )
        stage_dfs.append(materialize(first_events.withColumn("step", lit(step))))

    durations = union_all(stage_dfs).select(
        "step", seconds_between("since", "ts").alias("seconds")
    )
    medians = exact_medians(durations, ["step"], "seconds", floor(col("seconds") / 600))
    counts = durations.groupBy("step").count()
    return (
        create_small_dataframe(
            events.sparkSession, enumerate(stages, 1), "step int, stage string"
        )
        .join(counts, "step", "left")
        .join(counts.selectExpr("step + 1 AS step", "count AS before"), "step", "left")
        .join(medians, "step", "left")
        .selectExpr(
            "step",
            "stage",
            "coalesce(count, 0) AS users",
            "coalesce(count, 0) / before AS conversion",
            "median AS median_seconds",
        )
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active listeners for each day."""
    return rolling_activity(inputs.activity_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's longest streak of consecutive listening days and their longest gap."""
    return streaks(inputs.activity_log(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's listening profile: play volume, variety, top artist and peak hour."""
    return listening_profiles(inputs.activity_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users in each weekly registration cohort still listen in later weeks."""
    return weekly_retention(inputs.activity_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and time to convert from free play to offer, upgrade and paid play."""
    return funnel(inputs.activity_log(spark, data_dir))
