"""Session analytics: skips, likes, song transitions and overlapping sessions.

Sessions on shared accounts can be arbitrarily large, so large ones are sorted in hourly buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from playmart.functions.times import (
    HOUR,
    seconds_between,
    interval_literal,
    time_bucket,
)
from playmart.operators.ranking import top_per_group
from playmart.operators.repeats import digest
from playmart.operators.sequences import (
    deduplicate_with_lead,
    asof_join,
    with_running_aggregates,
)
from playmart.plans.plays import (
    SESSION_KEYS,
    SONG_KEYS,
    all_not_null,
    is_play,
    play_records,
    session_records,
)
from playmart.sources import inputs
from playmart.sources.scratch import materialize_if_large
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields

SESSION_FACTS = Table(
    "fact_sessions",
    fields(
        user_id="bigint",
        session_id="bigint",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        seconds="double",
        actions="bigint",
        plays="bigint",
        errors="bigint",
        entry_page="string",
        exit_page="string",
    ),
)


def get_consecutive_plays(events: DataFrame, **lead_cols: str) -> DataFrame:
    """Deduplicate session plays and add the requested columns from the session's next play."""
    hour_bucket = time_bucket("ts", HOUR)
    return deduplicate_with_lead(
        session_records(events),
        SESSION_KEYS,
        hour_bucket,
        ["ts", *SONG_KEYS],
        **lead_cols,
    )


def skip_rates(
    events: DataFrame, within: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Compute the skip rate per song.

    A play counts as a skip if the session's next play starts less than `within` after it.
    """
    return (
        get_consecutive_plays(events, next_ts="ts")
        .groupBy(SONG_KEYS)
        .agg(
            count("*").alias("plays"),
            count("next_ts").alias("followed"),
            count_if(col("next_ts") < col("ts") + interval_literal(within)).alias(
                "skips"
            ),
        )
        .withColumn("skip_rate", try_divide("skips", "followed"))
    )


def likes_per_song(
    events: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count likes per song.

    Each like is attributed to its session's latest play, if that started at most `within` earlier.
    """
    event_keys = [*SESSION_KEYS, "ts"]
    likes = (
        events.filter((col("page") == "Like") & all_not_null(*event_keys))
        .select(event_keys)
        .distinct()
    )
    plays = session_records(events).distinct()
    like_counts = (
        asof_join(likes, plays, SESSION_KEYS, "ts", within, "play")
        .select(*SESSION_KEYS, "play.*")
        .groupBy(SONG_KEYS)
        .agg(
            count("*").alias("likes"),
            count_distinct("user_id").alias("fans"),
            count_distinct(*event_keys).alias("liked_plays"),
        )
    )
    play_counts = plays.groupBy(SONG_KEYS).agg(count("*").alias("plays"))
    return like_counts.join(play_counts, SONG_KEYS).select(
        *SONG_KEYS, "likes", "fans", "plays", "liked_plays"
    )


def likely_successors(events: DataFrame, places: int = 3) -> DataFrame:
    """Return each song's most frequent next songs with their `probability`, excluding repeats."""
    next_song_keys = ["next_song", "next_artist"]
    transitions = (
        get_consecutive_plays(events, next_song="song", next_artist="artist")
        .filter("next_song <> song OR next_artist <> artist")
        .groupBy(*SONG_KEYS, *next_song_keys)
        .agg(count("*").alias("transitions"))
    )
    totals = transitions.groupBy(SONG_KEYS).agg(
        F.sum("transitions").alias("all_transitions")
    )
    top_transitions = top_per_group(
        transitions, SONG_KEYS, [desc("transitions"), *next_song_keys], places
    )
    probability = (col("transitions") / col("all_transitions")).alias("probability")
    return top_transitions.join(totals, SONG_KEYS).select(
        *SONG_KEYS, "place", *next_song_keys, "transitions", probability
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return the time span, distinct action counts and entry/exit pages per user and session."""
    required_cols = [*SESSION_KEYS, "ts", "page"]
    actions = (
        events.filter(all_not_null(*required_cols))
        .select(*required_cols, digest(SONG_KEYS))
        .distinct()
    )
    # Picking entry and exit pages requires a sort, so pre-aggregate to one row per session and page.
    page_stats = actions.groupBy(*SESSION_KEYS, "page").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        count("*").alias("actions"),
    )

    def count_actions_where(condition: Column) -> Column:
        return F.sum(when(condition, col("actions")).otherwise(0))

    return (
        page_stats.groupBy(SESSION_KEYS)
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("actions").alias("actions"),
            count_actions_where(is_play()).alias("plays"),
            count_actions_where(col("page") == "Error").alias("errors"),
            F.min(struct("first", "page"))["page"].alias("entry_page"),
            F.max(struct("last", "page"))["page"].alias("exit_page"),
        )
        .withColumn("seconds", seconds_between("started_at", "ended_at").cast("double"))
        .select(SESSION_FACTS.columns)
    )


def conflicting_visits(events: DataFrame) -> DataFrame:
    """Find users who were listening from two locations at the same time.

    A visit is a session at one location. A sweep line avoids a self-join: the visits overlapping
    a given visit are those started by its end, minus those ended before its start. Running counts
    of starts and ends give that number for the whole account and for the visit's own location.
    A higher account-wide count indicates a conflict.
    """
    visit_keys = [*SESSION_KEYS, "location"]
    by_visit = play_records(events, *visit_keys, "ts").groupBy(visit_keys)
    endpoints = (
        by_visit.agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
        .select(*visit_keys, posexplode(array("start", "end")).alias("is_end", "at"))
        .withColumn("scope", explode(array(lit(None), "location")))
    )
    running_counts = with_running_aggregates(
        endpoints,
        ["user_id", "scope"],
        time_bucket("at", HOUR),
        ["at", "is_end", "location", "session_id"],
        begun=(F.sum, 1 - col("is_end")),
        ended=(F.sum, col("is_end")),
    )

    def count_at_other_locations(count_col: str, at_end: int) -> Column:
        signed_count = when(col("scope").isNull(), col(count_col)).otherwise(
            -col(count_col)
        )
        return F.sum(when(col("is_end") == at_end, signed_count))

    conflict_flags = running_counts.groupBy(visit_keys).agg(
        F.min("at").alias("start"),
        (
            count_at_other_locations("begun", at_end=1)
            > count_at_other_locations("ended", at_end=0)
        ).alias("conflicts"),
        (
            count_at_other_locations("begun", at_end=0)
            > count_at_other_locations("ended", at_end=0)
        ).alias("starts_in_conflict"),
    )
    return (
        conflict_flags.groupBy("user_id")
        .agg(
            count("*").alias("visits"),
            count_distinct("location").alias("locations"),
            count_if("conflicts").alias("conflicting_visits"),
            F.min(when(col("starts_in_conflict"), col("start"))).alias(
                "first_conflict"
            ),
        )
        .filter(col("conflicting_visits") > 0)
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often listeners skip each song within 30 seconds."""
    return skip_rates(inputs.activity_log(spark, data_dir))


def most_liked_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likes per song. Like events have no song, so each is attributed to the one playing."""
    return likes_per_song(inputs.activity_log(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three songs most often played immediately after each song, for autoplay."""
    return materialize_if_large(likely_successors(inputs.activity_log(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the session fact table: time span, plays, errors and entry/exit pages."""
    sessions = summarize_sessions(inputs.activity_log(spark, data_dir))
    return Warehouse.scratch(spark).publish(SESSION_FACTS, sessions)


def shared_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potentially shared accounts, based on overlapping sessions at different locations."""
    return conflicting_visits(inputs.activity_log(spark, data_dir))
