"""Sessionize plays by inactivity gap, handling late events that extend or merge sessions.

Time is divided into buckets as wide as the gap. All of a user's plays in one bucket belong to one
session, so sessions are built from buckets, which keeps the row count low even for heavy users.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
)

from playmart.functions.times import (
    to_date,
    days_of,
    timestamp_literal,
    interval_literal,
    time_bucket,
)
from playmart.jobs.loading import append_unseen
from playmart.operators.joins import lookup
from playmart.operators.repeats import digest
from playmart.plans.plays import PLAY_KEYS, SONG_KEYS, play_records
from playmart.session import run_concurrently
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse
from playmart.spec import DayPartitioning, MonthPartitioning, Table, fields
from playmart.streaming.runner import MicroBatch, StreamJob, replay_log

LISTENING_SESSIONS = Table(
    "listening_sessions",
    fields(
        user_id="bigint",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        plays="bigint",
        artists="bigint",
    ),
    split=DayPartitioning("ended_at"),
)
SESSION_PLAYS = Table(
    "session_plays",
    fields(
        user_id="bigint",
        ts="timestamp_ntz",
        song_digest="bigint",
        artist_digest="bigint",
    ),
    split=MonthPartitioning("ts"),
    owner=LISTENING_SESSIONS,
)

_SESSION_COLUMNS = ["user_id", "started_at", "ended_at"]
_SLOT_KEYS = ["user_id", "slot"]


def get_affected_sessions(
    sessions_df: DataFrame, plays_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the new boundaries of the sessions that `plays_df` starts, extends or merges."""
    incoming_df = plays_df.groupBy("user_id", time_bucket("ts", gap)).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at")
    )
    intervals_df = sessions_df.selectExpr(*_SESSION_COLUMNS, "false AS arrived").union(
        incoming_df.selectExpr(*_SESSION_COLUMNS, "true AS arrived")
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "arrived")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", col("started_at") > prev_max_end + interval_literal(gap)
        )
        .withColumn("number", count_if("opens").over(user_window))
        .groupBy("user_id", "number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            bool_or("arrived").alias("touched"),
        )
        .filter("touched")
        .select(_SESSION_COLUMNS)
    )


def listening_sessions_job(gap: timedelta = timedelta(minutes=30)) -> StreamJob:
    """Build a job that recomputes each micro-batch's affected sessions from the stored plays."""

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        digest_columns = {f"{name}_digest": digest([name]) for name in SONG_KEYS}
        plays_df = play_records(batch.rows, *PLAY_KEYS).withColumns(digest_columns)
        append_plays = partial(
            append_unseen, warehouse, SESSION_PLAYS, plays_df, batch.label
        )
        days, _ = run_concurrently(
            warehouse.spark, [partial(days_of, plays_df, "ts"), append_plays]
        )
        if not days:
            return
        partition_filter = col("day") >= to_date(
            timestamp_literal(min(days)) - interval_literal(gap)
        )
        existing_df = warehouse.scan(LISTENING_SESSIONS).filter(partition_filter)
        existing_df = existing_df.join(
            plays_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        with materialized(
            get_affected_sessions(existing_df, plays_df, gap)
        ) as affected_df:
            _recompute_sessions(warehouse, affected_df, gap)

    return StreamJob("listening_sessions", ("page", *PLAY_KEYS), process_batch)


def _recompute_sessions(
    warehouse: Warehouse, affected_df: DataFrame, gap: timedelta
) -> None:
    """Write the affected sessions with recomputed counts, replacing the sessions they overlap."""
    session_day = explode(sequence(to_date("started_at"), to_date("ended_at"))).alias(
        "day"
    )
    days = days_of(affected_df.select(session_day), "day")
    bucket_range = sequence(
        time_bucket("started_at", gap), time_bucket("ended_at", gap)
    )
    buckets_df = affected_df.withColumn("slot", explode(bucket_range))

    plays_df = warehouse.read(SESSION_PLAYS, days).withColumn(
        "slot", time_bucket("ts", gap)
    )
    recomputed_df = (
        lookup(plays_df, buckets_df, _SLOT_KEYS)
        .groupBy(_SESSION_COLUMNS)
        .agg(
            count("*").alias("plays"), count_distinct("artist_digest").alias("artists")
        )
    )
    existing_df = warehouse.scan(LISTENING_SESSIONS, days)
    unchanged_df = existing_df.withColumn("slot", time_bucket("ended_at", gap)).join(
        buckets_df, _SLOT_KEYS, "left_anti"
    )
    warehouse.replace(
        LISTENING_SESSIONS,
        unchanged_df.select(recomputed_df.columns).union(recomputed_df),
        days,
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return its sessions, using a 30-minute inactivity gap."""
    return replay_log(listening_sessions_job(), spark, data_dir).read(
        LISTENING_SESSIONS
    )
