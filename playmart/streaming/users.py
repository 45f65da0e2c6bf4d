"""Maintain each user's current level and last known location from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from playmart.plans.plays import all_not_null, is_play
from playmart.sources.warehouse import Warehouse, get_affected_partitions
from playmart.spec import HashPartitioning, Table, fields
from playmart.streaming.runner import STATE_BUCKETS, MicroBatch, StreamJob, replay_log

USER_STATE = Table(
    "user_state",
    fields(
        user_id="bigint",
        first_seen="timestamp_ntz",
        last_seen="timestamp_ntz",
        level="string",
        location="string",
        last_play="timestamp_ntz",
        level_seen="timestamp_ntz",
        location_seen="timestamp_ntz",
    ),
    key="user_id",
    split=HashPartitioning("user_id", STATE_BUCKETS),
)

_TRACKED_COLUMNS = ("level", "location")


def merge_states(state_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Merge `events_df` into the existing state and return one row per user.

    Every column is a min or max aggregate, and each tracked value is paired with its event time,
    so the merge is idempotent and independent of arrival order.
    """
    updates_df = (
        events_df.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", *_TRACKED_COLUMNS)
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.max(when(is_play(), col("ts"))).alias("last_play"),
        )
        .selectExpr(
            "*",
            *(
                f"nvl2({name}, last_seen, NULL) AS {name}_seen"
                for name in _TRACKED_COLUMNS
            ),
        )
    )
    grouped_by_user = state_df.unionByName(updates_df).groupBy("user_id")
    return grouped_by_user.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_play").alias("last_play"),
        *(F.max(struct(f"{name}_seen", name)).alias(name) for name in _TRACKED_COLUMNS),
    ).select(
        "user_id",
        "first_seen",
        "last_seen",
        "last_play",
        *(f"{name}.*" for name in _TRACKED_COLUMNS),
    )


def user_state_job() -> StreamJob:
    """Build a job that upserts user state, rewriting only the buckets a micro-batch affects."""

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        buckets = get_affected_partitions(
            USER_STATE, batch.rows.filter(all_not_null("user_id", "ts"))
        )
        merged_df = merge_states(warehouse.read(USER_STATE, buckets), batch.rows)
        warehouse.replace(USER_STATE, merged_df, buckets)

    return StreamJob(
        "user_state", ("user_id", "ts", "page", *_TRACKED_COLUMNS), process_batch
    )


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return the final state, with one row per user."""
    warehouse = replay_log(user_state_job(), spark, data_dir)
    return warehouse.read(USER_STATE).drop(
        *(f"{name}_seen" for name in _TRACKED_COLUMNS)
    )
