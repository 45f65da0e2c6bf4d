"""Join each error event to the song plays just before it, regardless of arrival order."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from playmart.functions.times import DAY, days_of, interval_literal, time_bucket
from playmart.operators.joins import lookup
from playmart.plans.plays import SESSION_KEYS, SONG_KEYS, all_not_null, play_records
from playmart.session import run_concurrently
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse
from playmart.spec import DayPartitioning, MonthPartitioning, Table, fields
from playmart.streaming.runner import MicroBatch, StreamJob, replay_log

ERROR_CONTEXT = Table(
    "error_context",
    fields(
        user_id="bigint",
        session_id="bigint",
        error_ts="timestamp_ntz",
        play_ts="timestamp_ntz",
        song="string",
        artist="string",
    ),
    split=DayPartitioning("error_ts"),
)
SEEN_ERRORS = Table(
    "seen_errors",
    fields(user_id="bigint", session_id="bigint", error_ts="timestamp_ntz"),
    split=MonthPartitioning("error_ts"),
    owner=ERROR_CONTEXT,
)
PLAY_HISTORY = Table(
    "seen_plays",
    tuple(field for field in ERROR_CONTEXT.fields if field.name != "error_ts"),
    split=MonthPartitioning("play_ts"),
    owner=ERROR_CONTEXT,
)

_ERROR_KEYS = [*SESSION_KEYS, "error_ts"]
_SLOT_KEYS = [*SESSION_KEYS, "slot"]


def join_preceding_plays(
    errors_df: DataFrame, plays_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Left join each error to the distinct plays in its session within the `lookback` window.

    The join key includes a time bucket, so an error is compared only with nearby plays, regardless
    of session length. Only those candidate plays are deduplicated.
    """
    error_slots_df = _with_time_slots(errors_df, lookback)
    play_slots_df = plays_df.withColumn("slot", time_bucket("play_ts", lookback))
    in_window = col("play_ts").between(
        col("error_ts") - interval_literal(lookback), col("error_ts")
    )
    candidates_df = lookup(
        play_slots_df,
        error_slots_df.select(_SLOT_KEYS).distinct(),
        _SLOT_KEYS,
        "left_semi",
    ).distinct()
    matched_df = (
        lookup(candidates_df, error_slots_df, _SLOT_KEYS).filter(in_window).drop("slot")
    )
    unmatched_df = errors_df.join(
        matched_df.select(_ERROR_KEYS).distinct(), _ERROR_KEYS, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def error_context_job(lookback: timedelta = timedelta(minutes=10)) -> StreamJob:
    """Build a job that upserts context for new errors and stored errors that new plays may precede."""
    if lookback > DAY:
        raise ValueError("an error's context reaches back at most one day")

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        events_df = batch.rows.filter(all_not_null(*SESSION_KEYS, "ts"))
        errors_df = events_df.filter(col("page") == "Error").withColumnRenamed(
            "ts", "error_ts"
        )
        plays_df = play_records(events_df, *SONG_KEYS).withColumnRenamed(
            "ts", "play_ts"
        )
        batch_days, _, _ = run_concurrently(
            warehouse.spark,
            [
                partial(days_of, events_df, "ts"),
                partial(warehouse.append, SEEN_ERRORS, errors_df, batch.label),
                partial(warehouse.append, PLAY_HISTORY, plays_df, batch.label),
            ],
        )
        error_days = batch_days | {day + DAY for day in batch_days - {date.max}}
        batch_slots_df = events_df.select(
            *SESSION_KEYS, time_bucket("ts", lookback).alias("slot")
        ).distinct()
        error_slots_df = _with_time_slots(
            warehouse.read(SEEN_ERRORS, error_days).distinct(), lookback
        )
        with materialized(
            error_slots_df.join(batch_slots_df, _SLOT_KEYS, "semi")
            .select(_ERROR_KEYS)
            .distinct()
        ) as affected_df:
            if affected_days := days_of(affected_df, "error_ts"):
                play_days = affected_days | {
                    day - DAY for day in affected_days - {date.min}
                }
                updates_df = join_preceding_plays(
                    affected_df, warehouse.read(PLAY_HISTORY, play_days), lookback
                )
                existing_df = warehouse.read(ERROR_CONTEXT, affected_days)
                unchanged_df = lookup(
                    existing_df, affected_df, _ERROR_KEYS, "left_anti"
                )
                warehouse.replace(
                    ERROR_CONTEXT, unchanged_df.unionByName(updates_df), affected_days
                )

    return StreamJob(
        "error_context", ("page", *SESSION_KEYS, "ts", *SONG_KEYS), process_batch
    )


def _with_time_slots(errors_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Explode each error into the two time buckets that cover its `lookback` window."""
    error_slot = time_bucket("error_ts", lookback)
    return errors_df.withColumn("slot", explode(array(error_slot - 1, error_slot)))


def stream_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return each error joined to its preceding plays."""
    return replay_log(error_context_job(), spark, data_dir).read(ERROR_CONTEXT)
