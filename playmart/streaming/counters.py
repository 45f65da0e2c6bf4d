"""Streaming aggregates: hourly plays and listeners, and an all-time song leaderboard.

Each batch is deduplicated against earlier records, so only new ones are added to the running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when

from playmart.functions.times import hour_start
from playmart.jobs.loading import append_unseen
from playmart.operators.ranking import top_rows
from playmart.operators.repeats import digest
from playmart.plans.inventory import union_all
from playmart.plans.plays import PLAY_KEYS, SONG_KEYS, play_records
from playmart.plans.star import FACT_INPUTS, digested_matches, song_labels
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.scratch import cached
from playmart.sources.warehouse import Partitions, Warehouse, get_affected_partitions
from playmart.spec import HashPartitioning, MonthPartitioning, Table, fields
from playmart.streaming.runner import STATE_BUCKETS, MicroBatch, StreamJob, replay_log

HOURLY_PLAYS = Table(
    "hourly_plays",
    fields(
        hour_start="timestamp_ntz", level="string", plays="bigint", listeners="bigint"
    ),
    split=MonthPartitioning("hour_start"),
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    (*HOURLY_PLAYS.fields, *fields(batch="bigint")),
    split=HOURLY_PLAYS.split,
    owner=HOURLY_PLAYS,
)
COUNTED_PLAYS = Table(
    "counted_plays",
    fields(ts="timestamp_ntz", level="string", user_id="bigint", song_digest="bigint"),
    split=MonthPartitioning("ts"),
    owner=HOURLY_PLAYS,
)
COUNTED_LISTENERS = Table(
    "counted_listeners",
    fields(hour_start="timestamp_ntz", level="string", user_id="bigint"),
    split=MonthPartitioning("hour_start"),
    owner=HOURLY_PLAYS,
)

LEADERBOARD = Table(
    "song_leaderboard",
    fields(place="int", song_id="string", title="string", plays="bigint"),
)
SONG_TOTALS = Table(
    "song_totals",
    fields(song_id="string", plays="bigint", batch="bigint"),
    split=HashPartitioning("song_id", STATE_BUCKETS),
    owner=LEADERBOARD,
)
COUNTED_FACTS = Table(
    "counted_facts",
    fields(
        start_time="timestamp_ntz",
        user_id="bigint",
        song_id="string",
        play_digest="bigint",
        song_digest="bigint",
    ),
    split=MonthPartitioning("start_time"),
    owner=LEADERBOARD,
)


def upsert_totals(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    increments_df: DataFrame,
    batch: MicroBatch,
) -> Partitions:
    """Add a batch's increments to the running totals and return the rewritten partitions.

    Each total records the last `batch` applied to it, which makes retries idempotent.
    """
    partitions = get_affected_partitions(table, increments_df)
    combined_df = warehouse.scan(table, partitions).unionByName(
        increments_df, allowMissingColumns=True
    )
    is_applied = F.max("batch") == batch.number
    is_stored = col("batch").isNotNull()

    def build_total_expr(name: str) -> Column:
        stored_total = F.sum(when(is_stored, col(name)))
        return when(is_applied, stored_total).otherwise(F.sum(name)).alias(name)

    total_exprs = (
        build_total_expr(name) for name in increments_df.columns if name not in keys
    )
    last_batch_id = F.max(coalesce("batch", lit(batch.number))).alias("batch")
    warehouse.replace(
        table, combined_df.groupBy(*keys).agg(*total_exprs, last_batch_id), partitions
    )
    return partitions


def hourly_plays_job() -> StreamJob:
    """Build a job that maintains exact play and listener counts per hour and level, including late data."""
    group_keys = ["hour_start", "level"]

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        hour_column = {"hour_start": hour_start("ts")}
        plays_df = play_records(batch.rows, *PLAY_KEYS).withColumns(
            {**hour_column, "song_digest": digest(SONG_KEYS)}
        )
        state_tables = (COUNTED_PLAYS, COUNTED_LISTENERS)
        appends = (
            partial(append_unseen, warehouse, table, plays_df, batch.label)
            for table in state_tables
        )
        run_concurrently(warehouse.spark, appends)
        new_plays_df, new_listeners_df = (
            warehouse.read(table, load=batch.label) for table in state_tables
        )
        increments_df = (
            new_plays_df.withColumns(hour_column)
            .selectExpr(*group_keys, "1 AS plays", "0 AS listeners")
            .union(
                new_listeners_df.selectExpr(*group_keys, "0 AS plays", "1 AS listeners")
            )
        )
        days = upsert_totals(warehouse, HOURLY_TOTALS, group_keys, increments_df, batch)
        warehouse.replace(
            HOURLY_PLAYS, warehouse.scan(HOURLY_TOTALS, days).drop("load"), days
        )

    return StreamJob("hourly_plays", ("page", "level", *PLAY_KEYS), process_batch)


def leaderboard_job(songs_df: DataFrame, top_n: int = 10) -> StreamJob:
    """Build a job that counts fact rows per song and overwrites the leaderboard after each batch."""

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        with cached(digested_matches(batch.rows, songs_df, ["song_id"])) as matched_df:
            append_unseen(warehouse, COUNTED_FACTS, matched_df, batch.label)
        increments_df = warehouse.read(COUNTED_FACTS, load=batch.label).selectExpr(
            "song_id", "1 AS plays"
        )
        buckets = upsert_totals(
            warehouse, SONG_TOTALS, ["song_id"], increments_df, batch
        )
        # Totals never decrease, so a top song is either already ranked or in an updated bucket.
        source_dfs = warehouse.read(SONG_TOTALS, buckets), warehouse.read(LEADERBOARD)
        candidates_df = union_all(df.select("song_id", "plays") for df in source_dfs)
        totals_df = candidates_df.groupBy("song_id").agg(F.max("plays").alias("plays"))
        top_songs_df = broadcast(top_rows(totals_df, [desc("plays"), "song_id"], top_n))
        titles_df = song_labels(songs_df.join(top_songs_df, "song_id", "left_semi"))
        warehouse.replace(LEADERBOARD, titles_df.join(top_songs_df, "song_id"))

    return StreamJob("top_songs", FACT_INPUTS, process_batch)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log into running counts per hour and level, and return the final counts."""
    return replay_log(hourly_plays_job(), spark, data_dir).read(HOURLY_PLAYS)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log into the song leaderboard and return the final top ten."""
    job = leaderboard_job(inputs.song_catalog(spark, data_dir))
    return replay_log(job, spark, data_dir).read(LEADERBOARD)
