"""Incrementally maintain a summary table of plays per day and song as daily logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from playmart.functions.times import to_date, days_of
from playmart.jobs.incremental import add_facts
from playmart.jobs.loading import append_unseen
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS
from playmart.plans.plays import last_log_days, play_records
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.spec import DayPartitioning, Table, fields

DAILY_SONG_PLAYS = Table(
    "daily_song_plays",
    fields(
        play_date="date",
        song_id="string",
        plays="bigint",
        paid_plays="bigint",
        listeners="bigint",
    ),
    split=DayPartitioning("play_date"),
)


def aggregate_daily_plays(facts: DataFrame) -> DataFrame:
    """Count plays, paid plays and distinct listeners per date and song."""
    return facts.groupBy(to_date("start_time").alias("play_date"), "song_id").agg(
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
        count_distinct("user_id").alias("listeners"),
    )


def apply_log(warehouse: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Stage new `events`, append their facts, and recompute the summary for the affected play dates.

    Distinct listener counts are not additive, so those dates are recomputed from the fact table.
    This also makes the update idempotent.
    """
    load_label = new_load_label("log")
    append_unseen(warehouse, STAGING_EVENTS, events, load_label)
    add_facts(warehouse, events, songs, load_label)
    days = days_of(play_records(events, "ts"), "ts")
    warehouse.replace(
        DAILY_SONG_PLAYS,
        aggregate_daily_plays(warehouse.read(FACT_SONGPLAYS, days)),
        days,
    )


def refresh_daily_song_plays(
    spark: SparkSession, data_dir: str, incremental_days: int = 3
) -> DataFrame:
    """Summarize historical logs, apply the latest log days incrementally, and return the summary."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    recent_days = last_log_days(events, incremental_days)
    apply_log(warehouse, events.filter(~col("log_day").isin(recent_days)), songs)
    for log_day in recent_days:
        apply_log(warehouse, events.filter(col("log_day") == log_day), songs)
    return warehouse.read(DAILY_SONG_PLAYS)
