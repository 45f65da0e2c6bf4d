"""Fact table repairs: replay plays for late-arriving songs and backfill late-arriving records."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playmart.functions.times import to_date, timestamp_literal
from playmart.jobs.loading import LoadResult, append_unseen, insert_unseen, write
from playmart.jobs.staging import stage_songs
from playmart.jobs.star_tables import fill_facts
from playmart.model import (
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    text_quarantine_table,
)
from playmart.operators.constraints import filter_complete_rows
from playmart.operators.joins import fits_broadcast, lookup
from playmart.operators.repeats import unseen
from playmart.operators.sieve import Sieve, mark
from playmart.plans.plays import SONG_KEYS, all_not_null
from playmart.plans.star import (
    artist_candidates,
    songs_with_log_columns,
    filter_songs_with_ids,
    matched_plays,
    play_details,
    song_candidates,
)
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.scratch import cached, materialize, materialized
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.spec import Table, fields

PENDING_PLAYS = Table(
    "waiting_plays",
    fields(
        start_time="timestamp_ntz",
        user_id="bigint",
        level="string",
        song="string",
        artist="string",
        session_id="bigint",
        location="string",
        user_agent="string",
    ),
)


def hold_unmatched(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    append_as: str | None = None,
) -> int:
    """Store otherwise valid plays that have no catalog match, with their join keys, for replay.

    The distinct join keys are looked up first to keep matched plays out of the shuffle.
    """
    plays = play_details(events).filter(all_not_null("start_time", "user_id"))
    unmatched_keys = (
        plays.select(SONG_KEYS)
        .distinct()
        .join(_get_song_join_keys(songs), SONG_KEYS, "left_anti")
    )
    with Sieve(unmatched_keys, mark(SONG_KEYS)) as prefilter:
        pending_plays = _filter_unmatched_plays(
            prefilter.suspects(plays, mark(SONG_KEYS)), songs
        )
        return write(warehouse, PENDING_PLAYS, pending_plays.distinct(), append_as)


def replay_pending_plays(warehouse: Warehouse, new_songs: DataFrame) -> DataFrame:
    """Insert facts for the pending plays that match `new_songs`, and return the inserted rows.

    Plays stay pending until their facts are written, so an interrupted replay is safe to rerun.
    """
    pending_plays = warehouse.read(PENDING_PLAYS)
    load_label = new_load_label("replay")
    _add_matches(warehouse, pending_plays, new_songs, load_label)
    warehouse.replace(PENDING_PLAYS, _filter_unmatched_plays(pending_plays, new_songs))
    return warehouse.read(FACT_SONGPLAYS, load=load_label)


def add_songs(warehouse: Warehouse, song_files: DataFrame) -> int:
    """Add song files to a loaded warehouse, and return the number of facts inserted.

    New songs are joined to all staged plays, including those that already match another song.
    Songs already staged with the same names and IDs have their facts and are not joined again.
    The staged catalog is updated last, so an interrupted job is safe to rerun.
    """
    scratch_warehouse = Warehouse.scratch(warehouse.spark)
    load_label = new_load_label("songs")
    stage_songs(scratch_warehouse, song_files)
    new_songs = scratch_warehouse.read(STAGING_SONGS)
    insert_unseen(warehouse, DIM_SONGS, song_candidates(new_songs), load_label)
    insert_unseen(warehouse, DIM_ARTISTS, artist_candidates(new_songs), load_label)
    plays = play_details(warehouse.read(STAGING_EVENTS))
    keys = filter_songs_with_ids(new_songs).select(
        "title", "artist_name", "song_id", "artist_id"
    )
    with materialized(unseen(keys, warehouse.read(STAGING_SONGS))) as unstaged_songs:
        rows_inserted = _add_matches(warehouse, plays, unstaged_songs, load_label)
    for table in (text_quarantine_table(STAGING_SONGS), STAGING_SONGS):
        warehouse.append(table, scratch_warehouse.read(table), load_label)
    return rows_inserted


def _add_matches(
    warehouse: Warehouse, plays: DataFrame, songs: DataFrame, load_label: str
) -> int:
    def append_facts(candidate_plays: DataFrame) -> int:
        with cached(
            filter_complete_rows(matched_plays(candidate_plays, songs), FACT_SONGPLAYS)
        ) as facts:
            return append_unseen(warehouse, FACT_SONGPLAYS, facts, load_label)

    if fits_broadcast(songs):
        return append_facts(plays)
    with Sieve(songs_with_log_columns(songs), mark(SONG_KEYS)) as prefilter:
        return append_facts(prefilter.suspects(plays, mark(SONG_KEYS)))


def _get_song_join_keys(songs: DataFrame) -> DataFrame:
    return (
        songs_with_log_columns(filter_songs_with_ids(songs))
        .select(SONG_KEYS)
        .distinct()
    )


def _filter_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    return lookup(plays, _get_song_join_keys(songs), SONG_KEYS, "left_anti")


def rebuild_month(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, year: int, month: int
) -> LoadResult:
    """Overwrite one month of the fact table and its quarantine, leaving other months untouched."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    month_events = events.filter(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )
    return fill_facts(warehouse, month_events, songs, days=[start])


def replay_rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts, then replay unmatched plays against the newly delivered song files."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(fill_facts, warehouse, events, songs),
            partial(hold_unmatched, warehouse, events, songs),
            partial(stage_songs, warehouse, inputs.song_files(spark, data_dir)),
        ],
    )
    return replay_pending_plays(warehouse, warehouse.read(STAGING_SONGS))


def backfill_fact_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Load on-time facts, backfill one month with late records, and compare daily fact counts."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)

    def count_daily_facts(count_column: str) -> DataFrame:
        by_day = warehouse.read(FACT_SONGPLAYS).groupBy(
            to_date("start_time").alias("play_date")
        )
        return by_day.agg(count("*").alias(count_column))

    fill_facts(warehouse, events.filter(col("log_day") <= to_date("ts")), songs)
    counts_before = materialize(count_daily_facts("facts_before"))
    rebuild_month(warehouse, events, songs, year, month)
    comparison = counts_before.join(
        count_daily_facts("facts_after"), "play_date", "right"
    )
    return comparison.fillna({"facts_before": 0})
