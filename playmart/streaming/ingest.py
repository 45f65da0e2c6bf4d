"""Streaming ingestion: load raw lines into staging, and staged events into the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.incremental import add_events, add_facts, add_lines
from playmart.jobs.loading import load_json
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources import inputs
from playmart.sources.json_records import PROVENANCE_COLUMNS, build_path_mapping
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields
from playmart.streaming.runner import MicroBatch, StreamJob, replay, replay_log

STREAMED_EVENTS = Table(
    "staging_events_streamed",
    (*fields(file_path="string", line_no="bigint"), *STAGING_EVENTS.fields),
)


def log_ingest_job(json_paths: Sequence[str]) -> StreamJob:
    """Build a job that stages valid lines with their provenance and quarantines invalid ones."""
    path_mapping = build_path_mapping(STREAMED_EVENTS, json_paths)

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        load_json(
            warehouse, STREAMED_EVENTS, batch.rows, path_mapping, append_as=batch.label
        )

    return StreamJob("log_ingest", (*PROVENANCE_COLUMNS, "json_text"), process_batch)


def songplays_job(songs_df: DataFrame) -> StreamJob:
    """Build a job that stages events, appends new facts, and quarantines plays with missing values."""

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        warehouse.append(STAGING_EVENTS, batch.rows, batch.label)
        add_facts(warehouse, batch.rows, songs_df, batch.label)

    return StreamJob("songplays", tuple(STAGING_EVENTS.columns), process_batch)


def star_job(songs_df: DataFrame | None = None) -> StreamJob:
    """Like `songplays_job`, but also loads the user and time dimensions for referential integrity.

    If `songs_df` is omitted, each batch is matched against the songs staged at that time.
    """

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        catalog_df = warehouse.read(STAGING_SONGS) if songs_df is None else songs_df
        add_events(warehouse, batch.rows, catalog_df, batch.label)

    return StreamJob("star", tuple(STAGING_EVENTS.columns), process_batch)


def log_to_star_job(json_paths: Sequence[str]) -> StreamJob:
    """Build a job that loads raw lines into `staging_events` or quarantine, then updates the star schema."""

    def process_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        add_lines(
            warehouse,
            batch.rows,
            json_paths,
            warehouse.read(STAGING_SONGS),
            batch.label,
        )

    return StreamJob("log_to_star", (*PROVENANCE_COLUMNS, "json_text"), process_batch)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log files into staging, exactly once, and return the staging table."""
    job = log_ingest_job(inputs.log_paths(spark, data_dir))
    lines_path = inputs.table_path(data_dir, "log_lines")
    return replay(job, lines_path, inputs.LINES_SCHEMA, Warehouse.scratch(spark)).read(
        STREAMED_EVENTS
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log into the fact table, deduplicating plays, and return the table."""
    job = songplays_job(inputs.song_catalog(spark, data_dir))
    return replay_log(job, spark, data_dir).read(FACT_SONGPLAYS)
