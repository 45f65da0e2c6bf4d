"""Row-level lineage from each fact to its source log lines and song files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from playmart.jobs.loading import load_json
from playmart.jobs.star_tables import fill_facts
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.operators.joins import lookup
from playmart.plans.plays import PLAY_KEYS, SONG_KEYS, play_records
from playmart.plans.star import songs_with_log_columns, filter_songs_with_ids
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.inputs import Delivery
from playmart.sources.json_records import build_path_mapping
from playmart.sources.scratch import cached
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields

_LINEAGE_FIELDS = fields(file_path="string", line_no="bigint")

TRACED_EVENTS, TRACED_SONGS = (
    replace(
        table, name=f"{table.name}_traced", fields=(*_LINEAGE_FIELDS, *table.fields)
    )
    for table in (STAGING_EVENTS, STAGING_SONGS)
)
FACT_SOURCES = Table(
    "fact_sources",
    fields(
        log_file="string",
        line_no="bigint",
        song_file="string",
        songplay_id="bigint",
        start_time="timestamp_ntz",
        user_id="bigint",
        song_id="string",
        artist_id="string",
    ),
    split=FACT_SONGPLAYS.split,
)


def load_with_lineage(warehouse: Warehouse, delivery: Delivery) -> None:
    """Overwrite the fact table from `delivery` and record each fact's source line and song file.

    Duplicate log lines and song records get separate lineage rows with the same `songplay_id`.
    """
    staging_args = (
        (
            TRACED_EVENTS,
            delivery.log_lines,
            build_path_mapping(TRACED_EVENTS, delivery.log_paths),
        ),
        (TRACED_SONGS, delivery.song_files, build_path_mapping(TRACED_SONGS)),
    )
    run_concurrently(
        warehouse.spark, (partial(load_json, warehouse, *args) for args in staging_args)
    )
    events = warehouse.read(TRACED_EVENTS)
    songs = warehouse.read(TRACED_SONGS)
    fill_facts(warehouse, events, songs)

    plays = play_records(events, *PLAY_KEYS).withColumnsRenamed(
        {"ts": "start_time", "file_path": "log_file"}
    )
    song_files = songs_with_log_columns(filter_songs_with_ids(songs)).selectExpr(
        *SONG_KEYS, "song_id", "artist_id", "file_path song_file"
    )
    fact_key = struct(*FACT_SONGPLAYS.supplied_columns).alias("fact")
    fact_ids = warehouse.read(FACT_SONGPLAYS).select(fact_key, "songplay_id")
    lineage = lookup(plays, song_files, SONG_KEYS).select(
        "log_file", "line_no", "song_file", fact_key
    )
    with cached(lineage) as cached_lineage:
        warehouse.replace(
            FACT_SOURCES,
            lookup(cached_lineage, fact_ids, ["fact"]).select("*", "fact.*"),
        )


def trace_fact_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files and return the mapping from log lines and song files to facts."""
    warehouse = Warehouse.scratch(spark)
    load_with_lineage(warehouse, inputs.delivery(spark, data_dir))
    return warehouse.read(FACT_SOURCES)
