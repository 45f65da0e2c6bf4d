"""Incrementally load new log files into an existing star schema without duplicating plays."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from playmart.jobs.loading import LoadResult, insert_unseen
from playmart.jobs.staging import remember_files, stage_events
from playmart.jobs.star_tables import fill_facts, build_star_warehouse
from playmart.model import (
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOADED_FILES,
    STAGING_EVENTS,
    row_quarantine,
)
from playmart.plans.star import (
    matched_plays,
    play_details,
    time_candidates,
    user_candidates,
)
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources import inputs
from playmart.sources.files import (
    NAMES_AT_ONCE,
    in_groups,
    list_files,
    read_numbered_lines,
)
from playmart.sources.scratch import cached, materialized
from playmart.sources.warehouse import BASE_LOAD, Warehouse

_log = logging.getLogger(__name__)


def add_facts(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load: str
) -> LoadResult:
    """Append facts derived from `events`, skipping those that already exist."""
    if not any(map(warehouse.exists, (FACT_SONGPLAYS, row_quarantine(FACT_SONGPLAYS)))):
        return fill_facts(warehouse, events, songs, append_as=load)
    with cached(matched_plays(play_details(events), songs)) as candidates:
        return insert_unseen(warehouse, FACT_SONGPLAYS, candidates, load)


def add_dimensions(
    warehouse: Warehouse, events: DataFrame, load: str
) -> list[LoadResult]:
    """Append user and time dimension rows from `events`, skipping those that already exist."""
    candidates = {DIM_USERS: user_candidates(events), DIM_TIME: time_candidates(events)}
    inserts = (
        partial(insert_unseen, warehouse, t, rows, load)
        for t, rows in candidates.items()
    )
    return run_concurrently(warehouse.spark, inserts)


def add_to_star(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load: str
) -> list[LoadResult]:
    """Append new fact and dimension rows from `events` to the star schema concurrently."""
    fact_result, dimension_results = run_concurrently(
        warehouse.spark,
        [
            partial(add_facts, warehouse, events, songs, load),
            partial(add_dimensions, warehouse, events, load),
        ],
    )
    return [fact_result, *dimension_results]


def add_events(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load: str
) -> list[LoadResult]:
    """Stage `events` before adding them to the star schema, so facts can be rebuilt later."""
    warehouse.append(STAGING_EVENTS, events, load)
    return add_to_star(
        warehouse, warehouse.read(STAGING_EVENTS, load=load), songs, load
    )


def add_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: Sequence[str],
    songs: DataFrame,
    load: str,
) -> list[LoadResult]:
    """Parse and stage raw log lines, then add the events to the star schema."""
    staging_result = stage_events(warehouse, lines, paths, append_as=load)
    return [
        staging_result,
        *add_to_star(warehouse, warehouse.read(STAGING_EVENTS, load=load), songs, load),
    ]


def apply_delivery(
    warehouse: Warehouse,
    log: DataFrame | str,
    paths: Sequence[str],
    songs: DataFrame,
    files_at_once: int = NAMES_AT_ONCE,
) -> list[LoadResult]:
    """Stage unprocessed files from `log` and add their plays to the star schema.

    `log` is a DataFrame of lines or a directory, from which only new files are read. All new files
    are loaded in batches of `files_at_once`. Files are marked as loaded only at the end of a batch,
    and each delivery ID is derived from the batches already recorded. A retry after a failure
    therefore reuses the same ID and overwrites any partial output.
    """
    source_df = list_files(warehouse.spark, log) if isinstance(log, str) else log
    source_files = source_df.select("file_path").distinct()
    results = []
    with materialized(
        source_files.join(warehouse.read(LOADED_FILES), "file_path", "anti")
    ) as new_files:
        for batch in in_groups(new_files.orderBy("file_path"), files_at_once):
            files, delivery_id = create_small_dataframe(
                warehouse.spark, batch, "file_path string"
            ), _next_delivery_id(warehouse)
            results += add_lines(
                warehouse, _filter_lines_by_files(files, log), paths, songs, delivery_id
            )
            remember_files(warehouse, files, delivery_id)
            _log.info("%s: %d files", delivery_id, len(batch))
    return results


def _next_delivery_id(warehouse: Warehouse) -> str:
    matches = (
        re.fullmatch(r"delivery-(\d+)", label)
        for label in warehouse.loads(LOADED_FILES)
    )
    return (
        f"delivery-{max((int(match[1]) for match in matches if match), default=0) + 1}"
    )


def _filter_lines_by_files(files: DataFrame, log: DataFrame | str) -> DataFrame:
    if isinstance(log, str):
        return read_numbered_lines(files.sparkSession, log, only=files)
    return log.join(broadcast(files), "file_path", "left_semi")


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then load the log files in two deliveries and replay the second.

    Returns all facts, with an `added` flag on those that were loaded incrementally.
    """
    warehouse = build_star_warehouse(
        spark, data_dir, [FACT_SONGPLAYS, DIM_USERS, DIM_TIME]
    )
    lines = inputs.log_lines(spark, data_dir)
    paths = inputs.log_paths(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    in_first_delivery = xxhash64("file_path") < 0
    for delivery_filter in (in_first_delivery, ~in_first_delivery, ~in_first_delivery):
        apply_delivery(warehouse, lines.filter(delivery_filter), paths, songs)
    is_incremental = (col("load") != BASE_LOAD).alias("added")
    return warehouse.scan(FACT_SONGPLAYS).select(
        *FACT_SONGPLAYS.columns, is_incremental
    )
