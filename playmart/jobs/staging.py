"""Bulk load raw JSON into staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.loading import LoadResult, load_json, write
from playmart.model import LOADED_FILES, STAGING_EVENTS, STAGING_SONGS
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.files import read_numbered_lines, read_path_file, read_whole_files
from playmart.sources.json_records import build_path_mapping
from playmart.sources.warehouse import Warehouse, cluster_by_month, new_load_label
from playmart.spec import Field, Table

PLAYER_CONTEXT = Table(
    "staging_player_context",
    (
        Field("file_path"),
        Field("line_no", "bigint"),
        Field("page", width=10),
        Field("context_page", width=10),
        Field("volume", "int"),
        Field("first_tag", width=10),
    ),
)
PLAYER_CONTEXT_PATHS = (
    "$['page']",
    "$['context']['page']",
    "$.context.volume",
    "$['tags'][0]",
)


def stage_events(
    warehouse: Warehouse,
    log: DataFrame | str,
    paths: Sequence[str] | str,
    *,
    append_as: str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Stage log lines from a DataFrame or directory, using a list or file of JSON paths."""
    spark = warehouse.spark
    json_paths = read_path_file(spark, paths) if isinstance(paths, str) else paths
    mapping = build_path_mapping(STAGING_EVENTS, json_paths)
    lines = read_numbered_lines(spark, log) if isinstance(log, str) else log
    return load_json(
        warehouse, STAGING_EVENTS, lines, mapping, append_as=append_as, strict=strict
    )


def stage_songs(
    warehouse: Warehouse,
    songs: DataFrame | str,
    *,
    append_as: str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Stage song files from a DataFrame or directory, mapping JSON keys to columns by name."""
    raw_df = (
        read_whole_files(warehouse.spark, songs) if isinstance(songs, str) else songs
    )
    mapping = build_path_mapping(STAGING_SONGS)
    return load_json(
        warehouse, STAGING_SONGS, raw_df, mapping, append_as=append_as, strict=strict
    )


def stage_records(warehouse: Warehouse, events: DataFrame) -> int:
    """Overwrite `staging_events` with already parsed events, and return the row count."""
    return warehouse.replace(STAGING_EVENTS, cluster_by_month(STAGING_EVENTS, events))


def remember_files(
    warehouse: Warehouse, files: DataFrame, append_as: str | None
) -> None:
    """Record each `file_path` as loaded, so that incremental loads skip it."""
    write(warehouse, LOADED_FILES, files.select("file_path").distinct(), append_as)


def build_staging_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse and stage the activity log and song catalog from `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(stage_records, warehouse, events),
            partial(warehouse.replace, STAGING_SONGS, songs),
        ],
    )
    return warehouse


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines into `staging_events`, and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.log_lines(spark, data_dir)
    paths = inputs.log_paths(spark, data_dir)
    stage_events(warehouse, lines, paths, append_as=new_load_label("bulk"))
    return warehouse.read(STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song files into `staging_songs`, and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    stage_songs(
        warehouse, inputs.song_files(spark, data_dir), append_as=new_load_label("bulk")
    )
    return warehouse.read(STAGING_SONGS)


def load_nested_paths(
    spark: SparkSession,
    data_dir: str,
    table: Table = PLAYER_CONTEXT,
    paths: Sequence[str] = PLAYER_CONTEXT_PATHS,
) -> DataFrame:
    """Load a custom staging table from nested JSON fields in the log lines."""
    warehouse = Warehouse.scratch(spark)
    load_json(
        warehouse,
        table,
        inputs.log_lines(spark, data_dir),
        build_path_mapping(table, paths),
    )
    return warehouse.read(table)
