"""Standalone load steps for previewing each transformation before running the full pipeline."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from playmart.functions.cleaning import (
    truncate_to_bytes,
    null_if_blank,
    null_if_empty,
    parse_epoch_ms,
)
from playmart.jobs.loading import insert
from playmart.jobs.reset import create_tables
from playmart.jobs.staging import stage_events, stage_records, build_staging_warehouse
from playmart.model import ALL_TABLES, FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.operators.constraints import null_columns, with_identity
from playmart.operators.joins import lookup
from playmart.plans.inventory import stored_column_counts, stored_row_counts
from playmart.plans.star import read_songplays, songplay_candidates
from playmart.session import create_small_dataframe
from playmart.sources import inputs
from playmart.sources.files import read_line_files
from playmart.sources.json_records import (
    PROVENANCE_COLUMNS,
    JsonPathMapping,
    accepted,
    conform_to_schema,
    build_path_mapping,
    extract_raw_values,
)
from playmart.sources.scratch import cached, materialize, create_scratch_folder
from playmart.sources.unpacking import write_line_files
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.spec import Field

_TEXT_FIELDS = [field for field in STAGING_EVENTS.fields if field.type == "string"]
_TYPED_COLUMNS = [
    field.name for field in STAGING_EVENTS.fields if field.type != "string"
]


def _get_log_layout(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> JsonPathMapping:
    path_mapping = build_path_mapping(STAGING_EVENTS, inputs.log_paths(spark, data_dir))
    return {
        field: path for field, path in path_mapping.items() if field.name in columns
    }


def _read_raw_log(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    path_mapping = _get_log_layout(spark, data_dir, columns)
    return extract_raw_values(inputs.log_lines(spark, data_dir), path_mapping).filter(
        "is_object"
    )


def _read_conformed_log(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    return conform_to_schema(
        inputs.log_lines(spark, data_dir), _get_log_layout(spark, data_dir, columns)
    )


def _read_log_text_columns(
    spark: SparkSession, data_dir: str, clean_field: Callable[[Field], Column]
) -> DataFrame:
    raw_log = _read_raw_log(spark, data_dir, [field.name for field in _TEXT_FIELDS])
    return raw_log.select(
        *PROVENANCE_COLUMNS,
        *(clean_field(field).alias(field.name) for field in _TEXT_FIELDS),
    )


def prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the input log into nested directories and read all lines back recursively."""
    log_dir = create_scratch_folder(spark, "logs")
    written_files = write_line_files(inputs.log_lines(spark, data_dir), log_dir)
    lines = read_line_files(spark, log_dir).toDF("stored_path", "json_text")
    return lookup(lines, written_files, ["stored_path"]).select(
        "file_path", "json_text"
    )


def json_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse song files by matching JSON keys to column names, and return the valid rows."""
    conformed = conform_to_schema(
        inputs.song_files(spark, data_dir), build_path_mapping(STAGING_SONGS)
    )
    return accepted(conformed).select("file_path", *STAGING_SONGS.columns)


def json_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines using the JSONPaths file, and return the valid rows."""
    conformed = _read_conformed_log(spark, data_dir, STAGING_EVENTS.columns)
    return accepted(conformed).select(*PROVENANCE_COLUMNS, *STAGING_EVENTS.columns)


def empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's string columns with only empty strings replaced by null."""
    return _read_log_text_columns(
        spark, data_dir, lambda field: null_if_empty(field.name)
    )


def blanks_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's string columns with whitespace-only values replaced by null."""
    return _read_log_text_columns(
        spark, data_dir, lambda field: null_if_blank(field.name)
    )


def truncate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's string columns truncated to their declared byte widths."""
    return _read_log_text_columns(
        spark, data_dir, lambda field: truncate_to_bytes(field.name, field.width)
    )


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's epoch milliseconds as UTC timestamps, with null if missing or invalid."""
    return _read_raw_log(spark, data_dir, ["ts"]).select(
        *PROVENANCE_COLUMNS, parse_epoch_ms("ts").alias("ts")
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and timestamp log columns to their declared types and list failed casts."""
    records = _read_conformed_log(spark, data_dir, _TYPED_COLUMNS).filter("is_object")
    return records.select(*PROVENANCE_COLUMNS, *_TYPED_COLUMNS, "bad_columns")


def stage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw log to already staged events without deduplicating, and return the table."""
    warehouse = Warehouse.scratch(spark)
    stage_records(warehouse, inputs.activity_log(spark, data_dir))
    lines = inputs.log_lines(spark, data_dir)
    paths = inputs.log_paths(spark, data_dir)
    stage_events(warehouse, lines, paths, append_as=new_load_label("bulk"))
    return warehouse.read(STAGING_EVENTS)


def not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate facts with NOT NULL violations in `null_columns` (null for valid rows)."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    candidates = songplay_candidates(events, songs)
    return candidates.withColumn("null_columns", null_columns(FACT_SONGPLAYS))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with a generated `songplay_id`, materialized to be stable across reads."""
    return materialize(
        with_identity(read_songplays(spark, data_dir), FACT_SONGPLAYS.key)
    )


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the fact query results into an empty table, generating IDs, and return the table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(FACT_SONGPLAYS)
    # Cache the facts because they feed both the table and its quarantine.
    with cached(read_songplays(spark, data_dir)) as facts:
        insert(warehouse, FACT_SONGPLAYS, facts, append_as=new_load_label("insert"))
    return warehouse.read(FACT_SONGPLAYS)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, preserving already staged rows, and report column and row counts."""
    warehouse = build_staging_warehouse(spark, data_dir)
    create_tables(warehouse)
    return stored_column_counts(warehouse).join(
        stored_row_counts(warehouse), "table_name"
    )


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all tables from a staging-only warehouse and report the rows dropped per table."""
    warehouse = build_staging_warehouse(spark, data_dir)
    existed_before = [warehouse.exists(table) for table in ALL_TABLES]
    counts = dict(stored_row_counts(warehouse).collect())
    for table in ALL_TABLES:
        warehouse.drop(table)
    return create_small_dataframe(
        spark,
        (
            (t.name, existed, counts[t.name], warehouse.exists(t))
            for t, existed in zip(ALL_TABLES, existed_before)
        ),
        "table_name string, existed boolean, rows_dropped bigint, remains boolean",
    )
