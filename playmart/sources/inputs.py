"""Readers for the five input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.model import STAGING_EVENTS, STAGING_SONGS
from playmart.session import scan_parquet
from playmart.sources.json_records import build_path_mapping

ACTIVITY_SCHEMA = f"{STAGING_EVENTS.schema}, log_day date"
LINES_SCHEMA = "file_path string, line_no bigint, json_text string"
FILES_SCHEMA = "file_path string, json_text string"


@dataclass(frozen=True)
class Delivery:
    """Raw input for a full load. Lines and songs have `file_path`, `line_no` and `json_text`.

    `log_files` optionally lists the log's `file_path` values, avoiding a full scan to find them.
    """

    log_lines: DataFrame
    log_paths: list[str]
    song_files: DataFrame
    log_files: DataFrame | None = None

    def __post_init__(self) -> None:
        """Validate the JSON paths before any job modifies the warehouse."""
        build_path_mapping(STAGING_EVENTS, self.log_paths)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, LINES_SCHEMA, path)


def read_files_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with one whole file per row, setting `line_no` to 1."""
    files_df = spark.read.schema(FILES_SCHEMA).parquet(path)
    return files_df.select(
        "file_path", lit(1).cast("bigint").alias("line_no"), "json_text"
    )


def read_paths_table(spark: SparkSession, path: str) -> list[str]:
    """Collect the JSON paths in column order from a config table with one row per column."""
    paths_df = spark.read.schema("path_no bigint, json_path string").parquet(path)
    return [json_path for _, json_path in sorted(paths_df.collect())]


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged log records, each with the `log_day` of its source file."""
    return scan_parquet(spark, ACTIVITY_SCHEMA, table_path(data_dir, "activity_log"))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged song records."""
    return scan_parquet(
        spark, STAGING_SONGS.schema, table_path(data_dir, "song_catalog")
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of newly delivered log files."""
    return read_lines_table(spark, table_path(data_dir, "log_lines"))


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newly delivered song files."""
    return read_files_table(spark, table_path(data_dir, "song_files"))


def log_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the JSON paths that map a log line's keys to the columns of `staging_events`."""
    return read_paths_table(spark, table_path(data_dir, "log_paths"))


def delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read a data directory's newly delivered log and song files, with the log's JSON paths."""
    return Delivery(
        log_lines(spark, data_dir),
        log_paths(spark, data_dir),
        song_files(spark, data_dir),
    )
