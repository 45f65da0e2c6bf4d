"""Load the fact table and its four dimensions from staged rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.loading import LoadResult, LoadRefused, insert
from playmart.jobs.reset import create_tables
from playmart.jobs.staging import build_staging_warehouse
from playmart.model import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)
from playmart.plans.inventory import stored_row_counts
from playmart.plans.questions import answer_all
from playmart.plans.star import Star, candidates, collapsed_matches, play_details
from playmart.session import (
    with_scaled_shuffle_partitions,
    run_concurrently,
    create_small_dataframe,
)
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table


def fill_star(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    tables: Sequence[Table] = STAR_TABLES,
    *,
    append_as: str | None = None,
    strict: bool = False,
) -> list[LoadResult]:
    """Load star schema tables from staged `events` and `songs`.

    The tables are independent and load concurrently. A `strict` load runs sequentially and fails
    fast: the first table with a rejected row is left unchanged and the rest are skipped.
    """

    def load_table(table: Table) -> LoadResult:
        if table == FACT_SONGPLAYS:
            return fill_facts(
                warehouse, events, songs, append_as=append_as, strict=strict
            )
        rows = candidates(table, events, songs)
        return insert(warehouse, table, rows, append_as=append_as, strict=strict)

    if strict:
        return [load_table(table) for table in tables]
    return run_concurrently(
        warehouse.spark, (partial(load_table, table) for table in tables)
    )


def fill_facts(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, **options
) -> LoadResult:
    """Load the fact table, passing `options` to `insert`. Facts and rejects share one lookup."""
    with collapsed_matches(play_details(events), songs) as matched:
        return insert(warehouse, FACT_SONGPLAYS, matched, **options)


def build_star_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STAR_TABLES
) -> Warehouse:
    """Build a scratch warehouse with star schema tables from the log and catalog in `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    fill_star(warehouse, events, songs, tables)
    return warehouse


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table: one row, with an ID, per distinct play and matching song."""
    return build_star_warehouse(spark, data_dir, [FACT_SONGPLAYS]).read(FACT_SONGPLAYS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the user dimension: one row per distinct user, name and level."""
    return build_star_warehouse(spark, data_dir, [DIM_USERS]).read(DIM_USERS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the song dimension: one row per distinct set of song attributes."""
    return build_star_warehouse(spark, data_dir, [DIM_SONGS]).read(DIM_SONGS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the artist dimension: one row per distinct artist, name and location."""
    return build_star_warehouse(spark, data_dir, [DIM_ARTISTS]).read(DIM_ARTISTS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension: every play timestamp with its calendar fields."""
    return build_star_warehouse(spark, data_dir, [DIM_TIME]).read(DIM_TIME)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then answer the four business questions from the stored tables."""
    return answer_all(Star.stored(build_star_warehouse(spark, data_dir)))


def run_etl_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in strict mode (no quarantine), and report each table's load status."""
    warehouse = build_staging_warehouse(spark, data_dir)
    create_tables(warehouse)
    table_names = [table.name for table in STAR_TABLES]
    outcomes = dict.fromkeys(table_names, ("loaded", 0))
    try:
        events = warehouse.read(STAGING_EVENTS)
        songs = warehouse.read(STAGING_SONGS)
        fill_star(
            warehouse,
            with_scaled_shuffle_partitions(events),
            with_scaled_shuffle_partitions(songs),
            strict=True,
        )
    except LoadRefused as error:
        outcomes |= dict.fromkeys(
            table_names[table_names.index(error.table) :], ("skipped", None)
        )
        outcomes[error.table] = ("failed", error.violations)
    steps = create_small_dataframe(
        spark,
        ((step, name, *outcomes[name]) for step, name in enumerate(table_names, 1)),
        "step int, table_name string, status string, violations bigint",
    )
    report = steps.join(stored_row_counts(warehouse, STAR_TABLES), "table_name")
    return report.select("step", "table_name", "status", "row_count", "violations")
