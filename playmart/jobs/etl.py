"""Main ETL job: load raw JSON into staging, then build the star schema from the staging tables.

Each run records its start and every completed table in the warehouse metadata, so a new
process can resume an interrupted run without any other state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from playmart.jobs.loading import LoadResult
from playmart.jobs.reset import reset
from playmart.jobs.staging import remember_files, stage_events, stage_songs
from playmart.jobs.star_tables import fill_star
from playmart.model import (
    ALL_TABLES,
    DIM_USERS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    row_quarantine,
    text_quarantine_table,
)
from playmart.plans.inventory import (
    labelled_union,
    row_counts,
    stored_column_counts,
    stored_row_counts,
)
from playmart.plans.questions import answer_all
from playmart.plans.star import Star
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources import inputs
from playmart.sources.inputs import Delivery
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.spec import Table

_log = logging.getLogger(__name__)

Reporter = Callable[[LoadResult], None]


def log_progress(loaded: LoadResult) -> None:
    _log.info(
        "%s: %d rows loaded, %d rejected", loaded.table, loaded.rows, loaded.rejected
    )


@dataclass(frozen=True)
class _Run:
    label: str
    append: bool
    strict: bool
    attempt: int = 1


def load(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    append: bool = False,
    strict: bool = False,
    in_order: bool = False,
    report: Reporter = log_progress,
) -> list[LoadResult]:
    """Load a delivery into staging and the star schema, calling `report` after each table write.

    Tables are overwritten by default. With `append`, the delivery is appended to staging and rows
    derived from *all* staged data are appended to the star schema, even if already present.
    A `strict` run raises `LoadRefused` instead of quarantining invalid rows. Independent
    tables load concurrently unless `strict` or `in_order` is set.
    """
    run = _Run(new_load_label("run"), append, strict)
    return _execute_steps(run, warehouse, delivery, list(ALL_TABLES), in_order, report)


def resume(
    warehouse: Warehouse, delivery: Delivery, *, report: Reporter = log_progress
) -> list[LoadResult]:
    """Resume the latest run with its original settings, or start a new run if none exists.

    Completed tables keep their rows and IDs. Output from incomplete steps is overwritten.
    """
    run_state = warehouse.read_note(None, "run")
    if run_state is None:
        return load(warehouse, delivery, report=report)
    pending_tables = [
        table
        for table in ALL_TABLES
        if get_completion_attempt(warehouse, table) is None
    ]
    if not pending_tables:
        return []
    run = replace(_Run(**run_state), attempt=run_state["attempt"] + 1)
    return _execute_steps(run, warehouse, delivery, pending_tables, False, report)


def get_completion_attempt(warehouse: Warehouse, table: Table) -> int | None:
    """Return the 1-based attempt of the latest run that completed `table`, or None if pending."""
    run_state = warehouse.read_note(None, "run")
    table_state = warehouse.read_note(table, "finished")
    if run_state and table_state and table_state["label"] == run_state["label"]:
        return table_state["attempt"]
    return None


def verify(warehouse: Warehouse) -> DataFrame:
    """Return a post-load report of column counts, row counts and the four analytics results."""
    counts_by_section = {
        "columns": stored_column_counts(warehouse, "amount"),
        "rows": stored_row_counts(warehouse, column="amount"),
    }
    table_position = array_position(
        lit([table.name for table in ALL_TABLES]), col("table_name")
    )
    table_stats = labelled_union("section", counts_by_section).select(
        "section",
        table_position.cast("int").alias("place"),
        col("table_name").alias("label"),
        "amount",
    )
    return table_stats.union(answer_all(Star.stored(warehouse)))


def refresh(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Run a full refresh: reset the warehouse, load the delivery and verify the result."""
    reset(warehouse)
    load(warehouse, delivery)
    return verify(warehouse)


def _execute_steps(
    run: _Run,
    warehouse: Warehouse,
    delivery: Delivery,
    pending_tables: list[Table],
    in_order: bool,
    report: Reporter,
) -> list[LoadResult]:
    def run_step(table: Table) -> LoadResult:
        result = _run_table_load(run, warehouse, delivery, table)
        report(result)
        warehouse.write_note(table, "finished", asdict(run))
        return result

    warehouse.write_note(None, "run", asdict(run))
    results = []
    for layer_tables in (STAGING_TABLES, STAR_TABLES):
        steps = [
            partial(run_step, table)
            for table in layer_tables
            if table in pending_tables
        ]
        if in_order or run.strict:
            results += [step() for step in steps]
        else:
            results += run_concurrently(warehouse.spark, steps)
    return results


def _run_table_load(
    run: _Run, warehouse: Warehouse, delivery: Delivery, table: Table
) -> LoadResult:
    options = {"append_as": run.label if run.append else None, "strict": run.strict}
    if table == STAGING_EVENTS:
        result = stage_events(
            warehouse, delivery.log_lines, delivery.log_paths, **options
        )
        files = delivery.log_lines if delivery.log_files is None else delivery.log_files
        remember_files(warehouse, files, options["append_as"])
        return result
    if table == STAGING_SONGS:
        return stage_songs(warehouse, delivery.song_files, **options)
    events = warehouse.read(STAGING_EVENTS)
    songs = warehouse.read(STAGING_SONGS)
    return fill_star(warehouse, events, songs, [table], **options)[0]


def _build_load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = ((result.table, result.rows, result.rejected) for result in results)
    return create_small_dataframe(
        spark, rows, "table_name string, row_count bigint, rejected_count bigint"
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job and report row, reject and distinct key counts per table."""
    warehouse = Warehouse.scratch(spark)
    report = _build_load_report(
        spark, load(warehouse, inputs.delivery(spark, data_dir))
    )
    distinct_keys = {
        table.name: warehouse.read(table).select(table.key).distinct()
        for table in STAR_TABLES
    }
    return report.join(row_counts(distinct_keys, "distinct_keys"), "table_name", "left")


def run_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery twice and report row counts after each load and final distinct counts."""
    warehouse = Warehouse.scratch(spark)
    delivery = inputs.delivery(spark, data_dir)
    first_report = _build_load_report(spark, load(warehouse, delivery, append=True))
    load(warehouse, delivery, append=True)
    distinct_rows = {
        table.name: warehouse.read(table).distinct() for table in ALL_TABLES
    }
    return (
        first_report.select("table_name", col("row_count").alias("rows_first"))
        .join(stored_row_counts(warehouse, column="rows_second"), "table_name")
        .join(row_counts(distinct_rows, "distinct_rows"), "table_name")
    )


def run_etl_resume(
    spark: SparkSession, data_dir: str, stop_at: Table = DIM_USERS
) -> DataFrame:
    """Simulate a failure right after `stop_at` is written, then resume the load."""

    def interrupt(loaded: LoadResult) -> None:
        if loaded.table == stop_at.name:
            raise InterruptedError(f"stopped during {loaded.table}")

    warehouse = Warehouse.scratch(spark)
    delivery = inputs.delivery(spark, data_dir)
    with suppress(InterruptedError):
        load(warehouse, delivery, in_order=True, report=interrupt)
    resume(warehouse, delivery)

    steps = create_small_dataframe(
        spark,
        (
            (step, t.name, get_completion_attempt(warehouse, t))
            for step, t in enumerate(ALL_TABLES, 1)
        ),
        "step int, table_name string, finished_in_run int",
    )
    quarantined = {
        **{
            table.name: warehouse.read(text_quarantine_table(table))
            for table in STAGING_TABLES
        },
        **{table.name: warehouse.read(row_quarantine(table)) for table in STAR_TABLES},
    }
    return (
        steps.join(stored_row_counts(warehouse), "table_name")
        .join(row_counts(quarantined, "rejected_count"), "table_name")
        .select(*steps.columns, "row_count", "rejected_count")
    )


def refresh_and_verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh in a scratch warehouse and return the verification report."""
    return refresh(Warehouse.scratch(spark), inputs.delivery(spark, data_dir))
