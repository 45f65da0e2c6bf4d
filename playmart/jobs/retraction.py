"""Roll back a faulty log delivery, as if it had never been loaded."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from playmart.jobs.star_tables import fill_star
from playmart.model import (
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOADED_FILES,
    STAGING_EVENTS,
    STAGING_SONGS,
    row_quarantine,
    text_quarantine_table,
)
from playmart.operators.joins import null_safe_join
from playmart.operators.repeats import unseen
from playmart.operators.sieve import Sieve, mark
from playmart.plans.inventory import row_counts, stored_row_counts
from playmart.plans.star import candidates
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.scratch import materialize, materialized
from playmart.sources.warehouse import (
    Warehouse,
    daily_load_label,
    cluster_by_load,
    get_affected_partitions,
)
from playmart.spec import Table

LOG_DERIVED_TABLES = (FACT_SONGPLAYS, DIM_USERS, DIM_TIME)


def retract(warehouse: Warehouse, delivery: str) -> dict[str, int]:
    """Roll back the load labelled `delivery`, and return the number of rows deleted per table.

    A star schema or quarantine row is deleted only if no other staged record produces it.
    Remaining rows keep their IDs. Staged records are deleted last, so an interrupted rollback is
    safe to rerun. The delivery's files can be loaded again. An unknown delivery is a no-op.
    """
    deleted_counts = {}
    if delivery in warehouse.loads(STAGING_EVENTS):
        retracted_events = warehouse.read(STAGING_EVENTS, load=delivery)
        days = get_affected_partitions(STAGING_EVENTS, retracted_events)
        tasks = (
            partial(_retract_from, warehouse, t, delivery, days)
            for t in LOG_DERIVED_TABLES
        )
        deleted_counts = {
            t.name: n
            for t, n in zip(
                LOG_DERIVED_TABLES, run_concurrently(warehouse.spark, tasks)
            )
        }
        deleted_counts[STAGING_EVENTS.name] = retracted_events.count()
    for table in (text_quarantine_table(STAGING_EVENTS), STAGING_EVENTS, LOADED_FILES):
        warehouse.withdraw(table, delivery)
    return deleted_counts


def _retract_from(warehouse: Warehouse, table: Table, delivery: str, days: set) -> int:
    """Delete rows derived only from `delivery` from `table` and its quarantine.

    For partitioned tables, only `days` are read, as other days cannot produce the same rows.
    """
    days = days if table.split else None
    songs = warehouse.read(STAGING_SONGS)
    staged = warehouse.scan(STAGING_EVENTS, days)
    other_events = staged.filter(staged["load"] != delivery)
    if days is not None:
        other_events = other_events.filter(STAGING_EVENTS.split.selects(days))
    retracted_events = warehouse.read(STAGING_EVENTS, load=delivery)
    derived_rows, (source_key, target_key) = candidates(
        table, retracted_events, songs
    ), _get_match_keys(table)
    with Sieve(retracted_events, source_key) as prefilter:
        retained_rows = candidates(
            table, prefilter.suspects(other_events, source_key), songs
        )
        with materialized(unseen(derived_rows, retained_rows)) as orphaned:

            def join_orphaned_rows(df: DataFrame, how: str) -> DataFrame:
                joined = null_safe_join(
                    prefilter.suspects(df, target_key), orphaned, orphaned.columns, how
                )
                return (
                    joined
                    if how == "left_semi"
                    else joined.union(prefilter.cleared(df, target_key))
                )

            for target_table in (row_quarantine(table), table):
                rows_deleted = warehouse.delete(target_table, join_orphaned_rows, days)
                warehouse.relabel(target_table, delivery)
    return rows_deleted


def _get_match_keys(table: Table) -> tuple[Column, Column]:
    """Return the source and target keys that link a staged record to its rows in `table`."""
    if table.time_column:
        return mark(["ts"], "ts"), mark([table.time_column], table.time_column)
    return mark([table.key]), mark([table.key])


def retract_log_delivery(
    spark: SparkSession, data_dir: str, log_day: date = date(2024, 12, 6)
) -> DataFrame:
    """Load the log as daily deliveries, roll one back, and report row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    tables = (STAGING_EVENTS, *LOG_DERIVED_TABLES)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    deliveries = cluster_by_load(events.withColumn("load", daily_load_label("log_day")))
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, STAGING_EVENTS, deliveries),
            partial(warehouse.replace, STAGING_SONGS, songs),
            partial(fill_star, warehouse, events, songs, LOG_DERIVED_TABLES),
        ],
    )
    counts_before = materialize(stored_row_counts(warehouse, tables, "rows_before"))
    retract(warehouse, f"log-{log_day}")

    retracted_events = events.filter(events["log_day"] == log_day)

    def get_shared_rows(table: Table) -> DataFrame:
        source_key, target_key = _get_match_keys(table)
        possible_matches = Sieve(retracted_events, source_key).suspects(
            warehouse.read(table), target_key
        )
        derived_rows = candidates(table, retracted_events, songs)
        return null_safe_join(
            possible_matches, derived_rows, table.supplied_columns, "left_semi"
        )

    shared_rows = {table.name: get_shared_rows(table) for table in LOG_DERIVED_TABLES}
    counts = counts_before.join(
        stored_row_counts(warehouse, tables, "rows_after"), "table_name"
    )
    return counts.join(row_counts(shared_rows, "rows_shared"), "table_name", "left")
