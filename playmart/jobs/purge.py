"""Purge users from a warehouse, as if their data had never been loaded."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get_json_object,
    lit,
    regexp_extract_all,
    when,
)

from playmart.catalog import discover_tables
from playmart.functions.cleaning import parse_bigint
from playmart.functions.times import Days, days_of
from playmart.jobs.loading import user_paths
from playmart.jobs.staging import stage_records
from playmart.jobs.star_tables import fill_star
from playmart.model import DIM_TIME, DIM_USERS, FACT_SONGPLAYS, STAGING_EVENTS
from playmart.operators.joins import lookup
from playmart.plans.plays import all_not_null, last_log_days, play_records
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources import inputs
from playmart.sources.json_records import MALFORMED, last_key
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table

DEFAULT_USER_PATH = "$['userId']"


@dataclass(frozen=True)
class PurgeResult:
    """Purge statistics for one table. `users` is None for a table without a user column."""

    table: str
    rows_before: int
    rows_after: int
    users: int | None


def inactive_users(events: DataFrame, idle_days: int = 30) -> DataFrame:
    """Return users whose last `log_day` is more than `idle_days` before the latest in the log."""
    by_user = events.filter(all_not_null("user_id")).groupBy("user_id")
    last_seen = by_user.agg(F.max("log_day").alias("day"))
    latest_days = last_log_days(events, 1)
    is_idle = (
        col("day") < latest_days[0] - timedelta(idle_days)
        if latest_days
        else lit(False)
    )
    return last_seen.filter(is_idle).select("user_id")


def purge_users(warehouse: Warehouse, users: DataFrame) -> list[PurgeResult]:
    """Delete `users` from every declared table and quarantine table in the warehouse.

    Quarantined raw lines are matched using the user ID JSON paths from all previous loads.
    Time dimension rows orphaned by the purge are also deleted. Remaining rows keep their IDs, and
    only affected partitions are rewritten. An interrupted purge is safe to rerun.
    """
    # Materialize the user list first, as it may be derived from the tables about to change.
    with materialized(users.select("user_id").distinct()) as users:
        # Purge the time dimension first, while the other tables still link users to timestamps.
        time_results = (
            [_purge_time_dimension(warehouse, users)]
            if warehouse.exists(DIM_TIME)
            else []
        )
        purge_tasks = []
        for table in filter(warehouse.exists, discover_tables()):
            if "user_id" in table.columns:
                purge_tasks.append(partial(_purge_rows, warehouse, table, users))
            elif "json_text" in table.columns:
                purge_tasks.append(partial(_purge_raw_lines, warehouse, table, users))
        return run_concurrently(warehouse.spark, purge_tasks) + time_results


def _purge_rows(warehouse: Warehouse, table: Table, users: DataFrame) -> PurgeResult:
    table_df = warehouse.scan(table)
    rows_before = table_df.count()
    user_count = table_df.select("user_id").distinct().join(users, "user_id").count()
    rows_deleted = warehouse.delete(
        table, lambda df, how: lookup(df, users, ["user_id"], how)
    )
    return PurgeResult(table.name, rows_before, rows_before - rows_deleted, user_count)


def _purge_raw_lines(
    warehouse: Warehouse, table: Table, users: DataFrame
) -> PurgeResult:
    """Delete the raw lines that reference any of `users`."""
    table_df = warehouse.scan(table)
    paths = {DEFAULT_USER_PATH, *user_paths(warehouse)}
    user_refs = table_df.select(
        "json_text", explode(concat(*map(_extract_path_value, paths))).alias("user_id")
    )
    user_refs = user_refs.withColumn("user_id", parse_bigint("user_id"))
    rows_before = table_df.count()
    matched = (
        lookup(user_refs, users, ["user_id"], "left_semi")
        .select("json_text")
        .distinct()
    )
    with materialized(matched) as lines_to_delete:
        rows_deleted = warehouse.delete(
            table, lambda df, how: lookup(df, lines_to_delete, ["json_text"], how)
        )
    return PurgeResult(table.name, rows_before, rows_before - rows_deleted, None)


def _extract_path_value(path: str) -> Column:
    """Extract an array of candidate values for the JSON `path` from a rejected line.

    If parsing does not yield a plain integer, also search by regex for the path's last key. This
    handles records that are truncated, wrapped in an array, or double-encoded as a string.
    """
    parsed = array(get_json_object("json_text", path))
    pattern = rf"""{re.escape(last_key(path))}\\*["']?\s*:[\s\\"'\[]*([-+.0-9eE]+)"""
    regex_matches = regexp_extract_all("json_text", lit(rf"(?<!\w){pattern}"))
    is_plain_integer = (col("reason") != MALFORMED) & parsed[0].rlike(
        r"\A\s*[0-9]+\s*\z"
    )
    return when(is_plain_integer, parsed).otherwise(concat(parsed, regex_matches))


def _purge_time_dimension(warehouse: Warehouse, users: DataFrame) -> PurgeResult:
    """Delete time dimension rows referenced only by the staged plays and facts of `users`."""

    def get_referenced_times(how: str, days: Days | None = None) -> DataFrame:
        staged = play_records(warehouse.read(STAGING_EVENTS, days), "ts").select(
            "user_id", "ts"
        )
        times = (
            warehouse.read(FACT_SONGPLAYS, days)
            .select("user_id", "start_time")
            .union(staged)
        )
        return lookup(times, users, ["user_id"], how).select("start_time")

    rows_before = warehouse.scan(DIM_TIME).count()
    with materialized(get_referenced_times("left_semi").distinct()) as user_times:
        days = days_of(user_times, "start_time")
        with materialized(
            user_times.join(
                get_referenced_times("left_anti", days), "start_time", "anti"
            )
        ) as orphaned:
            rows_deleted = warehouse.delete(
                DIM_TIME, lambda df, how: df.join(orphaned, "start_time", how), days
            )
    return PurgeResult(DIM_TIME.name, rows_before, rows_before - rows_deleted, None)


def purge_inactive_users(
    spark: SparkSession, data_dir: str, idle_days: int = 30
) -> DataFrame:
    """Load a warehouse, purge its inactive users, and report row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    user_data_tables = [FACT_SONGPLAYS, DIM_USERS, DIM_TIME]
    users, _, _ = run_concurrently(
        spark,
        [
            partial(inactive_users, events, idle_days),
            partial(stage_records, warehouse, events),
            partial(fill_star, warehouse, events, songs, user_data_tables),
        ],
    )
    report_tables = {table.name for table in (STAGING_EVENTS, *user_data_tables)}
    return create_small_dataframe(
        spark,
        (
            astuple(result)
            for result in purge_users(warehouse, users)
            if result.table in report_tables
        ),
        "table_name string, rows_before bigint, rows_after bigint, users_removed bigint",
    )
