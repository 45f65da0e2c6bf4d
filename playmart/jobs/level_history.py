"""SCD Type 2 history of user subscription levels (free or paid), supporting late-arriving data.

A late record can split an existing validity interval, and the intervals alone do not show where
the second part starts. All level observations are therefore also kept, partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lag, lit

from playmart.functions.times import HOUR, to_date, timestamp_literal, time_bucket
from playmart.jobs.loading import append_unseen
from playmart.operators.joins import lookup
from playmart.operators.sequences import with_lead, with_running_aggregates
from playmart.plans.plays import all_not_null, last_log_days
from playmart.plans.star import read_songplays
from playmart.sources import inputs
from playmart.sources.scratch import materialize, materialize_and_measure
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.spec import MonthPartitioning, Table, fields

LEVEL_HISTORY = Table(
    "user_level_history",
    fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
)
OBSERVED_LEVELS = Table(
    "observed_levels",
    fields(user_id="bigint", ts="timestamp_ntz", level="string"),
    split=MonthPartitioning("ts"),
    owner=LEVEL_HISTORY,
)


def build_level_versions(observations: DataFrame) -> DataFrame:
    """Build one version per consecutive run of a user's level; timestamp ties use the max level."""
    partition_keys = ["user_id"]
    hour_bucket = time_bucket("ts", HOUR)
    changes = _get_hourly_level_changes(observations)
    with_previous_level = with_lead(
        changes, partition_keys, -hour_bucket, [desc("ts")], level_before="level"
    )
    version_starts = materialize(
        with_previous_level.filter("NOT level <=> level_before").drop("level_before")
    )
    versions = with_running_aggregates(
        version_starts, partition_keys, hour_bucket, ["ts"], version=(F.sum, lit(1))
    )
    return with_lead(
        versions, partition_keys, hour_bucket, ["ts"], valid_to="ts"
    ).selectExpr(
        "user_id",
        "CAST(version AS int) AS version",
        "level",
        "ts AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _get_hourly_level_changes(observations: DataFrame) -> DataFrame:
    """Return the first observation per user and hour, plus any level changes within that hour."""
    hourly_window = Window.partitionBy("user_id", "hour").orderBy("ts", desc("level"))
    df = observations.withColumn("hour", time_bucket("ts", HOUR))
    for column in ("ts", "level"):
        is_duplicate = lag(column).over(hourly_window).eqNullSafe(col(column))
        df = df.withColumn("repeated", is_duplicate).filter("NOT repeated")
    return df.select(observations.columns)


def merge_levels(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge `events` into the level history, handling late-arriving and duplicate records.

    Only affected users are rebuilt, starting from each user's earliest incoming record. For
    earlier periods, the existing versions are used instead of the raw observations.
    """
    incoming_events = events.filter(all_not_null(*OBSERVED_LEVELS.columns))
    append_unseen(warehouse, OBSERVED_LEVELS, incoming_events, new_load_label("merge"))
    observations = warehouse.read(OBSERVED_LEVELS)
    if not warehouse.exists(LEVEL_HISTORY):
        warehouse.replace(LEVEL_HISTORY, build_level_versions(observations))
        return

    affected_users, (min_date,) = materialize_and_measure(
        incoming_events.groupBy("user_id").agg(F.min("ts").alias("since")),
        F.min(to_date("since")),
    )
    if min_date is None:
        return
    history = lookup(warehouse.read(LEVEL_HISTORY), affected_users, ["user_id"], "left")
    prior_versions = history.filter("valid_from < since").selectExpr(
        "user_id", "valid_from AS ts", "level"
    )
    recent_observations = lookup(
        observations.filter(col("ts") >= timestamp_literal(min_date)),
        affected_users,
        ["user_id"],
    )
    rebuilt_history = build_level_versions(
        prior_versions.unionByName(
            recent_observations.filter("ts >= since").drop("since")
        )
    )
    unchanged_history = history.filter("since IS NULL").drop("since")
    warehouse.replace(LEVEL_HISTORY, unchanged_history.unionByName(rebuilt_history))


def with_version_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each fact to the user version valid at its start time, with nulls if none.

    Validity intervals are contiguous, so the most recently started version applies. Facts and
    versions are unioned and forward-filled in time order using hourly buckets. This avoids joining
    each fact to every version of a user whose level changes frequently.
    """
    version_struct = expr(
        "struct(version, level AS level_as_of, valid_from, valid_to) AS begun"
    )
    version_starts = history.select(
        "user_id", col("valid_from").alias("start_time"), version_struct
    )
    timeline = facts.unionByName(version_starts, allowMissingColumns=True)
    hour_bucket = time_bucket("start_time", HOUR)
    order_by = ["start_time", asc_nulls_last("begun")]
    forward_filled = with_running_aggregates(
        timeline, ["user_id"], hour_bucket, order_by, valid=(F.max, col("begun"))
    )
    return forward_filled.filter("begun IS NULL").select(*facts.columns, "valid.*")


def facts_with_level_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with the user's subscription level and validity interval at play time."""
    observations = (
        inputs.activity_log(spark, data_dir).select(OBSERVED_LEVELS.columns).dropna()
    )
    facts = materialize(read_songplays(spark, data_dir))
    return with_version_as_of(facts, materialize(build_level_versions(observations)))


def user_level_history(
    spark: SparkSession, data_dir: str, incremental_days: int = 7
) -> DataFrame:
    """Build the level history from older events, merge in the latest log days and return it."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    is_recent = col("log_day").isin(last_log_days(events, incremental_days))
    merge_levels(warehouse, events.filter(~is_recent))
    merge_levels(warehouse, events.filter(is_recent))
    return warehouse.read(LEVEL_HISTORY)
