"""Data quality checks on the star schema: structure, key integrity and fact reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

from playmart.functions.times import to_date
from playmart.jobs.reset import create_tables
from playmart.jobs.staging import build_staging_warehouse
from playmart.model import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    DIMENSIONS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    row_quarantine,
)
from playmart.operators.constraints import filter_incomplete_rows
from playmart.plans.inventory import labelled_union, row_counts, stored_columns
from playmart.plans.plays import SONG_KEYS, all_not_null, is_play
from playmart.plans.star import (
    Star,
    songs_with_log_columns,
    candidates,
    filter_songs_with_ids,
    songplays,
)
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.scratch import materialize_if_large
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table


def repeated_keys(star: Star, tables: tuple[Table, ...] = STAR_TABLES) -> DataFrame:
    """Find duplicate values of each table's declared key."""

    def find_duplicates(table: Table) -> DataFrame:
        duplicates_df = star.read(table).groupBy(table.key).count().filter("count > 1")
        return duplicates_df.selectExpr(
            f"CAST({table.key} AS string) AS key_value", "count AS row_count"
        )

    return labelled_union(
        "table_name", {table.name: find_duplicates(table) for table in tables}
    )


def orphan_keys(star: Star) -> DataFrame:
    """Find fact foreign keys with no dimension row. Inner joins silently drop those facts."""
    facts = star.facts(*(dimension.key for dimension in DIMENSIONS))

    def find_orphans(dimension: Table) -> DataFrame:
        key = dimension.key
        fact_keys_df = facts.groupBy(key).agg(
            count("*").alias("facts"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        orphans_df = fact_keys_df.join(
            star.read(dimension).select(key).distinct(), key, "left_anti"
        )
        return orphans_df.selectExpr(
            f"CAST({key} AS string) AS key_value", *fact_keys_df.columns[1:]
        )

    return labelled_union(
        "dimension",
        {dimension.name: find_orphans(dimension) for dimension in DIMENSIONS},
    )


def join_fanout_stats(star: Star) -> DataFrame:
    """Count the dropped facts, duplicated facts and output rows of a join to each dimension."""
    facts = star.facts(*(dimension.key for dimension in DIMENSIONS))

    def compute_fanout(dimension: Table) -> DataFrame:
        fact_counts_df = facts.groupBy(dimension.key).agg(count("*").alias("facts"))
        dim_counts_df = (
            star.read(dimension).groupBy(dimension.key).agg(count("*").alias("held"))
        )
        return fact_counts_df.join(dim_counts_df, dimension.key, "left").agg(
            expr("sum(facts) AS facts"),
            expr("sum(facts) FILTER (WHERE held IS NULL) AS lost_facts"),
            expr("sum(facts) FILTER (WHERE held > 1) AS multiplied_facts"),
            expr("sum(facts * held) AS joined_rows"),
        )

    stats_by_dimension = {
        dimension.name: compute_fanout(dimension) for dimension in DIMENSIONS
    }
    return labelled_union("dimension", stats_by_dimension).fillna(0)


def quarantine_causes(warehouse: Warehouse) -> DataFrame:
    """Count each star table's quarantined rows, grouped by the required columns that were null."""
    causes = {
        t.name: warehouse.read(row_quarantine(t)).select("null_columns")
        for t in STAR_TABLES
    }
    by_cause = labelled_union("table_name", causes).groupBy(
        "table_name", "null_columns"
    )
    return by_cause.agg(count("*").alias("row_count"))


def reconcile(events: DataFrame, songs: DataFrame, facts: DataFrame) -> DataFrame:
    """Count staged records by load outcome for each date, alongside the row count of `facts`."""
    status = when(is_play() & all_not_null("ts", "user_id"), "looked_up").when(
        is_play(), "incomplete"
    )
    song_keys_df = (
        songs_with_log_columns(filter_songs_with_ids(songs))
        .select(SONG_KEYS)
        .distinct()
        .withColumn("known", lit(True))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_complete_play = col("fate") == "looked_up"
    event_counts_df = (
        events.groupBy(
            to_date("ts").alias("event_date"), status.alias("fate"), *SONG_KEYS
        )
        .count()
        .join(song_keys_df, SONG_KEYS, "left")
    )
    fact_counts_df = facts.groupBy(to_date("start_time").alias("event_date")).agg(
        count("*").alias("facts")
    )
    return (
        event_counts_df.unionByName(fact_counts_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count_where(col("count").isNotNull()).alias("records"),
            count_where(col("count").isNotNull() & col("fate").isNull()).alias(
                "other_pages"
            ),
            count_where(col("fate") == "incomplete").alias("incomplete"),
            count_where(is_complete_play & col("known").isNull()).alias("unmatched"),
            count_where(is_complete_play & col("known")).alias("matched"),
            coalesce(F.sum("facts"), lit(0)).alias("facts"),
        )
        .withColumn(
            "match_rate", try_divide("matched", col("matched") + col("unmatched"))
        )
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load staging, and list the on-disk columns of all seven tables."""
    warehouse = build_staging_warehouse(spark, data_dir)
    create_tables(warehouse)
    return stored_columns(warehouse)


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows a load produces in each of the seven tables."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    star = Star.planned(events, songs)
    table_dfs = {
        STAGING_EVENTS: events,
        STAGING_SONGS: songs,
        FACT_SONGPLAYS: star.facts("user_id"),
    }
    table_dfs |= {dimension: star.read(dimension) for dimension in DIMENSIONS}
    return row_counts({table.name: df for table, df in table_dfs.items()})


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate the star schema's NOT NULL constraints and count by cause."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)

    def quarantine(table: Table) -> int:
        rejected_df = filter_incomplete_rows(candidates(table, events, songs), table)
        return warehouse.replace(row_quarantine(table), rejected_df)

    run_concurrently(spark, (partial(quarantine, table) for table in STAR_TABLES))
    return quarantine_causes(warehouse)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate dimension keys a load produces, which cause fan-out in fact joins."""
    return repeated_keys(
        Star.of_folder(spark, data_dir), (DIM_USERS, DIM_SONGS, DIM_ARTISTS)
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned fact keys, whose plays are dropped by queries that join the dimension."""
    return materialize_if_large(orphan_keys(Star.of_folder(spark, data_dir)))


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate and missing dimension keys distort row counts in star schema joins."""
    return join_fanout_stats(Star.of_folder(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged records against fact rows by day, including the song match rate."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    return reconcile(events, songs, songplays(events, songs, "start_time"))
