"""Dimensions deduplicated to one row per key to avoid fan-out when joined to facts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from playmart.jobs.staging import stage_events, stage_songs
from playmart.model import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.operators.constraints import filter_complete_rows
from playmart.operators.ranking import top_per_group
from playmart.plans.plays import all_not_null, play_records
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse
from playmart.spec import Field, Table, fields

CURRENT_USERS = Table(
    "dim_users_current",
    (*DIM_USERS.fields, Field("last_play", "timestamp_ntz")),
    key="user_id",
)
CURRENT_SONGS = Table("dim_songs_current", DIM_SONGS.fields, key="song_id")
RESOLVED_ARTISTS = Table(
    "dim_artists_resolved",
    (*DIM_ARTISTS.fields, *fields(names="bigint", songs="bigint")),
    key="artist_id",
)

_USER_ATTRIBUTE_COLUMNS = ["level", "first_name", "last_name", "gender"]
_USER_ORDER_COLUMNS = ["last_play", *_USER_ATTRIBUTE_COLUMNS]


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return each user as of their latest play. Break ties by level, names, then gender, descending."""
    valid_df = play_records(events, "user_id", "first_name", "ts")
    user_versions_df = valid_df.groupBy(DIM_USERS.columns).agg(
        F.max("ts").alias("last_play")
    )
    order_by = [desc_nulls_last(name) for name in _USER_ORDER_COLUMNS]
    return top_per_group(user_versions_df, ["user_id"], order_by, 1).drop("place")


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep one complete record per song, by latest year, longest duration, then title and artist ID."""
    valid_df = filter_complete_rows(songs.select(DIM_SONGS.columns), DIM_SONGS)
    order_by = [
        desc_nulls_last("year"),
        desc_nulls_last("duration"),
        "title",
        "artist_id",
    ]
    return top_per_group(valid_df, ["song_id"], order_by, 1).drop("place")


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert log records into the current users. Late-arriving records never overwrite newer ones."""
    users = get_latest_users(events)
    return _merge(
        warehouse,
        CURRENT_USERS,
        users,
        greatest,
        _USER_ORDER_COLUMNS,
        _USER_ATTRIBUTE_COLUMNS,
    )


def merge_songs(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Upsert song records into the current songs. Incoming records overwrite existing ones."""
    value_cols = DIM_SONGS.columns[1:]
    return _merge(
        warehouse,
        CURRENT_SONGS,
        deduplicate_songs(songs),
        coalesce,
        value_cols,
        value_cols,
    )


def _merge(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    resolve_conflict: Callable[[str, str], Column],
    value_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Upsert by key, using `resolve_conflict` to pick the incoming or existing `value_cols`.

    Returns the merged table with each row's `change`: inserted, updated (in any of `tracked_cols`)
    or unchanged. That column describes this merge only and is not persisted.
    """
    source_df = updates_df.select(table.key, struct(*value_cols).alias("new"))
    target_df = warehouse.read(table).select(
        table.key, struct(*value_cols).alias("old")
    )
    is_unchanged = expr(
        " AND ".join(f"chosen.{name} <=> old.{name}" for name in tracked_cols)
    )
    change = (
        when(col("old").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_df = materialize(
        target_df.join(source_df, table.key, "full")
        .withColumn("chosen", resolve_conflict("new", "old"))
        .select(table.key, "chosen.*", change.alias("change"))
    )
    warehouse.replace(table, merged_df)
    return merged_df.select(*table.columns, "change")


def resolve_artists(songs: DataFrame) -> DataFrame:
    """Return one row per named artist with the most frequent name, location and coordinates.

    Each distinct song record counts once per attribute; ties resolve to the smallest value.
    Coordinates that are out of range, incomplete or (0, 0) are ignored.
    """
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    coordinates = when(
        in_range & ((latitude != 0) | (longitude != 0)), array(latitude, longitude)
    )

    def build_candidate(
        attribute: str, text: Column | None = None, point: Column | None = None
    ) -> Column:
        return struct(
            lit(attribute).alias("question"),
            lit(text).alias("text"),
            lit(point).alias("point"),
        )

    def is_attribute(attribute: str) -> Column:
        return col("question") == attribute

    def get_most_frequent(attribute: str) -> Column:
        return F.min(
            when(is_attribute(attribute), struct(-col("count"), "text", "point"))
        )

    candidates = array(
        build_candidate("name", col("artist_name")),
        build_candidate("location", col("artist_location")),
        build_candidate("song", col("song_id")),
        build_candidate("home", point=coordinates),
    )
    distinct_songs_df = (
        songs.filter(all_not_null("artist_id")).select(STAGING_SONGS.columns).distinct()
    )
    return (
        distinct_songs_df.select("artist_id", inline(candidates))
        .filter("text IS NOT NULL OR point IS NOT NULL")
        .groupBy("artist_id", "question", "text", "point")
        .count()
        .groupBy("artist_id")
        .agg(
            get_most_frequent("name")["text"].alias("name"),
            get_most_frequent("location")["text"].alias("location"),
            get_most_frequent("home")["point"][0].alias("latitude"),
            get_most_frequent("home")["point"][1].alias("longitude"),
            count_if(is_attribute("name")).alias("names"),
            count_if(is_attribute("song")).alias("songs"),
        )
        .filter(col("names") > 0)
    )


def upsert_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current user dimension, upsert the incoming log, and report the changes."""
    warehouse = Warehouse.scratch(spark)
    initial_df = get_latest_users(inputs.activity_log(spark, data_dir))
    lines = inputs.log_lines(spark, data_dir)
    json_paths = inputs.log_paths(spark, data_dir)
    write_initial = partial(warehouse.replace, CURRENT_USERS, initial_df)
    run_concurrently(
        spark, [write_initial, partial(stage_events, warehouse, lines, json_paths)]
    )
    return merge_users(warehouse, warehouse.read(STAGING_EVENTS))


def upsert_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current song dimension, upsert the incoming song files, and report the changes."""
    warehouse = Warehouse.scratch(spark)
    initial_df = deduplicate_songs(inputs.song_catalog(spark, data_dir))
    files = inputs.song_files(spark, data_dir)
    write_initial = partial(warehouse.replace, CURRENT_SONGS, initial_df)
    run_concurrently(spark, [write_initial, partial(stage_songs, warehouse, files)])
    return merge_songs(warehouse, warehouse.read(STAGING_SONGS))


def resolve_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per artist, resolving conflicts to the most frequent value."""
    resolved_df = resolve_artists(inputs.song_catalog(spark, data_dir))
    return Warehouse.scratch(spark).publish(RESOLVED_ARTISTS, resolved_df)
