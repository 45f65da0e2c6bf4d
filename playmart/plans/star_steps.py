"""Intermediate steps of the star schema and its queries, for tracing results to source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from playmart.functions.text import full_name
from playmart.model import DIM_SONGS, DIM_TIME, DIM_USERS, STAGING_EVENTS
from playmart.operators.joins import fits_broadcast, hot_keys, lookup
from playmart.plans.plays import all_not_null, play_records
from playmart.plans.questions import (
    leading_titles,
    plays_by_artist,
    plays_by_listener,
    plays_by_title,
)
from playmart.plans.star import (
    Star,
    artist_attributes,
    play_details,
    read_songplays,
    time_candidates,
    with_song_ids,
)
from playmart.sources import inputs

# Subscription change pages, with their names as truncated during the load.
SUBSCRIPTION_PAGES = ("Upgrade", "Submit Upg", "Downgrade", "Submit Dow")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged play events, the input to the fact table."""
    return play_records(inputs.activity_log(spark, data_dir))


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged play events with a non-null `user_id`, the input to the user dimension."""
    return play_records(inputs.activity_log(spark, data_dir), "user_id")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged songs with a non-null `song_id`, the input to the song dimension."""
    return inputs.song_catalog(spark, data_dir).filter(all_not_null("song_id"))


def filter_in(
    spark: SparkSession, data_dir: str, pages: tuple[str, ...] = SUBSCRIPTION_PAGES
) -> DataFrame:
    """Return staged events for `pages`, by default those that explain a user's level change."""
    return inputs.activity_log(spark, data_dir).filter(col("page").isin(*pages))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the artist columns of each staged song, renamed to match the artist dimension."""
    return artist_attributes(inputs.song_catalog(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged events, regardless of delivery day."""
    return (
        inputs.activity_log(spark, data_dir).select(STAGING_EVENTS.columns).distinct()
    )


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join play events to song and artist ids on title and artist name."""
    plays = play_details(inputs.activity_log(spark, data_dir))
    return with_song_ids(plays, inputs.song_catalog(spark, data_dir))


def inner_join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the song dimension, giving the rows counted by the title ranking."""
    star = Star.of_folder(spark, data_dir)
    facts = star.facts("song_id", "start_time", "user_id")
    return lookup(facts, star.read(DIM_SONGS).drop("artist_id"), ["song_id"])


def star_join(spark: SparkSession, data_dir: str, hour: int = 0) -> DataFrame:
    """Join one hour's facts to the time and user dimensions, as counted by the listener ranking."""
    events = inputs.activity_log(spark, data_dir).filter(F.hour("ts") == hour)
    star = Star.planned(events, inputs.song_catalog(spark, data_dir))
    times = star.read(DIM_TIME).select("start_time", "hour", "weekday")
    facts_with_time = star.facts("start_time", "user_id", "song_id").join(
        times, "start_time"
    )
    users = Star.of_folder(spark, data_dir).read(DIM_USERS)
    users = users.select("user_id", "first_name", "last_name")
    # Detect hot keys from the log, which is much cheaper than building the facts.
    hot_users = {} if fits_broadcast(users) else hot_keys(events, ["user_id"])
    return lookup(facts_with_time, users, ["user_id"], hot=hot_users)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the fact table."""
    return read_songplays(spark, data_dir, "start_time").agg(
        count("*").alias("row_count")
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per title."""
    return plays_by_title(Star.of_folder(spark, data_dir))


def count_by_keys(spark: SparkSession, data_dir: str, hour: int = 0) -> DataFrame:
    """Count plays by first and last name for the given hour of the day."""
    play_counts = plays_by_listener(Star.of_folder(spark, data_dir), hour)
    return play_counts.withColumn("user", full_name("first_name", "last_name"))


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the song dimension by title, so songs with the same title are adjacent."""
    return (
        Star.of_folder(spark, data_dir).read(DIM_SONGS).orderBy(asc_nulls_last("title"))
    )


def sort_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of all played artists, sorted by descending play count."""
    play_counts = plays_by_artist(Star.of_folder(spark, data_dir))
    return play_counts.orderBy(desc("plays"), "artist").select("artist")


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most played titles."""
    return leading_titles(Star.of_folder(spark, data_dir), k)


def concat_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row's full name as shown in rankings, or null if it has no last name."""
    users = Star.of_folder(spark, data_dir).read(DIM_USERS)
    return users.select("user_id", full_name("first_name", "last_name").alias("user"))


def _time_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return time_candidates(inputs.activity_log(spark, data_dir)).select(
        "start_time", field
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its hour (0-23)."""
    return _time_field(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its day of the month."""
    return _time_field(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its ISO week."""
    return _time_field(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its month."""
    return _time_field(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its calendar year."""
    return _time_field(spark, data_dir, "year")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play timestamp with its day of the week (0 = Sunday, 6 = Saturday)."""
    return _time_field(spark, data_dir, "weekday")
