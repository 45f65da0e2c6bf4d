"""Queries for the four business questions the star schema was designed to answer.

`plays` counts the rows of the fact-dimension join, so a key with two dimension rows fans out and
counts its facts twice. Facts are pre-aggregated by key *before* the join, which reduces even the
hottest song or user to one row. Ties are broken by ascending label, with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from playmart.functions.text import full_name
from playmart.model import DIM_ARTISTS, DIM_SONGS, DIM_TIME, DIM_USERS
from playmart.operators.ranking import top_rows
from playmart.plans.inventory import labelled_union
from playmart.plans.star import Star


def plays_by_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, labels: list[str]
) -> DataFrame:
    """Join `facts` to `dimension` on `join_key` and sum `plays` by the `labels` columns."""
    per_key = facts.groupBy(join_key).agg(F.sum("plays").alias("plays"))
    joined = per_key.join(dimension.select(join_key, *labels), join_key)
    return joined.groupBy(*labels).agg(F.sum("plays").alias("plays"))


def counted_facts(star: Star, *columns: str) -> DataFrame:
    """Select `columns` from the fact table and add a `plays` count of 1 per row."""
    return star.facts(*columns).withColumn("plays", lit(1))


def plays_by_title(star: Star) -> DataFrame:
    """Count plays per song `title`."""
    return plays_by_dimension(
        counted_facts(star, "song_id"), star.read(DIM_SONGS), "song_id", ["title"]
    )


def plays_by_artist(star: Star) -> DataFrame:
    """Count plays per `artist` name."""
    artists = star.read(DIM_ARTISTS).withColumnRenamed("name", "artist")
    return plays_by_dimension(
        counted_facts(star, "artist_id"), artists, "artist_id", ["artist"]
    )


def plays_by_hour(star: Star) -> DataFrame:
    """Count plays per `hour` of the day, skipping the time dimension join when it is redundant."""
    facts = counted_facts(star, "start_time")
    if star.exact_time:
        return facts.groupBy(F.hour("start_time").alias("hour")).agg(
            F.sum("plays").alias("plays")
        )
    return plays_by_dimension(facts, star.read(DIM_TIME), "start_time", ["hour"])


def plays_by_listener(star: Star, hour: int) -> DataFrame:
    """Count plays that start in the given hour of the day, by `first_name` and `last_name`."""
    facts = counted_facts(star, "start_time", "user_id").filter(
        F.hour("start_time") == hour
    )
    if not star.exact_time:
        times = star.read(DIM_TIME).filter(col("hour") == hour).select("start_time")
        per_timestamp = facts.groupBy("start_time", "user_id").agg(
            F.sum("plays").alias("plays")
        )
        facts = per_timestamp.join(times, "start_time")
    return plays_by_dimension(
        facts, star.read(DIM_USERS), "user_id", ["first_name", "last_name"]
    )


def most_played(play_counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows by `plays`, with their rank in `place`."""
    tiebreakers = (
        asc_nulls_last(name) for name in play_counts.columns if name != "plays"
    )
    return top_rows(play_counts, [desc("plays"), *tiebreakers], k)


def leading_titles(star: Star, k: int = 1) -> DataFrame:
    """Return the `k` most played titles. Songs with the same title are counted together."""
    return most_played(plays_by_title(star), k)


def leading_hours(star: Star, k: int = 1) -> DataFrame:
    """Return the `k` busiest hours of the day across all dates."""
    return most_played(plays_by_hour(star), k)


def leading_artists(star: Star, k: int = 3) -> DataFrame:
    """Return the `k` most played artists. Artists with the same name are counted together."""
    return most_played(plays_by_artist(star), k)


def leading_listeners(star: Star, k: int = 5, hour: int = 0) -> DataFrame:
    """Return the `k` users with the most plays in `hour`.

    Users with the same name are counted together. `user` is null if the last name is missing.
    """
    ranked = most_played(plays_by_listener(star, hour), k)
    return ranked.select(
        full_name("first_name", "last_name").alias("user"), "plays", "place"
    )


QUESTIONS = {
    "top_songs": leading_titles,
    "peak_hours": leading_hours,
    "top_artists": leading_artists,
    "top_listeners": leading_listeners,
}


def answer_all(star: Star) -> DataFrame:
    """Union all four queries into one plan with `question`, `place`, `answer` and `plays`."""

    def format_answers(ranked: DataFrame) -> DataFrame:
        label = ranked[ranked.columns[0]]
        return ranked.select("place", label.cast("string").alias("answer"), "plays")

    answers = {
        question: format_answers(query(star)) for question, query in QUESTIONS.items()
    }
    return labelled_union("question", answers)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played song title of all time."""
    return leading_titles(Star.of_folder(spark, data_dir)).drop("place")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the most plays."""
    return leading_hours(Star.of_folder(spark, data_dir)).drop("place")


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists."""
    return leading_artists(Star.of_folder(spark, data_dir)).drop("place")


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the most plays between midnight and 1 AM."""
    return leading_listeners(Star.of_folder(spark, data_dir)).drop("place")
