"""Diagnose unmatched plays and join fan-out in the exact catalog lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
)

from playmart.operators.joins import lookup
from playmart.plans.plays import PLAY_KEYS, SONG_KEYS, play_records
from playmart.plans.star import (
    songs_with_log_columns,
    filter_songs_with_ids,
    song_id_lookup,
)
from playmart.sources import inputs


def get_plays_for_songs(
    events: DataFrame, songs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the distinct plays of `songs`, or of all other songs if `how` is `left_anti`.

    Filtering by song first reduces the number of records to deduplicate.
    """
    records = play_records(events, *PLAY_KEYS).select(PLAY_KEYS)
    return lookup(
        records, songs.select(SONG_KEYS).distinct(), SONG_KEYS, how
    ).distinct()


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the distinct plays with no exact match among catalog songs that have both ids."""
    return get_plays_for_songs(
        events, songs_with_log_columns(filter_songs_with_ids(songs)), "left_anti"
    )


def missed_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each played song with no catalog match, with its `cause` and play statistics."""
    unmatched = (
        unmatched_plays(events, songs)
        .groupBy(SONG_KEYS)
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.min("ts").alias("first_play"),
            F.max("ts").alias("last_play"),
        )
    )
    titles = songs_with_log_columns(songs).select(
        *SONG_KEYS, lit("missing_id").alias("if_listed")
    )
    artists = songs.selectExpr(
        "artist_name AS artist", "'unknown_title' AS if_artist_known"
    )
    enriched = lookup(unmatched, artists.distinct(), ["artist"], "left")
    enriched = enriched.join(titles.distinct(), SONG_KEYS, "left")
    cause = coalesce("if_listed", "if_artist_known", lit("unknown_artist")).alias(
        "cause"
    )
    return enriched.select(
        *SONG_KEYS, cause, "plays", "listeners", "first_play", "last_play"
    )


def ambiguous_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return title and artist pairs matching multiple songs, with their extra fact row counts."""
    ambiguous = (
        song_id_lookup(filter_songs_with_ids(songs))
        .groupBy(SONG_KEYS)
        .agg(
            count("*").alias("candidates"),
            array_join(sort_array(collect_set("song_id")), ",").alias("song_ids"),
        )
        .filter(col("candidates") > 1)
    )
    play_counts = get_plays_for_songs(events, ambiguous).groupBy(SONG_KEYS).count()
    return ambiguous.join(play_counts, SONG_KEYS, "left").selectExpr(
        "song AS title",
        "artist AS artist_name",
        "candidates",
        "song_ids",
        "coalesce(count, 0) AS plays",
        "coalesce(count, 0) * (candidates - 1) AS extra_matches",
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played songs with no catalog match, with the cause and unmatched play count."""
    return missed_songs(
        inputs.activity_log(spark, data_dir), inputs.song_catalog(spark, data_dir)
    )


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog titles that fan out one play into multiple fact rows, with their song ids."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    return ambiguous_titles(events, songs)
