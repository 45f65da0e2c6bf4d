"""Normalized and fuzzy matching of played titles against the song catalog.

Plays are first aggregated by title and artist, so the cost of string matching scales with the
number of distinct values rather than the size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from playmart.functions.text import normalized
from playmart.matching.diagnosis import unmatched_plays
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_per_group
from playmart.plans.plays import SONG_KEYS, distinct_plays, all_not_null
from playmart.plans.star import (
    songs_with_log_columns,
    filter_songs_with_ids,
    song_id_lookup,
)
from playmart.sources import inputs
from playmart.sources.scratch import materialize

_NORMALIZED_SONG_KEYS = ["plain_song", "plain_artist"]


def normalized_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Match each played title to a catalog song, preferring `exact` to `normalized` matches.

    Unmatched titles are labelled `none`. If several records match, the smallest ids are chosen.
    """
    normalized_cols = {
        alias: normalized(name) for alias, name in zip(_NORMALIZED_SONG_KEYS, SONG_KEYS)
    }
    play_counts = (
        distinct_plays(events).groupBy(SONG_KEYS).agg(count("*").alias("plays"))
    )
    exact_ids = (
        songs_with_log_columns(filter_songs_with_ids(songs))
        .groupBy(SONG_KEYS)
        .agg(F.min(struct("song_id", "artist_id")).alias("exact"))
    )
    normalized_ids = (
        exact_ids.withColumns(normalized_cols)
        .groupBy(_NORMALIZED_SONG_KEYS)
        .agg(F.min("exact").alias("loose"))
    )
    with_exact_ids = play_counts.withColumns(normalized_cols).join(
        exact_ids, SONG_KEYS, "left"
    )
    match_kind = (
        when(all_not_null("exact"), "exact")
        .when(all_not_null("loose"), "normalized")
        .otherwise("none")
    )
    return (
        lookup(with_exact_ids, normalized_ids, _NORMALIZED_SONG_KEYS, "left")
        .withColumns({"match_kind": match_kind, "ids": coalesce("exact", "loose")})
        .select(*SONG_KEYS, "plays", "match_kind", "ids.*")
    )


def near_matches(events: DataFrame, songs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return the closest catalog song by edit distance for each unmatched played title.

    Either the title or the artist must match exactly.
    """
    unmatched_by_song = unmatched_plays(events, songs).groupBy(SONG_KEYS)
    unmatched_counts = materialize(unmatched_by_song.agg(count("*").alias("plays")))
    catalog = song_id_lookup(filter_songs_with_ids(songs)).toDF(
        "title", "artist_name", "song_id", "artist_id"
    )
    candidates = edit_distance_join(
        unmatched_counts.select(
            "*", _explode_match_directions(*SONG_KEYS, doubtful="written")
        ),
        "written",
        catalog.select(
            "*", _explode_match_directions("title", "artist_name", doubtful="meant")
        ),
        "meant",
        ["trusts_title", "trusted"],
        max_edits,
    )
    catalog_cols = ["song_id", "artist_id", "title", "artist_name"]
    best_matches = top_per_group(candidates, SONG_KEYS, ["edits", *catalog_cols], 1)
    return best_matches.select(*SONG_KEYS, *catalog_cols, "edits", "plays")


def _explode_match_directions(title_col: str, artist_col: str, doubtful: str) -> Column:
    """Explode a song into two rows: exact title with fuzzy artist, and the reverse.

    `doubtful` names the output column that holds the value to fuzzy match.
    """
    directions = (
        struct(
            lit(exact_col == title_col).alias("trusts_title"),
            col(exact_col).alias("trusted"),
            col(fuzzy_col).alias(doubtful),
        )
        for exact_col, fuzzy_col in ((title_col, artist_col), (artist_col, title_col))
    )
    return inline(array(*directions))


def match_songs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played titles to catalog songs despite differences in case, spacing or Unicode form."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    return normalized_matches(events, songs)


def match_songs_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest catalog song for plays with a slightly misspelt title or artist name."""
    return near_matches(
        inputs.activity_log(spark, data_dir), inputs.song_catalog(spark, data_dir)
    )
