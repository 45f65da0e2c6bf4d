"""Match each play to exactly one song, using duration to disambiguate multiple candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    when,
)

from playmart.operators.joins import lookup
from playmart.operators.sequences import with_running_aggregates
from playmart.plans.plays import (
    PLAY_KEYS,
    SONG_KEYS,
    play_records,
    plays_with_length,
    valid_duration_seconds,
)
from playmart.plans.star import songs_with_log_columns, filter_songs_with_ids
from playmart.sources import inputs
from playmart.sources.scratch import materialize

_LOOKUP_KEYS = [*SONG_KEYS, "length"]
_NULL_LENGTH_FILL = {"length": 0.0}


def closest_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Match each play to the candidate song whose duration is closest to the play's length.

    Plays without candidates are dropped. On a tie, or if the play or title has no valid length,
    the smallest ids are chosen. Matches are computed once per distinct song key and length, then
    joined back to the plays.
    """
    catalog = songs_with_log_columns(filter_songs_with_ids(songs)).select(
        *SONG_KEYS,
        valid_duration_seconds("duration").alias("duration"),
        struct("song_id", "artist_id").alias("ids"),
    )
    title_stats = catalog.groupBy(SONG_KEYS).agg(
        count_distinct("ids").alias("candidates"), F.min("ids").alias("first_ids")
    )
    plays = play_records(events, *PLAY_KEYS).withColumn(
        "length", valid_duration_seconds("length")
    )
    play_lengths = materialize(plays.select(_LOOKUP_KEYS).distinct())
    best_matches = materialize(
        lookup(play_lengths, title_stats, SONG_KEYS)
        .join(_find_nearest_by_duration(play_lengths, catalog), _LOOKUP_KEYS, "left")
        .withColumn("ids", coalesce("best.ids", "first_ids"))
        .select(*_LOOKUP_KEYS, "ids.*", "best.gap_seconds", "candidates")
        .fillna(_NULL_LENGTH_FILL)
    )
    matched = lookup(
        plays_with_length(events).fillna(_NULL_LENGTH_FILL), best_matches, _LOOKUP_KEYS
    )
    return matched.select(
        *PLAY_KEYS, "song_id", "artist_id", "gap_seconds", "candidates"
    )


def _find_nearest_by_duration(play_lengths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the `best` catalog record for each play length without an all-pairs comparison.

    Only the nearest duration on either side can be the best match. Lengths and durations are
    unioned and sorted in both directions, and each length takes the preceding duration, as in an
    as-of join.
    """
    catalog_durations = (
        catalog.filter("duration IS NOT NULL")
        .groupBy(*SONG_KEYS, col("duration").alias("length"))
        .agg(F.min("ids").alias("ids"))
    )
    combined = (
        play_lengths.filter("length IS NOT NULL")
        .unionByName(catalog_durations, allowMissingColumns=True)
        .withColumn("direction", explode(lit([1, -1])))
        .withColumn("position", col("direction") * col("length"))
    )
    forward_filled = with_running_aggregates(
        combined,
        [*SONG_KEYS, "direction"],
        floor("position"),
        ["position", asc_nulls_last("ids")],
        last=(F.max, when(col("ids").isNotNull(), struct("position", "ids"))),
    )
    gap = (col("position") - col("last.position")).alias("gap_seconds")
    candidates = forward_filled.filter("ids IS NULL AND last IS NOT NULL")
    return candidates.groupBy(_LOOKUP_KEYS).agg(
        F.min(struct(gap, "last.ids")).alias("best")
    )


def match_songs_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to the song with the same title and artist and the closest duration."""
    return closest_songs(
        inputs.activity_log(spark, data_dir), inputs.song_catalog(spark, data_dir)
    )
