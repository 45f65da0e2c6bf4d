"""Shared views of the activity log, including the definition of a play event."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from playmart.operators.repeats import digest

NEXT_SONG_PAGE = "NextSong"
SONG_KEYS = ["song", "artist"]
SESSION_KEYS = ["user_id", "session_id"]
PLAY_KEYS = ["user_id", "ts", *SONG_KEYS]
SESSION_FACT_COLUMNS = [*SESSION_KEYS, "start_time", "song_id", "artist_id"]
MAX_SONG_SECONDS = 86_400


def is_play() -> Column:
    return col("page") == NEXT_SONG_PAGE


def all_not_null(*columns: str) -> Column:
    """Build a not-null predicate on all `columns` that can be pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def play_records(events: DataFrame, *required: str) -> DataFrame:
    """Return play events whose `required` columns are not null, including duplicates."""
    return events.filter(is_play() & all_not_null(*required))


def distinct_plays(events: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `ts`, `song`, `artist`) combinations of play events."""
    return play_records(events, *PLAY_KEYS).select(PLAY_KEYS).distinct()


def play_times(events: DataFrame) -> DataFrame:
    """Return `user_id` and `ts` per distinct play, hashing song keys to avoid shuffling strings."""
    records = play_records(events, *PLAY_KEYS).select(
        "user_id", "ts", digest(SONG_KEYS)
    )
    return records.distinct().select("user_id", "ts")


def session_records(events: DataFrame) -> DataFrame:
    """Return play events with a known session, including duplicates."""
    columns = [*SESSION_KEYS, "ts", *SONG_KEYS]
    return play_records(events, *columns).select(columns)


def valid_duration_seconds(column: str) -> Column:
    """Return the song duration, or null if it is zero, negative, NaN or longer than a day."""
    seconds = col(column)
    return when((seconds > 0) & (seconds <= MAX_SONG_SECONDS), seconds)


def plays_with_length(events: DataFrame, *, named: bool = True) -> DataFrame:
    """Return each distinct play with its maximum valid `length`.

    If `named` is false, the song and artist columns are replaced by a hash.
    """
    song_cols = SONG_KEYS if named else [digest(SONG_KEYS).alias("song_digest")]
    plays = play_records(events, *PLAY_KEYS).groupBy("user_id", "ts", *song_cols)
    return plays.agg(F.max(valid_duration_seconds("length")).alias("length"))


def last_log_days(events: DataFrame, num_days: int) -> list[date]:
    """Return the latest `num_days` distinct `log_day` values in ascending order."""
    latest = events.select("log_day").distinct().orderBy(desc("log_day")).take(num_days)
    return sorted(day for (day,) in latest)
