"""Build the star schema from staged events and songs.

Each builder returns a table's *candidates*: its distinct rows before required columns are checked.
Deduplication is on the full row, not the key, so a user seen at two subscription levels or an
artist with two locations has two dimension rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from playmart.functions.times import calendar_fields
from playmart.model import DIM_ARTISTS, DIM_SONGS, DIM_TIME, DIM_USERS, FACT_SONGPLAYS
from playmart.operators.constraints import filter_complete_rows
from playmart.operators.joins import (
    deduplicated_lookup,
    fits_broadcast,
    hot_keys,
    lookup,
)
from playmart.operators.repeats import digest_columns
from playmart.plans.plays import PLAY_KEYS, SONG_KEYS, all_not_null, play_records
from playmart.session import TASK_FILE_BYTES, input_bytes
from playmart.sources import inputs
from playmart.sources.scratch import cached
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table

FACT_INPUTS = (
    "page",
    "ts",
    "user_id",
    "level",
    *SONG_KEYS,
    "session_id",
    "location",
    "user_agent",
)


def play_details(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact input columns and `extra_cols` from play events, before the id lookup."""
    plays = play_records(events.select(*FACT_INPUTS, *extra_cols)).drop("page")
    return plays.withColumnRenamed("ts", "start_time")


def songs_with_log_columns(songs: DataFrame) -> DataFrame:
    """Rename title and artist name to the log's join keys, dropping rows where either is null."""
    renamed = songs.withColumnsRenamed({"title": "song", "artist_name": "artist"})
    return renamed.filter(all_not_null(*SONG_KEYS))


def song_id_lookup(songs: DataFrame) -> DataFrame:
    """Build a lookup table from `song` and `artist` to their distinct ids, including null ids."""
    return (
        songs_with_log_columns(songs)
        .select(*SONG_KEYS, "song_id", "artist_id")
        .distinct()
    )


def filter_songs_with_ids(songs: DataFrame) -> DataFrame:
    """Keep the songs that have both ids required by the fact table."""
    return songs.filter(all_not_null("song_id", "artist_id"))


def with_song_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to song and artist ids, giving one row per match or one with null ids.

    Title and artist name must match exactly; song duration is not compared.
    """
    return lookup(plays, song_id_lookup(songs), SONG_KEYS, "left")


def matched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build fact candidates from `play_details` output, without deduplicating."""
    return with_song_ids(plays, songs).select(FACT_SONGPLAYS.supplied_columns)


@contextmanager
def collapsed_matches(
    plays: DataFrame,
    songs: DataFrame,
    collapse: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> Iterator[DataFrame]:
    """Yield deduplicated fact candidates for `play_details`, caching the join within the context.

    Plays are shuffled once. If the join needs that shuffle, it also deduplicates plays whose ids
    map to a single title and artist name. Only plays with missing ids, or ids with several names,
    are shuffled again. If plays are skewed on one user and timestamp, they are instead spread
    across tasks and deduplicated map-side first.
    """
    id_lookup = song_id_lookup(songs)
    event_keys = ["start_time", "user_id"]
    if fits_broadcast(id_lookup) or hot_keys(plays, event_keys):
        with cached(with_song_ids(plays, songs).drop(*SONG_KEYS)) as matched:
            yield collapse(matched)
        return
    has_ids = all_not_null("song_id", "artist_id")
    song_window = Window.partitionBy(
        "song_id", "artist_id", when(~has_ids, xxhash64(*SONG_KEYS))
    )
    id_lookup = id_lookup.withColumn(
        "_settled", has_ids & (count("*").over(song_window) == 1)
    )
    spark = plays.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes(plays) // TASK_FILE_BYTES
    )
    num_partitions = min(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with cached(
        deduplicated_lookup(
            plays, id_lookup, SONG_KEYS, "left", event_keys, collapse
        ).drop(*SONG_KEYS)
    ) as joined:
        deduplicated = (
            joined.filter("_settled").drop("_settled").coalesce(num_partitions)
        )
        yield deduplicated.unionByName(
            collapse(joined.filter("_settled IS NOT TRUE").drop("_settled"))
        )


def songplay_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per distinct play and matching song, with null ids for unmatched plays."""
    return matched_plays(play_details(events), songs).distinct()


def user_candidates(events: DataFrame) -> DataFrame:
    """Return the distinct user rows from play events."""
    return play_records(events, "user_id").select(DIM_USERS.columns).distinct()


def song_candidates(songs: DataFrame) -> DataFrame:
    """Return the distinct songs with a non-null id, whether or not they were played."""
    return songs.filter(all_not_null("song_id")).select(DIM_SONGS.columns).distinct()


def artist_attributes(songs: DataFrame) -> DataFrame:
    """Select the artist columns of each song record, renamed to match the artist dimension."""
    renamed = (col(f"artist_{name}").alias(name) for name in DIM_ARTISTS.columns[1:])
    return songs.select("artist_id", *renamed)


def artist_candidates(songs: DataFrame) -> DataFrame:
    """Return the distinct artists with a non-null id, even if their songs have no id."""
    return artist_attributes(songs).filter(all_not_null("artist_id")).distinct()


def time_candidates(events: DataFrame) -> DataFrame:
    """Return a time row per distinct play timestamp, including plays absent from the fact table."""
    times = play_records(events, "ts").select(col("ts").alias("start_time")).distinct()
    return times.withColumns(calendar_fields("start_time"))


_BUILDERS: dict[Table, Callable[[DataFrame, DataFrame], DataFrame]] = {
    FACT_SONGPLAYS: songplay_candidates,
    DIM_USERS: lambda events, songs: user_candidates(events),
    DIM_SONGS: lambda events, songs: song_candidates(songs),
    DIM_ARTISTS: lambda events, songs: artist_candidates(songs),
    DIM_TIME: lambda events, songs: time_candidates(events),
}


def candidates(table: Table, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the candidate rows for any of the five star schema tables."""
    return _BUILDERS[table](events, songs)


def songplays(events: DataFrame, songs: DataFrame, *columns: str) -> DataFrame:
    """Return the facts a load would write, without surrogate keys, limited to `columns` if given."""
    columns = columns or FACT_SONGPLAYS.supplied_columns
    return digested_matches(events, songs, columns).distinct().select(*columns)


def digested_matches(
    events: DataFrame, songs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return facts, including duplicates, with `start_time`, `user_id`, `columns` and hashes.

    The other columns are only needed for deduplication, so hashing them first keeps long strings
    out of the shuffles.
    """
    keep_cols = {"start_time", "user_id", *SONG_KEYS, *columns}
    plays = digest_columns(
        play_details(events.filter(all_not_null(*PLAY_KEYS))), keep_cols, "play_digest"
    )
    id_lookup = digest_columns(
        song_id_lookup(filter_songs_with_ids(songs)), keep_cols, "song_digest"
    )
    return lookup(plays, id_lookup, SONG_KEYS).drop(*SONG_KEYS)


def read_songplays(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the fact rows from `data_dir`, limited to `columns` if given."""
    return Star.of_folder(spark, data_dir).facts(*columns)


def song_labels(songs: DataFrame) -> DataFrame:
    """Return one row per `song_id`, with its minimum `title` and latest known `release_year`."""
    known_year = when(col("year") > 0, col("year"))
    by_song = songs.filter(all_not_null("song_id")).groupBy("song_id")
    return by_song.agg(
        F.min("title").alias("title"), F.max(known_year).alias("release_year")
    )


def artist_labels(songs: DataFrame) -> DataFrame:
    """Return one row per `artist_id`, with its minimum `artist_name`."""
    by_artist = songs.filter(all_not_null("artist_id")).groupBy("artist_id")
    return by_artist.agg(F.min("artist_name").alias("artist_name"))


@dataclass(frozen=True)
class Star:
    """Access to the five star schema tables, either stored or lazily computed.

    `read` returns a full table, and `facts` returns the given columns of the fact table.
    `exact_time` guarantees that the time dimension has exactly one row per fact timestamp. Stored
    tables cannot guarantee this, because loads may have been appended to them.
    """

    read: Callable[[Table], DataFrame]
    facts: Callable[..., DataFrame]
    exact_time: bool

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Star:
        read = cache(warehouse.read)
        return cls(
            read,
            lambda *columns: read(FACT_SONGPLAYS).select(*columns),
            exact_time=False,
        )

    @classmethod
    def planned(cls, events: DataFrame, songs: DataFrame) -> Star:
        """Lazily build the tables for one load of the staged rows. Facts have no surrogate keys."""

        def build(table: Table) -> DataFrame:
            if table == FACT_SONGPLAYS:
                return songplays(events, songs)
            return filter_complete_rows(candidates(table, events, songs), table)

        return cls(cache(build), partial(songplays, events, songs), exact_time=True)

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        events = inputs.activity_log(spark, data_dir)
        songs = inputs.song_catalog(spark, data_dir)
        return cls.planned(events, songs)
