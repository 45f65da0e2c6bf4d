"""The warehouse model: two staging tables, one fact table and four dimensions.

Names, types, byte widths and required columns follow the service's published schema.
"""

from __future__ import annotations

from playmart.spec import MonthPartitioning, Field, Table, fields

STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("artist", width=250),
        Field("auth", width=12),
        Field("first_name", width=50),
        Field("gender", width=1),
        Field("item_in_session", "int"),
        Field("last_name", width=50),
        Field("length", "double"),
        Field("level", width=4),
        Field("location", width=250),
        Field("method", width=5),
        Field("page", width=10),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        Field("song", width=250),
        Field("status", "int"),
        Field("ts", "timestamp_ntz"),
        Field("user_agent", width=500),
        Field("user_id", "bigint"),
    ),
    split=MonthPartitioning("ts"),
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", width=20),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", width=250),
        Field("artist_name", width=250),
        Field("song_id", width=20),
        Field("title", width=250),
        Field("duration", "double"),
        Field("year", "int"),
    ),
)

FACT_SONGPLAYS = Table(
    "fact_songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", "bigint", required=True),
        Field("level", width=4),
        Field("song_id", width=20, required=True),
        Field("artist_id", width=20, required=True),
        Field("session_id", "bigint"),
        Field("location", width=250),
        Field("user_agent", width=500),
    ),
    key="songplay_id",
    identity=True,
    split=MonthPartitioning("start_time"),
)

DIM_USERS = Table(
    "dim_users",
    (
        Field("user_id", "bigint"),
        Field("first_name", width=50, required=True),
        Field("last_name", width=50),
        Field("gender", width=1),
        Field("level", width=4),
    ),
    key="user_id",
)

DIM_SONGS = Table(
    "dim_songs",
    (
        Field("song_id", width=20),
        Field("title", width=250, required=True),
        Field("artist_id", width=20, required=True),
        Field("year", "int"),
        Field("duration", "double"),
    ),
    key="song_id",
)

DIM_ARTISTS = Table(
    "dim_artists",
    (
        Field("artist_id", width=20),
        Field("name", width=250, required=True),
        Field("location", width=250),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    key="artist_id",
)

DIM_TIME = Table(
    "dim_time",
    (
        Field("start_time", "timestamp_ntz"),
        Field("hour", "int", required=True),
        Field("day", "int", required=True),
        Field("week", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday", "int", required=True),
    ),
    key="start_time",
    split=MonthPartitioning("start_time", prefix="in_"),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIME)
STAR_TABLES = (FACT_SONGPLAYS, *DIMENSIONS)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)

LOADED_FILES = Table("loaded_files", fields(file_path="string"), owner=STAGING_EVENTS)


def row_quarantine(table: Table) -> Table:
    """Return the quarantine table for rows with a null in a required column of `table`."""
    nullable_fields = tuple(
        Field(field.name, field.type) for field in table.supplied_fields
    )
    return Table(
        f"quarantine_{table.name}",
        (*nullable_fields, Field("null_columns")),
        split=table.split,
    )


REJECTED_TEXT_FIELDS = fields(
    file_path="string",
    line_no="bigint",
    reason="string",
    bad_columns="string",
    json_text="string",
)


def text_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for raw records that fail to load into a staging `table`."""
    return Table(f"quarantine_{table.name}", REJECTED_TEXT_FIELDS)
