"""End-to-end tests of the documented CLI workflow. All users and songs are synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.jobs.daily_summary import DAILY_SONG_PLAYS
from playmart.jobs.dimensions import CURRENT_SONGS, CURRENT_USERS
from playmart.jobs.exports import WIDE_SONGPLAYS
from playmart.jobs.level_history import LEVEL_HISTORY
from playmart.model import (
    ALL_TABLES,
    DIM_TIME,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    row_quarantine,
    text_quarantine_table,
)
from playmart.plans.inventory import stored_columns, stored_row_counts
from playmart.plans.questions import answer_all
from playmart.plans.star import Star
from playmart.quality.star import repeated_keys
from playmart.streaming.counters import LEADERBOARD
from tests.support import (
    LOG_PATHS,
    EDGE_CASE_FILE_NAMES,
    assert_rows,
    at,
    create_input_df,
    lines,
    log_line,
    play,
    collect_sorted_rows,
    song,
)

SUNDAY = datetime(2018, 12, 30, 0, 10, 0, 123_000)
MONDAY = datetime(2018, 12, 31, 0, 20)

SONGS = [
    song(artist_location="Oslo"),
    song(artist_location="Oslo"),
    song(
        song_id="S2",
        artist_id="A2",
        artist_name="Glass Fox",
        artist_location="",
        year=0,
    ),
    song("Tides", artist_location="   "),
    song("Ember", song_id="S4", artist_id="A3", artist_name="Mira Vale"),
    song(
        "Ember", song_id="S5", artist_id="A3", artist_name="Mira Vale", extra="ignored"
    ),
    song("Untitled", song_id="", artist_id="A4", artist_name="Quiet Room"),
    {"song_id": None},
]
USER_CY = {"user_id": 3, "first_name": "Cy", "last_name": "Moss"}
LOG = [
    log_line(SUNDAY, last_name="Lane", user_id="1", item_in_session=0),
    log_line(SUNDAY, last_name="Lane", user_id=1.0, item_in_session=1),
    log_line(MONDAY, last_name="Lane", artist="Glass Fox", level="paid"),
    log_line(
        MONDAY.replace(minute=30),
        user_id=2,
        first_name="Bo",
        last_name="",
        song="Tides",
    ),
    log_line(MONDAY.replace(hour=15), song="Ember", artist="Mira Vale", **USER_CY),
    log_line(MONDAY.replace(hour=16), song="aurora", **USER_CY),
    log_line(MONDAY.replace(hour=17), song="Tides", user_id=""),
    log_line(MONDAY.replace(hour=18), page="Submit Upgrade", user_id=4),
    log_line(MONDAY, last_name="Lane", artist="Glass Fox", user_id=5),
    '{"page": "cut off for the test',
]


def write_files(folder, contents_by_name: dict[str, str]) -> str:
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    write_files(tmp_path, {"paths.json": json.dumps({"jsonpaths": LOG_PATHS})})
    songs = {
        f"A/{n}/track.json": json.dumps(record, indent=1)
        for n, record in enumerate(SONGS)
    }
    return {
        "log": write_files(tmp_path / "log", {"2018/12/events.json": "\n".join(LOG)}),
        "log_paths": str(tmp_path / "paths.json"),
        "songs": write_files(tmp_path / "songs", songs),
    }


@pytest.fixture
def run(warehouse):
    def run_command(*args: str, **options) -> int:
        options = {"warehouse": warehouse.location.uri(), **options}
        return main(
            [*args, *(f"--{k.replace('_', '-')}={v}" for k, v in options.items())]
        )

    return run_command


def get_row_counts(warehouse, tables=ALL_TABLES) -> list[int]:
    counts_by_table = dict(collect_sorted_rows(stored_row_counts(warehouse, tables)))
    return [counts_by_table[table.name] for table in tables]


def test_refresh_query_and_reset_end_to_end(warehouse, run, sources, capsys):
    assert run("refresh", **sources) == 0
    assert get_row_counts(warehouse) == [9, 8, 6, 5, 5, 5, 6]
    star = Star.stored(warehouse)
    assert_rows(
        answer_all(star),
        [
            ("top_songs", 1, "Aurora", 3),
            ("peak_hours", 1, "0", 4),
            ("top_artists", 1, "North Pier", 4),
            ("top_artists", 2, "Glass Fox", 2),
            ("top_artists", 3, "Mira Vale", 2),
            ("top_listeners", 1, "Ada Lane", 5),
            ("top_listeners", 2, None, 1),
        ],
    )
    assert_rows(repeated_keys(star), [("dim_users", "1", 2), ("dim_artists", "A1", 2)])
    expected_time_rows = {
        (SUNDAY, 0, 30, 52, 12, 2018, 0),
        (MONDAY, 0, 31, 1, 12, 2018, 1),
    }
    assert expected_time_rows <= set(collect_sorted_rows(warehouse.read(DIM_TIME)))

    capsys.readouterr()
    assert (
        run("sql", "SELECT file_path || ':' || line_no FROM quarantine_staging_events")
        == 0
    )
    assert "2018/12/events.json:10" in capsys.readouterr().out
    assert run("answer") == 0
    assert "Ada Lane" in capsys.readouterr().out
    assert run("report", "unmatched_songs") == 0
    assert "unknown_title" in capsys.readouterr().out
    assert run("check") == 0

    assert run("reset") == 0
    assert get_row_counts(warehouse) == [0] * 7
    expected_columns = [
        (t.name, f.name, n, f.type)
        for t in ALL_TABLES
        for n, f in enumerate(t.fields, 1)
    ]
    assert_rows(stored_columns(warehouse), expected_columns)


def test_maintenance_commands_update_loaded_warehouse(
    warehouse, run, sources, tmp_path
):
    assert run("load", **sources) == 0

    write_files(tmp_path / "log", {"2019/01/events.json": f"{LOG[0]}\n{log_line()}\n"})
    assert run("add-log", log=sources["log"], log_paths=sources["log_paths"]) == 0
    assert get_row_counts(warehouse, [STAGING_EVENTS, FACT_SONGPLAYS]) == [11, 7]

    late_songs_dir = write_files(
        tmp_path / "late", {"track.json": json.dumps(song("aurora"))}
    )
    assert run("add-songs", songs=late_songs_dir) == 0
    assert get_row_counts(warehouse, [STAGING_SONGS, FACT_SONGPLAYS]) == [9, 8]

    events_path = warehouse.path(STAGING_EVENTS)
    assert run("backfill", year=2018, month=12) == 0
    assert run("merge-users", events=events_path) == 0
    assert run("merge-songs", records=warehouse.path(STAGING_SONGS)) == 0
    assert run("summarize", events=events_path) == 0
    assert run("stream", "top-songs", inbox=events_path) == 0
    assert run("export", target=warehouse.location.uri()) == 0
    assert get_row_counts(
        warehouse, [CURRENT_SONGS, DAILY_SONG_PLAYS, LEADERBOARD]
    ) == [6, 7, 6]

    pii_tables = [FACT_SONGPLAYS, WIDE_SONGPLAYS, CURRENT_USERS, LEVEL_HISTORY]
    assert get_row_counts(warehouse, pii_tables) == [8, 8, 4, 7]
    pq.write_table(pa.table({"user_id": [1]}), tmp_path / "leavers.parquet")
    assert run("purge", users=tmp_path / "leavers.parquet") == 0
    assert get_row_counts(warehouse, pii_tables) == [5, 5, 3, 4]


def test_files_with_edge_case_names_are_loaded_once(warehouse, run, sources, tmp_path):
    log_files = {
        name: log_line(at(minutes=n)) for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    folders = {
        "log": write_files(tmp_path / "odd log", log_files),
        "songs": write_files(
            tmp_path / "odd songs",
            dict.fromkeys(EDGE_CASE_FILE_NAMES, json.dumps(song())),
        ),
    }
    assert run("load", "--strict", **{**sources, **folders}) == 0
    write_files(tmp_path / "odd log" / ".more", log_files)
    for _ in range(2):
        assert run("add-log", log=folders["log"], log_paths=sources["log_paths"]) == 0
    assert get_row_counts(warehouse, ALL_TABLES[:3]) == [
        2 * len(log_files),
        len(log_files),
        len(log_files),
    ]


def test_backfill_preserves_facts_from_every_ingestion_path(
    spark, warehouse, run, sources, tmp_path
):
    def write_input_table(name: str, input_name: str, records: list[dict]) -> str:
        create_input_df(spark, input_name, records).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    def make_play_overrides(hour: int) -> list[dict]:
        return [{"ts": at(hours=hour)}, {"ts": at(hours=hour), "song": "Awaited"}]

    assert run("load", **sources) == 0
    stream_events, summary_events = (
        [play(**overrides) for overrides in make_play_overrides(hour)]
        for hour in (1, 2)
    )
    assert (
        run(
            "stream",
            "star",
            inbox=write_input_table("events", "activity_log", stream_events),
        )
        == 0
    )
    assert (
        run(
            "summarize",
            events=write_input_table("summarized", "activity_log", summary_events),
        )
        == 0
    )
    raw_log_path = write_input_table(
        "lines",
        "log_lines",
        lines([log_line(**overrides) for overrides in make_play_overrides(3)]),
    )
    assert run("stream-log", inbox=raw_log_path, log_paths=sources["log_paths"]) == 0
    late_songs_dir = write_files(
        tmp_path / "awaited", {"track.json": json.dumps(song("Awaited"))}
    )
    assert run("add-songs", songs=late_songs_dir) == 0

    facts = collect_sorted_rows(warehouse.read(FACT_SONGPLAYS))
    assert len(facts) == 6 + 6
    assert run("compact") == 0
    assert_rows(warehouse.read(FACT_SONGPLAYS), facts)
    assert run("backfill", year=2024, month=12) == 0
    assert_rows(
        warehouse.read(FACT_SONGPLAYS).drop("songplay_id"), [fact[1:] for fact in facts]
    )


def test_retract_rolls_back_delivery_and_allows_reload(
    warehouse, run, sources, tmp_path
):
    assert run("load", **sources) == 0
    shutil.copytree(tmp_path / "warehouse", tmp_path / "before")
    facts = collect_sorted_rows(warehouse.read(FACT_SONGPLAYS))
    faulty_lines = [
        LOG[0],
        log_line(user_id=9),
        log_line(song="Unknown"),
        "cut off for the test",
    ]
    write_files(tmp_path / "log", {"faulty.json": "\n".join(faulty_lines)})
    quarantine_tables = [
        text_quarantine_table(STAGING_EVENTS),
        row_quarantine(FACT_SONGPLAYS),
    ]
    quarantine_counts = get_row_counts(warehouse, quarantine_tables)

    assert run("add-log", log=sources["log"], log_paths=sources["log_paths"]) == 0
    assert run("compare", other=tmp_path / "before") == 1
    counts_after_delivery = get_row_counts(warehouse)
    for _ in range(2):
        assert run("retract", delivery="delivery-1") == 0
    assert run("compare", other=tmp_path / "before") == 0
    assert_rows(warehouse.read(FACT_SONGPLAYS), facts)
    assert get_row_counts(warehouse, quarantine_tables) == quarantine_counts

    assert run("add-log", log=sources["log"], log_paths=sources["log_paths"]) == 0
    assert get_row_counts(warehouse) == counts_after_delivery
    assert run("compare", other=tmp_path / "absent") == 1


def test_failed_stage_returns_nonzero_exit_code(warehouse, run, sources, tmp_path):
    assert run("answer") == 1
    assert run("refresh", **{**sources, "songs": tmp_path / "absent"}) == 1
    assert run("load", "--strict", **sources) == 1
    assert not warehouse.exists(STAGING_EVENTS)


def test_lists_and_runs_builtin_queries(spark, odd_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_artists" in capsys.readouterr().out
    assert (
        main(
            ["query", "top_artists", f"--data={odd_folder}", f"--output={tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    assert main(["query", "no_such_query", f"--data={odd_folder}"]) == 1
