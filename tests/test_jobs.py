"""Tests for job failure handling, resumability and idempotency.

The malformed lines and injected failures are synthetic.
"""

from __future__ import annotations

import json

import pytest

from playmart.jobs import etl, incremental, loading
from playmart.jobs.daily_summary import DAILY_SONG_PLAYS, apply_log
from playmart.jobs.dimensions import (
    CURRENT_SONGS,
    CURRENT_USERS,
    merge_songs,
    merge_users,
)
from playmart.jobs.exports import WIDE_SONGPLAYS, export_wide
from playmart.jobs.level_history import LEVEL_HISTORY, merge_levels
from playmart.jobs.lineage import FACT_SOURCES, load_with_lineage
from playmart.jobs.loading import LoadRefused
from playmart.jobs.purge import purge_users
from playmart.jobs.repairs import (
    PENDING_PLAYS,
    hold_unmatched,
    rebuild_month,
    replay_pending_plays,
)
from playmart.jobs.staging import stage_events
from playmart.jobs.star_tables import fill_facts, fill_star
from playmart.model import (
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    row_quarantine,
    text_quarantine_table,
)
from playmart.plans.questions import leading_hours
from playmart.plans.star import Star, songplays
from playmart.sources.inputs import Delivery
from playmart.sources.warehouse import Warehouse
from tests.support import (
    LOG_PATHS,
    assert_rows,
    at,
    day,
    with_read_failure,
    list_data_files,
    create_input_df,
    lines,
    log_line,
    play,
    collect_sorted_rows,
    song,
)


@pytest.fixture
def log(spark):
    return lambda *records: create_input_df(spark, "activity_log", list(records))


@pytest.fixture
def catalog(spark):
    return create_input_df(spark, "song_catalog", [song()])


def make_delivery(spark, raw_lines: list[str]) -> Delivery:
    song_files = create_input_df(
        spark, "log_lines", lines([json.dumps(song())], "songs/a.json")
    )
    return Delivery(
        create_input_df(spark, "log_lines", lines(raw_lines)), LOG_PATHS, song_files
    )


def fault(*arguments) -> None:
    raise InterruptedError("made-up fault")


def stored_facts(warehouse) -> set[tuple]:
    facts = collect_sorted_rows(warehouse.read(FACT_SONGPLAYS))
    assert len({songplay_id for songplay_id, *_ in facts}) == len(facts)
    return set(facts)


def test_interrupted_append_resumes_without_reloading_completed_tables(
    spark, warehouse
):
    delivery = make_delivery(spark, [log_line(), log_line(song="Unknown"), "{"])
    etl.load(warehouse, delivery, append=True)
    facts_before = stored_facts(warehouse)

    def fail_on_fact_table(result):
        if result.table == FACT_SONGPLAYS.name:
            fault()

    with pytest.raises(InterruptedError):
        etl.load(warehouse, delivery, append=True, report=fail_on_fact_table)
    restarted = Warehouse(spark, warehouse.location.uri())
    assert [result.table for result in etl.resume(restarted, delivery)] == [
        FACT_SONGPLAYS.name
    ]
    assert etl.resume(restarted, delivery) == []

    assert len(stored_facts(warehouse) - facts_before) == len(facts_before) == 1
    assert warehouse.read(row_quarantine(FACT_SONGPLAYS)).count() == 2
    assert_rows(leading_hours(Star.stored(warehouse)), [(0, 4, 1)])

    etl.load(warehouse, delivery)
    assert_rows(leading_hours(Star.stored(warehouse)), [(0, 1, 1)])
    assert warehouse.read(text_quarantine_table(STAGING_EVENTS)).count() == 1


def test_strict_load_keeps_tables_written_before_first_violation(
    warehouse, log, catalog
):
    with pytest.raises(LoadRefused, match="dim_users.*1 with null first_name"):
        fill_star(
            warehouse,
            log(play(), play(user_id=2, first_name=None)),
            catalog,
            strict=True,
        )
    assert len(stored_facts(warehouse)) == 2
    assert not warehouse.exists(DIM_USERS) and not warehouse.exists(DIM_SONGS)


def test_retrying_interrupted_delivery_is_idempotent(
    spark, warehouse, catalog, monkeypatch
):
    lines_df = create_input_df(
        spark, "log_lines", lines([log_line(), log_line(user_id=""), "{"])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "remember_files", fault)
        incremental.apply_delivery(warehouse, lines_df, LOG_PATHS, catalog)

    assert incremental.apply_delivery(warehouse, lines_df, LOG_PATHS, catalog)
    assert not incremental.apply_delivery(warehouse, lines_df, LOG_PATHS, catalog)
    tables = [FACT_SONGPLAYS, DIM_USERS, DIM_TIME]
    tables += [row_quarantine(FACT_SONGPLAYS), text_quarantine_table(STAGING_EVENTS)]
    assert [warehouse.read(table).count() for table in tables] == [1] * 5


@pytest.mark.parametrize("budget", [0, 3, 100])
def test_deduplicates_facts_regardless_of_broadcast_limit(
    unusual_spark, tmp_path, monkeypatch, budget
):
    monkeypatch.setattr(loading, "MAX_BROADCAST_DIGESTS", budget)
    warehouse = Warehouse(unusual_spark, str(tmp_path))
    songs = create_input_df(unusual_spark, "song_catalog", [song()])
    existing_plays = [
        play(at(days=-9)),
        play(None),
        *(play(at(minutes=n)) for n in range(5)),
    ]
    new_plays = [
        play(at(days=-9), level=None),
        play(None, user_id=2),
        play(at(minutes=9)),
    ]

    fill_facts(
        warehouse, create_input_df(unusual_spark, "activity_log", existing_plays), songs
    )
    facts_before = stored_facts(warehouse)
    redelivered_df = create_input_df(
        unusual_spark, "activity_log", existing_plays + new_plays
    )
    result = incremental.add_facts(warehouse, redelivered_df, songs, "second")
    assert (result.rows, result.rejected) == (2, 1)
    assert facts_before < stored_facts(warehouse)


def test_merge_users_ignores_older_records_and_recovers_from_failure(warehouse, log):
    merge_users(warehouse, log(play(at(days=5), level="paid")))
    with pytest.raises(Exception, match="made-up fault"):
        merge_users(warehouse, with_read_failure(log(play(at(days=9)))))

    late_events = log(play(at(days=1)), play(user_id=2))
    changes = merge_users(warehouse, late_events).select("user_id", "level", "change")
    assert_rows(changes, [(1, "paid", "unchanged"), (2, "free", "inserted")])
    users_before = collect_sorted_rows(warehouse.read(CURRENT_USERS))
    merge_users(warehouse, late_events)
    assert_rows(warehouse.read(CURRENT_USERS), users_before)


def test_song_upsert_overwrites_entire_row(spark, warehouse):
    merge_songs(
        warehouse,
        create_input_df(spark, "song_catalog", [song(year=1999, duration=9.0)]),
    )
    for change in ("updated", "unchanged"):
        merged = merge_songs(
            warehouse, create_input_df(spark, "song_catalog", [song(year=0)])
        )
        assert_rows(merged.select("change"), [(change,)])
    assert_rows(warehouse.read(CURRENT_SONGS), [("S-Aurora", "Aurora", "A1", 0, None)])


def test_late_arriving_record_splits_existing_level_period(warehouse, log):
    merge_levels(warehouse, log(play(at(days=0)), play(at(days=4)), play(user_id=2)))
    for _ in range(2):
        merge_levels(warehouse, log(play(at(days=2), level="paid")))
    assert_rows(
        warehouse.read(LEVEL_HISTORY),
        [
            (1, 1, "free", at(days=0), at(days=2), False),
            (1, 2, "paid", at(days=2), at(days=4), False),
            (1, 3, "free", at(days=4), None, True),
            (2, 1, "free", at(days=0), None, True),
        ],
    )


def test_replay_loads_each_pending_play_once(spark, warehouse, log, catalog):
    events = log(play(), play(song="Tides"), play(song="Tides"), play(song="Unknown"))
    fill_facts(warehouse, events, catalog)
    hold_unmatched(warehouse, events, catalog)
    facts_before = stored_facts(warehouse)
    new_songs = create_input_df(spark, "song_catalog", [song("Tides")])

    assert [replay_pending_plays(warehouse, new_songs).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert facts_before < stored_facts(warehouse)
    assert_rows(warehouse.read(PENDING_PLAYS).select("song"), [("Unknown",)])


def test_backfill_rewrites_only_target_month_partition(warehouse, log, catalog):
    fill_facts(warehouse, log(play(at(days=-5)), play(at(days=0))), catalog)
    november_files = list_data_files(
        f"{warehouse.path(FACT_SONGPLAYS)}/year=2024/month=11"
    )
    all_events = log(*(play(at(days=offset)) for offset in (-5, -4, 0, 29, 30)))
    for _ in range(2):
        rebuild_month(warehouse, all_events, catalog, 2024, 12)
    assert sorted(ts for _, ts, *_ in stored_facts(warehouse)) == [
        at(days=n) for n in (-5, 0, 29)
    ]
    assert november_files and november_files <= list_data_files(
        warehouse.path(FACT_SONGPLAYS)
    )


def test_daily_summary_rewrites_only_affected_partitions(warehouse, log, catalog):
    apply_log(warehouse, log(play(at(days=0)), play(at(days=1))), catalog)
    unaffected_files = list_data_files(
        f"{warehouse.path(DAILY_SONG_PLAYS)}/day={day(1)}"
    )
    for _ in range(2):
        apply_log(
            warehouse, log(play(at(days=0)), play(at(hours=1), level="paid")), catalog
        )
    expected = [(day(0), "S-Aurora", 2, 1, 1), (day(1), "S-Aurora", 1, 0, 1)]
    assert_rows(warehouse.read(DAILY_SONG_PLAYS), expected)
    assert unaffected_files and unaffected_files <= list_data_files(
        warehouse.path(DAILY_SONG_PLAYS)
    )


def test_export_overwrites_previous_export(warehouse, log, catalog):
    export_wide(warehouse, songplays(log(play(at(days=-5)), play()), catalog), catalog)
    export_wide(warehouse, songplays(log(play()), catalog), catalog)
    assert_rows(
        warehouse.read(WIDE_SONGPLAYS).select("title", "month"), [("Aurora", 12)]
    )


def test_purge_covers_quarantine_tables_and_preserves_other_ids(spark, warehouse):
    purged_user_lines = [
        log_line(at(hours=1), user_id=7),
        log_line(at(hours=2), user_id=7, song="Unknown"),
    ]
    purged_user_lines += [
        log_line(user_id="7", status="word"),
        '{"userId": "7", "firstName": "A',
    ]
    etl.load(
        warehouse,
        make_delivery(spark, [log_line(), '{"userId": 77, "page', *purged_user_lines]),
    )
    retained_facts = {fact for fact in stored_facts(warehouse) if fact[2] != 7}
    users = spark.range(7, 8).toDF("user_id")

    purge_users(warehouse, users)
    assert stored_facts(warehouse) == retained_facts
    assert warehouse.read(row_quarantine(FACT_SONGPLAYS)).isEmpty()
    assert_rows(
        warehouse.read(text_quarantine_table(STAGING_EVENTS)).select("line_no"), [(2,)]
    )
    assert_rows(warehouse.read(DIM_TIME).select("start_time"), [(at(),)])
    files = list_data_files(warehouse.location.uri())
    assert all(
        result.rows_before == result.rows_after
        for result in purge_users(warehouse, users)
    )
    assert list_data_files(warehouse.location.uri()) == files


@pytest.mark.parametrize("key", ["userId", "account"])
def test_purge_matches_nested_and_encoded_lines_by_jsonpaths_key(spark, warehouse, key):
    def make_json_variants(user_id) -> list[str]:
        record = {key: user_id, "status": "word"}
        payloads = (
            [record],
            json.dumps(record),
            json.dumps(json.dumps([record])),
            record,
        )
        return [*map(json.dumps, payloads), "{}" + json.dumps(record)]

    lines_df = create_input_df(
        spark,
        "log_lines",
        lines(
            make_json_variants("7") + make_json_variants(7) + make_json_variants("77")
        ),
    )
    stage_events(warehouse, lines_df, [*LOG_PATHS[:-1], f"$.{key}"])
    purge_users(warehouse, spark.range(7, 8).toDF("user_id"))
    remaining = warehouse.read(text_quarantine_table(STAGING_EVENTS)).select(
        "json_text"
    )
    assert_rows(remaining, list(zip(make_json_variants("77"))))


def test_delivery_reads_only_affected_month_partitions(spark, warehouse, log, catalog):
    incremental.add_events(warehouse, log(play(at(days=-5)), play()), catalog, "first")
    for path in list_data_files(warehouse.location.uri()):
        if "month=11" in str(path):
            path.write_text("made-up damage that would fail any read")
    records = [
        record
        for n in range(3)
        for record in lines([log_line(at(hours=n))], f"{n}.json")
    ]
    lines_df = create_input_df(spark, "log_lines", records)
    results = incremental.apply_delivery(
        warehouse, lines_df, LOG_PATHS, catalog, files_at_once=2
    )
    assert [result.rows for result in results if result.table == DIM_TIME.name] == [
        1,
        1,
    ]


def test_lineage_rows_share_an_id_iff_they_produce_the_same_fact(spark, warehouse):
    raw_lines = [
        log_line(),
        log_line(item_in_session=5),
        log_line(level=None),
        log_line(song="Unknown"),
    ]
    load_with_lineage(warehouse, make_delivery(spark, raw_lines))
    lineage_df = warehouse.read(FACT_SOURCES).join(
        warehouse.read(FACT_SONGPLAYS), "songplay_id"
    )
    assert_rows(
        lineage_df.select("line_no", "level"), [(1, "free"), (2, "free"), (3, None)]
    )
    assert len(stored_facts(warehouse)) == 2
