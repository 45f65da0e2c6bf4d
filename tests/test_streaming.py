"""Streaming results are unaffected by out-of-order input and micro-batch retries."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from playmart.model import DIM_TIME, DIM_USERS, FACT_SONGPLAYS, text_quarantine_table
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table
from playmart.streaming.counters import (
    HOURLY_PLAYS,
    LEADERBOARD,
    SONG_TOTALS,
    hourly_plays_job,
    leaderboard_job,
)
from playmart.streaming.errors import ERROR_CONTEXT, error_context_job
from playmart.streaming.ingest import (
    STREAMED_EVENTS,
    log_ingest_job,
    songplays_job,
    star_job,
)
from playmart.streaming.runner import (
    MicroBatch,
    StreamJob,
    read_parquet_stream,
    replay,
    start,
)
from playmart.streaming.sessions import LISTENING_SESSIONS, listening_sessions_job
from playmart.streaming.users import USER_STATE, user_state_job
from tests.support import (
    LOG_PATHS,
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    create_input_df,
    play,
    run_sql_file,
    collect_sorted_rows,
    song,
)


def run_with_a_crash(job: StreamJob, stream: DataFrame, warehouse: Warehouse) -> None:
    """Fail the query after the second batch is written but before it commits, then restart it."""
    applied_batch_ids = []

    def apply_and_crash_once(warehouse, batch):
        job.apply(warehouse, batch)
        applied_batch_ids.append(batch.number)
        if applied_batch_ids == [0, 1]:
            raise InterruptedError("made-up fault")

    failing_job = replace(job, apply=apply_and_crash_once)
    with pytest.raises(StreamingQueryException, match="made-up fault"):
        start(failing_job, stream, warehouse).awaitTermination()
    start(failing_job, stream, warehouse).awaitTermination()
    assert applied_batch_ids == [0, 1, 1, 2]


@pytest.fixture(scope="module")
def recovered(spark, odd_folder, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by concurrent streams that each crashed and recovered once."""

    def create_shuffled_stream(df: DataFrame) -> DataFrame:
        input_dir = str(tmp_path_factory.mktemp("inbox"))
        df.repartition(3).write.parquet(input_dir, "append")
        return read_parquet_stream(spark, input_dir, df.schema, files_per_batch=1)

    songs_df = inputs.song_catalog(spark, odd_folder)
    events_df = create_shuffled_stream(inputs.activity_log(spark, odd_folder))
    jobs = [
        songplays_job(songs_df),
        leaderboard_job(songs_df),
        hourly_plays_job(),
        user_state_job(),
    ]
    streams = dict.fromkeys(
        [*jobs, listening_sessions_job(), error_context_job()], events_df
    )
    streams[log_ingest_job(LOG_PATHS)] = create_shuffled_stream(
        inputs.log_lines(spark, odd_folder)
    )

    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_concurrently(
        spark, (partial(run_with_a_crash, *pair, warehouse) for pair in streams.items())
    )
    return warehouse


@pytest.mark.parametrize(
    ("sql_name", "table"),
    [
        ("stream_log_ingest", STREAMED_EVENTS),
        ("facts", FACT_SONGPLAYS),
        ("stream_hourly_plays", HOURLY_PLAYS),
        ("stream_top_songs", LEADERBOARD),
        ("stream_user_state", USER_STATE),
        ("stream_listening_sessions", LISTENING_SESSIONS),
        ("stream_error_context", ERROR_CONTEXT),
    ],
)
def test_batch_retry_is_idempotent(recovered, odd_folder, sql_name, table):
    actual_df = recovered.read(table).drop("songplay_id", "level_seen", "location_seen")
    assert_matches_sql(actual_df.toArrow(), sql_name, odd_folder)


def test_streamed_facts_have_unique_ids(recovered):
    ids = collect_sorted_rows(recovered.read(FACT_SONGPLAYS).select("songplay_id"))
    assert len(set(ids)) == len(ids)


def test_each_invalid_line_is_quarantined_once(recovered, odd_folder):
    rejects = collect_sorted_rows(run_sql_file("load_rejects", odd_folder))
    expected = [tuple(rest) for dataset, *rest in rejects if dataset == "log"]
    assert_rows(recovered.read(text_quarantine_table(STREAMED_EVENTS)), expected)


def test_streamed_dimensions_match_full_load(spark, warehouse, odd_folder):
    job = star_job(inputs.song_catalog(spark, odd_folder))
    replay(
        job,
        inputs.table_path(odd_folder, "activity_log"),
        inputs.ACTIVITY_SCHEMA,
        warehouse,
    )
    for table in (DIM_USERS, DIM_TIME):
        assert_matches_sql(warehouse.read(table).toArrow(), table.name, odd_folder)


def test_single_play_batch_rewrites_one_partition_per_table(spark, warehouse):
    songs_df = create_input_df(
        spark, "song_catalog", [song(f"Song {n}") for n in range(8)]
    )
    initial_events = [play(at(days=n), user_id=n, song=f"Song {n}") for n in range(8)]
    initial_events += [
        play(at(days=n, minutes=2), user_id=n, page="Error") for n in range(8)
    ]
    late_events = [play(at(days=3, minutes=1), user_id=3, song="Song 3")]

    def measure_file_rewrites(job: StreamJob, table: Table) -> tuple[int, bool]:
        job.apply(
            warehouse,
            MicroBatch(
                create_input_df(spark, "activity_log", initial_events), 0, "first"
            ),
        )
        files_before = list_data_files(warehouse.path(table))
        job.apply(
            warehouse,
            MicroBatch(
                create_input_df(spark, "activity_log", late_events), 1, "second"
            ),
        )
        return (
            len(files_before - list_data_files(warehouse.path(table))),
            len(files_before) > 4,
        )

    tables_by_job = {
        leaderboard_job(songs_df): SONG_TOTALS,
        user_state_job(): USER_STATE,
        listening_sessions_job(): LISTENING_SESSIONS,
        error_context_job(): ERROR_CONTEXT,
    }
    assert (
        run_concurrently(
            spark,
            (partial(measure_file_rewrites, *pair) for pair in tables_by_job.items()),
        )
        == [(1, True)] * 4
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, warehouse, tmp_path, files
):
    batches = []
    job = StreamJob(
        "probe",
        ("id",),
        lambda _, batch: batches.append(collect_sorted_rows(batch.rows)),
    )
    spark.range(30).repartition(files).write.parquet(str(tmp_path / "table"))
    replay(job, str(tmp_path / "table"), "id bigint", warehouse)
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for (row_id,) in batch) == list(range(30))
