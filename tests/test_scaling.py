"""Check the shuffle volume and per-task load of the jobs. All test data is synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, month, spark_partition_id, year

from playmart import session
from playmart.catalog import discover_queries
from playmart.jobs.daily_summary import apply_log
from playmart.jobs.repairs import PENDING_PLAYS, add_songs, hold_unmatched
from playmart.jobs.staging import build_staging_warehouse
from playmart.jobs.star_tables import fill_facts
from playmart.learning import embeddings, recommendations
from playmart.model import ALL_TABLES, FACT_SONGPLAYS, STAGING_EVENTS, STAGING_TABLES
from playmart.operators import cooccurrence, joins, similarity
from playmart.sources import inputs
from playmart.sources import warehouse as storage
from playmart.sources.warehouse import Warehouse, cluster_by_load
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    create_input_df,
    lines,
    log_line,
    play,
    collect_sorted_rows,
    settings,
    song,
    create_df,
    track_executor_metric,
    task_metrics,
    write_data_folder,
)

FACTS_SCHEMA = "user_id long, session_id long, start_time timestamp_ntz, song_id string, artist_id string"
NUM_PLAYS = 3000
# The user agents are incompressible, so each full shuffle of the plays is at least this large.
LOG_BYTES = NUM_PLAYS * 500


@pytest.fixture(scope="module")
def long_log(tmp_path_factory) -> str:
    """Write a data folder with 20 days of large records, a few of which match no catalog song."""
    rng = random.Random(0)
    events = [
        play(
            at(days=20 * i / NUM_PLAYS),
            user_id=i % 50,
            song=f"Song {rng.randrange(100)}",
            user_agent=rng.randbytes(250).hex(),
        )
        for i in range(NUM_PLAYS)
    ]
    songs = [song(f"Song {i}") for i in range(98)]
    folder = tmp_path_factory.mktemp("long")
    write_data_folder(folder, activity_log=events, song_catalog=songs)
    path = folder / "activity_log.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=NUM_PLAYS // 10)
    return str(folder)


def read_input_tables(spark, folder: str):
    return inputs.activity_log(spark, folder), inputs.song_catalog(spark, folder)


def create_facts_df(spark, sessions: list[list[str]]):
    """Create facts with one session per user. Each song ID is its artist ID plus one letter."""
    rows = (
        (user_id, user_id, at(minutes=minute), song_id, song_id[:-1])
        for user_id, song_ids in enumerate(sessions)
        for minute, song_id in enumerate(song_ids)
    )
    return create_df(spark, FACTS_SCHEMA, rows)


def test_recommendations_are_exact_without_join_explosion_on_popular_song(
    spark, monkeypatch
):
    rng, sessions = random.Random(1), []
    for user_id in range(600):
        user_songs = [
            f"{(user_id + step) % 200}{rng.choice('aabc')}"
            for step in range(1 + user_id % 5)
        ]
        sessions.append(
            ["hita", *user_songs]
            if user_id % 7
            else [*user_songs, "hita", user_songs[0]]
        )
    facts = create_facts_df(spark, sessions)
    join_sizes = []
    neighbours = defaultdict(dict)
    for pool, neighbour, share in collect_sorted_rows(
        recommendations._compute_pool_neighbours(facts, 0.5)
    ):
        neighbours[pool.removeprefix("artist/")][
            neighbour.removeprefix("artist/")
        ] = share

    def spy_lookup(*args, **kwargs):
        joined = joins.lookup(*args, **kwargs)
        if {"user_id", "near"} <= set(joined.columns):
            join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(recommendations, "lookup", spy_lookup)
    actual = defaultdict(dict)
    for user_id, _, song_id, score in collect_sorted_rows(
        recommendations.recommend(facts, 3, 0.5)
    ):
        actual[user_id][song_id] = score
    assert len(neighbours["hit"]) > 80 and max(join_sizes) < 0.25 * len(sessions) * len(
        neighbours["hit"]
    )

    song_listeners = Counter(
        song_id for song_ids in sessions for song_id in set(song_ids)
    )
    artist_totals = Counter(song_id[:-1] for song_id in song_listeners.elements())
    for user_id, song_ids in enumerate(sessions):
        affinity = Counter()
        for song_id in song_ids:
            affinity.update(
                {
                    **neighbours[song_id[:-1]],
                    song_id[:-1]: recommendations.OWN_ARTIST_AFFINITY,
                }
            )
        baseline = (
            recommendations.BASELINE_AFFINITY * len(song_ids) / song_listeners.total()
        )
        scores = {
            song_id: count
            * max(baseline, affinity[song_id[:-1]] / artist_totals[song_id[:-1]])
            for song_id, count in song_listeners.items()
            if song_id not in song_ids
        }
        assert actual[user_id] == pytest.approx(
            {song_id: scores[song_id] for song_id in actual[user_id]}
        )
        assert sorted(actual[user_id].values()) == pytest.approx(
            sorted(scores.values())[-3:]
        )


def test_fact_deduplication_reuses_lookup_shuffle(unusual_spark, long_log, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    warehouse = Warehouse.scratch(unusual_spark)
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    events, songs = read_input_tables(unusual_spark, long_log)
    renamed_events = events.filter("song = 'Song 1'").withColumn(
        "song", lit("Song One")
    )
    song_alias = create_input_df(
        unusual_spark, "song_catalog", [song("Song One", song_id="S-Song 1")]
    )
    events_with_duplicates = events.union(renamed_events).union(
        events.filter("user_id = 3")
    )
    load_result = fill_facts(warehouse, events_with_duplicates, songs.union(song_alias))
    assert get_shuffle_bytes() < 1.6 * LOG_BYTES
    unmatched_count = events.filter("song IN ('Song 98', 'Song 99')").count()
    assert (load_result.rows, load_result.rejected) == (
        NUM_PLAYS - unmatched_count,
        unmatched_count,
    )
    assert (
        warehouse.read(FACT_SONGPLAYS).select("songplay_id").distinct().count()
        == load_result.rows
    )


def test_retraction_does_not_shuffle_other_deliveries(unusual_spark, long_log):
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    actual = discover_queries()["retract_log_delivery"](
        unusual_spark, long_log
    ).toArrow()
    assert get_shuffle_bytes() < 2.5 * LOG_BYTES
    assert_matches_sql(actual, "retract_log_delivery", long_log)


def test_cluster_by_load_repartitions_only_unclustered_input(spark):
    df = spark.range(0, 400, 1, 8)
    clustered, unclustered = (
        df.selectExpr(f"id {op} 20 AS load") for op in ("div", "%")
    )
    assert (
        cluster_by_load(clustered) is clustered
        and cluster_by_load(unclustered) is not unclustered
    )


def test_add_songs_shuffles_only_plays_of_new_songs(unusual_spark, long_log):
    warehouse = build_staging_warehouse(unusual_spark, long_log)
    load_result = fill_facts(warehouse, *map(warehouse.read, STAGING_TABLES))
    json_lines = [json.dumps(song(f"Song {i}")) for i in range(100)]
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    assert (
        add_songs(
            warehouse, create_input_df(unusual_spark, "log_lines", lines(json_lines))
        )
        == load_result.rejected
    )
    assert get_shuffle_bytes() < 0.5 * LOG_BYTES


def test_embeddings_avoid_shuffling_partial_sums_and_are_independent_of_blocking(
    unusual_spark, monkeypatch
):
    rng = random.Random(2)
    sessions = [[f"{n}a" for n in rng.sample(range(100), 60)] for _ in range(100)]
    facts = create_facts_df(unusual_spark, sessions)
    vectors_df = embeddings.learn_vectors(facts, 8, steps=2)
    plan = vectors_df._jdf.queryExecution().executedPlan().toString()
    shuffle_inputs = [
        subplan.splitlines()[1] for subplan in plan.split("Exchange ")[1:]
    ]
    assert "partial_sum" in plan and not any(
        "partial_sum" in node for node in shuffle_inputs
    )

    monkeypatch.setattr(
        embeddings, "hot_keys", lambda df, keys, _: joins.hot_keys(df, keys, 35)
    )
    actual = collect_sorted_rows(embeddings.learn_vectors(facts, 8, steps=2))
    for (*fields, vector), (*expected_fields, expected_vector) in zip(
        actual, collect_sorted_rows(vectors_df), strict=True
    ):
        assert fields == expected_fields and vector == pytest.approx(
            expected_vector, abs=1e-6
        )


def test_compaction_tracks_ids_without_shuffling_second_copy_of_facts(
    unusual_spark, long_log
):
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    actual = discover_queries()["compact_fact_loads"](unusual_spark, long_log).toArrow()
    assert get_shuffle_bytes() < 5 * LOG_BYTES
    assert actual["songplay_id"].to_pylist() == actual["id_before"].to_pylist()
    facts = actual.drop_columns(["songplay_id", "id_before"])
    assert_matches_sql(facts, "compacted_facts", long_log)


def test_hold_unmatched_does_not_shuffle_matched_plays(unusual_spark, long_log):
    warehouse = Warehouse.scratch(unusual_spark)
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    events, songs = read_input_tables(unusual_spark, long_log)
    hold_unmatched(warehouse, events, songs)
    assert get_shuffle_bytes() < 0.5 * LOG_BYTES
    unmatched_df = events.filter("song IN ('Song 98', 'Song 99')").select("ts")
    assert_rows(
        warehouse.read(PENDING_PLAYS).select("start_time"),
        collect_sorted_rows(unmatched_df),
    )


def test_single_large_set_does_not_prevent_pruning_rare_pairs(spark, monkeypatch):
    sets = [range(start, start + 6) for start in range(0, 600, 6)] + [range(4, 12)]
    rows = [(n, item) for n, items in enumerate(sets) for item in items]
    pair_counts = []

    def spy_count_shared(pairs, members):
        pair_counts.append(pairs.count())
        return similarity.count_shared(pairs, members)

    monkeypatch.setattr(cooccurrence, "count_shared", spy_count_shared)
    actual = cooccurrence.top_similar_items(
        create_df(spark, "set_id long, item long", rows), 5, 2, 6
    )
    frequent_pairs = [
        (a, b, 2)
        for overlap in (range(4, 6), range(6, 12))
        for a in overlap
        for b in overlap
    ]
    assert_rows(
        actual.select("item", "partner", "shared"),
        [p for p in frequent_pairs if p[0] != p[1]],
    )
    assert sum(pair_counts) <= 8 * 7


def test_top_artists_by_location_builds_facts_once(unusual_spark, long_log):
    get_records_read = track_executor_metric(unusual_spark, "recordsRead")
    actual = discover_queries()["top_artists_by_location"](
        unusual_spark, long_log
    ).toArrow()
    # Allow for one extra scan of the log, which detects hot song keys.
    assert NUM_PLAYS < get_records_read() < 2.5 * NUM_PLAYS
    assert_matches_sql(actual, "top_artists_by_location", long_log)


def test_initial_summary_load_shuffles_log_once(unusual_spark, long_log):
    warehouse = Warehouse.scratch(unusual_spark)
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    events, songs = read_input_tables(unusual_spark, long_log)
    apply_log(warehouse, events.union(events.filter("user_id = 3")), songs)
    assert get_shuffle_bytes() < 1.8 * LOG_BYTES
    assert warehouse.read(STAGING_EVENTS).count() == NUM_PLAYS


def get_log_split_size(spark, folder: str) -> int:
    """Return the size in bytes that divides the log file into three splits per core."""
    file_size = Path(inputs.table_path(folder, "activity_log")).stat().st_size
    return file_size // (3 * spark.sparkContext.defaultParallelism)


GROUPING_QUERIES = [
    "orphan_fact_keys",
    "next_song_transitions",
    "dedupe_activity_log",
]


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_aggregation_parallelism_scales_with_log_size(
    spark, long_log, monkeypatch, name
):
    monkeypatch.setattr(
        session, "FILE_BYTES_PER_PARTITION", get_log_split_size(spark, long_log)
    )
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, single_partition_conf):
        get_task_count = track_executor_metric(spark, "succeededTasks")
        actual = discover_queries()[name](spark, long_log)
        assert get_task_count() >= 3 * spark.sparkContext.defaultParallelism
        assert (
            actual.sparkSession is spark
            and spark.conf.get("spark.sql.shuffle.partitions") == "1"
        )
    assert_matches_sql(actual.toArrow(), name, long_log)


def test_insert_and_quarantine_share_one_query_execution(unusual_spark, long_log):
    get_shuffle_bytes = track_executor_metric(unusual_spark)
    actual = (
        discover_queries()["insert_select"](unusual_spark, long_log)
        .drop("songplay_id")
        .toArrow()
    )
    assert get_shuffle_bytes() < 2.6 * LOG_BYTES
    assert_matches_sql(actual, "facts", long_log)


def test_similarity_join_excludes_sets_without_bucket_collisions(spark, monkeypatch):
    rows = [
        (set_id, f"{max(set_id, 1)}/{item}")
        for set_id in range(60)
        for item in range(12)
    ]
    original_join = similarity._meetings
    joined_set_ids = []

    def spy_join(small, large, key):
        joined_set_ids.extend(collect_sorted_rows(large.select("set_id").distinct()))
        return original_join(small, large, key)

    monkeypatch.setattr(similarity, "_meetings", spy_join)
    members = create_df(spark, "set_id long, item string", rows)
    assert_rows(
        similarity.find_similar_sets(members, 0.5, miss_probability=0.01),
        [(0, 1, 12, 1.0)],
    )
    assert joined_set_ids == [(0,), (1,)]


STAGING_QUERIES = [
    "create_table",
    "drop_table",
    "reset_warehouse",
    "run_etl_strict",
    "schema_report",
    "stage_append",
]


@pytest.mark.parametrize("name", STAGING_QUERIES)
def test_large_log_is_staged_in_small_partitions(spark, long_log, monkeypatch, name):
    monkeypatch.setattr(session, "TASK_FILE_BYTES", get_log_split_size(spark, long_log))
    original_replace = Warehouse.replace
    partition_sizes = []

    def spy_replace(warehouse, table, df):
        if table == STAGING_EVENTS:
            partition_sizes.extend(
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_replace(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    assert discover_queries()[name](spark, long_log).sparkSession is spark
    assert sum(partition_sizes) == NUM_PLAYS and max(partition_sizes) <= NUM_PLAYS / 2


def make_unordered_plays(days: int) -> list[dict]:
    """Generate large records in random time order, with some null timestamps and one duplicate."""
    rng = random.Random(3)
    events = [
        play(
            at(days=rng.uniform(0, days)) if i % 100 else None,
            user_id=i % 50,
            user_agent=rng.randbytes(250).hex(),
        )
        for i in range(1, NUM_PLAYS)
    ]
    return [*events, events[0]]


@pytest.fixture
def unsplittable_log(tmp_path, monkeypatch) -> str:
    """Write a data folder whose log is one row group, ten times the target input size per task."""
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    return write_data_folder(
        tmp_path / "data", activity_log=make_unordered_plays(80), song_catalog=[song()]
    )


def peak_writer_memory(tasks: list[dict]) -> int:
    """Return the peak execution memory (sorts and aggregations) of any writer task, in bytes."""
    return max(
        t["Peak Execution Memory"]
        for t in tasks
        if t["Output Metrics"]["Records Written"]
    )


def test_create_table_does_not_buffer_entire_row_group(
    spark, unsplittable_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["create_table"](spark, unsplittable_log)
    assert peak_writer_memory(tasks) < LOG_BYTES / 10
    assert actual.sparkSession is spark
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_matches_sql(actual.toArrow(), "create_table", unsplittable_log)


def test_large_log_is_stored_in_small_row_groups(spark, unsplittable_log, monkeypatch):
    monkeypatch.setattr(session, "ROW_GROUP_BYTES", LOG_BYTES // 30)
    data_files = list_data_files(
        build_staging_warehouse(spark, unsplittable_log).path(STAGING_EVENTS)
    )
    footers = map(pq.read_metadata, data_files)
    row_counts = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert (
        len(data_files) == 4
        and sum(row_counts) == NUM_PLAYS
        and max(row_counts) <= NUM_PLAYS / 10
    )


def test_staging_keeps_all_rows_when_months_exceed_open_file_limit(
    unusual_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    folder = write_data_folder(
        tmp_path, activity_log=make_unordered_plays(90 * session.TASK_OPEN_FILES)
    )
    staged_df = (
        build_staging_warehouse(unusual_spark, folder).scan(STAGING_EVENTS).drop("load")
    )
    events = inputs.activity_log(unusual_spark, folder).drop("log_day")
    assert_rows(
        staged_df, collect_sorted_rows(events.select("*", year("ts"), month("ts")))
    )


def test_drop_table_does_not_buffer_entire_row_group(spark, unsplittable_log, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["drop_table"](spark, unsplittable_log).toArrow()
    assert peak_writer_memory(tasks) < LOG_BYTES / 10
    assert_matches_sql(actual, "drop_table", unsplittable_log)


def test_reset_warehouse_does_not_buffer_entire_row_group(
    spark, unsplittable_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["reset_warehouse"](
            spark, unsplittable_log
        ).toArrow()
    assert peak_writer_memory(tasks) < LOG_BYTES / 10
    assert_matches_sql(actual, "reset_warehouse", unsplittable_log)


def test_schema_report_does_not_buffer_entire_row_group(
    spark, unsplittable_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["schema_report"](spark, unsplittable_log).toArrow()
    assert peak_writer_memory(tasks) < LOG_BYTES / 10
    columns = [
        (t.name, f.name, n, f.type)
        for t in ALL_TABLES
        for n, f in enumerate(t.fields, 1)
    ]
    assert_rows(actual, columns)


def test_strict_etl_scales_parallelism_and_does_not_buffer_entire_row_group(
    unusual_spark, tmp_path, monkeypatch
):
    events = [event | {"ts": event["ts"] or at()} for event in make_unordered_plays(80)]
    folder = write_data_folder(
        tmp_path / "data", activity_log=events, song_catalog=[song()]
    )
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    split_size = get_log_split_size(unusual_spark, folder)
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", split_size // 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(unusual_spark, single_partition_conf), task_metrics(
        unusual_spark, tmp_path
    ) as tasks:
        actual = discover_queries()["run_etl_strict"](unusual_spark, folder)
    staging_tasks = [
        task for task in tasks if task["Input Metrics"]["Records Read"] == NUM_PLAYS
    ]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= NUM_PLAYS / 2
    )
    assert peak_writer_memory(staging_tasks) < LOG_BYTES / 10
    assert actual.sparkSession is unusual_spark
    assert_rows(actual.select("status"), [("loaded",)] * 5)
    assert_matches_sql(actual.toArrow(), "run_etl_strict", folder)


def write_delivery_folder(folder: Path, days: int) -> str:
    """Write the initial log as one row group and `days` days of new lines as ten row groups."""
    json_lines = [
        log_line(event["ts"] or at(), user_agent=event["user_agent"])
        for event in make_unordered_plays(days)
    ]
    write_data_folder(
        folder, activity_log=make_unordered_plays(80), log_lines=lines(json_lines)
    )
    path = folder / "log_lines.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=NUM_PLAYS // 10)
    return str(folder)


def test_stage_append_does_not_buffer_entire_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    folder = write_delivery_folder(tmp_path / "data", days=80)
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["stage_append"](spark, folder).toArrow()
    assert peak_writer_memory(tasks) < LOG_BYTES / 10
    assert_matches_sql(actual, "stage_append", folder)


def test_large_multi_year_delivery_is_appended_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    folder = write_delivery_folder(tmp_path, days=800)
    monkeypatch.setattr(session, "TASK_FILE_BYTES", get_log_split_size(spark, folder))
    partition_sizes = (
        inputs.log_lines(spark, folder).groupBy(spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) <= NUM_PLAYS / 2
    actual = discover_queries()["stage_append"](spark, folder).toArrow()
    assert_matches_sql(actual, "stage_append", folder)


# Spans many memory pages, so a sort is distinguishable from the page any aggregation allocates.
WIDE_LOG_BYTES = 40 * LOG_BYTES


@pytest.fixture(params=[50, 1], ids=["a few stray times", "years in no order"])
def scattered_log(request, tmp_path, monkeypatch) -> str:
    """Write a data folder whose log is one large row group spanning four years."""
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    monkeypatch.setattr(storage, "RANGE_ROWS", NUM_PLAYS // 20, raising=False)
    events = [
        event | {"user_agent": event["user_agent"] * 40}
        for event in make_unordered_plays(80)
    ]
    for i, event in enumerate(events[:: request.param]):
        event["ts"] = event["ts"] and at(days=-(i * 37 % 1440))
    return write_data_folder(
        tmp_path / "data", activity_log=events, song_catalog=[song()]
    )


def peak_task_memory(tasks: list[dict]) -> int:
    """Return the peak on-heap execution memory of any task, in bytes.

    This includes the fallback sort of a writer that reaches its open file limit.
    """
    return max(task["Peak On Heap Execution Memory"] for task in tasks)


def test_drop_table_bounds_memory_when_log_spans_many_months(
    spark, scattered_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["drop_table"](spark, scattered_log).toArrow()
    assert peak_task_memory(tasks) < WIDE_LOG_BYTES / 4
    assert_matches_sql(actual, "drop_table", scattered_log)


def test_cluster_by_month_spreads_identical_timestamps_across_partitions(
    spark, tmp_path, monkeypatch
):
    events = [play(at(days=31 * (i % 17)), user_id=i) for i in range(1700)]
    folder = write_data_folder(tmp_path, activity_log=events)
    monkeypatch.setattr(session, "TASK_FILE_BYTES", get_log_split_size(spark, folder))
    monkeypatch.setattr(storage, "RANGE_ROWS", 20)
    log_df = inputs.activity_log(spark, folder)
    actual = storage.cluster_by_month(STAGING_EVENTS, log_df)
    *shuffled_sizes, unshuffled_size = sorted(
        n for _, n in actual.groupBy(spark_partition_id()).count().collect()
    )
    assert unshuffled_size == 1500 and max(shuffled_sizes) <= 40
    assert_rows(actual, collect_sorted_rows(log_df))


def test_staging_shuffles_only_records_from_outlier_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    outliers = [play(at(days=-31 * i)) for i in range(40)]
    folder = write_data_folder(
        tmp_path, activity_log=outliers * 2 + make_unordered_plays(80)
    )
    get_shuffle_bytes = track_executor_metric(spark)
    staged_df = build_staging_warehouse(spark, folder).read(STAGING_EVENTS)
    assert get_shuffle_bytes() < LOG_BYTES / 20
    events = inputs.activity_log(spark, folder).drop("log_day")
    assert_rows(staged_df, collect_sorted_rows(events))
    for few_months_df in (
        events.filter("year(ts) = 2025"),
        events.filter("user_id < 0"),
    ):
        assert storage.cluster_by_month(STAGING_EVENTS, few_months_df) is few_months_df


def test_stage_append_avoids_writer_sort_when_inputs_span_many_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_FILE_BYTES", LOG_BYTES // 10)
    monkeypatch.setattr(storage, "RANGE_ROWS", NUM_PLAYS // 10, raising=False)
    events = make_unordered_plays(800)
    json_lines = [
        log_line(event["ts"] or at(), user_agent=event["user_agent"])
        for event in events
    ]
    folder = write_data_folder(
        tmp_path / "data", activity_log=events, log_lines=lines(json_lines)
    )
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["stage_append"](spark, folder).toArrow()
    writer_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert peak_task_memory(writer_tasks) < LOG_BYTES / 10
    assert_matches_sql(actual, "stage_append", folder)


def test_reset_warehouse_bounds_memory_when_log_spans_many_months(
    spark, scattered_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["reset_warehouse"](spark, scattered_log).toArrow()
    assert peak_task_memory(tasks) < WIDE_LOG_BYTES / 4
    assert_matches_sql(actual, "reset_warehouse", scattered_log)


def test_schema_report_bounds_memory_when_log_spans_many_months(
    spark, scattered_log, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        actual = discover_queries()["schema_report"](spark, scattered_log).toArrow()
    assert peak_task_memory(tasks) < WIDE_LOG_BYTES / 4
    columns = [
        (t.name, f.name, n, f.type)
        for t in ALL_TABLES
        for n, f in enumerate(t.fields, 1)
    ]
    assert_rows(actual, columns)
