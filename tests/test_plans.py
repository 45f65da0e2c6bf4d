"""Check physical plan properties that query results on small inputs cannot reveal."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from playmart.catalog import discover_queries
from playmart.learning.recommendations import facts_before
from playmart.model import STAGING_EVENTS
from playmart.operators.joins import lookup
from playmart.sources import inputs
from playmart.sources.json_records import (
    accepted,
    conform_to_schema,
    build_path_mapping,
)
from tests.support import LOG_PATHS, data_folder, settings

LAZY_REPORTS = """
    active_users catalog_coverage cohort_retention device_usage fact_reconciliation key_audit
    late_arrival_report listening_streaks most_liked_songs next_song_transitions orphan_fact_keys
    peak_concurrent_plays peak_hours session_item_gaps shared_account_sessions song_skip_rates
    staging_profile top_artists top_artists_by_location top_listeners top_songs trending_songs
    match_songs_normalized unmatched_songs usage_cube user_listening_profile
""".split()

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_single_partitions(
    unusual_spark, plan_of, name
):
    plan = plan_of(discover_queries()[name](unusual_spark, data_folder("sf0.001")))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_top_songs_pushes_down_page_filter_and_prunes_columns(unusual_spark, plan_of):
    plan = plan_of(
        discover_queries()["top_songs"](unusual_spark, data_folder("sf0.001"))
    )
    assert "EqualTo(page,NextSong)" in plan
    assert "first_name" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "user_agent" in columns for columns in shuffle_inputs
    )


def test_hour_filter_runs_before_salted_shuffle(unusual_spark, plan_of):
    plan = plan_of(
        discover_queries()["top_listeners"](unusual_spark, data_folder("sf0.001")),
        "simple",
    )
    stages = plan.split("Exchange ")
    assert any(
        re.match(r"hashpartitioning\(song.*Filter .*hour\(", s, re.DOTALL)
        for s in stages
    )


def test_recommendation_cutoff_is_pushed_down_through_salted_join(
    unusual_spark, plan_of
):
    folder = data_folder("sf0.1")
    events = inputs.activity_log(unusual_spark, folder)
    songs = inputs.song_catalog(unusual_spark, folder)
    plan = plan_of(
        facts_before(events.union(events).union(events), songs, date(2025, 1, 6))
    )
    assert "_salt" in plan and "LessThan(ts,2025-01-06" in plan


def test_nested_salted_lookups_scan_input_once(unusual_spark, plan_of):
    df = inputs.activity_log(unusual_spark, data_folder("sf0.001"))
    for key in ("user_id", "session_id", "registration"):
        df = lookup(
            df, unusual_spark.range(9).toDF(key), [key], "left", rows_per_salt=5
        )
    plan = plan_of(df, "simple")
    assert "_salt" in plan and plan.count("FileScan") == 1


def test_star_join_scans_log_once_per_table(unusual_spark, plan_of):
    plan = plan_of(
        discover_queries()["star_join"](unusual_spark, data_folder("sf0.001"))
    )
    assert plan.count("activity_log.parquet") == 3


def test_loader_parses_json_once_and_stays_under_jit_method_limit(spark, plan_of):
    lines = inputs.log_lines(spark, data_folder("sf0.001"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        valid_df = accepted(
            conform_to_schema(lines, build_path_mapping(STAGING_EVENTS, LOG_PATHS))
        )
        assert plan_of(valid_df).count("from_json(") == 1
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(valid_df, "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
