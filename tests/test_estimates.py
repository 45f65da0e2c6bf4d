"""Test that approximate aggregates and samples are within their stated bounds of exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.analytics.estimates import (
    approx_artist_listeners,
    approx_audience_rollup,
    approx_length_quantiles,
    heavy_songs,
)
from playmart.jobs.exports import sample_listeners, sample_users
from tests.support import assert_rows, data_folder, collect_sorted_rows, run_sql

FROM_PLAYS_SQL = "FROM activity_log WHERE page = 'NextSong'"


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else data_folder("sf0.1")


def pair_estimates_with_exact(
    estimates_df, exact_sql: str, folder: str, num_keys: int
) -> list[tuple[tuple, tuple]]:
    """Return (estimated, exact) values per group. The first `num_keys` columns must match."""
    estimates = collect_sorted_rows(estimates_df)
    exact = collect_sorted_rows(run_sql(exact_sql, folder))
    assert [row[:num_keys] for row in estimates] == [row[:num_keys] for row in exact]
    return [
        (left[num_keys:], right[num_keys:]) for left, right in zip(estimates, exact)
    ]


def test_approx_artist_listeners_are_within_tolerance(spark, folder):
    exact_sql = f"""SELECT artist, count(*), count(DISTINCT user_id) {FROM_PLAYS_SQL}
                AND artist IS NOT NULL AND user_id IS NOT NULL GROUP BY artist"""
    for (estimate,), (exact_count,) in pair_estimates_with_exact(
        approx_artist_listeners(spark, folder), exact_sql, folder, 2
    ):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_merged_sketches_count_a_listener_once_per_period(spark, folder):
    exact_sql = f"""
        SELECT grain, min(coalesce(period, ts))::DATE, count(*),
            count(DISTINCT user_id), count(DISTINCT (song, artist))
        FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain, unnest([
                date_trunc('day', ts), date_trunc('week', ts), date_trunc('month', ts), NULL
            ]) AS period
            {FROM_PLAYS_SQL} AND COLUMNS(['ts', 'user_id', 'song', 'artist']) IS NOT NULL
        ) GROUP BY grain, period"""
    for estimates, exact_counts in pair_estimates_with_exact(
        approx_audience_rollup(spark, folder), exact_sql, folder, 3
    ):
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_approx_quantiles_are_observed_lengths_within_rank_error(spark, folder):
    exact_sql = f"""SELECT date_trunc('week', ts)::DATE, level, count(*), list(length) {FROM_PLAYS_SQL}
                AND ts IS NOT NULL AND length > 0 AND length <= 86400 GROUP BY ALL"""
    for estimates, (lengths,) in pair_estimates_with_exact(
        approx_length_quantiles(spark, folder), exact_sql, folder, 3
    ):
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in lengths
            assert np.mean(np.less(lengths, estimate)) <= quantile + 0.005
            assert np.mean(np.less_equal(lengths, estimate)) >= quantile - 0.005


def test_finds_heavy_hitters_when_songs_far_outnumber_counters(spark):
    events = spark.range(0, 50_000, 1, 4).selectExpr(
        "'NextSong' AS page",
        "IF(id < 50, 'early', IF(id % 1000 = 999, 'thin', string(id))) AS song",
        "'North Pier' AS artist",
    )
    expected = [(song, "North Pier", 50, 50_000) for song in ("early", "thin")]
    assert_rows(heavy_songs(events), expected)


def test_sample_keeps_all_events_for_about_ten_percent_of_users(spark, folder):
    exact_sql = """SELECT user_id, count(*), count(*) FILTER (page = 'NextSong')
               FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id"""
    all_users = collect_sorted_rows(run_sql(exact_sql, folder))
    sampled_users = collect_sorted_rows(sample_listeners(spark, folder))
    assert set(sampled_users) <= set(all_users)
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )


def test_sampling_depends_only_on_user_id_and_seed(spark):
    def sample_user_ids(num_users: int, seed: int) -> set[int]:
        sample = sample_users(spark.range(num_users).toDF("user_id"), 0.1, seed)
        return {user_id for (user_id,) in collect_sorted_rows(sample)}

    assert sample_user_ids(500, seed=42) == {
        user for user in sample_user_ids(5000, seed=42) if user < 500
    }
    assert sample_user_ids(500, seed=42) != sample_user_ids(500, seed=43)
