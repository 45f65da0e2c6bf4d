"""Tests that evaluate the ML models on held-out plays and outcomes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from playmart.functions.times import timestamp_literal
from playmart.learning import propensity
from playmart.learning.embeddings import learn_vectors, find_similar_songs
from playmart.learning.forecast import (
    forecast_hourly_plays,
    forecast_week,
    hourly_plays,
)
from playmart.learning.recommendations import recommend_songs
from playmart.learning.segments import SEGMENT_CENTRES, segment_listeners
from playmart.plans.star import songplays
from playmart.sources import inputs
from tests.support import (
    assert_rows,
    at,
    data_folder,
    create_input_df,
    play,
    run_sql_file,
    collect_sorted_rows,
    song,
)

RECOMMENDATION_CUTOFF = datetime(2025, 1, 6)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def songs_by_user(folder: str) -> tuple[dict, dict]:
    """Split each user's songs into train (before the cutoff) and test (on or after it) sets."""
    train_songs = defaultdict(set)
    test_songs = defaultdict(set)
    for fact in (
        run_sql_file("facts", folder)
        .select(["start_time", "user_id", "song_id"])
        .to_pylist()
    ):
        split = (
            train_songs if fact["start_time"] < RECOMMENDATION_CUTOFF else test_songs
        )
        split[fact["user_id"]].add(fact["song_id"])
    return train_songs, test_songs


def get_validated_recommendations(
    spark, folder: str, train_songs: dict
) -> dict[int, set[str]]:
    known_songs = set().union(*train_songs.values())
    by_user = (
        recommend_songs(spark, folder)
        .toPandas()
        .sort_values("place")
        .groupby("user_id")
    )
    recommendations = defaultdict(set)
    for user, rows in by_user:
        assert rows.place.tolist() == list(range(1, len(rows) + 1))
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()
        recommendations[user] = set(rows.song_id)
    assert recommendations.keys() <= train_songs.keys()
    for user, played in train_songs.items():
        assert (
            recommendations[user] <= known_songs and not recommendations[user] & played
        )
        assert len(recommendations[user]) == min(10, len(known_songs) - len(played))
    return recommendations


def test_recommendations_beat_popularity_baseline(spark):
    train_songs, test_songs = songs_by_user(data_folder("sf0.1"))
    recommendations = get_validated_recommendations(
        spark, data_folder("sf0.1"), train_songs
    )
    listener_counts = Counter(
        song_id for played in train_songs.values() for song_id in played
    )
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    hits = sum(len(recommendations[user] & test_songs[user]) for user in train_songs)
    baseline_hits = sum(
        len(
            test_songs[user].intersection(
                islice((s for s in popular_songs if s not in played), 10)
            )
        )
        for user, played in train_songs.items()
    )
    assert hits >= 1.1 * baseline_hits


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, odd_folder
):
    assert get_validated_recommendations(
        spark, odd_folder, songs_by_user(odd_folder)[0]
    )


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark):
    users = propensity.predict_churn(spark, data_folder("sf0.1")).toPandas()
    assert area_under_curve(users.churned, users.probability) >= 0.65
    assert users.probability.mean() == pytest.approx(users.churned.mean(), abs=0.08)


def test_upgrade_model_meets_auc_threshold(spark):
    users = propensity.predict_upgrade(spark, data_folder("sf0.1")).toPandas()
    assert area_under_curve(users.upgraded, users.probability) >= 0.55


def test_cohorts_and_labels_match_activity_log(spark, odd_folder, tmp_path):
    cutoff = pd.Timestamp(propensity.DEFAULT_CUTOFF)
    horizon = propensity.HORIZON
    log = pd.read_parquet(inputs.table_path(odd_folder, "activity_log")).dropna(
        subset="user_id"
    )
    feature_events = log[log.ts.between(cutoff - horizon, cutoff, inclusive="left")]
    label_events = log[log.ts.between(cutoff, cutoff + horizon, inclusive="left")]

    active_days = feature_events.ts.dt.date.groupby(feature_events.user_id).nunique()
    expected_churn = [
        (int(user), count, user not in set(label_events.user_id))
        for user, count in active_days.items()
    ]
    assert_rows(
        propensity.predict_churn(spark, odd_folder).drop("probability"), expected_churn
    )

    levels = (
        feature_events.sort_values(["ts", "level"]).groupby("user_id")["level"].last()
    )
    paid_users = set(label_events.user_id[label_events.level == "paid"])
    expected_upgrades = [
        (int(user), user in paid_users) for user in levels.index[levels == "free"]
    ]
    predictions = propensity.predict_upgrade(
        spark, odd_folder, model_path=str(tmp_path / "model")
    )
    assert_rows(predictions.drop("probability"), expected_upgrades)
    assert (tmp_path / "model" / "metadata").exists()


def test_saved_model_has_no_data_leakage_after_cutoff(spark, tmp_path):
    task = propensity.CHURN
    cutoff = propensity.DEFAULT_CUTOFF
    all_events = inputs.activity_log(spark, data_folder("sf0.01"))

    def train_and_score(events, model_name: str) -> dict[int, float]:
        daily_activity = propensity.aggregate_daily_activity(events)
        propensity.train(task, daily_activity, cutoff, str(tmp_path / model_name))
        scored = propensity.score(
            task, str(tmp_path / model_name), daily_activity, cutoff
        )
        return dict(collect_sorted_rows(scored.select("user_id", "probability")))

    history_only_scores = train_and_score(
        all_events.where(col("ts") < timestamp_literal(cutoff)), "blind"
    )
    assert train_and_score(all_events, "knowing") == pytest.approx(history_only_scores)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, warehouse):
    folder = data_folder("sf0.1")
    segments_df = segment_listeners(warehouse, inputs.activity_log(spark, folder))
    users = segments_df.toPandas().set_index("user_id").sort_index()
    plays = run_sql_file("distinct_plays", folder).to_pandas()
    profiles = pd.crosstab(plays.user_id, plays.ts.dt.hour, normalize="index")
    centroids = profiles.groupby(users.segment).mean()
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3]
    stored_centroids = [
        centroid
        for _, _, centroid in sorted(
            collect_sorted_rows(warehouse.read(SEGMENT_CENTRES))
        )
    ]
    assert np.array(stored_centroids) == pytest.approx(centroids.to_numpy())
    assert users.plays.tolist() == plays.groupby("user_id").size().tolist()
    assert users.distance.to_numpy() == pytest.approx(
        distances[range(len(users)), users.segment]
    )
    assert np.mean(distances.argmin(axis=1) == users.segment) >= 0.95
    assert (
        users.distance.sum()
        <= 0.8 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark):
    folder = data_folder("sf0.1")
    week = forecast_hourly_plays(spark, folder).toPandas().set_index("hour_start")
    hourly_counts = (
        run_sql_file("distinct_plays", folder)
        .to_pandas()
        .ts.dt.floor("h")
        .value_counts()
    )
    assert (
        week.plays.tolist() == hourly_counts.reindex(week.index, fill_value=0).tolist()
    )
    assert (week.forecast >= 0).all()
    errors = week.sub(week.plays, axis="index").abs().sum()
    assert errors.forecast <= 0.9 * errors.previous_week_plays


def test_forecast_has_no_data_leakage_from_target_week(spark, odd_folder):
    start = date(2024, 12, 30)
    hourly_counts = hourly_plays(inputs.activity_log(spark, odd_folder))
    history_only_forecast = forecast_week(
        hourly_counts.where(col("hour_start") < timestamp_literal(start)), start
    )
    assert_rows(
        forecast_week(hourly_counts, start), collect_sorted_rows(history_only_forecast)
    )


def test_cooccurring_songs_have_similar_embeddings(spark):
    rng = random.Random(4)
    genres = [
        [f"{genre}{n:02}" for n in range(40)] for genre in ("folk", "jazz", "punk")
    ]
    sessions = [rng.sample(genre, 10) for genre in genres * 60] + [["solo00"]]
    events = [
        play(at(minutes=minute), song=title, session_id=session_id)
        for session_id, titles in enumerate(sessions)
        for minute, title in enumerate(titles)
    ]
    songs = [
        song(title, song_id=title) for title in {event["song"] for event in events}
    ]
    facts = songplays(
        create_input_df(spark, "activity_log", events),
        create_input_df(spark, "song_catalog", songs),
    )

    embeddings_df = learn_vectors(facts)
    titles, plays, vectors = zip(*collect_sorted_rows(embeddings_df))
    assert dict(zip(titles, plays)) == Counter(event["song"] for event in events)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest = (
        np.array(vectors) @ np.array(vectors).T - 2 * np.eye(len(titles))
    ).argmax(axis=1)
    assert (
        np.mean([titles[n][:4] == title[:4] for n, title in zip(nearest, titles)])
        >= 0.95
    )
    assert (
        find_similar_songs(embeddings_df, titles[0], count=1).first().song_id
        == titles[nearest[0]]
    )
