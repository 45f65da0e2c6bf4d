"""Tests for graph algorithms on small graphs with known results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame

from playmart.analytics.relations import (
    artist_communities,
    artist_flow_rank,
    count_transitions,
)
from playmart.operators import graphs
from playmart.plans.plays import SESSION_FACT_COLUMNS
from playmart.plans.star import songplays
from tests.support import (
    assert_rows,
    at,
    create_input_df,
    play,
    run_sql_file,
    collect_sorted_rows,
    song,
    create_df,
    write_data_folder,
)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(300, 400)),
        (700, 700),
        (7, None),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 300) for n in (*range(301, 400), 500)
    ]
    components_df = graphs.connected_components(
        create_df(spark, "source int, target int", edges)
    )
    assert_rows(components_df, expected)


def assert_ranks(ranks: DataFrame, weights: np.ndarray) -> None:
    """Assert that `ranks`, sorted by node, match the exact PageRank solution for `weights`."""
    num_nodes = len(weights)
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / num_nodes
    )
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    _, in_weights, out_weights, scores = zip(*sorted(collect_sorted_rows(ranks)))
    assert list(in_weights) == weights.sum(axis=0).tolist()
    assert list(out_weights) == weights.sum(axis=1).tolist()
    assert scores == pytest.approx(exact_scores, abs=1e-9)


def test_page_rank_converges_with_hubs_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_SALT", 4)
    rng, num_nodes = np.random.default_rng(1), 20
    weights = rng.integers(1, 6, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.3
    )
    weights[0, :], weights[-3:, :], weights[:, -1] = 1, 0, 0
    edges = [(int(s), int(t), int(weights[s, t])) for s, t in zip(*weights.nonzero())]
    edges_df = create_df(
        spark,
        "source int, target int, weight bigint",
        [*edges, (num_nodes - 1, None, 5)],
    )
    assert_ranks(graphs.page_rank(edges_df), weights)


def test_artists_are_ranked_by_transitions_within_sessions(spark, odd_folder):
    facts = run_sql_file("facts", odd_folder).select(SESSION_FACT_COLUMNS)
    artists = sorted(set(facts["artist_id"].to_pylist()))
    weights = np.zeros((len(artists), len(artists)), dtype=int)
    for previous, current in pairwise(sorted(collect_sorted_rows(facts.drop_null()))):
        if previous[:2] == current[:2] and previous[-1] != current[-1]:
            weights[artists.index(previous[-1]), artists.index(current[-1])] += 1
    assert_ranks(artist_flow_rank(spark, odd_folder), weights)


def test_transitions_count_each_fact_once_and_stay_within_sessions(spark):
    plays = [("A", 0, 1), ("B", 59, 1), ("B", 61, 1), ("A", 300, 1), ("B", 301, 2)]
    plays += [("A", 400, None), ("B", 401, None)]
    events = [
        play(at(minutes=m), song=title, session_id=session)
        for title, m, session in plays
    ]
    songs = create_input_df(spark, "song_catalog", [song("A"), song("B")])
    transitions_df = count_transitions(
        songplays(create_input_df(spark, "activity_log", events * 2), songs), "song_id"
    )
    assert_rows(
        transitions_df,
        [("S-A", "S-B", 1), ("S-B", "S-A", 1), ("S-A", None, 2), ("S-B", None, 3)],
    )


def get_groups(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return set(map(frozenset, groups.values()))


def test_community_detection_recovers_ring_of_cliques(spark):
    nodes = random.Random(2).sample(range(30), 30)
    cliques = [nodes[start : start + 6] for start in range(0, 30, 6)]
    edges = [(a, b, 1.0) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(a[0], b[1], 0.5) for a, b in pairwise([*cliques, cliques[0]])]
    communities_df = graphs.detect_communities(
        create_df(spark, "source int, target int, weight double", edges)
    )
    assert get_groups(collect_sorted_rows(communities_df)) == set(
        map(frozenset, cliques)
    )


def test_move_nodes_converges_and_deletes_old_checkpoints(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    original_best_labels = graphs._best_labels
    checkpoint_counts = []

    def spy_best_labels(*args):
        checkpoint_counts.append(len(list(tmp_path.iterdir())))
        return original_best_labels(*args)

    monkeypatch.setattr(graphs, "_best_labels", spy_best_labels)
    # Each node adopts its predecessor's label, so the first label propagates one hop at a time.
    path_edges = [(n, n + 1, 20.0 - n) for n in range(7)]
    graph = graphs.symmetrize_edges(
        create_df(session, "source int, target int, weight double", path_edges)
    )
    labels = graphs._move_nodes(graph, total=238, resolution=0.01, tolerance=1e-3)
    assert_rows(labels.select("source", "label"), [(n, 0) for n in range(8)])
    assert len(checkpoint_counts) > 10 and max(checkpoint_counts) <= 2


def test_artists_of_one_genre_share_a_community(spark, tmp_path):
    rng = random.Random(3)
    genres = [[f"{genre}{n}" for n in range(6)] for genre in ("folk", "jazz", "punk")]
    sessions = [rng.sample(genre, 4) for genre in genres * 20] + [
        ["folk0", "jazz0"],
        ["hermit"],
    ]
    events = [
        play(at(minutes=minute), artist=artist, session_id=session_id)
        for session_id, artists in enumerate(sessions)
        for minute, artist in enumerate(artists)
    ]
    songs = [
        song(artist_name=a, artist_id=a, song_id=a)
        for a in {e["artist"] for e in events}
    ]
    folder = write_data_folder(tmp_path, activity_log=events, song_catalog=songs)
    communities_df = artist_communities(spark, folder)
    communities = get_groups(
        collect_sorted_rows(communities_df.select("artist_id", "community_id"))
    )
    assert communities == set(map(frozenset, [*genres, ["hermit"]]))
