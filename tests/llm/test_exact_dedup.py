from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import golomb, sparse_joins
from playmart.llm.exact_dedup import (
    _find_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from playmart.llm.queries import exact_dedup
from playmart.sources.scratch import MaterializationScope
from tests.llm.support import (
    assert_matches_sql,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows

LONG_TEXT = prose(0, 300_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [None, "", " ", "\t\n", "a b", "a\x0b\x0c b", " a b", "A b", "a b", "é", "é"]
    ),
    *[(20, LONG_TEXT), (21, LONG_TEXT.replace(" ", "\r\n")), (22, f"{LONG_TEXT}!")],
    *[(30, "twice"), (30, "twice"), (-5, "a\tb"), (None, "a b"), (None, None)],
]


def deduplicate_by_brute_force(rows: list[tuple]) -> list[tuple]:
    normalized_rows = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in normalized_rows:
        ids_by_text[text] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in normalized_rows
        for ids in [[None] if doc_id is None else ids_by_text[text]]
    ]


@given(st.sets(st.integers(0, 2**60), min_size=1))
def test_golomb_coding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_coding_has_low_overhead_per_fingerprint():
    fingerprints = np.unique(
        np.random.default_rng(0).integers(10_000 << 10, size=10_000)
    )
    assert 8 * len(golomb.encode(fingerprints)) / len(fingerprints) < 12


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(create_texts_df(spark, EDGE_CASE_ROWS))
    assert_rows(
        find_exact_duplicates(docs_df), deduplicate_by_brute_force(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("false_alarms", [1e-3, 50.0])
def test_handles_data_skew_and_fingerprint_collisions(
    unusual_spark, monkeypatch, false_alarms
):
    monkeypatch.setattr(sparse_joins, "ROWS_PER_SALT", 100)
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 1100}") for n in range(1500)]
    result_df = find_exact_duplicates(
        create_texts_df(unusual_spark, rows), false_alarms
    )
    assert_rows(result_df, deduplicate_by_brute_force(rows))


def test_duplicate_candidates_have_few_false_positives(spark):
    digests_df = spark.range(0, 5000, 1, 4).selectExpr(
        "id", "unhex(sha2(string(id % 4900), 256)) digest"
    )
    with MaterializationScope() as scope:
        candidate_ids = {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                _find_duplicate_candidates(scope, digests_df, 1e-3)
            )
        }
    assert (
        candidate_ids >= {*range(100), *range(4900, 5000)} and len(candidate_ids) < 220
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(unusual_spark):
    docs_df = with_conflicting_columns(create_texts_df(unusual_spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [-5, 0, 2, 6, 7, 8, 9, 10, 20, 22, 30, None, None]
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "own kept") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(create_texts_df(spark, [])), [])


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(exact_dedup(spark, data_dir).toArrow(), "exact_dedup", data_dir)
