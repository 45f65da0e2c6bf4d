from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import shingles
from playmart.llm.banding import find_near_duplicate_components
from playmart.llm.near_dedup import (
    drop_near_duplicates,
    estimate_similarity,
    find_near_duplicates,
    similarity_estimate_cutoff,
    compute_odd_sketches,
)
from playmart.llm.queries import near_dedup
from playmart.llm.shingles import SimilarityConfig
from tests.llm.support import (
    assert_matches_sql,
    replace_words,
    near_duplicates_by_brute_force,
    prose,
    get_shingles,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, create_df

WORDS = st.sampled_from(
    ["a", "A", "é", "É", "a\0", "abcdefgh", "abcdefghi", "abcdefghj", "x" * 30]
)
TEXTS = st.lists(
    st.tuples(WORDS, st.sampled_from([" ", "\n", "\t\r", "\x1c"])).map("".join)
).map("".join)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    canonical_ids = near_duplicates_by_brute_force(
        {doc_id: text for doc_id, text in rows if doc_id is not None}
    )
    return [
        (
            doc_id,
            len(get_shingles(text)),
            canonical_ids.get(doc_id),
            canonical_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hash_sets = shingles.text_shingle_sets([text.encode() for text in texts], 5)
    for text, hashes in zip(texts, hash_sets, strict=True):
        assert len(hashes) == len(get_shingles(text))
        assert len(np.intersect1d(hashes, hash_sets[0])) == len(
            get_shingles(text) & get_shingles(texts[0])
        )


def test_pairs_at_threshold_share_a_band_and_pass_sketch_filter():
    config = SimilarityConfig()
    elements = np.random.default_rng(0).integers(
        2**63, size=(4000, 80), dtype=np.uint64
    )
    left, right = (
        shingles.minhash(list(subsets), config.samples)
        for subsets in (elements[:, :70], elements[:, 10:])
    )
    shared_bands = shingles.band_keys(left, 5) == shingles.band_keys(right, 5)
    assert shared_bands.any(axis=1).all()
    assert shared_bands.mean() == pytest.approx(0.75**5, abs=0.005)

    hamming_distances = np.bitwise_count(
        compute_odd_sketches(left) ^ compute_odd_sketches(right)
    ).sum(axis=1)
    estimates = estimate_similarity(hamming_distances, config.samples)
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.033
    )
    assert 0.55 < similarity_estimate_cutoff(config) < estimates.min()


def test_find_near_duplicates_handles_edge_cases(spark):
    base_words = prose(1, 84).split()
    long_text = prose(2, 250_000)
    rows = [
        *enumerate(
            [None, None, "", " \n", "a b", "A\tB", "b a", "É", "é", "a b c d e " * 9]
        )
    ]
    # Document 21 has exactly 75% of document 20's 80 shingles; document 22 has one fewer.
    rows += [
        (20, " ".join(base_words)),
        (21, " ".join(base_words[:64])),
        (22, " ".join(base_words[21:])),
    ]
    rows += [
        (30, long_text),
        (31, replace_words(long_text, [9])),
        (32, f"{long_text[:900_000]} {prose(3, 120_000)}"),
    ]
    rows += [(40, prose(4, 30)), (40, prose(4, 30)), (-1, prose(4, 29)), (None, "a b")]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_texts_df(spark, rows))
    )
    assert_rows(result_df, expected_rows(rows))
    assert_rows(
        result_df.filter("NOT kept").select("doc_id"),
        [(5,), (21,), (31,), (40,), (40,)],
    )


@pytest.mark.parametrize("block_items", [4, 512])
def test_clusters_chains_and_shared_passages_match_brute_force(
    unusual_spark, block_items
):
    rng = random.Random(0)
    base_text = prose(1, 120)
    chain_words = prose(2, 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 5)), n)
        for n in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{prose(3, 80)} {prose(100 + n, rng.randint(5, 40))}" for n in range(60)]
    texts += [prose(4, 50)] * 40 + [prose(200 + n, 50) for n in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        create_texts_df(unusual_spark, rows), block_items=block_items
    )
    assert_rows(result_df, expected_rows(rows))


def test_finds_all_pairs_that_share_only_an_oversized_bucket(spark):
    texts = [replace_words(prose(n // 2, 100), [50], n) for n in range(60)]
    schema = "id bigint, size bigint, digest binary, bands array<bigint>, text binary"
    items_df = create_df(
        spark,
        schema,
        [(n, 96, bytes([n]), [7], t.encode()) for n, t in enumerate(texts)],
    )
    components_df = find_near_duplicate_components(
        items_df.drop("text"),
        lambda _: items_df.select("id", "text"),
        SimilarityConfig(),
        block_items=5,
    )
    assert_rows(components_df, [(n + 1, n) for n in range(0, 60, 2)])


def test_drop_near_duplicates_keeps_lowest_id_and_all_columns(spark):
    rows = [
        (3, prose(1, 90)),
        (2, prose(1, 91)),
        (5, prose(2, 90)),
        (7, None),
        (None, prose(1, 90)),
    ]
    docs_df = with_conflicting_columns(create_texts_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "own id") for doc_id in (2, 5, 7, None)],
    )


def test_empty_input_has_no_duplicates(spark):
    assert_rows(find_near_duplicates(create_texts_df(spark, [])), [])


def test_near_dedup_query_matches_sql(spark):
    folder = data_folder("sf0.001")
    assert_matches_sql(near_dedup(spark, folder).toArrow(), "near_dedup", folder)
