from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from playmart.llm.queries import sequence_packing
from playmart.llm.tokens import PlainEncoder, WordwiseEncoder, create_encoder
from tests.llm.support import (
    prose,
    read_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 　'sa1é€—語😀.\0",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str = DEFAULT_TOKENIZER) -> tuple:
    spec = tokenizer_file(name).read_text(encoding="utf-8")
    return create_encoder(spec), PlainEncoder(spec)


def expected_pieces(
    rows: list[tuple], capacity: int, name: str = DEFAULT_TOKENIZER
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*encoders(name)[1].encode([(text or "").encode()])[0], 0], "<u4"
        )
        chunks = (
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )
        pieces += [
            (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def check_fill_ratio(pieces, capacity: int) -> float:
    """Assert that pieces are contiguous and within capacity; return the non-padding fraction."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(pieces.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return sum(end_offsets.values()) / (capacity * len(end_offsets))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_wordwise_encoder_matches_plain_encoder(texts):
    wordwise_ids, plain_ids = (
        [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])]
        for encoder in encoders()
    )
    assert isinstance(encoders()[0], WordwiseEncoder) and wordwise_ids == plain_ids


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in expected_loads if load + size <= capacity]
        if candidate_loads:
            expected_loads.remove(max(candidate_loads))
        expected_loads.append(max(candidate_loads, default=0) + size)
    actual_loads = Counter()
    for size, (bin_id, _) in zip(sizes, best_fit_decreasing(sizes, capacity)):
        actual_loads[bin_id] += size
    assert sorted(actual_loads.values()) == sorted(expected_loads)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(
    spark, name
):
    rows = [(n, prose(n, n % 40)) for n in range(200)] + [
        (n, "same length") for n in range(200, 260)
    ]
    rows += [
        (300, None),
        (301, " a" * 63),
        (302, prose(0, 40_000)),
        (5, prose(5, 5)),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(create_texts_df(spark, rows))
    packed, repacked = (
        pack_documents(
            docs_df.repartition(num_partitions),
            str(tokenizer_file(name)),
            64,
            pool_documents=100,
        ).toArrow()
        for num_partitions in (2, 5)
    )
    assert_rows(
        packed.drop_columns(["sequence_id", "offset"]), expected_pieces(rows, 64, name)
    )
    assert check_fill_ratio(packed, 64) > 0.99
    assert_rows(repacked, collect_sorted_rows(packed))


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_pools_and_fully_packed(spark, doc_id):
    rows = [(n, prose(n, n % 20)) for n in range(100, 700)] + [
        (doc_id, "the same row")
    ] * 1200
    docs_df = create_texts_df(spark, rows).repartition(8)
    packed = pack_documents(docs_df, sequence_tokens=64, pool_documents=50).toArrow()
    assert_rows(
        packed.drop_columns(["sequence_id", "offset"]), expected_pieces(rows, 64)
    )
    assert check_fill_ratio(packed, 64) > 0.9
    assignments = collect_sorted_rows(packed.select(["doc_id", "sequence_id"]))
    pool_counts = Counter(
        sequence_id >> 32
        for row_doc_id, sequence_id in assignments
        if row_doc_id == doc_id
    )
    assert max(pool_counts.values()) < 600


def test_assemble_sequences_orders_pieces_and_adds_padding(spark):
    packed_df = pack_documents(
        create_texts_df(spark, [(1, " a a"), (2, " b" * 4)]), sequence_tokens=10
    )
    ((_, token_ids, lengths),) = collect_sorted_rows(
        assemble_sequences(packed_df, 10, pad_id=7)
    )
    (a,), (b,) = encoders()[1].encode([b" a", b" b"])
    assert (np.frombuffer(token_ids, "<u4").tolist(), lengths) == (
        [b, b, b, b, 0, a, a, 0, 7, 7],
        [5, 3],
    )


def test_empty_input_has_no_pieces(spark):
    assert_rows(pack_documents(create_texts_df(spark, [])), [])


def test_sequence_packing_query_preserves_token_ids_with_high_fill_ratio(spark):
    folder = data_folder("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_table(folder, "documents")]
    packed = sequence_packing(spark, folder).toArrow()
    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(rows, 1024)
    ]
    assert_rows(
        packed.select(["doc_id", "start", "length", "doc_tokens", "ids_crc32"]),
        expected,
    )
    assert check_fill_ratio(packed, 1024) > 0.98
