from __future__ import annotations

import random

import numpy as np

from playmart.llm.queries import passage_dedup
from playmart.llm.substrings import (
    WINDOW_SPACING,
    find_repeated_passages,
    select_minimizer_windows,
    remove_repeated_passages,
)
from tests.llm.support import (
    replace_words,
    near_duplicates_by_brute_force,
    prose,
    read_table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows


def deduplicate_passages(spark, rows: list[tuple], **options):
    docs_df = with_conflicting_columns(create_texts_df(spark, rows))
    return remove_repeated_passages(docs_df, find_repeated_passages(docs_df, **options))


def test_minimizer_windows_are_sparse_with_bounded_spacing():
    hashes = np.random.default_rng(0).integers(2**63, size=20_000, dtype=np.uint64)
    window_starts = select_minimizer_windows(hashes, np.array([0, 20_000]), 35)
    assert np.diff(window_starts).max() <= WINDOW_SPACING and len(
        window_starts
    ) < 0.1 * len(hashes)


def test_keeps_repeated_paragraph_only_in_first_document(spark):
    shared_text = prose(0, 60)
    greeting = prose(1, 12)
    long_text = prose(2, 200_000)
    rows = [
        (1, f"{greeting}\n{shared_text}\n{prose(3, 40)}"),
        (2, f"{prose(4, 40)}\n{shared_text.upper()}\n{greeting}"),
        (3, replace_words(shared_text, [30])),
        (3, replace_words(shared_text, [30])),
        (4, f"{long_text}\n{shared_text}\nthe end"),
        (5, f"{prose(5, 60)}\n{prose(5, 60)}"),
        *[(6, None), (7, ""), (None, shared_text)],
    ]
    assert_rows(
        deduplicate_passages(spark, rows),
        [
            (*rows[0], 60, 0),
            (2, f"{prose(4, 40)}\n{greeting}", 60, 60),
            *[(3, "", 60, 60)] * 2,
            (4, f"{long_text}\nthe end", 60, 60),
            *[(*row, 0, 0) for row in rows[5:]],
        ],
    )


def test_paragraph_components_match_brute_force(unusual_spark):
    # Each variant has a unique edit in the middle, so no two share an identical window.
    rng = random.Random(0)
    paragraphs = {
        n: replace_words(
            prose(n % 7 if n % 3 else 0, 68), [34, *rng.sample(range(68), n % 2)], n
        )
        for n in range(120)
    }
    canonical_ids = near_duplicates_by_brute_force(paragraphs)
    rows = [(n, f"own-{n}\n{text}") for n, text in paragraphs.items()]
    passages_df = find_repeated_passages(
        create_texts_df(unusual_spark, rows), block_items=8
    )
    component_sizes = np.bincount(list(canonical_ids.values()))
    assert component_sizes.max() > 20 and (component_sizes == 1).sum() > 10
    assert_rows(
        passages_df,
        [
            (n, 1, 69, canonical_ids[n])
            for n in canonical_ids
            if component_sizes[canonical_ids[n]] > 1
        ],
    )


def test_detects_passages_within_paragraphs_and_across_short_lines(spark):
    rows = []
    for n in range(0, 60, 3):
        passage = prose(n, 50)
        rows += [(n, f"{prose(100 + n, 200)} {passage} {prose(200 + n, 90)}")]
        rows += [(n + 1, f"{prose(300 + n, n)} {passage} {prose(400 + n, 150)}")]
        rows += [(n + 2, passage.replace(" ", "\n"))]
    for doc_id, text, repeated_words, removed_words in collect_sorted_rows(
        deduplicate_passages(spark, rows)
    ):
        assert 35 <= repeated_words <= 50
        assert removed_words == (repeated_words if doc_id % 3 else 0)
        assert (
            len(split_words(text)) == len(split_words(rows[doc_id][1])) - removed_words
        )


def test_empty_input_has_no_passages(spark):
    assert_rows(deduplicate_passages(spark, []), [])


def test_passage_dedup_query_detects_long_repeats_and_preserves_unique_documents(spark):
    folder = data_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_table(folder, "documents")}

    def find_docs_with_repeated_ngrams(n: int) -> set[int]:
        first_id_by_hash, doc_ids = {}, set()
        for doc_id, text in sorted(texts.items()):
            words = text.encode().lower().split()
            ngram_hashes = (
                hash(tuple(words[start : start + n]))
                for start in range(len(words) - n + 1)
            )
            doc_ids |= {
                doc_id
                for ngram_hash in ngram_hashes
                if first_id_by_hash.setdefault(ngram_hash, doc_id) != doc_id
            }
        return doc_ids

    changed_ids = {
        doc_id
        for doc_id, text, *_ in collect_sorted_rows(passage_dedup(spark, folder))
        if text != texts[doc_id]
    }
    assert (
        set()
        < find_docs_with_repeated_ngrams(50)
        <= changed_ids
        <= find_docs_with_repeated_ngrams(17)
    )
