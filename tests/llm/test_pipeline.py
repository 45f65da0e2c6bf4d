from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from playmart.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    read_table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_languages import generate_text
from tests.support import data_folder, collect_sorted_rows, create_df


def run_stages(spark, rows: list[tuple]) -> list:
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, ""))
        )
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark):
    valid_rows = [
        (
            n,
            generate_text("ka" if n % 2 else "sz", 150, n),
            "ka" if n % 2 else "sz",
            "ab"[n % 2],
            0,
        )
        for n in range(20)
    ]
    valid_rows += [
        (20, generate_text("ka", 60_000, 20), None, None, None),
        (None, generate_text("sz", 90, 21), "sz", "a", 0),
    ]
    invalid_rows = [
        (30, None, None, "a", 0),
        (31, "", "ka", "a", 0),
        (32, "1 2 3", "ka", "a", 0),
    ]
    invalid_rows += [(33, "совсем другой язык " * 9, None, "a", 0)]
    exact_duplicates = [
        valid_rows[0],
        (40, valid_rows[1][1].replace(" ", "\n"), "ka", "b", 0),
    ]
    near_duplicates = [(50, f"{valid_rows[2][1]} tatata", "sz", "a", 0)]
    *filtered_dfs, mixed_df, packed_df = run_stages(
        spark, valid_rows + invalid_rows + exact_duplicates + near_duplicates
    )

    for result_df, expected in zip(
        filtered_dfs,
        (
            valid_rows + exact_duplicates + near_duplicates,
            valid_rows + near_duplicates,
            valid_rows,
        ),
        strict=True,
    ):
        assert Counter(
            collect_sorted_rows(result_df.select("doc_id", "text"))
        ) == Counter(row[:2] for row in expected)
    mixed_rows = collect_sorted_rows(mixed_df.select("doc_id", "text", "n_chars"))
    assert all(len(text) == n_chars for _, text, n_chars in mixed_rows)
    sampled_words, available_words = (
        sum(len(split_words(row[1])) for row in rows)
        for rows in (mixed_rows, valid_rows)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, abs=3)
    assert Counter(
        collect_sorted_rows(packed_df.filter("start = 0").select("doc_id"))
    ) == Counter(row[:1] for row in mixed_rows)


def test_empty_corpus_produces_empty_output_at_every_stage(spark):
    assert all(result_df.isEmpty() for result_df in run_stages(spark, []))


def test_pipeline_packs_most_documents_and_drops_duplicates(spark):
    folder = data_folder("sf0.001")
    first_id_by_text = {}
    for row in sorted(read_table(folder, "documents"), key=lambda row: row["doc_id"]):
        first_id_by_text.setdefault(row["text"], row["doc_id"])
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, folder).select("doc_id")
        )
    }
    assert packed_ids <= set(first_id_by_text.values()) and len(packed_ids) > 0.7 * len(
        first_id_by_text
    )
