from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from playmart.llm.license_templates import TEMPLATES, LicenseTemplate
from playmart.llm.licenses import LicenseScanConfig, find_licenses
from playmart.llm.queries import license_scan
from tests.llm.support import (
    replace_words,
    prose,
    read_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows


@pytest.mark.parametrize("length", [1, 2, 3, 7, 12, 13, 23, 24, 31, 60, 500])
def test_lsh_bands_satisfy_miss_probability_at_each_length(length):
    config = LicenseScanConfig()
    bands = config.bands(length)
    rows_per_band = 1 + bands[0] % 2
    assert (1 - config.least_similarity(length) ** rows_per_band) ** len(
        bands
    ) <= config.miss_probability


def test_distinguishes_similar_templates_at_each_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(8)]
    rows = [
        (n, f"{prose(n, offset)} {template.text} {prose(-n, offset * (n % 3))}")
        for n, (template, offset) in enumerate(cases)
    ]
    result_df = find_licenses(create_texts_df(spark, rows))
    assert_rows(
        result_df.selectExpr(
            "doc_id", "licenses", "matches[0].containment", "matches[0].start"
        ),
        [
            (n, [template.license], 1.0, offset)
            for n, (template, offset) in enumerate(cases)
        ],
    )


def test_edited_passages_match_iff_containment_meets_threshold(unusual_spark):
    template = LicenseTemplate("Made-Up", prose(0, 61))
    rng = random.Random(0)
    template_shingles = set(pairwise(template.text.split()))
    passages = [
        replace_words(template.text, rng.sample(range(61), n % 12)) for n in range(240)
    ]
    containment_scores = [
        len(template_shingles & set(pairwise(passage.split()))) / len(template_shingles)
        for passage in passages
    ]
    rows = [
        (n, f"{prose(n + 1, n)} {passage} {prose(n + 500, 30)}")
        for n, passage in enumerate(passages)
    ]
    result_df = find_licenses(create_texts_df(unusual_spark, rows), [template])
    expected = [
        (n, [score] if score >= 0.8 else [])
        for n, score in enumerate(containment_scores)
    ]
    assert_rows(result_df.select("doc_id", "matches.containment"), expected)


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    cases = [
        *[(1, None, []), (2, "", []), (3, "MIT", []), (4, "?!", [])],
        (5, "/* RELEASED UNDER THE\n * mit license */", ["MIT"]),
        (6, f"{prose(0, 100_000)} {notice}", ["MIT"]),
        (7, f"all rights {prose(1, 200)} rights reserved", []),
        (8, f"{notice} All rights reserved. {notice}", ["All-Rights-Reserved", "MIT"]),
        (9, "Licensed under the Apache License, Version 1.1", []),
        *[
            (10, notice, ["MIT"]),
            (10, notice, ["MIT"]),
            (None, notice, ["MIT"]),
            (None, "no", []),
        ],
    ]
    result_df = find_licenses(
        with_conflicting_columns(create_texts_df(spark, [case[:2] for case in cases]))
    )
    assert_rows(
        result_df.select("doc_id", "licenses"),
        [(doc_id, licenses) for doc_id, _, licenses in cases],
    )
    assert_rows(
        result_df.filter("doc_id = 8").select("matches.start", "matches.end"),
        [([1, 5], [5, 8])],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_licenses(create_texts_df(spark, [])), [])


def test_query_matches_substring_search(spark):
    data_dir = data_folder("sf0.01")

    def normalize(text: str) -> str:
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    notices = [(template.license, normalize(template.text)) for template in TEMPLATES]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table(data_dir, "documents")
    }
    licenses_by_doc = dict(
        collect_sorted_rows(license_scan(spark, data_dir).select("doc_id", "licenses"))
    )
    assert any(licenses_by_doc.values())
    assert licenses_by_doc == {
        doc_id: sorted({name for name, notice in notices if notice in text})
        for doc_id, text in texts.items()
    }
