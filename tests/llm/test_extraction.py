"""Tests for main text extraction. The pages, including their comments and ads, are synthetic."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import corpus
from playmart.llm.block_classifier import (
    BlockClassifier,
    fit_classifier,
    learn_from_markup,
)
from playmart.llm.extraction import extract_main_text, find_min_cut_source_side
from playmart.llm.html_blocks import extract_blocks
from playmart.llm.queries import page_texts
from tests.llm.support import prose, read_table, with_conflicting_columns
from tests.support import assert_rows, data_folder, collect_sorted_rows, create_df

SCHEMA = "page_id bigint, html string"
ONE = prose(1, 45)
TWO = prose(2, 70)
OTHER = prose(3, 80)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nYes.\nMore\n{TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{prose(4, 12)}</p></header><nav>{LINKS}</nav>
        <main><article>{BODY}</article><aside><p>{OTHER}</p></aside></main>
        <footer>{OTHER}</footer>""",
    "named": f"""<div id="topBar">{LINKS}</div><div class="cookie-notice">{OTHER}</div>
        <div class="post">{BODY}</div><div class="sidebar"><p>{OTHER}</p></div>""",
    "unnamed": f"""<div>{LINKS}</div><div><div>{BODY}</div><div><h3>See also</h3>{LINKS}</div></div>
        <div>&copy; 2024 Example. All rights reserved.</div>""",
    "tables": f"""<table><tr><td>{LINKS}<td>{BODY}
        <tr><td>We use cookies. <a href=/>Accept</a></table>""",
    "comments": f"""<article>{BODY}<section id="comments"><h2>3 comments</h2>
        {f"<article><p>{OTHER}</p></article>" * 3}<form><p>Reply</p></form></section></article>""",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{OTHER}</div>
        <p>Yes.<h2>More</h2><div hidden>{OTHER}</div><p>{TWO}<div>{LINKS}</div></article>""",
    "wrapped": f"""<body class="nav-open"><form><div class="content-sidebar-wrap">
        <div class="entry tag-social">{BODY}</div>
        <div role=navigation>{OTHER[:90]}</div></div></form>""",
    "teasers": f"""<main><article>{BODY}</article><section><h2>Read next</h2>
        {f"<article><h3><a href=/>Other</a></h3><p>{prose(5, 20)}</p></article>" * 3}
        </section></main>""",
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = create_df(spark, "name string, html string", LAYOUTS.items())
    return dict(collect_sorted_rows(extract_main_text(pages_df).select("name", "text")))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extracted, layout):
    assert extracted[layout] == TEXT


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a &amp;amp; &lt;b&gt; &#233;&#x20AC; &copy &am", ["a &amp; <b> é€ © &am"]),
        ("<p> a\n\tb&nbsp;c <B>d</b><i>e</i><br>f<p>&nbsp;", ["a b c de", "f"]),
        (
            '<script>"</p>"</SCRIPT>a<!-- <p>b -->c<style>p{}</style><title>d</title>',
            ["ac"],
        ),
        (
            '<p title="x>y" class=it\'s>1 < 2 <3</p></div></p>z<a href="cut',
            ["1 < 2 <3", "z"],
        ),
        (
            "<svg/>a<svg><text>b</text></svg><button>c</button><p style='display: none'>d<p>e",
            ["a", "e"],
        ),
        (f"﻿<!DOCTYPE html>&#{'9' * 5000};" + "<div>" * 20_000 + "deep", ["�", "deep"]),
    ],
    ids=["references", "spaces", "scripts", "broken", "unseen", "extreme"],
)
def test_parses_html_leniently(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&", "<p>", "</p>", "<li>", "<a>", "<td>", "<tr>", "</b>", "<b>"]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        block.text and block.distance >= 0
        for block in extract_blocks("".join(fragments))
    )


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 5)), max_size=12
    ),
)
def test_min_cut_matches_brute_force(capacities, edges):
    def compute_cost(labels: tuple) -> tuple[int, int]:
        unary_cost = sum(
            abs(capacity)
            for capacity, label in zip(capacities, labels)
            if (capacity > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=7), key=compute_cost)
    assert find_min_cut_source_side(capacities, edges) == [
        node for node in range(7) if best_labels[node]
    ]


def test_smoothness_keeps_link_between_paragraphs(spark):
    html = f"<article><p>{ONE}</p><p><a href=/>the full report</a></p><p>{TWO}</p></article>"
    pages_df = create_df(spark, "html string", [(html,)])
    assert_rows(extract_main_text(pages_df), [(f"{ONE}\nthe full report\n{TWO}", 3, 3)])
    assert_rows(extract_main_text(pages_df, smoothness=0), [(f"{ONE}\n{TWO}", 3, 2)])


def test_fitted_classifier_handles_held_out_pages_where_default_fails(spark):
    def make_directory_page(page_id: int) -> tuple[str, str]:
        entries = [
            prose(10 * page_id + line, 5 + line) for line in range(2 + page_id % 5)
        ]
        entries_html = "".join(f"<p><a href=/>{entry}</a></p>" for entry in entries)
        return (
            f"<nav>{LINKS}</nav><div>{entries_html}</div><footer>{ONE}</footer>",
            "\n".join(entries),
        )

    train_df, held_out_df = (
        create_df(spark, "html string, text string", map(make_directory_page, page_ids))
        for page_ids in (range(30), range(30, 40))
    )
    assert_rows(extract_main_text(held_out_df).select("text"), [("",)] * 10)
    result_df = extract_main_text(held_out_df, fit_classifier(train_df))
    assert_rows(
        result_df.select("text"), collect_sorted_rows(held_out_df.select("text"))
    )


def extract_article_text(html: str) -> str:
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def learned(spark) -> BlockClassifier:
    return learn_from_markup(
        corpus.pages(spark, data_folder("sf0.1")).filter("page_id % 2 = 0")
    )


def test_learned_classifier_generalizes_to_pages_without_semantic_markup(
    spark, learned
):
    def strip_semantic_markup(html: str) -> str:
        return re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", html)

    pages = [
        p["html"] for p in read_table(data_folder("sf0.1"), "pages") if p["page_id"] % 2
    ]
    rows = [(strip_semantic_markup(html), extract_article_text(html)) for html in pages]
    held_out_df = create_df(spark, "html string, wanted string", rows)
    default_accuracy, learned_accuracy = (
        extract_main_text(held_out_df, classifier).filter("text = wanted").count()
        / len(rows)
        for classifier in (BlockClassifier(), learned)
    )
    assert default_accuracy < learned_accuracy and learned_accuracy > 0.95


def test_learned_classifier_extracts_article_from_each_layout(spark, learned):
    pages_df = create_df(spark, "name string, html string", LAYOUTS.items())
    variants_df = pages_df.selectExpr("html", "explode(sequence(1, 150)) AS n")
    layout_classifier = learn_from_markup(
        variants_df.selectExpr("concat(html, '<!--', n, '-->') AS html")
    )
    for classifier in (learned, layout_classifier):
        result_df = extract_main_text(pages_df, classifier).select("name", "text")
        assert_rows(result_df, [(name, TEXT) for name in LAYOUTS])


def test_trains_only_on_distinct_pages_with_article_markup(spark):
    unlabelled_rows = [(1, None), (2, ""), (None, LAYOUTS["unnamed"])]
    unique_rows, duplicated_rows = (
        [*unlabelled_rows, *[(3, LAYOUTS["named"])] * copies] for copies in (1, 50)
    )
    empty_model, unlabelled_model, unique_model, duplicated_model = (
        learn_from_markup(with_conflicting_columns(create_df(spark, SCHEMA, rows)))
        for rows in ([], unlabelled_rows, unique_rows, duplicated_rows)
    )
    assert (
        empty_model
        == unlabelled_model
        == BlockClassifier()
        != unique_model
        == duplicated_model
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(n, 20) for n in range(15_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav>", ""),
        (4, ONE, ONE),
        (4, ONE, ONE),
    ]
    cases += [(None, BODY, TEXT), (5, "<p>".join(paragraphs), "\n".join(paragraphs))]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [case[:2] for case in cases])
    )
    result_df = extract_main_text(pages_df.selectExpr("*", "'old' AS text"))
    assert_rows(
        result_df.select("page_id", "text", "blocks"),
        [(n, text, "own blocks") for n, _, text in cases],
    )
    assert_rows(extract_main_text(pages_df.limit(0)), [])


def test_query_returns_article_text_for_each_page(spark):
    data_dir, expected = data_folder("sf0.1"), []
    for page in read_table(data_dir, "pages"):
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(
        page_texts(spark, data_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )
