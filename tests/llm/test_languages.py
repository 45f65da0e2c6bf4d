"""Tests for language identification, using three synthetic languages of a few syllables each."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.languages import fit_language_model
from playmart.llm.queries import language_id
from tests.llm.support import read_table, with_conflicting_columns
from tests.support import assert_rows, data_folder, collect_sorted_rows, create_df

SYLLABLES = {
    "ka": "ka ki ko ta to na mi ru",
    "sz": "sz cz rz ał ie ow ny ta",
    "δε": "δε λο γα πι το",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def guesses(spark):
    rows = [
        (generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [
        (None, "ka"),
        ("1 2 3", "letterless"),
        (generate_text("ka", 900), None),
        rows[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )

    def predict(*texts: str | None) -> list[dict]:
        docs_df = with_conflicting_columns(
            create_df(spark, "n int, text string", enumerate(texts))
        )
        return [
            prediction
            for _, prediction in sorted(
                collect_sorted_rows(docs_df.select("n", model.identify()))
            )
        ]

    return predict


def test_monolingual_text_returns_single_language(guesses):
    texts = [
        generate_text(lang, num_words)
        for lang in SYLLABLES
        for num_words in (2, 30, 3000)
    ]
    noisy_text = f"{generate_text('sz', 30).upper().replace(' ', '!!! ')} 12345"
    for prediction, lang in zip(
        guesses(*texts, noisy_text), [*sorted([*SYLLABLES] * 3), "sz"], strict=True
    ):
        assert prediction == {
            "lang": lang,
            "score": 1.0,
            "languages": [{"lang": lang, "share": 1.0}],
        }


def test_multilingual_text_returns_language_shares(guesses):
    (prediction,) = guesses(
        f"{generate_text('ka', 100)}\n{generate_text('δε', 600)}\n{generate_text('sz', 300)}"
    )
    shares = {entry["lang"]: entry["share"] for entry in prediction["languages"]}
    assert shares == pytest.approx({"ka": 0.1, "sz": 0.3, "δε": 0.6}, abs=0.01)
    assert (prediction["lang"], prediction["score"]) == ("δε", shares["δε"])


def test_long_text_is_not_truncated(guesses):
    (prediction,) = guesses(
        f"{generate_text('ka', 170_000)} {generate_text('sz', 255_000)}"
    )
    assert (prediction["lang"], prediction["score"]) == (
        "sz",
        pytest.approx(0.6, abs=0.001),
    )


def test_text_without_letters_is_undetermined(guesses):
    assert (
        guesses(None, "", " \n", "12 + 7 😀", "́")
        == [{"lang": "und", "score": 0, "languages": []}] * 5
    )


def test_unknown_language_returns_known_label_with_zero_score(guesses):
    (prediction,) = guesses("совсем другой язык " * 20)
    assert prediction["lang"] in SYLLABLES and prediction["score"] == 0


def test_predictions_are_independent_of_row_order(guesses):
    texts = [
        f"{generate_text('ka', n)} {generate_text('sz', 9)}"[: 20 + n]
        for n in range(1, 70)
    ]
    assert guesses(*texts) == guesses(*texts[::-1])[::-1]


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied_df = create_df(
        spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")]
    )
    assert_rows(
        tied_df.select(fit_language_model(tied_df).identify()["lang"]), [("a",)] * 2
    )
    untrained_model = fit_language_model(tied_df.limit(0))
    assert_rows(tied_df.select(untrained_model.identify()["lang"]), [("und",)] * 2)
    assert_rows(tied_df.limit(0).select(untrained_model.identify()), [])


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_table(data_folder("sf0.01"), "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        {**row, "lang": "secret"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")

    result_rows = language_id(spark, str(tmp_path)).toArrow().to_pylist()
    assert len(result_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in result_rows
    )
    predicted_labels = {
        row["doc_id"]: row["lang_pred"] for row in result_rows if row["held_out"]
    }
    assert (
        predicted_labels.keys() == true_labels.keys()
        and "secret" not in predicted_labels.values()
    )
    assert len(predicted_labels.items() & true_labels.items()) / len(true_labels) > 0.98
