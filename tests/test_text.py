"""Compare text expressions with plain Python results, using synthetic titles and user agents."""

from __future__ import annotations

import random
import re
import unicodedata

from playmart.functions.text import extract_device, normalized, extract_player
from tests.support import assert_rows, create_df


def test_normalized_applies_nfc_lowercases_and_collapses_ascii_whitespace(spark):
    def normalize_in_python(text: str) -> str:
        lowercased = unicodedata.normalize("NFC", text).lower()
        return re.sub(r"\s+", " ", lowercased, flags=re.ASCII).strip(" ")

    rng = random.Random(5)
    alphabet = "AeÉ\u0301\u0323\u212bİΣẞﬁ\u1112\u1161🎻 \t\n\u00a0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(2000)]
    input_df = create_df(spark, "text string", zip([*texts, None]))
    actual_df = input_df.select("text", normalized("text"))
    assert_rows(
        actual_df,
        [*((text, normalize_in_python(text)) for text in texts), (None, None)],
    )


def test_extracts_player_and_device_from_user_agent(spark):
    expected = [
        ('"Lumi/2 (Phone; OS) Kit/1 (Car)"', "Lumi", "Phone"),
        (" Lumi /2 ( Car )", " Lumi ", " Car "),
        ("/2 (; OS)", "unknown", "unknown"),
        ("Lumi (open", "unknown", "unknown"),
        (None, "unknown", "unknown"),
    ]
    agents_df = create_df(spark, "agent string", ([agent] for agent, _, _ in expected))
    assert_rows(
        agents_df.select("agent", extract_player("agent"), extract_device("agent")),
        expected,
    )
