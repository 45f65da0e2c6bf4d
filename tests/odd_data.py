"""Small input tables with many ties, nulls, duplicates and boundary values.

All names, user agents and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from playmart.model import STAGING_EVENTS
from tests.support import LOG_KEYS, files, lines

NAN, INFINITY = float("nan"), float("inf")

TITLES = [
    "Aurora",
    "Tides",
    "Café",
    "ΟΔΟΣ",
    'Ember, "live"\n',
    "",
    "～",
    "🎻",
    "é" * 125,
]
MISSPELT_TITLES = [
    "aurora",
    " Tides\t",
    "Café",
    "οδος",
    "Aurura",
    "Tids",
    "Unknown",
    None,
]
ARTISTS = [
    "North Pier",
    "Glass Fox",
    "Mira Vale",
    "İz",
    "",
    *(f"Band {n}" for n in range(12)),
]
DURATIONS_SECONDS = [
    None,
    0.0,
    -1.0,
    NAN,
    INFINITY,
    0.2,
    199.5,
    200.0,
    200.5,
    3600.0,
    86400.0,
    86400.5,
]
USER_AGENTS = [
    None,
    "",
    "Lumi/1 (Phone; OS) Kit/2",
    '"Lumi/2 (Car)"',
    "/1 (; OS)",
    "No delimiters",
    "Odd (a/b\n(c",
    "x) y; (Tab\nlet) z/",
]
PAGES = (
    ["NextSong"] * 12
    + ["Like", "Error"] * 2
    + ["Upgrade", "Submit Upg", "nextsong", None]
)
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2024, 3, 10, 1, 59, 45),
    datetime(2024, 11, 3, 0, 55),
    datetime(2024, 11, 30, 23, 50),
    datetime(2024, 12, 1, 23, 59, 59, 999000),
    datetime(2024, 12, 8, 0, 0),
    datetime(2024, 12, 28, 23, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 13, 0, 0),
]
OFFSETS_MS = [
    0,
    1,
    29_999,
    30_000,
    599_999,
    600_000,
    600_001,
    1_800_000,
    3_600_001,
    10_800_000,
]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[1]",
    '{"page":',
    "restarted",
    "{} {}",
    "{'page':'Home'}",
    "{}",
]
EDGE_CASE_NUMBERS = [
    "abc",
    1.5,
    3_000_000_000,
    10**20,
    "NaN",
    "1d",
    " ",
    "",
    "39",
    200.0,
    "2e2",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(900)]
    events += [
        {
            **event,
            "item_in_session": rng.choice([0, 5]),
            "log_day": event["log_day"] + delay,
        }
        for event in rng.sample(events, 80)
        for delay in (timedelta(0), timedelta(days=20))
    ]
    events += [
        {**event, "user_id": 77} for event in events if event["log_day"].month == 11
    ][:25]
    songs = [_random_song(rng) for _ in range(160)]
    raw_lines = [_serialize_event(rng, event) for event in events[:40]]
    raw_lines += [
        _serialize_event(rng, _random_event(rng)) for _ in range(150)
    ] + MALFORMED_LINES
    rng.shuffle(raw_lines)
    raw_songs = [
        _serialize_song(rng, s)
        for s in songs[:10] + [_random_song(rng) for _ in range(60)]
    ]
    file_paths = [
        "log/2025/01/a.json",
        "b.json",
        "log/_late/.c+d %41.gz",
        "../é:x",
        "log/k=v/e.json",
    ]
    return {
        "activity_log": events,
        "song_catalog": songs + songs[:15] + [{}],
        "log_lines": [
            row
            for n, path in enumerate(file_paths)
            for row in lines(raw_lines[n::5], path)
        ],
        "song_files": files(raw_songs + MALFORMED_LINES),
    }


def _maybe_null(rng: random.Random, value, null_probability: float = 0.06):
    return None if rng.random() < null_probability else value


def _random_event(rng: random.Random) -> dict:
    choice = rng.choice
    ts = choice(BASE_TIMESTAMPS) + timedelta(milliseconds=choice(OFFSETS_MS))
    user_id = choice([417] * 4 + [1, 2, 3, -5, 2**40, rng.randrange(10, 40)])
    registration = 1_733_011_199_999 + user_id % 5 * 10**8
    return {
        "artist": _maybe_null(
            rng, choice(ARTISTS[:3] * 3 + ARTISTS + ["north  pier", "Glas Fox"])
        ),
        "auth": choice(["Logged In", None]),
        "first_name": (
            None if user_id == 3 else _maybe_null(rng, choice(["Ada", "Ada", "Bo", ""]))
        ),
        "gender": choice(["F", "F", None]),
        "item_in_session": choice(
            [None, -1, 0, 1, 2, 4, 9, 99_999, 100_002, 2**31 - 1]
        ),
        "last_name": choice(["Lane", "Lane", "Moss", None]),
        "length": choice(DURATIONS_SECONDS),
        "level": choice(["free", "free", "paid", "paid", "Paid", None]),
        "location": choice(["Bergen", "Bergen", "Oslo", "oslo", None]),
        "method": "PUT",
        "page": choice(PAGES),
        "registration": choice([None, -1, 4_102_444_800_000, registration]),
        "session_id": _maybe_null(rng, choice([1, 1, 2, 2**35, rng.randrange(3, 12)])),
        "song": choice(TITLES * 3 + MISSPELT_TITLES),
        "status": choice([200, 200, 399, 400, 503, None]),
        "ts": _maybe_null(rng, ts),
        "user_agent": choice(USER_AGENTS),
        "user_id": _maybe_null(rng, user_id),
        "log_day": max(ts.date(), date(2024, 11, 1))
        + timedelta(days=choice([0, 0, 0, -1, 1, 7, 8])),
    }


def _random_song(rng: random.Random) -> dict:
    choice = rng.choice
    artist_index = (
        rng.randrange(len(ARTISTS)) if rng.random() < 0.6 else rng.randrange(3)
    )
    return {
        "num_songs": choice([1, None]),
        "artist_id": _maybe_null(rng, f"A{artist_index + (rng.random() < 0.08)}"),
        "artist_latitude": choice([None, 0.0, 0.0, 59.9, 90.0, 999.0, NAN]),
        "artist_longitude": choice([None, 0.0, 10.7, -180.0]),
        "artist_location": choice([None, "", "Oslo", "Åre"]),
        "artist_name": _maybe_null(rng, ARTISTS[artist_index]),
        "song_id": _maybe_null(rng, f"S{rng.randrange(120)}"),
        "title": _maybe_null(rng, choice(TITLES)),
        "duration": choice(DURATIONS_SECONDS),
        "year": choice([None, 0, 0, -4, 1999, 2000, 2024]),
    }


def _as_json(
    rng: random.Random, record: dict, numeric_keys: list[str], **options
) -> str:
    payload = {
        key: None if value in (NAN, INFINITY) else value
        for key, value in record.items()
    }
    if rng.random() < 0.25:
        payload[rng.choice(numeric_keys)] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.2:
        key = rng.choice(list(payload))
        payload[key.upper()] = payload.pop(key)
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5, **options)


def _serialize_event(rng: random.Random, event: dict) -> str:
    record = {
        key: event[column] for key, column in zip(LOG_KEYS, STAGING_EVENTS.columns)
    }
    if event["ts"]:
        record["ts"] = (event["ts"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    record["auth"] = rng.choice(["Guest Preview", "Guest Previé", " \t", " "])
    record["tags"] = rng.choice(
        [None, [], ["a very long tag"], [" "], {"0": "x"}, '["x"]']
    )
    record["context"] = rng.choice(
        [
            None,
            7,
            '{"page":"x"}',
            {"page": "Weekly Mixtape", "volume": "7"},
            {"volume": "max"},
        ]
    )
    return _as_json(rng, record, ["ts", "status", "length", "userId"])


def _serialize_song(rng: random.Random, song: dict) -> str:
    record = {
        **song,
        "title": rng.choice([song["title"]] * 4 + ["Unknown", "a" + "é" * 130]),
    }
    return _as_json(rng, record, ["year", "duration"], indent=rng.choice([None, 1]))
