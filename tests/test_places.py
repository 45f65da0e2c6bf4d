"""Compare the nearest-artist search with a brute-force search over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from playmart.analytics.places import nearest_artists
from tests.support import create_input_df, collect_sorted_rows, song, create_df


def haversine(origin: tuple, destination: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


@pytest.mark.parametrize("count", [1, 3, 260])
def test_neighbours_are_exact_in_dense_and_sparse_areas_and_across_date_line(
    unusual_spark, count
):
    uniform = random.Random(0).uniform
    points = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(100)]
    points += [
        (59.9 + uniform(0, 1e-3), 10.7 + uniform(0, 1e-3)) for _ in range(60)
    ] + [(59.9, 10.7)] * 80
    points += [
        (uniform(-1, 1), sign * uniform(179, 180)) for sign in (-1, 1) for _ in range(5)
    ]
    points += [(uniform(89.5, 90), uniform(-180, 180)) for _ in range(10)]
    artists = {f"A{n}": (point, n % 3) for n, point in enumerate(points[:count])}

    expected = []
    for artist, (point, _) in artists.items():
        candidates = [
            (haversine(point, p), -n, other)
            for other, (p, n) in artists.items()
            if other != artist
        ]
        for rank, (distance, neg_plays, other) in enumerate(sorted(candidates)[:5], 1):
            expected.append(
                (artist, rank, other, pytest.approx(distance, abs=1e-7), -neg_plays)
            )

    songs = [
        song(artist_id=a, artist_latitude=p[0], artist_longitude=p[1])
        for a, (p, _) in artists.items()
    ]
    facts = [(artist,) for artist, (_, plays) in artists.items() for _ in range(plays)]
    actual = nearest_artists(
        create_df(unusual_spark, "artist_id string", facts),
        create_input_df(unusual_spark, "song_catalog", songs),
    )
    assert sorted(collect_sorted_rows(actual)) == sorted(expected)
