"""K-nearest-neighbour search over artist locations.

Locations are mapped to points on the unit sphere, so the antimeridian and poles need no special
handling. A hierarchical grid finds the smallest cell containing each location and enough artists.
That cell bounds the search radius, so each location is compared only with those in nearby cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, count, desc, explode, expr, radians, sin

from playmart.jobs.dimensions import resolve_artists
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_per_group
from playmart.plans.star import read_songplays
from playmart.sources import inputs
from playmart.sources.scratch import materialize

EARTH_RADIUS_KM = 6371

# A cell of the finest grid is about two centimetres wide.
_MAX_GRID_LEVEL = 30
_LOCATION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in _AXES)]


def nearest_artists(facts: DataFrame, songs: DataFrame, places: int = 5) -> DataFrame:
    """Find the nearest neighbours of each artist with coordinates, by great-circle distance.

    There is no distance limit. Ties are broken by highest play count, then smallest id.
    """
    play_counts = facts.groupBy("artist_id").agg(count("*").alias("plays"))
    artist_locations = (
        resolve_artists(songs).select("artist_id", *_LOCATION_COLUMNS).dropna()
    )
    artists = materialize(
        artist_locations.join(play_counts, "artist_id", "left").fillna({"plays": 0})
    )

    # Any number of artists can share a location, but only its top-ranked ones can be selected as
    # neighbours. Keep `places` + 1 per location to allow for self-matches.
    order_by = [desc("plays"), "other_artist_id"]
    other_artists = artists.withColumnRenamed("artist_id", "other_artist_id")
    candidates = materialize(
        _with_cartesian_coordinates(
            top_per_group(other_artists, _LOCATION_COLUMNS, order_by, places + 1).drop(
                "place"
            )
        )
    )
    neighbours = top_per_group(
        _find_nearby_candidates(candidates, places + 1),
        _LOCATION_COLUMNS,
        ["distance_km", *order_by],
        places + 1,
    )
    pairs = lookup(
        artists.drop("plays"), materialize(neighbours.drop("place")), _LOCATION_COLUMNS
    )
    ranked = top_per_group(
        pairs.filter("artist_id <> other_artist_id"),
        ["artist_id"],
        ["distance_km", *order_by],
        places,
    )
    return ranked.select(
        "artist_id", "place", "other_artist_id", "distance_km", "plays"
    )


def _with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    lat = radians("latitude")
    lon = radians("longitude")
    point = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return locations.withColumns(dict(zip(_AXES, point)))


def _cell_index_sql(coordinate: str) -> str:
    """Return SQL for the cell index along one axis. Level 0 has one cell for the whole sphere."""
    return (
        f"floor((least(1, greatest(-1, {coordinate})) + 2) / 4 * shiftleft(1L, level))"
    )


def _find_nearby_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Pair each location with a superset of its `k` nearest `candidates`, adding `distance_km`."""
    grid_points = candidates.selectExpr(
        "*", f"explode(sequence(0, {_MAX_GRID_LEVEL})) AS level"
    ).selectExpr("*", *(f"{_cell_index_sql(axis)} AS cell_{axis}" for axis in _AXES))
    bounds = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    )
    cells = grid_points.groupBy(_CELL_COLUMNS).agg(count("*").alias("artists"), *bounds)
    eligible_cells = materialize(cells.filter(f"artists >= {k} OR level = 0"))

    max_squared_distance = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    finest_cell = expr(
        f"max(struct(level, sqrt({max_squared_distance}) + 1e-12 AS reach)) AS finest"
    )
    query_points = (
        lookup(grid_points, eligible_cells, _CELL_COLUMNS)
        .groupBy(*_LOCATION_COLUMNS, *_AXES)
        .agg(finest_cell)
    )
    query_points = query_points.select(*_LOCATION_COLUMNS, *_AXES, "finest.*")
    for axis in _AXES:
        cell_range = expr(
            f"sequence({_cell_index_sql(f'{axis} - reach')}, {_cell_index_sql(f'{axis} + reach')})"
        )
        query_points = query_points.withColumn(f"cell_{axis}", explode(cell_range))

    candidate_points = grid_points.drop(*_LOCATION_COLUMNS).withColumnsRenamed(
        {axis: f"other_{axis}" for axis in _AXES}
    )
    chord, antipodal_chord = (
        f"sqrt({' + '.join(f'pow({a} {sign} other_{a}, 2)' for a in _AXES)})"
        for sign in "-+"
    )
    query_points = materialize(query_points)
    levels = [level for (level,) in query_points.select("level").distinct().collect()]
    matches = lookup(
        candidate_points.filter(col("level").isin(levels)), query_points, _CELL_COLUMNS
    ).filter(f"{chord} <= reach")
    distance = (
        f"2 * {EARTH_RADIUS_KM} * atan2({chord}, {antipodal_chord}) AS distance_km"
    )
    return matches.selectExpr(*_LOCATION_COLUMNS, "other_artist_id", distance, "plays")


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's five nearest artists by location, for local recommendations."""
    facts = read_songplays(spark, data_dir, "artist_id")
    return nearest_artists(facts, inputs.song_catalog(spark, data_dir))
