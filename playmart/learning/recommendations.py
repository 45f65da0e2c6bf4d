"""Song recommendations based on a user's artists and the artists often played adjacent to them.

Songs are grouped into candidate pools (`shelf`) sorted by popularity: one pool per artist and a
global pool of all songs. Each user has an affinity (`liking`) for each pool, and a song's score is
that affinity times its share of the pool's listeners. If a user has played n songs in a pool, its
top k unplayed songs are among the first n + k. The top-k result is therefore exact under the model
without scoring every song for every user.

Almost every user plays a popular artist, which neighbours almost every other artist, so pools are
pruned too. A first pass gives each user a score threshold (`floor`), a lower bound on their k-th
best score. Exact affinities over all neighbours are computed only for pools that could reach it.
See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (PODC 2004).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)

from playmart.analytics.relations import count_transitions, build_undirected_edges
from playmart.functions.times import timestamp_literal
from playmart.operators.joins import lookup
from playmart.operators.ranking import rank_all, top_per_group
from playmart.plans.plays import SESSION_FACT_COLUMNS
from playmart.plans.star import songplays
from playmart.sources import inputs
from playmart.sources.scratch import materialize, materialize_and_measure, release
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields

RECOMMENDATIONS = Table(
    "song_recommendations",
    fields(user_id="bigint", place="int", song_id="string", score="double"),
)

# Each play distributes a total affinity of 1 across its artist's neighbours, and adds these
# amounts to the artist's own pool and to the global pool.
OWN_ARTIST_AFFINITY = 0.3
BASELINE_AFFINITY = 0.05

_GLOBAL_POOL = "all"
# A pool's ID is the position of its first song, and the global pool sorts first.
_GLOBAL_POOL_ID = 1
_POSITIONS_PER_CHUNK = 10_000

_AFFINITY_COLUMNS = ["user_id", "shelf", "liking", "known"]
# Maximum fraction of a user's score threshold that all weak neighbours may contribute in total.
_WEAK_CONTRIBUTION_RATIO = 0.75
# Relax bounds by this factor so that rounding errors never prune a song.
_TOLERANCE_FACTOR = 1 - 1e-6
_MIN_SCORE_THRESHOLD = 1e-100


def recommend(facts: DataFrame, count: int = 10, caution: float = 1.0) -> DataFrame:
    """Return each user's `count` highest-scoring unplayed songs from `facts`."""
    facts = materialize(facts.select(SESSION_FACT_COLUMNS))
    play_counts = materialize(
        facts.groupBy("user_id", "song_id").agg(F.count("*").alias("plays"))
    )
    songs = materialize(
        facts.groupBy("song_id")
        .agg(
            F.min("artist_id").alias("artist_id"),
            count_distinct("user_id").alias("listeners"),
        )
        .withColumn(
            "shelf", explode(array(_artist_pool_key("artist_id"), lit(_GLOBAL_POOL)))
        )
    )
    order = ["shelf", desc("listeners"), "song_id"]
    ranked = materialize(
        rank_all(songs, order, "listeners").drop("running_total", "total")
    )
    pools = materialize(
        ranked.groupBy("shelf").agg(
            F.min("place").alias("first"),
            F.max("place").alias("end"),
            F.max("listeners").alias("most_listeners"),
            F.sum("listeners").alias("all_listeners"),
        )
    )
    pool_songs = materialize(
        lookup(ranked, pools, ["shelf"]).selectExpr(
            *("first AS shelf", "place AS position", "song_id", "listeners"),
            "listeners / all_listeners AS portion",
        )
    )
    neighbours = materialize(_compute_pool_neighbours(facts, caution))
    for key_col in ("shelf", "near"):
        with_ids = lookup(
            neighbours, pools.selectExpr(f"shelf AS {key_col}", "first"), [key_col]
        )
        neighbours = materialize(
            with_ids.withColumn(key_col, col("first")).drop("first")
        )

    pool_plays = lookup(play_counts, pool_songs.select("song_id", "shelf"), ["song_id"])
    candidates = _get_candidate_positions(
        _compute_affinities(pool_plays, neighbours, pool_songs, count), pools, count
    )
    scored = (
        lookup(
            candidates,
            pool_songs.select("position", "song_id", "listeners"),
            ["position"],
        )
        .filter("worth * listeners >= floor")
        .groupBy("user_id", "song_id")
        .agg(F.max(col("worth") * col("listeners")).alias("score"))
        .join(play_counts, ["user_id", "song_id"], "left_anti")
    )
    top_songs = top_per_group(scored, ["user_id"], [desc("score"), "song_id"], count)
    return top_songs.select(RECOMMENDATIONS.columns)


def _artist_pool_key(artist_column: str) -> Column:
    return concat(lit("artist/"), artist_column)


def _compute_pool_neighbours(facts: DataFrame, caution: float) -> DataFrame:
    """Return the `share` of affinity each artist pool (`shelf`) gives each neighbour (`near`).

    An edge is weighted by its transitions in excess of those expected from popularity alone, minus
    `caution` standard deviations. All edges with a positive excess are kept, with no cap per artist.
    """
    edges, (total_weight,) = materialize_and_measure(
        build_undirected_edges(count_transitions(facts, "artist_id")), F.sum("weight")
    )
    degrees = materialize(edges.groupBy("source").agg(F.sum("weight").alias("moves")))
    joined = lookup(
        lookup(edges, degrees, ["source"]), degrees.toDF("target", "theirs"), ["target"]
    )
    expected_weight = col("moves") / (total_weight or 1) * col("theirs")
    excess = col("weight") - expected_weight - caution * sqrt("weight")
    significant_edges = materialize(
        joined.select("source", "target", excess.alias("excess")).filter("excess > 0")
    )
    excess_totals = significant_edges.groupBy("source").agg(
        F.sum("excess").alias("all_excess")
    )
    return lookup(significant_edges, excess_totals, ["source"]).select(
        _artist_pool_key("source").alias("shelf"),
        _artist_pool_key("target").alias("near"),
        expr("excess / all_excess AS share"),
    )


def _compute_affinities(
    pool_plays: DataFrame, neighbours: DataFrame, pool_songs: DataFrame, count: int
) -> DataFrame:
    """Return exact affinities and played-song counts for pools that can reach a user's threshold.

    `lead` is the top song's share of a pool's listeners, and a neighbour's `pull` is what one play
    adds to that song's score. Neighbours are bucketed by `level`, such that pull <= 2^level.
    """
    top_shares = materialize(
        pool_songs.filter("position = shelf").selectExpr("shelf", "portion AS lead")
    )
    neighbours = materialize(
        lookup(neighbours, top_shares.toDF("near", "lead"), ["near"])
        .selectExpr("shelf", "near", "share", "share * lead AS pull")
        .withColumn("level", ceil(log2("pull")))
    )
    direct = _compute_direct_affinities(pool_plays, neighbours, top_shares)
    lower_bounds = materialize(
        _compute_affinity_lower_bounds(direct, neighbours, count), small_tasks=True
    )
    with_cutoffs, margins = _compute_pruning_thresholds(
        direct, _compute_score_thresholds(lower_bounds, pool_songs, count)
    )
    strong = materialize(
        _compute_strong_affinities(with_cutoffs, margins, neighbours), small_tasks=True
    )

    thresholds = margins.join(
        _compute_score_thresholds(strong, pool_songs, count).toDF("user_id", "higher"),
        "user_id",
        "left",
    )
    thresholds = materialize(
        thresholds.selectExpr("user_id", "slack", "greatest(floor, higher) AS floor")
    )
    with_top_shares = materialize(lookup(strong, top_shares, ["shelf"]))
    candidates = materialize(
        lookup(with_top_shares, thresholds, ["user_id"])
        .filter("liking * lead + slack >= floor")
        .select(*_AFFINITY_COLUMNS, "floor")
    )
    contributions = candidates.unionByName(
        _compute_weak_affinities(with_cutoffs, candidates, neighbours), True
    )
    exact = materialize(
        _sum_affinities(contributions, F.max("floor").alias("floor")), small_tasks=True
    )
    release(
        top_shares,
        neighbours,
        direct,
        lower_bounds,
        with_cutoffs,
        margins,
        strong,
        thresholds,
        with_top_shares,
        candidates,
    )
    return exact


def _compute_direct_affinities(
    pool_plays: DataFrame, neighbours: DataFrame, top_shares: DataFrame
) -> DataFrame:
    """Return direct affinity per user and pool, with the `top` and `bottom` neighbour levels."""
    play_counts = materialize(
        pool_plays.groupBy("user_id", "shelf").agg(
            F.sum("plays").alias("plays"), F.count("*").alias("known")
        )
    )
    levels = neighbours.groupBy("shelf").agg(
        F.max("level").alias("top"), F.min("level").alias("bottom")
    )
    enriched = lookup(
        play_counts, materialize(top_shares.join(levels, "shelf", "left")), ["shelf"]
    )
    rate = when(col("shelf") == _GLOBAL_POOL_ID, BASELINE_AFFINITY).otherwise(
        OWN_ARTIST_AFFINITY
    )
    return materialize(enriched.withColumn("liking", rate * col("plays")))


def _propagate_affinities(user_edges: DataFrame, *extra_exprs: str) -> DataFrame:
    affinity_exprs = ("near AS shelf", "share * plays AS liking", "0L AS known")
    return user_edges.selectExpr("user_id", *affinity_exprs, *extra_exprs)


def _sum_affinities(affinities: DataFrame, *extra_aggs: Column) -> DataFrame:
    by_pool = affinities.groupBy("user_id", "shelf")
    return by_pool.agg(
        F.sum("liking").alias("liking"), F.sum("known").alias("known"), *extra_aggs
    )


def _compute_affinity_lower_bounds(
    direct: DataFrame, neighbours: DataFrame, count: int
) -> DataFrame:
    """Return affinity lower bounds by propagating only from top pools to their top neighbours."""
    strength = expr("plays * pow(2, top)")
    top_pools = top_per_group(direct, ["user_id"], [strength.desc(), "shelf"], count)
    top_pools = materialize(top_pools.select("user_id", "shelf", "plays"))
    top_neighbours = top_per_group(neighbours, ["shelf"], [desc("pull"), "near"], count)
    return _sum_affinities(
        direct.select(_AFFINITY_COLUMNS).union(
            _propagate_affinities(lookup(top_pools, top_neighbours, ["shelf"]))
        )
    )


def _compute_score_thresholds(
    affinities: DataFrame, pool_songs: DataFrame, count: int
) -> DataFrame:
    """Return a per-user threshold (`floor`) that `count` unplayed songs are guaranteed to reach.

    Those songs either come from distinct artists or all come from the global pool.
    """
    is_global = col("shelf") == _GLOBAL_POOL_ID
    position = col("shelf") + col("known") + when(is_global, count - 1).otherwise(0)
    shares = pool_songs.select("shelf", "position", "portion")
    bounds = lookup(
        affinities.withColumn("position", position), shares, ["shelf", "position"]
    )
    bounds = bounds.select(
        "user_id", is_global.alias("is_all"), expr("liking * portion AS score")
    )
    top_scores = top_per_group(bounds, ["user_id", "is_all"], [desc("score")], count)
    kth_scores = top_scores.filter(f"is_all OR place = {count}")
    return kth_scores.groupBy("user_id").agg(
        (F.max("score") * _TOLERANCE_FACTOR).alias("floor")
    )


def _compute_pruning_thresholds(
    direct: DataFrame, thresholds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `direct` with the highest neighbour level treated as `weak`, and per-user margins.

    In total, weak neighbours add at most the user's `slack` to a score, which is below `floor`.
    """
    users = direct.groupBy("user_id").agg(expr("greatest(count(top), 1) AS sources"))
    users = materialize(
        users.join(thresholds, "user_id", "left").fillna(
            {"floor": _MIN_SCORE_THRESHOLD}
        )
    )
    weak_cutoff = expr(
        f"least(top, floor(log2({_WEAK_CONTRIBUTION_RATIO}D * floor / sources / plays)))"
    )
    with_cutoffs = materialize(
        lookup(direct, users, ["user_id"]).select(
            *direct.columns, weak_cutoff.alias("weak")
        )
    )
    slack = expr("sum(IF(weak >= bottom, plays * pow(2, weak), 0)) AS slack")
    return with_cutoffs, materialize(
        users.join(with_cutoffs.groupBy("user_id").agg(slack), "user_id")
    )


def _compute_strong_affinities(
    with_cutoffs: DataFrame, margins: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return affinities excluding weak neighbours, for pools that reach `floor - slack`."""
    sources = lookup(
        with_cutoffs,
        margins.selectExpr("user_id", "floor - slack AS needed"),
        ["user_id"],
    )
    levels = expr("explode(sequence(greatest(weak + 1, bottom), top)) AS level")
    strong = sources.filter("weak < top").select(
        "user_id", "shelf", "plays", "needed", levels
    )
    user_edges = lookup(strong, neighbours, ["shelf", "level"], rows_per_salt=2_000)
    contributions = sources.selectExpr(
        *_AFFINITY_COLUMNS, "float(least(liking * lead / needed, 1)) AS progress"
    )
    contributions = contributions.union(
        _propagate_affinities(user_edges, "float(least(plays * pull / needed, 1))")
    )
    # Contributions to one affinity come from different tasks, so map-side aggregation won't help.
    totals = _sum_affinities(
        contributions.repartition("user_id", "shelf"),
        F.sum("progress").alias("progress"),
    )
    return totals.filter(col("progress") >= _TOLERANCE_FACTOR).select(_AFFINITY_COLUMNS)


def _compute_weak_affinities(
    with_cutoffs: DataFrame, candidates: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the affinity contributions that `candidates` receive as weak neighbours."""
    sources = with_cutoffs.filter("weak >= bottom").select(
        "user_id", "shelf", "plays", "weak"
    )
    pairs = lookup(
        sources, candidates.selectExpr("user_id", "shelf AS near"), ["user_id"]
    )
    return _propagate_affinities(
        lookup(pairs, neighbours.drop("pull"), ["shelf", "near"]).filter(
            "level <= weak"
        )
    )


def _get_candidate_positions(
    affinities: DataFrame, pools: DataFrame, count: int
) -> DataFrame:
    """Return song positions that can reach a user's top k, with the score per listener (`worth`)."""
    enriched = lookup(
        affinities.withColumnRenamed("shelf", "first"), pools.drop("shelf"), ["first"]
    )
    weighted = materialize(
        enriched.selectExpr(
            *("user_id", "floor", "known", "first", "end", "most_listeners"),
            "liking / all_listeners AS worth",
        )
    )
    # Each unplayed pool contributes its top song, so the pool at rank p already has p - 1 songs
    # ahead of it, and pools ranked beyond `count` can be pruned.
    top_score = col("worth") * col("most_listeners")
    unplayed_pools = top_per_group(
        weighted.filter("known = 0"), ["user_id"], [top_score.desc(), "first"], count
    ).withColumn("depth", count - col("place"))
    played_pools = weighted.filter("known > 0").withColumn(
        "depth", col("known") + (count - 1)
    )
    ranges = played_pools.unionByName(unplayed_pools.drop("place")).selectExpr(
        "user_id", "floor", "worth", "first", "least(end, first + depth) AS last"
    )
    # A shared account may have played much of the catalog. Split ranges into chunks to avoid skew.
    chunks = ranges.selectExpr(
        "*", f"explode(sequence(first, last, {_POSITIONS_PER_CHUNK})) start"
    )
    positions = sequence(
        "start", least("last", col("start") + (_POSITIONS_PER_CHUNK - 1))
    )
    return materialize(chunks.drop("first").repartition("user_id", "start")).select(
        "user_id", "floor", "worth", explode(positions).alias("position")
    )


def facts_before(events: DataFrame, songs: DataFrame, cutoff: date) -> DataFrame:
    """Return the training facts. The cutoff precedes the lookup to allow predicate pushdown."""
    return songplays(
        events.filter(col("ts") < timestamp_literal(cutoff)),
        songs,
        *SESSION_FACT_COLUMNS,
    )


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 6)
) -> DataFrame:
    """Store and return ten unplayed songs for every user, learned from plays before `cutoff`."""
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    recommendations = recommend(facts_before(events, songs, cutoff))
    return Warehouse.scratch(spark).publish(RECOMMENDATIONS, recommendations)
