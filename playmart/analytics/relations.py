"""Graph and similarity analytics for artists and listeners."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    nullif,
    struct,
    when,
)

from playmart.functions.times import HOUR, time_bucket
from playmart.operators.cooccurrence import top_similar_items
from playmart.operators.graphs import (
    symmetrize_edges,
    detect_communities,
    connected_components,
    page_rank,
)
from playmart.operators.joins import lookup
from playmart.operators.sequences import with_lead
from playmart.operators.similarity import find_similar_sets
from playmart.plans.plays import SESSION_KEYS, SESSION_FACT_COLUMNS, all_not_null
from playmart.plans.star import artist_labels, read_songplays
from playmart.sources import inputs
from playmart.sources.scratch import materialize


def count_transitions(facts: DataFrame, column: str) -> DataFrame:
    """Count transitions between consecutive values of `column` within sessions, as `weight`.

    Each fact row is counted once. Its `target` is null unless the next row in the same session
    has a different value.
    """
    order_by = ["start_time", "song_id", "artist_id"]
    with_next = with_lead(
        facts.select(SESSION_FACT_COLUMNS),
        SESSION_KEYS,
        time_bucket("start_time", HOUR),
        order_by,
        following=column,
    )
    target = when(all_not_null("session_id"), nullif("following", column))
    by_transition = with_next.groupBy(
        col(column).alias("source"), target.alias("target")
    )
    return by_transition.agg(count("*").alias("weight"))


def build_undirected_edges(transitions: DataFrame) -> DataFrame:
    """Sum `count_transitions` weights over both directions, returning one row per direction."""
    symmetric_edges = symmetrize_edges(transitions.filter(all_not_null("target")))
    return symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def related_artists(
    facts: DataFrame, places: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Find each artist's most similar artists by the Jaccard similarity of their sessions."""
    session_artists = facts.filter(all_not_null("session_id")).select(
        concat_ws("/", *SESSION_KEYS).alias("set_id"), col("artist_id").alias("item")
    )
    return top_similar_items(session_artists, places, min_sessions).selectExpr(
        "item AS artist_id",
        "place",
        "partner AS other_artist_id",
        "shared AS shared_sessions",
        "similarity",
    )


def listening_communities(
    facts: DataFrame, songs: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each played artist to a genre-like community using the full artist transition graph.

    A community takes its id and name from its most played artist. An artist who never shares a
    session with another forms a singleton community.
    """
    facts = materialize(facts.select(SESSION_FACT_COLUMNS))
    edges = count_transitions(facts, "artist_id").filter(all_not_null("target"))
    communities = detect_communities(edges, resolution).withColumnRenamed(
        "node", "artist_id"
    )
    artists = materialize(
        facts.groupBy("artist_id")
        .agg(count("*").alias("plays"))
        .join(communities, "artist_id", "left")
        .join(artist_labels(songs), "artist_id", "left")
        .withColumn("community", coalesce("community", "artist_id"))
    )
    top_artist = F.min(struct(-col("plays"), "artist_id", "artist_name"))
    community_summaries = artists.groupBy("community").agg(
        top_artist["artist_id"].alias("community_id"),
        top_artist["artist_name"].alias("community_name"),
        count("*").alias("community_size"),
    )
    return lookup(artists, community_summaries, ["community"]).select(
        "artist_id",
        "artist_name",
        "plays",
        "community_id",
        "community_name",
        "community_size",
    )


def flow_ranks(facts: DataFrame) -> DataFrame:
    """Compute each played artist's PageRank over the artist transitions within sessions."""
    return page_rank(count_transitions(facts, "artist_id")).withColumnRenamed(
        "node", "artist_id"
    )


def identity_groups(songs: DataFrame) -> DataFrame:
    """Group artist ids into connected components, linking ids that share a name."""
    artists = materialize(
        songs.filter(all_not_null("artist_id"))
        .select("artist_id", "artist_name")
        .distinct()
    )
    named_artists = artists.filter(all_not_null("artist_name"))
    # Linking each id to the smallest id for its name gives the same components as linking all pairs.
    min_ids = named_artists.groupBy("artist_name").agg(
        F.min("artist_id").alias("target")
    )
    edges = lookup(
        named_artists.withColumnRenamed("artist_id", "source"), min_ids, ["artist_name"]
    )
    components = connected_components(edges).toDF("artist_id", "group_id")
    artist_groups = materialize(
        lookup(artists, components, ["artist_id"], "left").withColumn(
            "group_id", coalesce("group_id", "artist_id")
        )
    )
    group_stats = artist_groups.groupBy("group_id").agg(
        count_distinct("artist_id").alias("group_size"),
        count_distinct("artist_name").alias("group_names"),
    )
    members = artist_groups.select("artist_id", "group_id").distinct()
    return lookup(members, group_stats, ["group_id"]).select(
        "artist_id", *group_stats.columns
    )


def similar_listeners(
    facts: DataFrame,
    threshold: Fraction = Fraction(3, 10),
    min_artists: int = 10,
    miss_probability: float = 0.01,
) -> DataFrame:
    """Find pairs of users whose sets of played artists have a similarity of at least `threshold`.

    The false negative probability for a pair at the threshold is at most `miss_probability`.
    Set it to 0 to find every pair.
    """
    user_artists = facts.selectExpr("user_id AS set_id", "artist_id AS item")
    pairs = find_similar_sets(
        user_artists, threshold, min_artists, miss_probability=miss_probability
    )
    return pairs.toDF("user_id", "other_user_id", "shared_artists", "similarity")


def artists_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's ten most related artists, based on session co-occurrence."""
    return related_artists(read_songplays(spark, data_dir, *SESSION_KEYS, "artist_id"))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities of artists from the transitions between them in sessions."""
    facts = read_songplays(spark, data_dir, *SESSION_FACT_COLUMNS)
    return listening_communities(facts, inputs.song_catalog(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over the artist transitions within sessions."""
    return flow_ranks(read_songplays(spark, data_dir, *SESSION_FACT_COLUMNS))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked directly or transitively by shared names, for duplicate review."""
    return identity_groups(inputs.song_catalog(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar sets of played artists, without an all-pairs comparison."""
    return similar_listeners(read_songplays(spark, data_dir, "user_id", "artist_id"))
