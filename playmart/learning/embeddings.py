"""Song embeddings in which songs played in similar contexts have similar vectors.

Each song is initialized with a random vector, which is iteratively replaced by a weighted mean of
the vectors of songs played directly before or after it. This is a random projection of the powers
of the adjacency matrix; see Chen et al., "Fast and Accurate Network Embeddings via Very Sparse
Random Projection" (CIKM 2019). Unlike Word2Vec it needs only joins and sums, so neither the
vocabulary nor a popular song's neighbours have to fit on a single machine.

Edges are partitioned into blocks by source. Each iteration shuffles a vector once per block that
needs it, rather than once per edge.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    desc,
    expr,
    first,
    lit,
    ln,
    pmod,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from playmart.analytics.relations import count_transitions, build_undirected_edges
from playmart.operators.joins import hot_keys_from_counts, hot_keys, lookup
from playmart.operators.ranking import top_rows
from playmart.plans.plays import SESSION_FACT_COLUMNS, all_not_null
from playmart.plans.star import read_songplays
from playmart.sources.scratch import materialize, materialize_and_measure
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table, fields

SONG_VECTORS = Table(
    "song_vectors", fields(song_id="string", plays="bigint", vector="array<float>")
)

EDGES_PER_BLOCK = 2_000_000


def learn_vectors(facts: DataFrame, dimensions: int = 32, steps: int = 4) -> DataFrame:
    """Return each song in `facts` with its `plays` count and a unit-length embedding `vector`.

    More `steps` capture broad genres, while fewer emphasize a song's immediate neighbours.
    """
    transitions = materialize(count_transitions(facts, "song_id"))
    play_counts = transitions.groupBy(col("source").alias("song_id")).agg(
        F.sum("weight").alias("plays")
    )
    songs = materialize(play_counts.withColumn("source", xxhash64("song_id")))
    # Add self-loops so that songs with no neighbours still get a vector.
    self_loops = songs.selectExpr(
        "source", "source AS target", "song_id AS target_id", "1D AS affinity"
    )
    edges, (edge_count,) = materialize_and_measure(
        _compute_affinities(transitions, songs).union(self_loops), F.count("*")
    )

    blocks = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        ceil(edge_count / EDGES_PER_BLOCK),
    )
    # To avoid skew, spread hot sources across all blocks and merge their partial sums afterwards.
    hot_sources = list(hot_keys(edges, ["source"], EDGES_PER_BLOCK))
    partition_key = when(xxhash64("source").isin(hot_sources), col("target")).otherwise(
        col("source")
    )
    edges = edges.withColumn("block", pmod(partition_key, lit(blocks)).cast("int"))
    group_keys = ["source"] if hot_sources else ["block", "source"]
    routing_table = materialize(
        edges.groupBy("target").agg(collect_set("block").alias("blocks"))
    )

    vector_cols = [f"x{i}" for i in range(dimensions)]
    random_signs = (
        f"signum(hash(target_id, '{column}')) AS {column}" for column in vector_cols
    )
    initial_vectors = (
        edges.drop("target")
        .repartitionById(blocks, "block")
        .selectExpr("*", *random_signs)
    )
    vectors = _aggregate_neighbour_vectors(initial_vectors, group_keys, vector_cols)
    for _ in range(steps - 1):
        neighbours = _join_centred_target_vectors(
            edges.drop("target_id"), vectors, routing_table, blocks, vector_cols
        )
        vectors = _aggregate_neighbour_vectors(neighbours, group_keys, vector_cols)
    return songs.join(_pack_vectors(vectors, vector_cols), "source").select(
        SONG_VECTORS.columns
    )


def find_similar_songs(vectors: DataFrame, song_id: str, count: int = 10) -> DataFrame:
    """Return the top `count` other songs by cosine `similarity` to `song_id`, in one scan."""
    query_row = vectors.filter(col("song_id") == song_id).select("vector").first()
    if query_row is None:
        raise KeyError(song_id)
    products = zip_with("vector", lit(query_row.vector), lambda x, y: x * y)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    other_songs = vectors.filter(col("song_id") != song_id)
    scored = other_songs.select("song_id", similarity.alias("similarity"))
    return top_rows(scored, [desc("similarity"), "song_id"], count)


def _compute_affinities(transitions: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the `affinity` of song pairs that are adjacent more often than expected by chance.

    `source` and `target` are 64-bit hashes of the song IDs, which are much cheaper to shuffle.
    """
    hashed = transitions.filter(all_not_null("target")).withColumns(
        {column: xxhash64(column) for column in ("source", "target")}
    )
    edges, (total_weight,) = materialize_and_measure(
        build_undirected_edges(hashed), F.sum("weight")
    )
    degrees = edges.groupBy("source").agg(
        expr("sum(weight) degree"), expr("count(*) links")
    )
    degrees = materialize(degrees.join(songs, "source"))
    skewed_keys = hot_keys_from_counts(degrees, ["source"], col("links"))
    source_degrees = degrees.selectExpr("source", "degree AS source_degree")
    target_degrees = degrees.selectExpr(
        "source target", "degree target_degree", "song_id target_id"
    )
    edges = lookup(
        lookup(edges, source_degrees, ["source"], hot=skewed_keys),
        target_degrees,
        ["target"],
        hot=skewed_keys,
    )
    expected_weight = col("source_degree") / lit(total_weight) * col("target_degree")
    affinity = (sqrt("weight") * ln(col("weight") / expected_weight)).alias("affinity")
    return edges.select("source", "target", "target_id", affinity).filter(
        "affinity > 0"
    )


def _aggregate_neighbour_vectors(
    neighbours: DataFrame, group_keys: list[str], vector_cols: list[str]
) -> DataFrame:
    """Return the L2-normalized, affinity-weighted sum of neighbour vectors for each `source`."""
    sums = neighbours.groupBy(group_keys).agg(
        *(expr(f"sum(affinity * {x}) AS {x}") for x in vector_cols)
    )
    norm = expr(f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)})")
    normalized = (
        f"float(IF(length > 0, {x} / length, {len(vector_cols) ** -0.5}D)) AS {x}"
        for x in vector_cols
    )
    return sums.withColumn("length", norm).selectExpr("source", *normalized)


def _pack_vectors(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    return vectors.select("source", array(vector_cols).alias("vector"))


def _join_centred_target_vectors(
    links: DataFrame,
    vectors: DataFrame,
    routing_table: DataFrame,
    blocks: int,
    vector_cols: list[str],
) -> DataFrame:
    """Join each edge to its target's mean-centred vector within the edge's block.

    Without centring, all vectors would converge towards the same popular songs.
    """
    stored_vectors, means = materialize_and_measure(
        vectors, *(expr(f"avg({x})") for x in vector_cols)
    )
    routed = (
        _pack_vectors(stored_vectors, vector_cols)
        .withColumnRenamed("source", "target")
        .join(routing_table, "target")
    )
    replicated = routed.selectExpr("target", "vector", "explode(blocks) AS block")
    colocated = links.unionByName(replicated, allowMissingColumns=True).repartitionById(
        blocks, "block"
    )
    target_vector = first("vector", ignorenulls=True).over(
        Window.partitionBy("block", "target")
    )
    neighbours = colocated.withColumn("vector", target_vector).filter(
        all_not_null("source")
    )
    centred = (
        f"vector[{i}] - {mean or 0}D AS {vector_cols[i]}"
        for i, mean in enumerate(means)
    )
    return neighbours.selectExpr("block", "source", "affinity", *centred)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return an embedding for every played song, for similarity search."""
    vectors = learn_vectors(read_songplays(spark, data_dir, *SESSION_FACT_COLUMNS))
    return Warehouse.scratch(spark).publish(SONG_VECTORS, vectors)
