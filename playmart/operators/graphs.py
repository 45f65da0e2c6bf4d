"""Graph algorithms as joins and aggregations over a table of edges from `source` to `target`.

Each algorithm checkpoints its state to a scratch table between iterations, which truncates the
lineage and survives executor loss. A checkpoint is released once the next is written. Skew from
high-degree nodes (hubs) is handled with map-side aggregation and salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from playmart.operators.joins import (
    ROWS_PER_SALT,
    HotKeys,
    hot_keys_from_counts,
    fits_broadcast,
    hot_keys,
    lookup,
)
from playmart.sources.scratch import (
    compact_small_output,
    materialize,
    materialize_and_measure,
    release,
)

_STEPS_PER_CHECK = 8
# Consecutive sweeps without a gain before stopping: both directions, with all nodes and a subset.
_MAX_IDLE_SWEEPS = 4
_ROUNDING_ERROR = 1e-12


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with the other columns unchanged."""
    other_cols = (name for name in edges.columns if name not in ("source", "target"))
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting that smallest node itself.

    Small-star and large-star steps shorten paths geometrically; see Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014). Links always point to the smaller node, and
    iteration stops when no node with an outgoing link has another link. The result is materialized.
    """
    oriented = edges.selectExpr("greatest(source, target)", "least(source, target)")
    oriented = oriented.toDF("node", "component").filter("node <> component").distinct()
    links = materialize(compact_small_output(oriented))
    while True:
        pointers, (num_unconverged, max_degree) = materialize_and_measure(
            compact_small_output(_min_neighbor_pointers(links)),
            expr("count_if(lowest IS NOT NULL AND degree > 1)"),
            F.max("degree"),
        )
        if not num_unconverged:
            release(pointers)
            return links
        has_hubs = max_degree > ROWS_PER_SALT
        hubs = (
            hot_keys_from_counts(pointers, ["node"], col("degree")) if has_hubs else {}
        )
        previous_links = links
        links = materialize(
            compact_small_output(_compress_paths(links, pointers, hubs))
        )
        release(previous_links, pointers)


def _min_neighbor_pointers(links: DataFrame) -> DataFrame:
    """Return each `node` with its `degree` and the `lowest` node that it points to, if any."""
    endpoints = links.selectExpr(
        "stack(2, node, component, component, NULL) AS (node, below)"
    )
    return endpoints.groupBy("node").agg(
        F.min("below").alias("lowest"), count("*").alias("degree")
    )


def _compress_paths(links: DataFrame, pointers: DataFrame, hubs: HotKeys) -> DataFrame:
    """Relink each node and its targets to the smallest target, then follow one more pointer."""
    min_neighbors = pointers.filter("lowest IS NOT NULL").select("node", "lowest")
    relinked = lookup(links, min_neighbors, ["node"], hot=hubs).selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    )
    with_next_hop = lookup(
        relinked,
        min_neighbors.toDF("component", "lowest"),
        ["component"],
        "left",
        hot=hubs,
    )
    return with_next_hop.selectExpr(
        "node", "coalesce(lowest, component) AS component"
    ).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the `in_weight`, `out_weight` and weighted PageRank `score` of each `node`.

    Edges have a `weight`; an edge with a null `target` only registers its source as a node.
    Dangling nodes distribute their score evenly over all nodes. Scores sum to 1, and iteration
    stops when their total absolute change in one step is within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie from 0 to below 1, not {damping}")
    edges = materialize(
        edges.selectExpr("source", "target", "nvl2(target, weight, 0) AS weight")
    )
    nodes, (num_nodes,) = materialize_and_measure(_index_nodes(edges), count("*"))
    transitions = materialize(_build_transitions(edges, nodes, damping))

    scores = nodes.select("id", "parts", lit(1.0).alias("score"))
    total = float(num_nodes)
    dangling_mass = 0.0
    delta = float(num_nodes)
    while delta > tolerance * total:
        # Hold the baseline constant for several steps so that they run as one query. It only
        # scales the fixed point, and the scores are normalized at the end.
        baseline = ((1 - damping) * total + damping * dangling_mass) / num_nodes
        previous_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            scores = _propagate_scores(scores, transitions, baseline)
        scores, (total, dangling_mass, delta) = materialize_and_measure(
            scores,
            F.sum("score"),
            expr("sum(IF(parts = 0, score, 0))"),
            expr("sum(abs(score - before))"),
        )
        release(previous_scores)
    release(edges, transitions)
    normalized_scores = scores.select(
        "id", try_divide("score", lit(total)).alias("score")
    )
    return nodes.join(normalized_scores, "id").drop("id", "parts")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's weights, compact `id` and number of salt buckets (`parts`)."""
    return (
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, gets, gives)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum("gets").alias("in_weight"),
            F.sum("gives").alias("out_weight"),
            ceil(count_if(col("gives") > 0) / ROWS_PER_SALT).alias("parts"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of a node's score sent to each `receiver`, salted by `part`.

    Every node also gets a self-loop with a null share, which carries its state to the next step.
    """
    senders = nodes.withColumnRenamed("node", "source")
    receivers = nodes.selectExpr("node AS target", "id AS receiver")
    indexed_edges = lookup(
        lookup(edges.filter("weight > 0"), senders, ["source"]), receivers, ["target"]
    )
    transitions = indexed_edges.select(
        "id",
        pmod(xxhash64("receiver"), "parts").alias("part"),
        "receiver",
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    self_loops = nodes.selectExpr("id", "0 AS part", "id AS receiver")
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, baseline: float
) -> DataFrame:
    """Run one PageRank step, returning each node's new `score` and previous score (`before`)."""
    salted_scores = scores.selectExpr(
        "*", "explode(sequence(0L, greatest(parts - 1, 0))) AS part"
    )
    if not fits_broadcast(transitions):
        # Each task has few scores, and a shuffle hash join avoids re-sorting all edges every step.
        salted_scores = salted_scores.hint("shuffle_hash")
    by_receiver = salted_scores.join(transitions, ["id", "part"]).groupBy(
        expr("receiver AS id")
    )
    return by_receiver.agg(
        expr("max(parts) FILTER (WHERE share IS NULL) AS parts"),
        expr("max(score) FILTER (WHERE share IS NULL) AS before"),
        expr(f"{baseline}D + coalesce(sum(score * share), 0) AS score"),
    )


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each `node` of an undirected, weighted graph to a `community`, labelled by a node id.

    This is the Louvain method (Blondel et al., 2008) with simultaneous moves. Nodes join the
    neighbouring community with the largest modularity gain until the gain is below `tolerance`.
    Communities then become the nodes of a smaller graph, and this repeats until none merge. Edges
    need a `weight` column. A higher `resolution` gives smaller communities.
    """
    graph, (total,) = materialize_and_measure(
        _merge_parallel_edges(symmetrize_edges(edges)), F.sum("weight")
    )
    membership = materialize(
        graph.selectExpr("source AS node", "source AS community").distinct()
    )
    while (labels := _move_nodes(graph, total or 1, resolution, tolerance)) is not None:
        previous_level = graph, membership, labels
        membership = materialize(_relabel(membership, "community", labels))
        graph = materialize(
            _merge_parallel_edges(
                _relabel(_relabel(graph, "source", labels), "target", labels)
            )
        )
        release(*previous_level)
    release(graph)
    return membership.select("node", "community")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    labelled = lookup(
        rows, labels.selectExpr(f"source AS {column}", "label"), [column], hot=hot
    )
    return labelled.drop(column).withColumnRenamed("label", column)


def _move_nodes(
    graph: DataFrame, total: float, resolution: float, tolerance: float
) -> DataFrame | None:
    """Return the `label` of each `source` at the best modularity, or None if no move raises it."""
    degrees = materialize(graph.groupBy("source").agg(F.sum("weight").alias("degree")))
    hubs = {} if fits_broadcast(degrees) else hot_keys(graph, ["source"])

    def evaluate_labels(labels: DataFrame) -> tuple[DataFrame, float, int]:
        """Return labels with best moves, modularity up to a constant, and the movable node count."""
        evaluated, (loss, num_movable) = materialize_and_measure(
            _best_labels(graph, labels, resolution / total, hubs),
            F.sum("own_loss"),
            expr("count_if(best <> label)"),
        )
        return evaluated, -(loss or 0) / total, num_movable

    best_labels, best_modularity, num_movable = evaluate_labels(
        degrees.withColumn("label", col("source"))
    )
    release(degrees)
    initial_labels = best_labels
    sweep = 0
    idle_sweeps = 0
    while num_movable and idle_sweeps < _MAX_IDLE_SWEEPS:
        candidate, modularity, next_num_movable = evaluate_labels(
            _apply_best_moves(best_labels, sweep, idle_sweeps)
        )
        sweep = sweep + 1
        idle_sweeps = 0 if modularity > best_modularity + tolerance else idle_sweeps + 1
        if modularity > best_modularity + _ROUNDING_ERROR:
            candidate, best_labels, best_modularity, num_movable = (
                best_labels,
                candidate,
                modularity,
                next_num_movable,
            )
        release(candidate)
    if best_labels is initial_labels:
        release(best_labels)
        return None
    return best_labels


def _apply_best_moves(labels: DataFrame, sweep: int, idle_sweeps: int) -> DataFrame:
    """Move eligible nodes to their `best` label.

    Moving all nodes at once would make neighbours swap labels indefinitely. To avoid oscillation,
    sweeps alternate between moves to smaller and to larger labels. If neither direction improves
    modularity, only a subset of nodes may move.
    """
    choose_label = greatest if sweep % 2 else least
    may_move = pmod(xxhash64("source", lit(sweep)), lit(1 + idle_sweeps // 2 * 2)) == 0
    return labels.withColumn(
        "label", when(may_move, choose_label("best", "label")).otherwise(col("label"))
    )


def _best_labels(
    graph: DataFrame, labels: DataFrame, penalty: float, hubs: HotKeys
) -> DataFrame:
    """Find each node's `best` label (its own or a neighbour's) and current loss (`own_loss`)."""
    community_edges = _relabel(graph.filter("source <> target"), "target", labels, hubs)
    own_community = labels.selectExpr("source", "label AS target", "0D AS weight")
    volumes = labels.groupBy(expr("label AS target")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = lookup(
        _merge_parallel_edges(community_edges.unionByName(own_community)),
        volumes,
        ["target"],
    )
    loss = f"{penalty}D * degree * (volume - IF(target = label, degree, 0)) - weight"
    # Round the loss so that summation order cannot break ties. Ties favour the current label.
    best_label = expr(
        f"min(struct(float({loss}), target <> label, target)).target AS best"
    )
    own_loss = expr(f"sum({loss}) FILTER (WHERE target = label) AS own_loss")
    node_cols = ["source", "degree", "label"]
    by_node = lookup(
        candidates, labels.select(node_cols), ["source"], hot=hubs
    ).groupBy(node_cols)
    return by_node.agg(best_label, own_loss)
