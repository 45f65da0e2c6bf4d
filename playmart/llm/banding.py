"""Cluster verified near duplicates from MinHash bands without materializing candidate pairs.

Items that share a band key form a bucket. Its members are assigned to a tile of bounded size, which
compares their full shingle sets and returns only a spanning forest. Buckets with the same leader
(smallest member ID) share a tile, so a text is shuffled once per leader rather than once per band
or pair.

A bucket that is too large for one tile takes two passes. The first hash-partitions its members
across tiles and replicates the leader to each, which connects a large cluster of near duplicates
at linear cost. The second compares members outside the bucket's largest component with all others,
block by block. No bucket is dropped or capped, and a pair is skipped only if already connected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from playmart.llm.batches import chunk_bounds, to_matrix
from playmart.llm.shingles import SimilarityConfig, text_shingle_sets
from playmart.llm.sparse_joins import repeated, sparse_join
from playmart.llm.tiles import assign_tiles, map_tiles
from playmart.operators.graphs import connected_components
from playmart.operators.joins import hot_keys_from_counts, lookup
from playmart.sources.scratch import MaterializationScope, lean_workspace

BLOCK_ITEMS = 512

# Takes the sketches, a row index and candidate indices, and returns a mask of possible matches.
CandidateFilter = Callable[[np.ndarray, int, np.ndarray], np.ndarray]

# A long text counts as one item per this many shingles, which bounds memory use per tile.
_SHINGLES_PER_ITEM = 1024


def find_near_duplicate_components(
    items: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    screen: CandidateFilter | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Map each linked item (`node`) to the smallest ID in its component, omitting self-mappings.

    `items` is a materialized table with `id`, the shingle set's `size` and `digest`, its `bands`,
    and a `sketch` if `screen` is given. `fetch_texts` takes a materialized table of IDs and returns
    the `id` and binary `text` of those items. The result is materialized.
    """
    with lean_workspace(items.sparkSession) as scope:

        def find_edges(seats: DataFrame) -> DataFrame:
            seats = scope.store(seats.select("tile", "id", "component").distinct())
            if screen:
                with_sketches = sparse_join(items.select("id", "sketch"), seats, ["id"])
                filter_fn = partial(_filter_candidates, screen=screen)
                seats = scope.store(
                    map_tiles(with_sketches, ["tile"], filter_fn, with_sketches.schema)
                )
            verify_fn = partial(
                _find_spanning_edges, similarity=similarity, screen=screen
            )
            with_texts = fetch_texts(seats).join(seats, "id")
            return map_tiles(
                with_texts, ["tile"], verify_fn, "source bigint, target bigint"
            )

        digest_matches = repeated(
            scope, items.select("id", "digest"), ["digest"], F.min("id").alias("first")
        )
        duplicates = scope.store(
            digest_matches.filter("id <> first").select("id", "digest", "first")
        )
        deduplicated = sparse_join(
            items.drop("sketch"), duplicates, ["id", "digest"], "left_anti"
        )
        members, (max_blocks,) = scope.store_and_measure(
            _get_bucket_members(scope, deduplicated, block_items), F.max("blocks")
        )
        edges = find_edges(_assign_leader_tiles(members)).union(
            duplicates.select("id", "first")
        )
        components = connected_components(edges)
        if (max_blocks or 1) == 1:
            return components
        oversized_buckets = members.filter("blocks > 1").select(
            "bucket", "id", "weight"
        )
        seats = _assign_cross_component_tiles(
            scope, oversized_buckets, components, block_items
        )
        if seats is None:
            return components
        return connected_components(find_edges(seats).union(scope.adopt(components)))


def _get_bucket_members(
    scope: MaterializationScope, items: DataFrame, block_items: int
) -> DataFrame:
    """Return members of buckets with two or more items, with the bucket's `leader` and `blocks`."""
    weight = ceil(col("size") / _SHINGLES_PER_ITEM).alias("weight")
    entries = items.select("id", weight, explode("bands").alias("bucket"))
    num_blocks = ceil(F.sum("weight") / block_items).alias("blocks")
    return repeated(scope, entries, ["bucket"], F.min("id").alias("leader"), num_blocks)


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    # Rounding up to a power of two gives a member the same tile in most of its leader's buckets.
    num_tiles = expr("shiftleft(1L, int(ceil(log2(blocks))))")
    tile = xxhash64("leader", num_tiles, pmod(xxhash64("id"), num_tiles)).alias("tile")
    assignments = members.select(tile, explode(array("id", "leader")).alias("id"))
    return assignments.withColumn("component", col("id"))


def _assign_cross_component_tiles(
    scope: MaterializationScope,
    members: DataFrame,
    components: DataFrame,
    block_items: int,
) -> DataFrame | None:
    """Return tile assignments covering each bucket's unconnected pairs, or None if none remain."""
    labelled = members.join(components.toDF("id", "component"), "id", "left")
    labelled = scope.store(
        labelled.withColumn("component", coalesce("component", "id"))
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    # Group buckets that share a majority component, so that its members are assigned to tiles
    # with the non-members once rather than once per band.
    group_expr = "IF(2 * largest > total, xxhash64(main), bucket) AS group"
    buckets, (unresolved_count,) = scope.store_and_measure(
        component_sizes.groupBy("bucket")
        .agg(
            expr("max(struct(count, component)).component AS main"),
            F.max("count").alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter("largest < total")
        .selectExpr("bucket", "main", "total", group_expr),
        count("*"),
    )
    if not unresolved_count:
        return None
    hot_keys = hot_keys_from_counts(buckets, ["bucket"], col("total"))
    grouped = lookup(labelled, buckets, ["bucket"], hot=hot_keys).selectExpr(
        "group", "id", "weight", "component", "component <> main AS outside"
    )
    block_counts = (
        expr(f"ceil(sum(IF({condition}, weight, 0)) / {block_items}) AS {name}")
        for name, condition in (("outers", "outside"), ("inners", "NOT outside"))
    )
    with_counts = repeated(
        scope, scope.store(grouped.distinct()), ["group"], *block_counts
    )
    block_expr = (
        "IF(outside, pmod(xxhash64(id), outers), outers + pmod(xxhash64(id), inners))"
    )
    assignments = assign_tiles(
        with_counts, expr(block_expr), expr("outers + IF(outside, inners, 0)")
    )
    return assignments.withColumn("tile", xxhash64("group", "low", "high"))


def _filter_candidates(
    seats: pa.RecordBatch, tiles: list[slice], screen: CandidateFilter
) -> pa.RecordBatch:
    """Keep the tile assignments (`seats`) that may match another component in the same tile."""
    sketches = to_matrix(seats["sketch"], np.uint64)
    components = seats["component"].to_numpy()
    keep_mask = np.zeros(len(seats), bool)
    for tile in tiles:
        for row in range(tile.start, tile.stop - 1):
            candidates = _later_rows_in_other_components(components, row, tile)
            matches = candidates[screen(sketches, row, candidates)]
            if len(matches):
                keep_mask[matches] = keep_mask[row] = True
    return seats.filter(keep_mask)


def _find_spanning_edges(
    seats: pa.RecordBatch,
    tiles: list[slice],
    similarity: SimilarityConfig,
    screen: CandidateFilter | None,
) -> pa.RecordBatch:
    """Return edges linking each tile's components where a text pair meets the Jaccard threshold."""
    texts = seats["text"]
    shingle_sets = [
        shingles
        for start, end in chunk_bounds(texts)
        for shingles in text_shingle_sets(
            texts[start:end].to_pylist(), similarity.shingle_words
        )
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = to_matrix(seats["sketch"], np.uint64) if screen else None
    initial_components = seats["component"].to_numpy()
    components = initial_components.copy()
    for tile in tiles:
        for row in range(tile.start, tile.stop - 1):
            candidates = _later_rows_in_other_components(components, row, tile)
            if screen:
                candidates = candidates[screen(sketches, row, candidates)]
            if not (len(candidates) and sizes[row]):
                continue
            overlap = _intersection_sizes(
                shingle_sets[row], [shingle_sets[i] for i in candidates]
            )
            matches = candidates[
                overlap / (sizes[row] + sizes[candidates] - overlap)
                >= similarity.threshold
            ]
            if len(matches):
                merged = np.append(components[matches], components[row])
                components[tile][np.isin(components[tile], merged, kind="sort")] = (
                    merged.min()
                )
    changed = components != initial_components
    return pa.record_batch(
        {"source": initial_components[changed], "target": components[changed]}
    )


def _later_rows_in_other_components(
    components: np.ndarray, row: int, tile: slice
) -> np.ndarray:
    return row + 1 + np.flatnonzero(components[row + 1 : tile.stop] != components[row])


def _intersection_sizes(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted, non-empty set `query` with each candidate."""
    values = np.concatenate(candidates)
    matches = np.flatnonzero(
        query.take(query.searchsorted(values), mode="clip") == values
    )
    cumulative_counts = matches.searchsorted(np.cumsum([0, *map(len, candidates)]))
    return cumulative_counts[1:] - cumulative_counts[:-1]
