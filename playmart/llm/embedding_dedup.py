"""Near-duplicate embedding detection using binary quantization and exact cosine verification.

Identical vectors are deduplicated first. The rest are compared in tiles of bounded size, shuffling
only their quantized codes. Full vectors are fetched, and exact similarities computed, only for
candidate pairs whose confidence bound reaches the threshold. Each tile returns link counts and a
spanning forest rather than the pairs themselves.

For large labels, locality-sensitive hashing (LSH) first buckets the vectors by bands of code bits,
so the cost grows far more slowly than the number of pairs. Each pair is counted only in the first
band where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, posexplode, xxhash64

from playmart.llm.batches import to_binary, to_lists, to_matrix
from playmart.llm.binary_codes import MIN_CODE_BITS, QuantizedVectors, Quantizer
from playmart.llm.shingles import compute_digests
from playmart.llm.sparse_joins import bloom_semi_filter, repeated, sparse_join
from playmart.llm.tiles import assign_tiles, map_tiles
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup
from playmart.sources.scratch import MaterializationScope, materialize

BLOCK_VECTORS = 1024

# Shuffling one code costs about as much as estimating the similarity of this many pairs.
_PAIRS_PER_ROW = 2000
_MAX_BAND_BITS = 32
_CODES_SCHEMA = """id bigint, dimensions int, digest binary, keys array<bigint>,
    signs binary, factor double, levels binary, step double, residual double"""
_TILE_KEYS = ["leader", "band", "low", "high"]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. LSH and confidence bounds each have a false negative rate of `risk`."""

    cosine: float
    risk: float
    band_bits: int
    bands: int
    seed: int
    _quantizers: dict[int, Quantizer] = field(default_factory=dict, repr=False)

    def quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self.seed)
        return self._quantizers[dimensions]

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """Return each code's LSH bucket key for every band, built from randomly sampled bits."""
        bits = np.unpackbits(signs, axis=1)
        sampled_positions = np.random.default_rng(self.seed).integers(
            bits.shape[1], size=self.bands * self.band_bits
        )
        keys = np.zeros((len(signs), self.bands), np.int64)
        for positions in sampled_positions.reshape(self.band_bits, self.bands):
            keys = 2 * keys + bits[:, positions]
        return keys


def compute_required_bands(band_bits: int, threshold: float, miss_rate: float) -> int:
    """Return the minimum band count (within 10%) that meets `miss_rate` at cosine `threshold`."""
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(MIN_CODE_BITS + 1)
    binomial_coeffs = np.array([float(math.comb(MIN_CODE_BITS, k)) for k in distances])
    hamming_pmf = (
        binomial_coeffs * flip_prob**distances * (1 - flip_prob) ** distances[::-1]
    )
    band_miss_prob = 1 - (1 - distances / MIN_CODE_BITS) ** band_bits
    num_bands = 1
    while hamming_pmf @ band_miss_prob**num_bands > miss_rate:
        num_bands += max(1, num_bands // 10)
    return num_bands


def choose_band_bits(num_vectors: int, threshold: float, miss_rate: float) -> int:
    """Return the lowest-cost band width for a label of size `num_vectors`. 0 means one bucket."""

    def estimate_cost(bits: int) -> float:
        bucket_size = num_vectors / 2**bits
        tiles = max(1, bucket_size / BLOCK_VECTORS)
        return compute_required_bands(bits, threshold, miss_rate) * (
            tiles * _PAIRS_PER_ROW + bucket_size / 2
        )

    return min(range(_MAX_BAND_BITS + 1), key=estimate_cost)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_probability: float = 1e-4,
    band_bits: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (its component's minimum id) and `kept`.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `threshold`. There are no false positives, and a pair at the threshold is missed
    with probability `miss_probability`. By default, `band_bits` is tuned for the largest label. If
    `label_col` is None, all rows are compared.

    A row is kept with no links if its id, label or vector is null, or if the vector is empty, zero,
    or has a null or non-finite element. Duplicate rows count once and all get the same result.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError("the cosine and the miss probability must lie between 0 and 1")
    rows = vectors.select(
        col(id_col).cast("bigint").alias("id"),
        (col(label_col) if label_col else lit(0)).cast("string").alias("label"),
        col(vector_col).alias("vector"),
    )
    valid_rows = rows.filter(
        "id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0"
    )
    miss_rate = miss_probability / 2
    if band_bits is None:
        label_counts = rows.dropna(subset="label").groupBy("label").count()
        (max_label_size,) = label_counts.agg(F.max("count")).first()
        band_bits = choose_band_bits(max_label_size or 0, threshold, miss_rate)
    search = SearchConfig(
        threshold,
        miss_rate,
        band_bits,
        compute_required_bands(band_bits, threshold, miss_rate),
        seed,
    )

    with MaterializationScope() as scope:
        encoded = valid_rows.mapInArrow(
            partial(_encode, search=search), f"{_CODES_SCHEMA}, label string"
        )
        codes = scope.store(
            encoded.repartition("id").dropDuplicates(["id", "label", "digest"])
        )
        join_keys = ["id", "label", "digest"]
        exact_matches = repeated(
            scope, codes.select(join_keys), join_keys[1:], F.min("id").alias("first")
        )
        duplicates = scope.store(exact_matches)
        deduped = sparse_join(codes, duplicates, join_keys, "left").filter(
            "id = coalesce(first, id)"
        )
        deduped = deduped.withColumn("copies", coalesce("group_size", lit(1)))
        tile_components = _find_tile_components(
            scope, deduped.drop("group_size"), valid_rows, search, block_vectors
        )

        edges = tile_components.select("id", "component").union(
            duplicates.select("id", "first")
        )
        components = connected_components(edges.toDF("source", "target")).toDF(
            "id", "component"
        )
        # An exact duplicate inherits its representative's links and links to the rest of its group.
        link_counts = scope.store(
            tile_components.groupBy("id").agg(F.sum("links").alias("links"))
        )
        inherited = lookup(
            duplicates.filter("id <> first"),
            link_counts.toDF("first", "links"),
            ["first"],
        )
        links = link_counts.union(inherited.select("id", "links"))
        links = links.union(duplicates.selectExpr("id", "group_size - 1"))
        link_totals = materialize(
            links.groupBy("id").agg(F.sum("links").alias("links"))
        )
    result = (
        rows.select("id").join(link_totals, "id", "left").join(components, "id", "left")
    )
    return result.select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def _find_tile_components(
    scope: MaterializationScope,
    codes: DataFrame,
    vectors: DataFrame,
    search: SearchConfig,
    block_vectors: int,
) -> DataFrame:
    """Return each linked `id` with its per-tile `links` count and `component` (minimum id)."""
    band_entries = codes.select("*", posexplode("keys").alias("band", "key"))
    bucket_keys = ["label", "dimensions", "band", "key"]
    bucket_members = repeated(
        scope, band_entries, bucket_keys, F.min("id").alias("leader")
    )
    num_blocks = ceil(col("group_size") / block_vectors)
    tile_rows = assign_tiles(
        bucket_members, pmod(xxhash64("id"), num_blocks), num_blocks
    ).select(
        *_TILE_KEYS, "dimensions", "block", "id", "copies", *QuantizedVectors._fields
    )
    tile_keys = [*_TILE_KEYS, "dimensions"]
    candidates = scope.store(
        map_tiles(
            tile_rows,
            tile_keys,
            partial(_filter_candidates, search=search),
            tile_rows.schema,
        )
    )
    candidate_vectors = bloom_semi_filter(
        vectors.drop("label"), candidates, ["id"]
    ).dropDuplicates(["id"])
    with_vectors = candidates.join(candidate_vectors, "id").filter(
        "size(vector) = dimensions"
    )
    schema = "id bigint, links bigint, component bigint"
    return scope.store(
        map_tiles(
            with_vectors, tile_keys, partial(_verify_candidates, search=search), schema
        )
    )


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize vectors of the same dimension. Zero or non-finite vectors become NaN."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dimensions)
    with np.errstate(invalid="ignore"):
        scaled = values / np.abs(values).max(axis=1, keepdims=True)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode(
    batches: Iterable[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, BLOCK_VECTORS)
        for batch in batches
        for offset in range(0, len(batch), BLOCK_VECTORS)
    )
    for chunk in chunks:
        lengths = chunk["vector"].value_lengths().to_numpy()
        for dimensions in set(lengths.tolist()):
            rows = chunk.filter(lengths == dimensions)
            unit_vectors = _normalize_vectors(rows["vector"], dimensions)
            is_valid = np.isfinite(unit_vectors).all(axis=1)
            rows = rows.filter(is_valid)
            unit_vectors = unit_vectors[is_valid]
            codes = search.quantizer(dimensions).encode(unit_vectors)
            packed = codes._replace(
                signs=to_binary(codes.signs), levels=to_binary(codes.levels)
            )
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "dimensions": np.full(len(rows), dimensions, np.int32),
                    "digest": pa.array(compute_digests(unit_vectors), pa.binary()),
                    "keys": to_lists(
                        search.keys(codes.signs).ravel(), [search.bands] * len(rows)
                    ),
                    **packed._asdict(),
                    "label": rows["label"],
                }
            )


def _find_candidate_pairs(
    tile: pa.RecordBatch, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs assigned to this tile that may meet the similarity threshold."""
    block_ids = tile["block"].to_numpy()
    band, low, high, dimensions = (
        tile[name][0].as_py() for name in (*_TILE_KEYS[1:], "dimensions")
    )
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    if not (len(left) and len(right)):
        return left[:0], right[:0]
    codes = QuantizedVectors(
        *(to_matrix(tile["signs"], np.uint8), tile["factor"].to_numpy()),
        *(
            to_matrix(tile["levels"], np.int8),
            tile["step"].to_numpy(),
            tile["residual"].to_numpy(),
        ),
    )
    block_codes = (
        QuantizedVectors(*(column[side] for column in codes)) for side in (left, right)
    )
    is_candidate = search.quantizer(dimensions).may_reach(
        *block_codes, search.cosine, search.risk
    )
    src, dst = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    src, dst = left[src], right[dst]
    for prior_band_keys in search.keys(codes.signs).T[:band] if len(src) else ():
        keys_differ = prior_band_keys[src] != prior_band_keys[dst]
        src, dst = src[keys_differ], dst[keys_differ]
    return src, dst


def _filter_candidates(
    seats: pa.RecordBatch, tiles: list[slice], search: SearchConfig
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(seats), bool)
    for tile in tiles:
        is_candidate[tile][
            np.concatenate(_find_candidate_pairs(seats[tile], search))
        ] = True
    return seats.filter(is_candidate)


def _verify_candidates(
    seats: pa.RecordBatch, tiles: list[slice], search: SearchConfig
) -> pa.RecordBatch:
    ids = seats["id"].to_numpy()
    copy_counts = seats["copies"].to_numpy()
    links = np.zeros(len(seats), np.int64)
    components = ids.copy()
    for tile in tiles:
        src, dst = _find_candidate_pairs(seats[tile], search)
        unit_vectors = _normalize_vectors(
            seats["vector"][tile], seats["dimensions"][tile.start].as_py()
        )
        is_link = np.zeros(len(src), bool)
        for start in range(0, len(src), BLOCK_VECTORS):
            chunk = slice(start, start + BLOCK_VECTORS)
            is_link[chunk] = (
                np.vecdot(unit_vectors[src[chunk]], unit_vectors[dst[chunk]])
                >= search.cosine
            )
        src, dst = src[is_link], dst[is_link]
        np.add.at(links[tile], np.r_[src, dst], copy_counts[tile][np.r_[dst, src]])
        components[tile] = ids[tile][_label_components(src, dst, len(unit_vectors))]
    return pa.record_batch({"id": ids, "links": links, "component": components}).filter(
        links > 0
    )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the minimum index in its connected component, given `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
