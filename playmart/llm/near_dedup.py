"""Near-duplicate detection using MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit per MinHash sample. Samples
shared by two documents cancel in the XOR of their sketches, so its popcount measures only their
difference and is precise at high similarity. Candidate pairs that share a band are prefiltered by
sketch. Texts are fetched only for pairs that pass, which are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from playmart.llm import shingles
from playmart.llm.banding import BLOCK_ITEMS, find_near_duplicate_components
from playmart.llm.batches import (
    iter_chunks,
    configure_arrow_batch_size,
    to_binary,
    to_lists,
)
from playmart.llm.corpus import to_utf8_bytes
from playmart.llm.shingles import SimilarityConfig
from playmart.llm.sparse_joins import bloom_semi_filter, sparse_join
from playmart.sources.scratch import MaterializationScope, materialize

SKETCH_BITS = 1024

_SIGNATURES_DDL = (
    "id bigint, size bigint, digest binary, bands array<bigint>, sketch binary"
)


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Hash each row of MinHash samples to bit positions and pack the parities into 64-bit words."""
    bit_indices = (shingles.hash_samples_with_index(samples) % SKETCH_BITS).astype(
        np.int64
    )
    bit_indices += SKETCH_BITS * np.arange(len(samples))[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def estimate_similarity(hamming_distance: np.ndarray, samples: int) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * samples) * np.log(parity_bias)


def similarity_estimate_cutoff(similarity: SimilarityConfig) -> float:
    """Return the estimate cutoff that rejects a pair at the threshold with about `miss_probability`."""
    threshold = similarity.threshold
    samples = similarity.samples
    load = 4 * 2 * samples * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / samples
    sketch_variance = SKETCH_BITS * (math.exp(load) - 1 - load) / (4 * samples) ** 2
    # The error has a heavier tail than a normal distribution, so add half a standard deviation.
    z_score = 0.5 - NormalDist().inv_cdf(similarity.miss_probability)
    return threshold - z_score * math.sqrt(sampling_variance + sketch_variance)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_items: int = BLOCK_ITEMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with `n_shingles`, `component_id` (smallest connected id) and `kept`.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at
    least the threshold. A text with too few words forms one shingle. Texts are not truncated.

    Rows with a null id, a null text or no words are never linked and always kept. Rows sharing an
    id are treated as one document: any of them can form a link, and all get the same result.
    Other columns are ignored, and empty input gives an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    sketch_filter = partial(
        _passes_sketch_filter,
        samples=similarity.samples,
        lowest=similarity_estimate_cutoff(similarity),
    )
    with MaterializationScope() as scope:
        signatures = scope.store(
            texts.mapInArrow(
                partial(_compute_signatures, similarity=similarity), _SIGNATURES_DDL
            )
        )
        components = find_near_duplicate_components(
            signatures.filter("size > 0 AND id IS NOT NULL"),
            lambda candidate_ids: bloom_semi_filter(texts, candidate_ids, ["id"]),
            similarity,
            sketch_filter,
            block_items,
        )
        shingle_counts = materialize(signatures.selectExpr("id AS node", "size"))
    return sparse_join(shingle_counts, components, ["node"], "left").select(
        col("node").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, preserving all columns regardless of name."""
    flagged = find_near_duplicates(docs, similarity, id_col=id_col, text_col=text_col)
    duplicate_ids = materialize(
        flagged.filter("NOT kept").select(col(id_col).alias("id"))
    )
    rows = docs.select(col(id_col).cast("bigint").alias("id"), struct("*").alias("row"))
    return sparse_join(rows, duplicate_ids, ["id"], "left_anti").select("row.*")


def _passes_sketch_filter(
    sketches: np.ndarray, own: int, others: np.ndarray, samples: int, lowest: float
) -> np.ndarray:
    hamming_distance = np.bitwise_count(sketches[others] ^ sketches[own]).sum(axis=1)
    return estimate_similarity(hamming_distance, samples) >= lowest


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    # Empty shingle sets are never bucketed, so their MinHash samples can be arbitrary.
    placeholder = np.zeros(1, np.uint64)
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = shingles.text_shingle_sets(
            chunk["text"].to_pylist(), similarity.shingle_words
        )
        padded_sets = [
            hashes if len(hashes) else placeholder for hashes in shingle_sets
        ]
        samples = shingles.minhash(padded_sets, similarity.samples)
        band_keys = shingles.band_keys(samples, similarity.band_rows)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "size": [len(hashes) for hashes in shingle_sets],
                "digest": shingles.compute_digests(shingle_sets),
                "bands": to_lists(
                    band_keys.ravel(), [similarity.bands] * len(shingle_sets)
                ),
                "sketch": to_binary(compute_odd_sketches(samples)),
            }
        )
