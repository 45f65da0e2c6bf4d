"""Vectorized word shingling and MinHash signatures for batches of texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from playmart.llm.batches import concat_ranges

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and MinHash LSH settings, including the false negative rate."""

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Minimum number of bands that satisfies `miss_probability` for a pair at the threshold."""
        band_miss_probability = 1 - self.threshold**self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the word count of each text."""
    buffer = b" ".join([b"", *texts, b" " * 8]).lower()
    starts, ends = word_bounds(buffer)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # Hash words in 8-byte blocks. Most words fit in a single block.
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    tail_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(tail_blocks + offsets.view(np.uint64) * _GOLDEN_GAMMA)
    )
    return hashes + lengths.view(np.uint64), counts


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words at each position in `starts`."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined)


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, shingle_words: int
) -> list:
    """Return the sorted, distinct shingles of each word range given by `starts` and `counts`.

    A range shorter than `shingle_words` produces one shingle, and an empty range produces none.
    """
    shingle_counts = np.maximum(counts - shingle_words + 1, 0)
    values = hash_ngrams(hashes, concat_ranges(starts, shingle_counts), shingle_words)
    bounds = np.r_[0, np.cumsum(shingle_counts)]
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first)
    values, bounds = values[unique_idx[:-1]], np.searchsorted(unique_idx, bounds)
    sets = [values[start:end] for start, end in pairwise(bounds.tolist())]
    for short_idx in np.flatnonzero((counts > 0) & (counts < shingle_words)):
        sets[short_idx] = hash_ngrams(
            hashes, starts[short_idx : short_idx + 1], counts[short_idx]
        )
    return sets


def text_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    hashes, counts = hash_words(texts)
    return shingle_sets(hashes, np.cumsum(counts) - counts, counts, shingle_words)


def compute_digests(sets: Sequence[np.ndarray]) -> list[bytes]:
    """Return a 128-bit content digest for each array."""
    return [xxhash.xxh3_128_digest(values) for values in sets]


def minhash(sets: Sequence[np.ndarray], samples: int) -> np.ndarray:
    """Compute MinHash signatures using `samples` permutations. Each set must be non-empty."""
    if not sets:
        return np.empty((0, samples), np.uint32)
    sizes = np.array([len(values) for values in sets])
    starts = np.cumsum(sizes) - sizes
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    elements = np.concatenate(sets).astype(np.uint32) | 1
    factors = (
        mix64(np.arange(1, samples + 1, dtype=np.uint64) * _GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    permuted = np.empty_like(elements)
    signatures = np.empty((samples, len(sets)), np.uint32)
    for factor, row in zip(factors, signatures):
        np.minimum.reduceat(
            np.multiply(elements, factor, out=permuted), starts, out=row
        )
    return signatures.T


def hash_samples_with_index(samples: np.ndarray) -> np.ndarray:
    """Hash each MinHash sample together with its permutation index."""
    return mix64(samples + (np.arange(1, samples.shape[1] + 1, dtype=np.uint64) << 32))


def band_keys(samples: np.ndarray, band_rows: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of `band_rows` samples."""
    bands = hash_samples_with_index(samples).reshape(
        len(samples), samples.shape[1] // band_rows, band_rows
    )
    return bands.sum(axis=2).view(np.int64)
