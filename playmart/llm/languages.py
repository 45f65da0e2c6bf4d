"""Language identification that models each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (TACL 2014). Each text is split into short segments, which are scored under each language
using character n-grams. Expectation-maximisation (EM) estimates the language proportions. A
language is added to a document's set only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from playmart.llm.batches import (
    CHUNK_BYTES,
    chunk_bounds,
    iter_chunks,
    configure_arrow_batch_size,
    concat_ranges,
    to_lists,
)
from playmart.llm.corpus import to_utf8_bytes

UNDETERMINED = "und"
SEGMENT_CHARS = 32
MAX_NGRAM_LENGTH = 3
# A model has at most 2**FEATURE_BITS * MAX_LANGUAGES entries, which bounds its broadcast size.
FEATURE_BITS = 16
MAX_LANGUAGES = 256

_SMOOTHING = 0.01
_EM_TOLERANCE = 1e-4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "lang string, score double, languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The fitted `languages` and a broadcast table of n-gram log probabilities per language.

    The table's last column is a uniform background distribution for text in unknown languages.
    """

    languages: list[str]
    table: Broadcast

    def identify(self, text_col: str = "text", penalty: float = 8.0) -> Column:
        """Return a struct of the primary `lang`, its share as `score`, and all detected `languages`.

        Each additional language must raise the log likelihood by `penalty` plus the log of the
        segment count. Text in unknown languages lowers the score. Long texts are not truncated.
        The result is `und` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties are broken by language name.
        """
        languages, table = self.languages, self.table

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            chunks = [texts[start:end] for start, end in chunk_bounds(texts)] or [texts]
            return pa.concat_arrays(
                [
                    _predict_languages(chunk, languages, table.value, penalty)
                    for chunk in chunks
                ]
            )

        return predict(to_utf8_bytes(text_col))


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram counts of labelled rows. Rows are not deduplicated.

    Rows with a null language or no letters are skipped, and empty input gives an empty model. Other
    columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).alias("lang"), to_utf8_bytes(text_col).alias("text")
    ).dropna()
    label_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    labels = sorted(row.lang for row in label_rows)

    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, labels), "cell int, seen bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros((len(labels), 1 << FEATURE_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    uniform = np.full((1, 1 << FEATURE_BITS), 2.0**-FEATURE_BITS)
    smoothed = np.vstack(
        [(1 - _SMOOTHING) * frequencies + _SMOOTHING * uniform, uniform]
    )
    # Each character is counted once per n-gram length, so scale the log probabilities down.
    table = np.ascontiguousarray(np.log(smoothed).T / MAX_NGRAM_LENGTH, np.float32)
    table[0] = 0
    languages = [label for label, has_text in zip(labels, has_ngrams) if has_text]
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(table))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts (`seen`) by flattened language-feature index (`cell`)."""
    lang_to_id = {lang: lang_id for lang_id, lang in enumerate(languages)}
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
    for chunk in iter_chunks(batches, "text"):
        lang_ids = np.array([lang_to_id[lang] for lang in chunk["lang"].to_pylist()])
        for features, text_indices in _extract_ngram_features(chunk["text"]):
            for lang_id in set(lang_ids.tolist()):
                lang_features = features[:, lang_ids[text_indices] == lang_id]
                counts[lang_id] += np.bincount(
                    lang_features.ravel(), minlength=1 << FEATURE_BITS
                )
    counts[:, 0] = 0
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "seen": counts.flat[cells]})


def _extract_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed n-grams indexed by (length, segment, position), and each segment's text index.

    Feature 0 means no n-gram. A very long text spans multiple chunks.
    """
    letters, segment_counts = _encode_code_points(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    letters = np.concatenate([np.zeros(MAX_NGRAM_LENGTH, np.uint32), letters])
    for start in range(MAX_NGRAM_LENGTH, len(letters), CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, len(letters))
        hashes = np.zeros(end - start, np.uint32)
        features = np.empty((MAX_NGRAM_LENGTH, end - start), np.uint16)
        for lag in range(MAX_NGRAM_LENGTH):
            hashes += letters[start - lag : end - lag]
            hashes *= _HASH_MULTIPLIER
            features[lag] = hashes >> (32 - FEATURE_BITS)
        chunk_text_indices = text_indices[start // SEGMENT_CHARS : end // SEGMENT_CHARS]
        yield features.reshape(MAX_NGRAM_LENGTH, -1, SEGMENT_CHARS), chunk_text_indices


def _encode_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with a single 0 between words, and each text's segment count.

    Each text is zero-padded to whole segments so that n-grams never cross text boundaries.
    A text with no letters has no segments.
    """
    texts = [f"{text} " if any(map(str.isalpha, text)) else "" for text in texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    code_point_counts = np.bincount(code_points, minlength=1)
    lowercase_map = np.zeros(len(code_point_counts), np.uint32)
    for code_point in np.flatnonzero(code_point_counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_map[code_points]
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    ends -= np.searchsorted(np.flatnonzero(~keep_mask), ends)
    lengths = np.diff(ends, prepend=0)
    segment_counts = np.where(
        lengths > 0, -(-(lengths + MAX_NGRAM_LENGTH - 2) // SEGMENT_CHARS), 0
    )
    pad_positions = np.repeat(ends, segment_counts * SEGMENT_CHARS - lengths)
    return np.insert(letters[keep_mask], pad_positions, 0), segment_counts


def _predict_languages(
    texts: pa.Array, languages: list[str], table: np.ndarray, penalty: float
) -> pa.Array:
    score_chunks = [np.empty((0, table.shape[1]), np.float32)]
    index_chunks = [np.empty(0, np.int64)]
    for features, text_indices in _extract_ngram_features(texts) if languages else []:
        by_position = features.transpose(0, 2, 1).reshape(-1, len(text_indices))
        score_chunks.append(sum(table.take(ngrams, axis=0) for ngrams in by_position))
        index_chunks.append(text_indices)
    segment_counts = np.bincount(np.concatenate(index_chunks), minlength=len(texts))
    has_text = segment_counts > 0

    shares = np.zeros((len(texts), len(languages) + 1))
    primary_ids = np.full(len(texts), len(languages))
    if has_text.any():
        log_likelihood = np.concatenate(score_chunks).astype(np.float64)
        # Clip to keep every likelihood positive, so that no sum over languages underflows to 0.
        relative_loglik = np.maximum(
            log_likelihood - log_likelihood.max(axis=1, keepdims=True), -200
        )
        mixtures = _select_mixtures(
            np.exp(relative_loglik), segment_counts[has_text], penalty
        )[:, :-1]
        text_loglik = _sum_per_text(log_likelihood, segment_counts[has_text])[:, :-1]
        shares[has_text, :-1] = mixtures
        primary_ids[has_text] = np.where(
            mixtures.any(axis=1), mixtures.argmax(axis=1), text_loglik.argmax(axis=1)
        )

    labels = pa.array([*languages, UNDETERMINED])
    rows, lang_ids = np.nonzero(shares)
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(lang_ids), shares[rows, lang_ids]], ["lang", "share"]
    )
    score = shares[np.arange(len(texts)), primary_ids]
    columns = [
        labels.take(primary_ids),
        score,
        to_lists(lang_shares, np.count_nonzero(shares, axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "languages"])


def _select_mixtures(
    likelihood: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages by penalised likelihood and return their proportions.

    Candidates are ranked by their proportion in the full mixture of all languages. The full
    mixture's likelihood is also an upper bound for any subset, which allows early stopping.
    """
    num_texts = len(segment_counts)
    num_languages = likelihood.shape[1]
    full_shares, max_loglik = _fit_mixtures_em(
        likelihood, segment_counts, np.ones((num_texts, num_languages), bool)
    )
    ranked = np.argsort(-full_shares, axis=1, kind="stable")
    selected = np.arange(num_languages) == ranked[:, :1]
    shares, loglik = _fit_mixtures_em(likelihood, segment_counts, selected)
    min_gain = penalty + np.log(segment_counts)
    starts = np.cumsum(segment_counts) - segment_counts
    for rank in range(1, num_languages):
        active = np.flatnonzero(max_loglik - loglik > min_gain)
        if not len(active):
            break
        candidates = selected[active] | (
            np.arange(num_languages) == ranked[active, rank, None]
        )
        active_likelihood = likelihood[
            concat_ranges(starts[active], segment_counts[active])
        ]
        new_shares, new_loglik = _fit_mixtures_em(
            active_likelihood, segment_counts[active], candidates
        )
        accept = new_loglik - loglik[active] > min_gain[active]
        improved = active[accept]
        selected[improved], shares[improved], loglik[improved] = (
            candidates[accept],
            new_shares[accept],
            new_loglik[accept],
        )
    return shares


def _fit_mixtures_em(
    likelihood: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture of `allowed` languages and return its proportions and log likelihood.

    EM convergence is checked separately for each text.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    loglik = np.zeros(len(segment_counts))
    active = np.arange(len(segment_counts))
    while len(active):
        joint = likelihood * np.repeat(shares[active], segment_counts, axis=0)
        evidence = joint @ np.ones(joint.shape[1])
        new_shares = (
            _sum_per_text(joint / evidence[:, None], segment_counts)
            / segment_counts[:, None]
        )
        unconverged = np.abs(new_shares - shares[active]).max(axis=1) > _EM_TOLERANCE
        shares[active], loglik[active] = new_shares, _sum_per_text(
            np.log(evidence), segment_counts
        )
        likelihood = likelihood[np.repeat(unconverged, segment_counts)]
        active = active[unconverged]
        segment_counts = segment_counts[unconverged]
    return shares, loglik


def _sum_per_text(values: np.ndarray, segment_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(segment_counts) - segment_counts)
