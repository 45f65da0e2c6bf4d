"""Deduplicate passages across documents using MinHash LSH over paragraphs.

Paragraphs that share an LSH band are verified by exact Jaccard similarity and grouped into
connected components. Each component is kept in the first document that contains it and removed
from all others.

Paragraph similarity misses passages that are quoted inside a much longer paragraph or span several
short ones. To catch those, content-defined word windows (minimizers) are compared as well. Windows
must match exactly, so they need no banding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    split,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm import shingles
from playmart.llm.banding import BLOCK_ITEMS, find_near_duplicate_components
from playmart.llm.batches import iter_chunks, concat_ranges, to_lists
from playmart.llm.corpus import to_utf8_bytes
from playmart.llm.shingles import SimilarityConfig
from playmart.llm.sparse_joins import (
    bloom_semi_filter,
    repeated,
    sparse_join,
    bloom_anti_filter,
)
from playmart.sources.scratch import MaterializationScope, lean_workspace, materialize

# The false negative rate is 1 in 500 at the similarity threshold and 1 in 280,000 at 0.85.
PARAGRAPH_SIMILARITY = SimilarityConfig(band_rows=4, miss_probability=2e-3)
# At least one window is selected from every run of this many consecutive windows.
WINDOW_SPACING = 15

_ANCHOR_WORDS = 5
_FINGERPRINTS_DDL = """doc bigint, windows array<struct<hash: bigint, start: int>>,
    line int, start int, words int, size int, digest binary, bands array<bigint>"""
_CLEANED_DDL = "id bigint, text binary, repeated_words bigint, removed_words bigint"


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    block_items: int = BLOCK_ITEMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages that occur in more than one document.

    Returns a materialized table with the document id, the `start` and `end` word offsets, and
    `first_id`, the smallest id of any document containing the passage. Passages may overlap.
    Repeats confined to one document are ignored.

    A paragraph is a line of at least `min_words` words; shorter repeats, such as greetings, are
    ignored. Exact repeats are detected at any position, and detection is guaranteed for those of
    at least `min_words` + `WINDOW_SPACING` - 1 words.

    Null or empty texts and rows with a null id yield no passages. Rows sharing an id are treated as
    one document. Long texts are not truncated, other columns are ignored, and empty input produces
    an empty result.
    """
    if min_words < max(_ANCHOR_WORDS, similarity.shingle_words):
        raise ValueError("a passage must be at least as long as a shingle")
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc"), to_utf8_bytes(text_col).alias("text")
    )
    texts = texts.where("doc IS NOT NULL")
    schema = to_arrow_schema(StructType.fromDDL(_FINGERPRINTS_DDL))
    fingerprint_fn = partial(
        _compute_fingerprints, min_words=min_words, similarity=similarity, schema=schema
    )
    with lean_workspace(docs.sparkSession) as space:
        fingerprints_with_ids = texts.mapInArrow(
            fingerprint_fn, _FINGERPRINTS_DDL
        ).withColumn("id", monotonically_increasing_id())
        fingerprints = space.store(fingerprints_with_ids)
        paragraphs = fingerprints.where("line IS NOT NULL")
        components = find_near_duplicate_components(
            paragraphs.select("id", "size", "digest", "bands"),
            partial(_fetch_paragraph_texts, space, texts, paragraphs),
            similarity,
            block_items=block_items,
        )
        roots = components.selectExpr("component AS node", "component").distinct()
        component_members = space.adopt(components).union(roots).toDF("id", "component")
        near_duplicates = sparse_join(paragraphs, component_members, ["id"])
        candidates = near_duplicates.selectExpr(
            "doc", "xxhash64(component) AS hash", "start", "words"
        ).union(fingerprints.selectExpr("doc", "inline(windows)", str(min_words)))
        first_id = F.min("doc").alias("first_id")
        last_id = F.max("doc").alias("last_id")
        duplicates = repeated(
            space, candidates, ["hash"], first_id, last_id, having="first_id < last_id"
        )
        passages = duplicates.selectExpr(
            "doc", "start", "start + words AS end", "first_id"
        )
        return materialize(passages.withColumnRenamed("doc", id_col))


def remove_repeated_passages(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and text, removing the `passages` that occur in an earlier document.

    `removed_words` counts the words removed; `repeated_words` also includes those retained as the
    first occurrence. Each word is removed with its trailing whitespace, but a line break is kept if
    any word remains on its line. There is one output row per input row. Texts with nothing to
    remove, including nulls, are unchanged.
    """
    span = struct("start", "end", (col(id_col) != col("first_id")).alias("goes"))
    spans = materialize(
        passages.groupBy(col(id_col).alias("id")).agg(collect_set(span).alias("spans"))
    )
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    candidates = bloom_semi_filter(texts, spans, ["id"]).selectExpr(
        "id", "binary(text) AS text"
    )
    cleaned = candidates.join(spans, "id", "left").mapInArrow(
        _remove_spans_from_batches, _CLEANED_DDL
    )
    unchanged = bloom_anti_filter(texts, spans, ["id"]).selectExpr(
        "id", "text", "0L", "0L"
    )
    combined = cleaned.withColumn("text", col("text").cast("string")).union(unchanged)
    return combined.toDF(id_col, text_col, "repeated_words", "removed_words")


def _fetch_paragraph_texts(
    space: MaterializationScope,
    texts: DataFrame,
    paragraphs: DataFrame,
    wanted: DataFrame,
) -> DataFrame:
    """Return `id` and `text` for the `wanted` paragraphs, fetching and splitting each document once."""
    locations = sparse_join(
        paragraphs.select("id", "doc", "line"), wanted, ["id"], "left_semi"
    )
    by_doc = space.store(
        locations.groupBy("doc").agg(expr("collect_list((id, line)) AS places"))
    )
    matched_docs = bloom_semi_filter(texts, by_doc, ["doc"]).join(by_doc, "doc")
    lines = matched_docs.select(
        "places", split(col("text").cast("string"), "\n").alias("lines")
    )
    text_expr = "binary(coalesce(get(lines, line), '')) AS text"
    return lines.selectExpr("lines", "inline(places)").selectExpr("id", text_expr)


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch],
    min_words: int,
    similarity: SimilarityConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one `windows` row per document and one `bands` row per paragraph."""

    def build_batch(**columns) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(columns["doc"]), field.type) for field in schema
        }
        return pa.record_batch(nulls | columns, schema=schema)

    for chunk in iter_chunks(batches, "text"):
        doc_lines = [text.split(b"\n") for text in chunk["text"].to_pylist()]
        hashes, word_counts = shingles.hash_words(
            [line for lines in doc_lines for line in lines]
        )
        first_line = np.cumsum([0, *map(len, doc_lines)])
        line_starts = np.r_[0, np.cumsum(word_counts)]
        doc_starts = line_starts[first_line]

        starts = select_minimizer_windows(hashes, doc_starts, min_words)
        doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1
        window_hashes = shingles.hash_ngrams(hashes, starts, min_words).view(np.int64)
        window_offsets = (starts - doc_starts[doc_idx]).astype(np.int32)
        windows = pa.StructArray.from_arrays(
            [window_hashes, window_offsets], ["hash", "start"]
        )
        window_counts = np.bincount(doc_idx, minlength=len(doc_lines))
        yield build_batch(doc=chunk["doc"], windows=to_lists(windows, window_counts))

        long_lines = np.flatnonzero(word_counts >= min_words)
        doc_idx = np.searchsorted(first_line, long_lines, side="right") - 1
        starts = line_starts[long_lines]
        shingle_sets = shingles.shingle_sets(
            hashes, starts, word_counts[long_lines], similarity.shingle_words
        )
        band_keys = shingles.band_keys(
            shingles.minhash(shingle_sets, similarity.samples), similarity.band_rows
        )
        yield build_batch(
            doc=chunk["doc"].take(doc_idx),
            line=long_lines - first_line[doc_idx],
            start=starts - doc_starts[doc_idx],
            words=word_counts[long_lines],
            size=[len(shingle_set) for shingle_set in shingle_sets],
            digest=shingles.compute_digests(shingle_sets),
            bands=to_lists(band_keys.ravel(), [similarity.bands] * len(shingle_sets)),
        )


def select_minimizer_windows(
    hashes: np.ndarray, doc_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return start offsets of `length`-word windows, one from each run of `WINDOW_SPACING` windows.

    Selection depends only on the words those windows span, so it is identical in every copy of a
    passage. The selected offset is the position of the minimum shingle hash modulo the spacing, so
    adjacent spans tend to select the same window (Groot Koerkamp and Pibiri, "The mod-minimizer",
    WABI 2024).
    """
    span_words = length + WINDOW_SPACING - 1
    starts = concat_ranges(
        doc_starts[:-1], np.maximum(np.diff(doc_starts) - span_words + 1, 0)
    )
    if not len(starts):
        return starts
    positions = np.arange(len(hashes) - _ANCHOR_WORDS + 1)
    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    minima = (
        shingles.hash_ngrams(hashes, positions, _ANCHOR_WORDS).view(np.int64) << 32
        | positions
    )
    width = 1
    num_anchors = span_words - _ANCHOR_WORDS + 1
    while step := min(width, num_anchors - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_selected = np.zeros(len(hashes), bool)
    is_selected[starts + ((minima[starts] & 0xFFFFFFFF) - starts) % WINDOW_SPACING] = (
        True
    )
    return np.flatnonzero(is_selected)


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        fields = (
            field.cast(pa.int32()).to_numpy()
            for field in chunk["spans"].flatten().flatten()
        )
        span_counts = chunk["spans"].value_lengths().fill_null(0).to_numpy()
        spans = np.split(np.column_stack(list(fields)), np.cumsum(span_counts)[:-1])
        texts, repeated_words, removed_words = zip(
            *map(_remove_spans, chunk["text"].to_pylist(), spans)
        )
        yield pa.record_batch(
            [chunk["id"], pa.array(texts, pa.binary()), repeated_words, removed_words],
            ["id", "text", "repeated_words", "removed_words"],
        )


def _remove_spans(
    text: bytes | None, spans: np.ndarray
) -> tuple[bytes | None, int, int]:
    """Remove flagged spans and return (cleaned text, word count in all spans, removed word count)."""
    if not (text and len(spans)):
        return text, 0, 0
    word_starts = np.append(shingles.word_bounds(text)[0], len(text))

    def build_word_mask(spans: np.ndarray) -> np.ndarray:
        bounds = np.minimum(spans[:, :2], len(word_starts) - 1).T
        start_counts, end_counts = (
            np.bincount(offsets, minlength=len(word_starts)) for offsets in bounds
        )
        return np.cumsum(start_counts - end_counts) > 0

    removal_mask = build_word_mask(spans[spans[:, 2] == 1])
    cleaned, cursor = bytearray(), 0
    for start, end in (
        word_starts[np.diff(removal_mask, prepend=False)].reshape(-1, 2).tolist()
    ):
        cleaned += text[cursor:start]
        if b"\n" in text[start:end] and cleaned[cleaned.rfind(b"\n") + 1 :].strip():
            cleaned[-1:] = b"\n"
        cursor = end
    return (
        bytes(cleaned) + text[cursor:],
        int(build_word_mask(spans).sum()),
        int(removal_mask.sum()),
    )
