"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). A document is split
only if it exceeds the sequence length, giving full-length segments and at most one remainder.
Segments are assigned longest first, each to the bin with the least remaining capacity that fits it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playmart.llm.batches import iter_chunks, configure_arrow_batch_size
from playmart.llm.corpus import text_or_empty
from playmart.llm.tokens import create_encoder
from playmart.operators.joins import hot_keys

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# If the pool count exceeds this limit, each task packs multiple pools sequentially.
_MAX_TASKS = 1 << 17
_ENCODE_CHUNK_BYTES = 2 << 20
_SEGMENTS_PER_BATCH = 2048
_SEGMENTS_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in "id start length doc_tokens sequence_id offset".split()
    ]
    + [("ids", pa.binary())]
)
_SEGMENTS_DDL = (
    "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


class BinCapacityIndex:
    """Index of bins by remaining capacity, backed by a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._windows[remaining].append(bin_id)
        self._update(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its id and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._windows[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._windows[remaining] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the bin id and offset for each size (1 to `capacity`). Ties keep their input order."""
    placements = [(0, 0)] * len(sizes)
    bins = BinCapacityIndex(capacity)
    new_bin_ids = count()
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_id, remaining = bins.take_tightest(sizes[i]) or (
            next(new_bin_ids),
            capacity,
        )
        placements[i] = bin_id, capacity - remaining
        bins.put(bin_id, remaining - sizes[i])
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = 1024,
    eos_id: int = 0,
    pool_documents: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_id` and pack them, returning one row per segment.

    Each row has the document's id and `doc_tokens`, the segment's `start` and `length` within the
    document, its `sequence_id` and `offset`, and its token `ids` as little-endian 32-bit integers.
    The tokenizer file, by default in `$TOKENIZER_DIR`, is read on the driver and broadcast.

    A single shuffle hashes the documents into pools of about `pool_documents`, each packed
    independently. A task buffers less than one sequence per document in a pool. The result is
    independent of input partitioning, so task retries are deterministic. Sequence ids have gaps.

    Null or empty text encodes to just `eos_id`. Rows with a null id and duplicate rows are packed
    normally, once per row. Duplicates share a pool unless their id is a hot key with about a full
    pool of rows. Hot keys are salted by input partition, the only case where partitioning affects
    the result. Segments of equal length are ordered pseudorandomly. Other columns are ignored, and
    empty input produces no segments.
    """
    if min(sequence_tokens, pool_documents) < 1:
        raise ValueError("sequences and pools must have a positive size")
    configure_arrow_batch_size(docs.sparkSession)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _tokenize_documents(batches, create_encoder(tokenizer.value))
        for pool_id, documents in groupby(encoded, key=lambda document: document[0]):
            segments = _pack_pool(
                documents, pool_id, sequence_tokens, eos_id, 2 * pool_documents
            )
            yield from _to_record_batches(segments)

    text = make_valid_utf8(text_or_empty(text_col)).cast("binary")
    texts = docs.select(col(id_col).cast("bigint").alias("id"), text.alias("text"))
    segments = _partition_into_pools(texts, pool_documents).mapInArrow(
        pack_partition, _SEGMENTS_DDL
    )
    return segments.withColumnRenamed("id", id_col)


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence with its padded `ids` and segment `lengths` for attention masking."""
    sorted_segments = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(token_ids, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    sequences = segments.groupBy("sequence_id").agg(sorted_segments.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), expr("pieces.length AS lengths")
    )


def _partition_into_pools(texts: DataFrame, pool_documents: int) -> DataFrame:
    """Assign each row a `pool`, repartition by pool and sort each pool in pseudorandom order.

    Hot ids are salted across an extended set of pools so that regular pools keep their size.
    """
    row_count = texts.count()
    hot_counts = hot_keys(texts, ["id"], pool_documents)
    num_pools = max(1, math.ceil(row_count / pool_documents))
    num_regular_pools = max(
        1, math.ceil((row_count - sum(hot_counts.values())) / pool_documents)
    )
    pool = pmod("turn", lit(num_regular_pools))
    if hot_counts:
        salted_pool = pmod(xxhash64("turn", spark_partition_id()), lit(num_pools))
        pool = when(xxhash64("id").isin(list(hot_counts)), salted_pool).otherwise(pool)
    pooled = texts.withColumn("turn", xxhash64("id", "text")).withColumn(
        "pool", pool.cast("int")
    )
    partitioned = pooled.repartitionById(min(num_pools, _MAX_TASKS), "pool")
    return partitioned.sortWithinPartitions("pool", "turn", "id").drop("turn")


def _tokenize_documents(batches: Iterable[pa.RecordBatch], encoder) -> Iterator[tuple]:
    """Yield (pool id, document id, token ids) for each document."""
    for chunk in iter_chunks(batches, "text", _ENCODE_CHUNK_BYTES):
        tokens = encoder.encode(chunk["text"].to_pylist())
        yield from zip(chunk["pool"].to_pylist(), chunk["id"].to_pylist(), tokens)


def _pack_pool(
    documents: Iterator[tuple],
    pool_id: int,
    capacity: int,
    eos_id: int,
    max_buffered_docs: int,
) -> Iterator[tuple]:
    """Yield a pool's segments, emitting full ones immediately and buffering remainders to pack.

    Pools larger than `max_buffered_docs` are packed in batches of that many documents.
    """
    sequence_id = pool_id << 32
    eos = np.array([eos_id], "<u4")
    for first_doc in documents:
        remainders = []
        for _, doc_id, tokens in chain(
            [first_doc], islice(documents, max_buffered_docs - 1)
        ):
            ids = np.concatenate([tokens, eos])
            for start in range(0, len(ids), capacity):
                segment = ids[start : start + capacity]
                if len(segment) == capacity:
                    yield doc_id, start, capacity, len(
                        ids
                    ), sequence_id, 0, segment.tobytes()
                    sequence_id += 1
                else:
                    remainders.append(
                        (doc_id, start, len(segment), len(ids), segment.tobytes())
                    )
        placements = best_fit_decreasing(
            [length for _, _, length, _, _ in remainders], capacity
        )
        for (*segment, ids), (bin_id, offset) in zip(remainders, placements):
            yield *segment, sequence_id + bin_id, offset, ids
        sequence_id += len({bin_id for bin_id, _ in placements})


def _to_record_batches(segments: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(segments, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_SEGMENTS_ARROW_SCHEMA
        )
