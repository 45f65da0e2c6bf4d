"""Utilities for rebatching a task's Arrow input to keep memory use bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a size.

    Spark's default suits short rows. With full texts, the JVM and Python each hold several
    off-heap copies of a batch and retain that memory for later tasks. Rows are never split.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_bounds(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges whose `texts` total about `target_bytes`. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return list(pairwise([0, *boundaries.tolist(), len(texts)])) if len(texts) else []


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in chunks holding about `target_bytes` of the text `column`."""
    for batch in batches:
        for start, end in chunk_bounds(batch[column], target_bytes):
            yield batch[start:end]


def rebatch_by_min_rows(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last may have fewer."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield batches of whole groups and their slices. Input must be sorted by integer `keys`."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(),
        ]
        pending = [batch[starts[-1] :]]
        if starts[-1]:
            yield batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
    for batch in pending:
        yield batch, [slice(0, len(batch))]


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize one or more equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Split `values` into a list column of consecutive runs with the given `lengths`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
