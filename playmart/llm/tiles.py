"""Split pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from playmart.llm.batches import rebatch_by_group


def assign_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its `block` with a partner block.

    Partner blocks are numbered 0 to `num_partners` - 1. A tile is identified by its `low` and
    `high` block indices.
    """
    with_block = df.withColumn("block", block)
    replicated = with_block.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated.withColumns({"low": low, "high": high}).drop("partner")


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema,
) -> DataFrame:
    """Partition rows by tile, sort each tile by `id` and apply `func` to batches of whole tiles.

    Most tiles have only two or three rows, so batching amortizes the Python call overhead.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch, tiles) for batch, tiles in rebatch_by_group(batches, keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "id")
        .mapInArrow(map_partition, schema)
    )
