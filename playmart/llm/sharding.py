"""Sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, SPAA 2005).

Each key gets a hash score per shard, scaled by the shard's weight, and is assigned to the shard
with the highest score. Scores are independent, so adding a shard only moves rows to that shard,
roughly in proportion to its weight, and setting a weight to 0 only moves that shard's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    floor,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from playmart.llm.offsets import STRIPES, with_offsets

_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for `key`, where shard i has `weights[i]`. Null is a valid key."""
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")

    def score_shard(value: Column, shard: Column) -> Column:
        weight = lit([float(weight) for weight in weights])[shard]
        hashed = shiftrightunsigned(xxhash64(value, shard), 64 - _FRACTION_BITS)
        uniform = (hashed + 0.5) / 2.0**_FRACTION_BITS
        return struct(
            try_divide(ln(uniform), weight).alias("draw"), shard.alias("shard")
        )

    # Pass the key via the array: the optimizer can lose a column referenced only inside a lambda.
    return array_max(transform(array_repeat(key, len(weights)), score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    stripes: int = STRIPES,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, a contiguous 0-based index in pseudorandom order.

    The shard depends only on `key_col` and `weights`, not on nulls or text lengths in other
    columns. Rows with equal keys, including null, are all kept and get adjacent slots in one shard.
    Existing `shard` and `slot` columns are replaced. Empty input gives an empty result. Slots are
    computed in `stripes` buckets per shard, and a stripe is the smallest unit a task can sort.
    """
    payload = struct(*(col(f"`{name}`") for name in df.drop("shard", "slot").columns))
    keyed = df.select(col(key_col).alias("key"), payload.alias("row"))
    sharded = keyed.withColumn("shard", shard_for_key(col("key"), weights))
    stripe = pmod(xxhash64("key"), lit(stripes))
    indexed = with_offsets(sharded, "shard", stripe, ["key"], lit(1), "slot")
    return indexed.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each file holds a sorted range of `rows_per_file` slots, so a shard can be written in parallel.
    """
    file_index = floor(col("slot") / rows_per_file)
    partitioned = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
