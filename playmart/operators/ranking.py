"""Top-k, global ranking and exact medians without moving all input to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.operators.joins import lookup
from playmart.operators.sequences import Order, with_running_aggregates
from playmart.session import create_small_dataframe
from playmart.sources.scratch import materialize


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows, ranked in `place`. Each task emits only its local top `k`."""
    top_k = df.orderBy(*order).limit(k)
    # The limit leaves one sorted partition, so the generated ids are consecutive from 0.
    return top_k.withColumn("place", (monotonically_increasing_id() + 1).cast("int"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, ranked in `place`.

    Spark applies the limit in every task before the shuffle, so a huge group sends only `k` rows
    per task. That holds up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def rank_all(df: DataFrame, order: Order, amount_col: str) -> DataFrame:
    """Add a global rank (`place`) and the `running_total` and `total` of integer `amount_col`.

    Rows are range-partitioned and numbered in parallel. Only one count and one sum per partition
    are collected to the driver, to compute each partition's starting offsets.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds come from a sample. Materialize so that both reads see the same ranges.
    ranges = materialize(partitioned)
    range_stats = sorted(
        ranges.groupBy("_range").agg(F.count("*"), F.sum(amount_col)).collect()
    )
    rank_offsets = list(accumulate((count for _, count, _ in range_stats), initial=0))
    total_offsets = list(
        accumulate((subtotal for _, _, subtotal in range_stats), initial=0)
    )
    offsets = create_small_dataframe(
        df.sparkSession,
        zip((range_id for range_id, _, _ in range_stats), rank_offsets, total_offsets),
        "_range int, _place bigint, _total bigint",
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_place") + F.row_number().over(running_window)).alias("place"),
        (col("_total") + F.sum(amount_col).over(running_window)).alias("running_total"),
        lit(total_offsets[-1]).cast("bigint").alias("total"),
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Compute each group's `median`, ignoring nulls and averaging the middle two for even counts.

    Spark's built-in median holds all of a group's values in one task, so this uses cumulative
    counts instead. `block` must be monotonically non-decreasing in `value_col`.
    """
    non_null = df.filter(col(value_col).isNotNull())
    value_counts = non_null.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    cumulative_counts = with_running_aggregates(
        value_counts, keys, block, [value_col], _up_to=(F.sum, col("_rows"))
    )
    group_sizes = non_null.groupBy(*keys).agg(F.count("*").alias("_size"))
    return (
        lookup(cumulative_counts, group_sizes, keys)
        .filter("2 * _up_to >= _size AND 2 * (_up_to - _rows) <= _size")
        .groupBy(*keys)
        .agg(avg(value_col).cast("double").alias("median"))
    )
