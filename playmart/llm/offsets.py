"""Distributed prefix sums for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

STRIPES = 1024


def with_offsets(
    df: DataFrame,
    group_col: str,
    stripe: Column,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the exclusive running sum of `value` within each `group_col` group.

    Each group is ordered by `stripe`, then by `order_cols`. Stripes are aggregated map-side and only
    their totals are combined, so a group's rows stay partitioned by stripe. Neither `group_col` nor
    `stripe` may be null, and `df` is read twice.
    """
    striped = df.withColumn("_stripe", stripe)
    totals = striped.groupBy(group_col, "_stripe").agg(F.sum(value).alias("_total"))
    group_window = Window.partitionBy(group_col).orderBy("_stripe")
    base_offsets = totals.select(
        group_col,
        "_stripe",
        exclusive_running_sum(col("_total"), group_window).alias("_base"),
    )
    stripe_window = Window.partitionBy(group_col, "_stripe").orderBy(*order_cols)
    joined = striped.join(base_offsets, [group_col, "_stripe"])
    offset = col("_base") + exclusive_running_sum(value, stripe_window)
    return joined.withColumn(output_col, offset).drop("_stripe", "_base")


def exclusive_running_sum(value: Column, window) -> Column:
    """Return the running sum of `value` over an ordered window, excluding the current row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(cumulative_window) - value
