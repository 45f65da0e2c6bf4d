"""Skew-resistant window operations for ordered groups that may be too large for one task.

Each takes a `block` expression that is non-decreasing in the sort order, such as a timestamp
truncated to the hour. The main window is partitioned by group and block. A second window, with
one or two rows per block, propagates values across block boundaries. This spreads a hot key over
as many tasks as it has blocks and gives exactly the same result as a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from playmart.functions.times import interval_literal, time_bucket
from playmart.operators.joins import split_by_hot_keys

Order = Sequence[Column | str]
Aggregate = tuple[Callable[[str], Column], Column]


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    **values: Column | str,
) -> DataFrame:
    """Add a column for each of `values`, holding its `lead` within the group.

    Rows that tie on `order_by` must be identical in all columns the caller uses downstream.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by, "_last")
    flagged = rows.withColumns(
        {
            **{name: lead(value).over(block_window) for name, value in values.items()},
            "_first": lag(lit(False), 1, True).over(block_window),
            "_last": lead(lit(False), 1, True).over(block_window),
        }
    )
    block_ends = (
        flagged.filter("_first OR _last")
        .withColumns(
            {name: lead(value).over(group_window) for name, value in values.items()}
        )
        .filter("_last")
    )
    return flagged.filter("NOT _last").unionByName(block_ends).drop("_first", "_last")


def deduplicate_with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
    **values: Column | str,
) -> DataFrame:
    """Deduplicate `rows` and apply `with_lead`, optimized for mostly small groups.

    Small groups share one shuffle between deduplication and the window. Only hot keys are
    deduplicated map-side first and then split into blocks.
    """
    cold_rows, hot_rows = split_by_hot_keys(rows, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    lead_columns = {
        name: lead(value).over(group_window) for name, value in values.items()
    }
    cold_result = deduplicate(cold_rows.repartition(*keys)).withColumns(lead_columns)
    return cold_result.unionByName(
        with_lead(deduplicate(hot_rows), keys, block, order_by, **values)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates over each group, up to and including the current row.

    Each aggregate is a pair such as `(F.sum, column)`. The function must be able to merge its own
    partial results, as sum, min and max can.
    """
    prepared = rows.withColumns(
        {"_block": block, **{n: v for n, (_, v) in aggregates.items()}}
    )

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        prepared.groupBy(*keys, "_block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns({**aggregate_over(preceding_blocks), "_carried": lit(True)})
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = prepared.unionByName(carryover, allowMissingColumns=True)
    return (
        combined.withColumns(aggregate_over(running_window))
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def asof_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """As-of join each row to the latest `right` row with the same keys, as the struct `output_col`.

    A match is at most `tolerance` older than the row and never newer; unmatched rows are dropped.
    Timestamp ties are broken by the largest values of the remaining columns. Groups are split into
    time buckets, and only `right` rows near the end of a bucket are replicated into the next.
    """
    bucket_width = 6 * tolerance
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    buckets = sequence(
        time_bucket(time_col, bucket_width),
        time_bucket(col(time_col) + interval_literal(tolerance), bucket_width),
    )
    right_bucketed = right.select(
        *keys,
        time_col,
        struct(time_col, *value_cols).alias(output_col),
        explode(buckets).alias("_slot"),
    )
    left_bucketed = rows.withColumns(
        {"_slot": time_bucket(time_col, bucket_width), "_asking": lit(True)}
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time_col, asc_nulls_first("_asking"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_bucketed.unionByName(right_bucketed, allowMissingColumns=True)
        .withColumn(output_col, F.max(output_col).over(running_window))
        .filter(
            col("_asking")
            & (col(output_col)[time_col] + interval_literal(tolerance) >= col(time_col))
        )
        .select(*rows.columns, output_col)
    )
