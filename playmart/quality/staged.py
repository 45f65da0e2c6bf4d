"""Data quality checks on staging tables: column profiles, late arrivals and missing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    floor,
    lit,
    octet_length,
    when,
)

from playmart.functions.times import to_date
from playmart.model import STAGING_EVENTS, STAGING_SONGS
from playmart.operators.sequences import deduplicate_with_lead
from playmart.plans.inventory import labelled_union
from playmart.plans.plays import all_not_null
from playmart.session import create_small_dataframe
from playmart.sources import inputs
from playmart.spec import Table

_ITEMS_PER_BLOCK = 100_000


def profile(df: DataFrame, table: Table) -> DataFrame:
    """Profile each column: null count, exact distinct count, top value count and max string size.

    All columns share one scan and one aggregation. Values are unpivoted into one column per data
    type, so they keep the comparison semantics of their type.
    """
    types = sorted({"string", *(field.type for field in table.fields)})
    value_cols = [f"as_{type_name}" for type_name in types]

    def build_stack_row(position: int, name: str, field_type: str) -> str:
        values = (
            f"`{name}`" if t == field_type else f"CAST(NULL AS {t})" for t in types
        )
        return f"{position}, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(i, field.name, field.type)
        for i, field in enumerate(table.fields)
    )
    is_null = expr(" AND ".join(f"{col_name} IS NULL" for col_name in value_cols))
    counts = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(is_null, col("count"))),
        "distinct_count": count_if(~is_null),
        "top_value_rows": F.max(when(~is_null, col("count"))),
    }
    stats_df = (
        df.selectExpr(
            f"stack({len(table.fields)}, {stack_args}) AS (position, {', '.join(value_cols)})"
        )
        .groupBy("position", *value_cols)
        .count()
        .groupBy("position")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(octet_length("as_string")).alias("max_bytes"),
        )
    )
    columns_df = create_small_dataframe(
        df.sparkSession, enumerate(table.columns), "position int, column_name string"
    )
    return (
        columns_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, list(counts))
    )


def delivery_delay_stats(events: DataFrame) -> DataFrame:
    """Summarize the delay, in days, between event time and delivery for each log day.

    Rows are first counted by day and delay. The exact percentile comes from that small histogram.
    """
    delay = col("delay")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    day_window = Window.partitionBy("log_day")
    non_null_count = count_where(delay.isNotNull())
    reaches_p99 = 100 * non_null_count.over(
        day_window.orderBy("delay")
    ) >= 99 * non_null_count.over(day_window)
    return (
        events.groupBy("log_day", datediff("log_day", to_date("ts")).alias("delay"))
        .count()
        .withColumn("covers_99", reaches_p99)
        .groupBy("log_day")
        .agg(
            F.sum("count").alias("records"),
            count_where(delay.isNull()).alias("no_time"),
            count_where(delay < 0).alias("early"),
            count_where(delay == 0).alias("on_time"),
            count_where(delay == 1).alias("late_one_day"),
            count_where(delay.between(2, 7)).alias("late_week"),
            count_where(delay >= 8).alias("late_more"),
            F.max(delay).alias("max_delay"),
            F.min(when(col("covers_99"), delay)).alias("p99_delay"),
            F.count(delay).alias("dates_touched"),
        )
    )


def item_gaps(events: DataFrame) -> DataFrame:
    """Find the ranges of item numbers missing between 0 and each session's last item."""
    item = col("item_in_session")
    items_df = events.filter(all_not_null("session_id") & (item >= 0))

    def deduplicate_items(df: DataFrame) -> DataFrame:
        return df.groupBy("session_id", item).agg(F.min("ts").alias("resumed_at"))

    block = -floor(item / _ITEMS_PER_BLOCK)
    first_missing = coalesce(col("item_before") + 1, lit(0))
    return (
        deduplicate_with_lead(
            items_df,
            ["session_id"],
            block,
            [item.desc()],
            deduplicate_items,
            item_before=item,
        )
        .filter(first_missing < item)
        .select(
            "session_id",
            first_missing.alias("first_missing"),
            (item - 1).alias("last_missing"),
            (item - first_missing).cast("bigint").alias("missing_items"),
            "resumed_at",
        )
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts, skew and max string size for every staging column."""
    staging_dfs = {
        STAGING_EVENTS: inputs.activity_log(spark, data_dir),
        STAGING_SONGS: inputs.song_catalog(spark, data_dir),
    }
    return labelled_union(
        "table_name", {t.name: profile(df, t) for t, df in staging_dfs.items()}
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records per day, to help size the lookback window for reloads."""
    return delivery_delay_stats(inputs.activity_log(spark, data_dir))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log records from gaps in each session's item sequence."""
    return item_gaps(inputs.activity_log(spark, data_dir))
