"""NOT NULL constraints and surrogate keys, which Parquet tables do not provide natively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
)

from playmart.spec import Table


def filter_complete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows that are non-null in every required column of `table`."""
    return df.filter(_required_not_null_sql(table))


def filter_incomplete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in `null_columns`."""
    incomplete = df.filter(f"NOT ({_required_not_null_sql(table)})")
    return incomplete.withColumn("null_columns", null_columns(table))


def null_columns(table: Table) -> Column:
    """Return the comma-separated names of required columns that are null, or null if none are."""
    names = (
        expr(f"IF(`{name}` IS NULL, '{name}', NULL)") for name in table.required_columns
    )
    return nullif(concat_ws(",", *names), lit(""))


def with_identity(df: DataFrame, id_col: str, last_id: int = 0) -> DataFrame:
    """Prepend a column of unique ids greater than `last_id`, without a shuffle.

    Ids have gaps and are stable only once written. Each task uses its own id range, so ids stay
    unique across task retries. Supports up to 2^30 write tasks over the lifetime of a table.
    """
    return df.select((monotonically_increasing_id() + (last_id + 1)).alias(id_col), "*")


def _required_not_null_sql(table: Table) -> str:
    # Plain null checks allow predicate pushdown and let the optimizer rewrite outer joins as inner.
    return (
        " AND ".join(f"`{name}` IS NOT NULL" for name in table.required_columns)
        or "true"
    )
