"""Deduplication and new-row detection that minimize shuffle size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr, lit


def digest(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash to replace `columns` that are only needed for equality checks.

    A collision (probability 1 in 2^64) merges two rows only if all their other columns are equal.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    return expr(
        f"xxhash64({', '.join(f'`{name}` IS NULL, `{name}`' for name in columns)})"
    )


def digest_columns(
    df: DataFrame, keep_cols: Iterable[str], output_col: str
) -> DataFrame:
    """Replace all columns except `keep_cols` with their `digest`, named `output_col`."""
    hash_cols = sorted(set(df.columns) - set(keep_cols))
    return (
        df.withColumn(output_col, digest(hash_cols)).drop(*hash_cols)
        if hash_cols
        else df
    )


def unseen(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe equality.

    A single aggregation replaces a distinct and an anti-join. Duplicates are combined map-side
    before the shuffle, and no sort is needed.
    """
    flagged = existing.select(*df.columns, lit(True).alias("_stored"))
    combined = df.unionByName(flagged, allowMissingColumns=True)
    deduplicated = combined.groupBy(df.columns).agg(bool_or("_stored").alias("_stored"))
    return deduplicated.filter("_stored IS NULL").drop("_stored")
