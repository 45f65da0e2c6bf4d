"""Selective joins where few rows of a large table match, such as duplicate lookups.

A fixed-size Bloom filter removes most unmatched rows before the shuffle. It is only an
optimization: if the filter is saturated, more rows are shuffled but the result is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from playmart.operators.joins import (
    ROWS_PER_SALT,
    HotKeys,
    hot_keys_from_counts,
    fits_broadcast,
    lookup,
)
from playmart.session import estimated_bytes
from playmart.sources.scratch import MaterializationScope

# Maximum number of 64-bit words in the Bloom filter table, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 18

# A table of this size has enough keys to saturate the filter.
_BLOOM_MAX_TABLE_BYTES = 1 << 30


def bloom_semi_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows matching a materialized `table` on `keys`, plus false positives, with no shuffle."""
    return (
        _apply_bloom_filter(rows, table, keys, "left_semi")
        if _should_use_bloom_filter(table)
        else rows
    )


def bloom_anti_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `bloom_semi_filter` excludes."""
    return (
        _apply_bloom_filter(rows, table, keys, "left_anti")
        if _should_use_bloom_filter(table)
        else rows.limit(0)
    )


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a materialized `table` on `keys` of matching types, salting `hot` left keys.

    `how` is `inner`, `left_semi`, `left` or `left_anti`. The last two may scan `rows` twice.
    """
    joined = lookup(
        bloom_semi_filter(rows, table, keys), table, keys, how, hot=hot or {}
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        bloom_anti_filter(rows, table, keys), allowMissingColumns=True
    )


def _should_use_bloom_filter(table: DataFrame) -> bool:
    return not fits_broadcast(table) and estimated_bytes(table) < _BLOOM_MAX_TABLE_BYTES


def _apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join `rows` to the table's Bloom filter. A key sets three bits in one word."""
    key_hash = xxhash64(*keys)
    word_idx = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), _bit_index(key_hash, shift))
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = table.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def _bit_index(key_hash: Column, shift: int) -> Column:
    return shiftright(key_hash, shift).bitwiseAND(63).cast("int")


def repeated(
    scope: MaterializationScope,
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    having: str = "group_size > 1",
) -> DataFrame:
    """Return rows with duplicate `keys`, adding `group_size` and the group's `aggregates`.

    Groups are aggregated map-side and materialized in `scope`. Their sizes identify the hot keys
    to salt when joining back, so groups can be arbitrarily large. `rows` is scanned twice.
    """
    group_stats = rows.groupBy(*keys).agg(count("*").alias("group_size"), *aggregates)
    groups, (max_size,) = scope.store_and_measure(
        group_stats.filter(having), F.max("group_size")
    )
    has_hot_keys = (max_size or 0) > ROWS_PER_SALT
    hot_keys = (
        hot_keys_from_counts(groups, keys, col("group_size")) if has_hot_keys else {}
    )
    return sparse_join(rows, groups, keys, hot=hot_keys)
