"""Join and split large DataFrames with skewed keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from playmart.session import estimated_bytes, create_small_dataframe

ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 10_000

# Maps the hash of each hot key to its row count.
HotKeys = Mapping[int, int]

_SAMPLED_ROWS_PER_HOT_KEY = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int = ROWS_PER_SALT
) -> HotKeys:
    """Estimate which keys have more than `threshold` rows by sampling the key columns.

    Hot keys only affect how work is partitioned, so estimation errors never change a result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return hot_keys_from_counts(key_counts, keys, col("count") / fraction, threshold)


def hot_keys_from_counts(
    key_counts: DataFrame,
    keys: Sequence[str],
    rows: Column,
    threshold: int = ROWS_PER_SALT,
) -> HotKeys:
    """Find hot keys in a DataFrame with one row per key, where `rows` gives the row count.

    At most `MAX_HOT_KEYS` are returned. Any other key has too small a share to cause a straggler.
    """
    sizes = key_counts.select(
        xxhash64(*keys).alias("key"), rows.cast("bigint").alias("size")
    )
    frequent_keys = sizes.filter(col("size") > threshold).orderBy(desc("size"), "key")
    return dict(frequent_keys.limit(MAX_HOT_KEYS).collect())


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_table`, salting hot keys to avoid skew.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Spark broadcasts a lookup table that is
    within the broadcast threshold. Otherwise each `hot` key is salted in proportion to its row
    count, and only those keys' lookup rows are replicated. If `hot` is not given, hot keys are
    detected eagerly so that each input appears in the plan only once. The result always equals
    that of a plain join. Filter `rows` first, because salting blocks predicate pushdown.
    """
    keys = list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(lookup_table):
        return rows.join(lookup_table, keys, how)
    if hot is None:
        hot = hot_keys(rows, keys, rows_per_salt)
    if not hot:
        return rows.join(lookup_table, keys, how)
    joined = _salted_join(
        rows, lookup_table, keys, how, hot, rows_per_salt, _stable_hash(rows)
    )
    return joined.drop("_salt")


def deduplicated_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join like `lookup`, then `deduplicate` within the join's partitions to save a shuffle.

    Hot keys are salted by hashing `salt_cols`, so duplicates must be equal in those columns.
    `deduplicate` must group by every column that it does not aggregate.
    """
    keys = list(keys)
    if not (hot := hot_keys(rows, keys, ROWS_PER_SALT)):
        return deduplicate(rows.join(lookup_table, keys, how))
    joined = _salted_join(
        rows, lookup_table, keys, how, hot, ROWS_PER_SALT, xxhash64(*salt_cols)
    )
    return deduplicate(joined).drop("_salt")


def _salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys,
    rows_per_salt: int,
    salt_hash: Column,
) -> DataFrame:
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = ceil(coalesce("_hot_rows", lit(1)) / rows_per_salt)
    num_salts = least(required_salts, lit(max_salts))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            _mark_hot_keys(df, hot, keys)
            .withColumn("_salts", num_salts)
            .drop("_hot_rows")
        )

    salted = with_salt_count(rows).withColumn("_salt", pmod(salt_hash, "_salts"))
    replicated = with_salt_count(lookup_table).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted.drop("_salts").join(replicated.drop("_salts"), [*keys, "_salt"], how)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(other.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose group fits in one task and those with a hot key."""
    marked = _mark_hot_keys(rows, hot_keys(rows, keys, ROWS_PER_SALT), keys)
    is_hot = col("_hot_rows").isNotNull()
    return marked.filter(~is_hot).drop("_hot_rows"), marked.filter(is_hot).drop(
        "_hot_rows"
    )


def _stable_hash(rows: DataFrame) -> Column:
    """Return a deterministic row hash, so that task retries cannot lose or duplicate rows.

    Floating-point and collection columns are excluded because sums and collected lists depend on
    input order. The partition id is included to spread out large numbers of identical rows.
    """
    stable_cols = (
        name
        for name, dtype in rows.dtypes
        if not re.search("float|double|array|map", dtype)
    )
    return xxhash64(spark_partition_id(), *stable_cols)


def _mark_hot_keys(rows: DataFrame, hot: HotKeys, keys: Sequence[str]) -> DataFrame:
    hot_key_counts = create_small_dataframe(
        rows.sparkSession, hot.items(), "_hot_key bigint, _hot_rows bigint"
    )
    condition = xxhash64(*keys) == col("_hot_key")
    return rows.join(broadcast(hot_key_counts), condition, "left").drop("_hot_key")
