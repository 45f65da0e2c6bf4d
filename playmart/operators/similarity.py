"""Jaccard similarity self-join that avoids an all-pairs comparison. Reported values are exact.

Prefix filtering orders items by ascending frequency. Sufficiently similar sets must share items
early in that order, so sets are joined only on their rarer items and very common items generate no
candidates. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
When a few false negatives are acceptable, sets are joined on MinHash LSH bands instead. A band
match requires several shared items, so chance collisions are much rarer. A small bitmap per set
then prunes most false positives before any shuffle; see Sandes et al., "Bitmap Filter" (2020).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import (
    hot_keys_from_counts,
    fits_broadcast,
    hot_keys,
    lookup,
)
from playmart.operators.sequences import with_running_aggregates
from playmart.operators.sieve import Sieve
from playmart.sources.scratch import materialize

ITEMS_PER_CHUNK = 4_096

_BAND_ROWS = 3
_BITMAP_WORDS = 4
_PAIR_COLUMNS = ["small", "small_size", "large", "large_size"]


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    chunk: int = ITEMS_PER_CHUNK,
    miss_probability: float = 0.0,
) -> DataFrame:
    """Find pairs of sets with at least `min_size` items whose Jaccard similarity meets `threshold`.

    `members` has `set_id` and `item` columns; duplicates are ignored. The result has `set_id`, a
    greater `other_set_id`, the `shared` item count and `similarity`. A pair at the threshold is
    missed with probability at most `miss_probability`. Sets with more than `chunk` items are
    processed in chunks.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not {threshold}"
        )
    ranked = _rank_items_by_frequency(members, min_size, chunk)
    if miss_probability:
        pairs = _prune_candidates(
            _join_on_bands(ranked, threshold, miss_probability), threshold
        )
        pairs = pairs.select(_PAIR_COLUMNS).distinct()
    else:
        pairs = _prefix_candidates(ranked, threshold)
    similarity = col("shared") / expr("small_size + large_size - shared")
    encoded_members = ranked.selectExpr("set_id", "size", "number AS item")
    return (
        count_shared(materialize(pairs), encoded_members, chunk)
        .filter(_meets_threshold_sql("shared", "small_size + large_size", threshold))
        .select(
            least("small", "large").alias("set_id"),
            greatest("small", "large").alias("other_set_id"),
            "shared",
            similarity.alias("similarity"),
        )
    )


def bitmap(column: str) -> Column:
    """Aggregate `column` into a bitmap by hashing each value to one bit."""
    word_index = f"pmod(hash({column}), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({column}) & 63))"
    words = (
        f"bit_or(IF({word_index} = {n}, {bit_mask}, 0)) AS word{n}"
        for n in range(_BITMAP_WORDS)
    )
    return struct(*map(expr, words))


def max_overlap_sql(size_sum: str, bits: str, other_bits: str) -> str:
    """Return SQL for an overlap upper bound: each differing bit implies an unshared value."""
    words = (
        f"bit_count({bits}.word{n} ^ {other_bits}.word{n})"
        for n in range(_BITMAP_WORDS)
    )
    return f"(({size_sum} - ({' + '.join(words)})) div 2)"


def may_overlap_sql(bits: str, other_bits: str) -> str:
    """Return a SQL predicate that is false when two bitmaps prove their sets are disjoint."""
    words = (f"({bits}.word{n} & {other_bits}.word{n})" for n in range(_BITMAP_WORDS))
    return f"(({' | '.join(words)}) <> 0)"


def count_shared(
    pairs: DataFrame, members: DataFrame, chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Add the intersection size of each (`small`, `large`) pair as `shared`.

    Each row of `members` must include the `size` of its set.
    """
    chunk_id = pmod(xxhash64("item"), ceil(col("size") / chunk))
    chunks = members.groupBy("set_id", chunk_id).agg(
        collect_list("item").alias("items")
    )
    chunks = materialize(chunks.select("set_id", "items"))
    joined = pairs
    for side in ("small", "large"):
        hot_sets = {} if fits_broadcast(chunks) else hot_keys(pairs, [side])
        joined = lookup(
            joined, chunks.toDF(side, f"{side}_items"), [side], hot=hot_sets
        )
    overlap = size(array_intersect("small_items", "large_items"))
    return joined.groupBy(pairs.columns).agg(F.sum(overlap).alias("shared"))


def _rank_items_by_frequency(
    members: DataFrame, min_size: int, chunk: int
) -> DataFrame:
    """Rank each set's items by ascending frequency and add the set's `size` and bitmap (`bits`).

    `rest` counts the items ranked after the current one. `number` is a surrogate key that replaces
    the item when entire sets are shuffled.
    """
    distinct = materialize(members.select("set_id", "item").distinct())
    sizes = distinct.groupBy("set_id").agg(
        count("*").alias("size"), bitmap("item").alias("bits")
    )
    frequencies = distinct.groupBy("item").agg(count("*").alias("sets"))
    frequencies = materialize(
        frequencies.withColumn("number", monotonically_increasing_id())
    )
    hot_items = hot_keys_from_counts(frequencies, ["item"], col("sets"))
    with_sizes = lookup(distinct, sizes.filter(col("size") >= min_size), ["set_id"])

    tiebreaker = xxhash64("item")
    block = when(col("size") > chunk, struct("sets", shiftright(tiebreaker, 58)))
    ranked = with_running_aggregates(
        lookup(with_sizes, frequencies, ["item"], hot=hot_items),
        ["set_id"],
        block,
        ["sets", tiebreaker, "item"],
        position=(F.sum, lit(1)),
    )
    suffix_length = (col("size") - col("position")).alias("rest")
    return materialize(
        ranked.select("set_id", "size", suffix_length, "bits", "item", "number")
    )


def _meets_threshold_sql(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Return an integer-only SQL predicate for whether `overlap` meets the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _meetings(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Join `small` and `large` on `key` to generate candidate pairs, salting hot keys."""

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        renames = {column: f"{side}_{column}" for column in ("size", "rest", "bits")}
        return df.withColumnsRenamed({"set_id": side, **renames})

    return lookup(
        prefix_columns(large, "large"),
        prefix_columns(small, "small"),
        [key],
        rows_per_salt=500,
    )


def _prune_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the pairs ordered smaller set first that pass the length and bitmap filters."""
    numerator, denominator = threshold.as_integer_ratio()
    size_sum = "small_size + large_size"
    return (
        candidates.filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(f"small_size * {denominator} >= large_size * {numerator}")
        .filter(
            _meets_threshold_sql(
                max_overlap_sql(size_sum, "small_bits", "large_bits"),
                size_sum,
                threshold,
            )
        )
    )


def _join_on_prefixes(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    small = ranked.filter(_meets_threshold_sql("rest + 2", "2 * size", threshold))
    return _meetings(
        small,
        ranked.filter(f"(rest + 2) * {denominator} >= size * {numerator}"),
        "item",
    )


def _prefix_candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering.

    Both sets must have enough items left after their first two shared items to meet the threshold.
    """
    size_sum = "small_size + large_size"
    return (
        _prune_candidates(_join_on_prefixes(ranked, threshold), threshold)
        .filter(
            _meets_threshold_sql(
                "least(small_rest, large_rest) + 2", size_sum, threshold
            )
        )
        .groupBy(_PAIR_COLUMNS)
        .count()
        .filter(f"count >= 2 OR {_meets_threshold_sql('1', size_sum, threshold)}")
        .drop("count")
    )


def _join_on_bands(
    ranked: DataFrame, threshold: Fraction, miss_probability: float
) -> DataFrame:
    """Join sets on MinHash bands that include at least one rare item of the smaller set.

    Bands made up only of common items would match nearly every pair. Common items make up at most
    half of a set's required overlap, so skipping those bands lowers the match probability by a
    small, known amount.
    """
    band_match_probability = threshold**_BAND_ROWS * (1 - 0.5**_BAND_ROWS)
    num_bands = math.ceil(
        math.log(miss_probability) / math.log(1 - band_match_probability)
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_rare = (
        f"int((rest + 1) * {numerator + denominator} > size * {numerator}) AS is_rare"
    )
    hashed = ranked.selectExpr(
        "set_id", "size", "bits.*", is_rare, "xxhash64(item) AS hashed"
    )
    # The lowest bit of each MinHash value flags whether its item is rare.
    minhashes = [
        F.min(expr(f"xxhash64(hashed, band * {_BAND_ROWS} + {row}) & -2 | is_rare"))
        for row in range(_BAND_ROWS)
    ]
    bitmap_cols = ranked.select("bits.*").columns
    num_partitions = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute_bands(items: DataFrame) -> DataFrame:
        return (
            items.withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
            .groupBy("set_id", "size", *bitmap_cols, "band")
            .agg(
                xxhash64(
                    "band", *(shiftright(minhash, 1) for minhash in minhashes)
                ).alias("bucket"),
                sum(minhash.bitwiseAND(1) for minhash in minhashes).alias("rare"),
            )
            .select(
                "set_id", "size", struct(*bitmap_cols).alias("bits"), "bucket", "rare"
            )
        )

    # A set that fits in one partition needs no further shuffle to compute its bands.
    is_small = col("size") <= ITEMS_PER_CHUNK
    chunk_id = pmod("hashed", ceil(col("size") / ITEMS_PER_CHUNK))
    small_set_bands = compute_bands(
        hashed.filter(is_small).repartition(num_partitions, "set_id")
    )
    large_set_bands = compute_bands(
        hashed.filter(~is_small).repartition(num_partitions, "set_id", chunk_id)
    )
    banded = materialize(small_set_bands.union(large_set_bands))

    # Most buckets hold a single set. Find them without the bitmaps and exclude them from the join.
    buckets = banded.groupBy("bucket").agg(
        expr("count(*) > 1 AND bool_or(rare > 0) AS meets")
    )
    shared_buckets = materialize(
        buckets.filter("meets").select("bucket"), small_tasks=True
    )
    banded = Sieve(shared_buckets, col("bucket")).suspects(banded, col("bucket"))
    return _meetings(
        banded.filter("rare > 0").drop("rare"), banded.drop("rare"), "bucket"
    )
