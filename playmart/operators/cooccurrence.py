"""Exact top-k item similarity based on co-occurrence in sets of any size.

Pairs are counted directly only in narrow sets, where the number of pairs per item is bounded.
Wide sets are never exploded into all pairs. The narrow pairs and a few seed pairs give a lower
bound (`floor`) on each item's k-th highest similarity. Prefix, position and bitmap filters then
prune pairs that cannot reach that bound through wide sets alone, and the rest are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from playmart.operators.joins import hot_keys_from_counts, fits_broadcast, lookup
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import with_running_aggregates
from playmart.operators.similarity import (
    bitmap,
    count_shared,
    may_overlap_sql,
    max_overlap_sql,
)
from playmart.sources.scratch import materialize

MAX_NARROW_SET_SIZE = 128

_PAIR_KEYS = ["item", "partner"]


def top_similar_items(
    members: DataFrame,
    k: int,
    min_shared: int = 1,
    max_narrow_size: int = MAX_NARROW_SET_SIZE,
) -> DataFrame:
    """Return the top `k` partners of each `item` by Jaccard `similarity`, ranked in `place`.

    `members` has `set_id` and `item` columns; duplicates are ignored. A `partner` must share at
    least `min_shared` sets. Ties are broken by higher `shared` count, then by smaller partner.
    """
    distinct_members = materialize(members.select("set_id", "item").distinct())
    set_counts = materialize(
        distinct_members.groupBy("item").agg(count("*").alias("sets"))
    )

    def select_top_partners(pairs: DataFrame) -> DataFrame:
        hot_items = (
            {}
            if fits_broadcast(set_counts)
            else hot_keys_from_counts(set_counts, ["item"], col("sets"))
        )
        frequent_pairs = lookup(
            pairs.filter(col("shared") >= min_shared),
            set_counts,
            ["item"],
            hot=hot_items,
        )
        with_counts = lookup(
            frequent_pairs,
            set_counts.toDF("partner", "partner_sets"),
            ["partner"],
            hot=hot_items,
        )
        scored = with_counts.selectExpr(
            *_PAIR_KEYS, "shared", f"{_jaccard_sql('shared')} AS similarity"
        )
        return top_per_group(
            scored, ["item"], [desc("similarity"), desc("shared"), "partner"], k
        )

    is_wide = col("count") > max_narrow_size
    wide_sets = materialize(
        distinct_members.groupBy("set_id")
        .count()
        .filter(is_wide)
        .toDF("set_id", "width")
    )
    if wide_sets.isEmpty():
        return select_top_partners(_count_narrow_pairs(distinct_members, min_shared))

    wide_members = _wide_set_members(
        lookup(distinct_members, wide_sets, ["set_id"]), set_counts, k
    )
    bitmaps = materialize(wide_members.filter("position = 1").select("item", "bits"))
    narrow_members = lookup(
        lookup(distinct_members, wide_sets, ["set_id"], "left_anti"),
        bitmaps,
        ["item"],
        "left",
    )
    pairs = _count_narrow_pairs(
        narrow_members, min_shared, may_gain=may_overlap_sql("own.bits", "other.bits")
    )
    known_pairs = materialize(
        _add_wide_set_overlap(
            pairs.union(_seed_candidate_pairs(wide_members, k)), wide_members
        )
    )
    lower_bounds = (
        select_top_partners(known_pairs)
        .filter(col("place") == k)
        .selectExpr("item", "similarity AS floor")
    )
    candidates = _wide_candidate_pairs(
        wide_members, materialize(lower_bounds), min_shared
    ).join(known_pairs, _PAIR_KEYS, "left_anti")
    return select_top_partners(
        known_pairs.union(
            _add_wide_set_overlap(candidates.withColumn("shared", lit(0)), wide_members)
        )
    )


def _jaccard_sql(overlap_sql: str) -> str:
    return f"{overlap_sql} / (sets + partner_sets - {overlap_sql})"


def _count_narrow_pairs(
    members: DataFrame, min_shared: int, may_gain: str = "false"
) -> DataFrame:
    """Count the `shared` sets of each pair, aggregating in one direction and then mirroring.

    Most pairs share fewer than `min_shared` sets. These are dropped unless `may_gain`, a SQL
    predicate on the `own` and `other` members, indicates that wide sets could raise their count.
    """
    member = struct("item", *members.drop("set_id", "item").columns)
    return (
        members.groupBy("set_id")
        .agg(sort_array(collect_list(member)).alias("items"))
        .selectExpr("items", "posexplode(items) AS (position, own)")
        .selectExpr("own", "explode(slice(items, 1, position)) AS other")
        .selectExpr(
            "own.item AS item", "other.item AS partner", f"{may_gain} AS may_gain"
        )
        .groupBy(*_PAIR_KEYS, "may_gain")
        .count()
        .filter(f"count >= {min_shared} OR may_gain")
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)",
            "count AS shared",
        )
    )


def _wide_set_members(members: DataFrame, set_counts: DataFrame, k: int) -> DataFrame:
    """Annotate wide-set members with the statistics used for candidate pruning.

    `size` is the item's number of wide sets, `bits` is their bitmap, and `rest` is the number
    that follow the current set in prefix order.

    Among items in exactly the same wide sets, those in the fewest sets overall are the most
    similar to any other item. Only the first k + 1 are therefore `offered` as candidate partners;
    the extra one allows for a self-match.
    """
    # Two sums of 64-bit hashes fingerprint an item's sets without collecting them into an array.
    hash_sums = (
        F.sum(xxhash64(lit(seed), "set_id").cast("decimal(28,0)")) for seed in (1, 2)
    )
    item_stats = members.groupBy("item").agg(
        count("*").alias("size"),
        bitmap("set_id").alias("bits"),
        struct(*hash_sums).alias("class"),
    )
    profiles = materialize(item_stats.join(set_counts, "item"))
    representatives = top_per_group(profiles, ["class"], ["sets", "item"], k + 1)
    profiles = profiles.join(
        representatives.selectExpr("item", "true AS offered"), "item", "left"
    )

    tie_break = xxhash64("set_id")
    block = struct("width", shiftright(tie_break, 60))
    order = [tie_break, "set_id"]
    ordered = materialize(
        with_running_aggregates(
            members, ["item"], block, order, position=(F.sum, lit(1))
        )
    )
    with_profiles = lookup(ordered, profiles.drop("class"), ["item"])
    return materialize(with_profiles.withColumn("rest", expr("size - position")))


def _seed_candidate_pairs(wide_members: DataFrame, k: int) -> DataFrame:
    """Pair each wide set's items with its k + 1 members with the highest fraction of wide sets."""
    seed_partners = top_per_group(
        wide_members, ["set_id"], [expr("sets / size"), desc("size"), "item"], k + 1
    )
    pairs = lookup(
        wide_members,
        materialize(seed_partners.selectExpr("set_id", "item AS partner")),
        ["set_id"],
    )
    return pairs.filter("item <> partner").selectExpr(*_PAIR_KEYS, "0 AS shared")


def _wide_candidate_pairs(
    wide_members: DataFrame, lower_bounds: DataFrame, min_shared: int
) -> DataFrame:
    """Return pairs that may share enough wide sets to reach the item's lower bound (`floor`)."""
    with_bounds = lookup(wide_members, lower_bounds, ["item"], "left").fillna(
        {"floor": 0}
    )
    probes = materialize(
        with_bounds.filter(f"rest + 1 >= {min_shared} AND (rest + 1) / sets >= floor")
    )
    partner_cols = (
        f"{name} AS partner_{name}" for name in ("sets", "size", "rest", "bits")
    )
    partners = wide_members.filter(f"offered AND rest + 1 >= {min_shared}")
    partners = partners.selectExpr("set_id", "item AS partner", *partner_cols)
    bitmap_bound = max_overlap_sql("size + partner_size", "bits", "partner_bits")
    max_overlap = f"least(rest + 1, partner_rest + 1, {bitmap_bound})"
    is_candidate = f"item <> partner AND {max_overlap} >= {min_shared} AND {_jaccard_sql(max_overlap)} >= floor"
    pairs = lookup(probes, partners, ["set_id"], rows_per_salt=100)
    return pairs.filter(is_candidate).select(_PAIR_KEYS).distinct()


def _add_wide_set_overlap(pairs: DataFrame, wide_members: DataFrame) -> DataFrame:
    """Deduplicate pairs and add their wide-set overlap to the `shared` count."""
    pair_counts = materialize(
        pairs.groupBy(_PAIR_KEYS).agg(F.max("shared").alias("shared"))
    )
    sets_by_item = wide_members.selectExpr("item AS set_id", "set_id AS item", "size")
    overlaps = count_shared(
        pair_counts.select(_PAIR_KEYS).toDF("small", "large"), sets_by_item
    )
    return (
        pair_counts.union(overlaps)
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("shared").alias("shared"))
    )
