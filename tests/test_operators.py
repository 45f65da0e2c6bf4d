"""Compare the skew-safe operators with plain Spark and brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, product
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lead, lit, spark_partition_id

from playmart.operators import cooccurrence, joins, similarity
from playmart.operators.cooccurrence import top_similar_items
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup, split_by_hot_keys
from playmart.operators.ranking import exact_medians, rank_all, top_rows
from playmart.operators.repeats import digest, unseen
from playmart.operators.sequences import (
    deduplicate_with_lead,
    asof_join,
    with_lead,
    with_running_aggregates,
)
from playmart.operators.similarity import find_similar_sets
from tests.support import assert_rows, at, collect_sorted_rows, settings, create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def skewed_rows(count: int) -> list[tuple]:
    """Generate `(key, position, amount)` rows, about half of which have key 0."""
    rng = random.Random(count)
    keys = [0] * 12 + [None, *range(1, 12)]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-3, 9)])) for n in range(count)
    ]


def random_sets(count: int, items: int) -> dict[int, set[int]]:
    """Generate sets of widely varying sizes, including duplicates and one set of all items."""
    rng = random.Random(items)
    weights = [1 / (item + 1) for item in range(items)]
    sizes = (rng.randint(1, 14) for _ in range(count))
    sets = [set(rng.choices(range(items), weights, k=size)) for size in sizes]
    return dict(enumerate([*sets, *sets[:3], set(range(items))]))


def create_set_members_df(spark, sets: dict[int, set[int]]):
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_df(spark, "set_id int, item int", members + members[:20])


@pytest.fixture(scope="module")
def skewed(unusual_spark):
    return create_df(
        unusual_spark, "key int, position int, amount int", skewed_rows(2000)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(unusual_spark, skewed, how):
    names = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")]
    lookup_df = create_df(unusual_spark, "key int, name string", names)
    actual = lookup(skewed, lookup_df, ["key"], how, rows_per_salt=50)
    assert_rows(actual, collect_sorted_rows(skewed.join(lookup_df, "key", how)))


@pytest.mark.parametrize("other_column", ["id", "'copy'"])
def test_salted_lookup_spreads_hot_key_across_partitions(unusual_spark, other_column):
    df = unusual_spark.range(0, 4000, 1, 50).selectExpr(
        "IF(id < 2000, 0, id) key", other_column
    )
    with settings(unusual_spark, NO_COALESCE_CONF):
        joined = lookup(
            df, unusual_spark.range(4000).toDF("key"), ["key"], rows_per_salt=30
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_salted_partitioning_is_stable_under_float_rounding(unusual_spark, skewed):
    lookup_df = create_df(unusual_spark, "key int", [(0,)])

    def get_partition_assignments(total: float) -> list[tuple]:
        joined = lookup(
            skewed.withColumn("total", lit(total)), lookup_df, ["key"], rows_per_salt=30
        )
        return collect_sorted_rows(joined.select("position", spark_partition_id()))

    with settings(unusual_spark, NO_COALESCE_CONF):
        assert get_partition_assignments(0.1 + 0.2 + 0.3) == get_partition_assignments(
            0.3 + 0.2 + 0.1
        )


def test_blockwise_windows_match_single_window(skewed):
    block = floor(col("position") / 50)
    window = Window.partitionBy("key").orderBy("position")
    lead_df = with_lead(skewed, ["key"], block, ["position"], after="amount")
    assert_rows(
        lead_df,
        collect_sorted_rows(skewed.withColumn("after", lead("amount").over(window))),
    )

    amount = col("amount")
    aggregates = {"total": (F.sum, amount), "highest": (F.max, amount)}
    running_df = with_running_aggregates(
        skewed, ["key"], block, ["position"], **aggregates
    )
    expected_df = skewed.select(
        "*", F.sum(amount).over(window), F.max(amount).over(window)
    )
    assert_rows(running_df, collect_sorted_rows(expected_df))


def test_deduplicate_with_lead_orders_hot_and_regular_keys_consistently(
    skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    duplicated_df = skewed.union(skewed)
    assert_rows(
        split_by_hot_keys(duplicated_df, ["key"])[1].select("key").distinct(), [(0,)]
    )

    block = floor(col("position") / 50)
    window = Window.partitionBy("key").orderBy("position")
    lead_df = deduplicate_with_lead(
        duplicated_df, ["key"], block, ["position"], after="amount"
    )
    assert_rows(
        lead_df,
        collect_sorted_rows(skewed.withColumn("after", lead("amount").over(window))),
    )


def test_asof_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(1)
    tolerance = timedelta(minutes=10)
    left_rows = [(rng.randrange(2), at(minutes=rng.randrange(400))) for _ in range(150)]
    right_rows = [
        (rng.randrange(2), at(minutes=rng.randrange(400)), n) for n in range(70)
    ]
    expected = []
    for key, ts in left_rows:
        if candidates := [
            (t, n) for k, t, n in right_rows if k == key and ts - tolerance <= t <= ts
        ]:
            expected.append((key, ts, *max(candidates)))

    schema = "key int, ts timestamp_ntz"
    left_df = create_df(spark, schema, left_rows)
    right_df = create_df(spark, f"{schema}, n int", right_rows)
    actual = asof_join(left_df, right_df, ["key"], "ts", tolerance, "latest")
    assert_rows(
        actual.selectExpr("key", "ts", "latest.ts AS since", "latest.n"), expected
    )


def test_ranks_and_running_totals_continue_across_partitions(unusual_spark, skewed):
    ordered = sorted(
        ((a or 0, n) for _, n, a in skewed_rows(2000)), key=lambda r: (-r[0], r[1])
    )
    totals = list(accumulate(amount for amount, _ in ordered))
    df = skewed.select("amount", "position").fillna(0)
    order = [desc("amount"), "position"]
    with settings(unusual_spark, NO_COALESCE_CONF):
        expected = [
            (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(ordered)
        ]
        assert_rows(rank_all(df, order, "amount"), expected)
        assert_rows(top_rows(df, order, 7), [row[:3] for row in expected[:7]])


def test_medians_are_exact(skewed):
    groups = defaultdict(list)
    for key, position, amount in skewed_rows(2000):
        if key is not None and amount is not None:
            groups[key].append(position * amount)
    values = skewed.filter("key IS NOT NULL").withColumn(
        "value", expr("position * amount")
    )
    actual = exact_medians(values, ["key"], "value", floor(col("value") / 100))
    assert_rows(actual, [(key, float(median(group))) for key, group in groups.items()])


def test_digest_distinguishes_values_by_column_position(spark):
    pairs = list(product([None, "", "a", "aa"], repeat=2))
    digests = create_df(spark, "x string, y string", pairs).select(digest(["x", "y"]))
    assert digests.distinct().count() == len(pairs)


def test_unseen_rows_are_distinct_and_nulls_compare_equal(spark):
    incoming_df = create_df(
        spark, "x int, y int", [(1, None), (1, 2), (1, 2), (None, None)]
    )
    existing_df = create_df(spark, "x int, y int", [(1, None), (1, None), (5, 5)])
    assert_rows(unseen(incoming_df, existing_df), [(1, 2), (None, None)])


def top_three_by_brute_force(sets: dict[int, set], min_shared: int) -> list[tuple]:
    set_ids_by_item = {
        item: {s for s, items in sets.items() if item in items}
        for item in set().union(*sets.values())
    }
    expected = []
    for item, set_ids in set_ids_by_item.items():
        candidates = [
            (
                -len(set_ids & other_ids) / len(set_ids | other_ids),
                -len(set_ids & other_ids),
                partner,
            )
            for partner, other_ids in set_ids_by_item.items()
            if partner != item and len(set_ids & other_ids) >= min_shared
        ]
        for rank, (neg_jaccard, neg_shared, partner) in enumerate(
            sorted(candidates)[:3], 1
        ):
            expected.append((item, partner, -neg_shared, -neg_jaccard, rank))
    return expected


@pytest.mark.parametrize(("narrow", "min_shared"), [(1000, 2), (6, 2), (6, 1)])
def test_top_similar_items_are_exact_for_any_set_size_threshold(
    spark, narrow, min_shared
):
    sets = random_sets(60, items=40)
    actual = top_similar_items(
        create_set_members_df(spark, sets), 3, min_shared, narrow
    )
    assert_rows(actual, top_three_by_brute_force(sets, min_shared))


def test_top_similar_items_prunes_candidates_from_large_overlapping_sets(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(0), []
    sets = {set_id: set(rng.sample(range(600), 300)) for set_id in range(30)}

    def spy_count_shared(pairs, members):
        pair_counts.append(pairs.count())
        return similarity.count_shared(pairs, members)

    monkeypatch.setattr(cooccurrence, "count_shared", spy_count_shared)
    assert_rows(
        top_similar_items(create_set_members_df(spark, sets), 3, 2),
        top_three_by_brute_force(sets, 2),
    )
    assert sum(pair_counts) < 0.02 * sum(len(items) ** 2 for items in sets.values())


def test_lsh_banding_has_high_recall_with_fewer_candidates_than_prefix_join(spark):
    rng, threshold = random.Random(0), Fraction(3, 10)
    sets = {
        set_id: {0, 1, *rng.sample(range(2, 400), 20)} for set_id in range(0, 1200, 2)
    }
    sets |= {
        n + 1: {*sorted(items)[:11], *rng.sample(range(400), 11)}
        for n, items in sets.items()
    }
    expected = {
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(sets.items()), 2)
        if 10 * len(left & right) >= 3 * len(left | right)
    }
    actual = set(
        collect_sorted_rows(
            find_similar_sets(
                create_set_members_df(spark, sets), threshold, miss_probability=0.01
            )
        )
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 500

    ranked = similarity._rank_items_by_frequency(
        create_set_members_df(spark, sets), 1, 100
    )
    band_pair_count = (
        similarity._join_on_bands(ranked, threshold, 0.01)
        .filter("small <> large")
        .count()
    )
    assert (
        band_pair_count < 0.2 * similarity._join_on_prefixes(ranked, threshold).count()
    )


@pytest.mark.parametrize(
    ("threshold", "chunk"), [(Fraction(3, 10), 1000), (Fraction(1, 2), 4)]
)
def test_similarity_join_matches_brute_force(spark, threshold, chunk):
    sets = random_sets(80, items=25)
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert_rows(
        find_similar_sets(create_set_members_df(spark, sets), threshold, chunk=chunk),
        expected,
    )


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(("max_edits", "few"), [(1, 0), (2, 0), (2, 60)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, few):
    rng = random.Random(max_edits)

    def generate_words() -> set[tuple[int, str]]:
        texts = ("".join(rng.choices("aé😀", k=rng.randrange(9))) for _ in range(200))
        return {(rng.choice([0, 0, 0, 1]), text) for text in texts}

    left_rows = generate_words()
    right_rows = generate_words()
    expected = [
        (key, left, right, edits)
        for (key, left), (other_key, right) in product(left_rows, right_rows)
        if key == other_key and (edits := edit_distance(left, right)) <= max_edits
    ]
    left_df = create_df(spark, "key int, text string", left_rows)
    right_df = create_df(spark, "key int, meant string", right_rows)
    assert_rows(
        edit_distance_join(left_df, "text", right_df, "meant", ["key"], max_edits, few),
        expected,
    )
