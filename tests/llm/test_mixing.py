from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from playmart.llm.mixing import (
    mix_sources,
    weights_by_source,
    permute_index,
    round_robin_weights,
)
from playmart.llm.queries import source_mix
from tests.llm.support import prose, read_table, with_conflicting_columns, split_words
from tests.support import data_folder, collect_sorted_rows, create_df

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped_sources := sizes.keys() - capped.keys():
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
    return capped


def assert_on_target(usage: list[tuple], rows: list[tuple]) -> None:
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    sources = sorted(set(source_by_doc.values()), key=lambda name: (name is None, name))
    sizes = dict.fromkeys(sources, 0)
    sampled_by_source = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}, 1.5, 2
    )
    assert Counter(row[:2] for row in usage) == Counter(
        (key, len(split_words(text))) for key, text, _ in rows
    )
    for doc_id, doc_size, source_size, target, num_sampled in usage:
        source = source_by_doc[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        epochs = target / (source_size or 1)
        assert (
            math.floor(epochs) * doc_size <= num_sampled <= math.ceil(epochs) * doc_size
        )
        sampled_by_source[source] += num_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 1
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(f"{n}.{position}" for position in range(rng.randint(1, 90))),
            rng.choice("aaabbcd"),
        )
        for n in range(400)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_returns_each_index_once(spark, size):
    permuted_df = spark.range(size).select(
        *(permute_index(col("id"), lit(size), lit(key)) for key in (1, 2))
    )
    first, second = zip(*permuted_df.collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a == b for a, b in zip(first, second)) < 8


def test_meets_source_targets_with_edge_case_rows(unusual_spark, corpus):
    rows = corpus + [
        (500, None, "a"),
        (501, " \n", "wordless"),
        (502, prose(0, 50_000), "b"),
    ]
    rows += [
        (503, "x y z", None),
        (504, prose(1, 70), "é"),
        (504, prose(1, 70), "é"),
        (None, "a b", "Z"),
    ]
    docs_df = with_conflicting_columns(create_df(unusual_spark, SCHEMA, rows))
    mixture = mix_sources(
        docs_df, round_robin_weights([5, 2, 1]), 1.5, block_words=32, shard_blocks=50
    )
    usage = collect_sorted_rows(mixture.usage())
    texts_df = mixture.texts()
    assert_on_target(usage, rows)

    assert texts_df.dtypes == docs_df.dtypes
    word_count_diffs = Counter()
    for doc_id, *_, num_sampled in usage:
        word_count_diffs[doc_id] += num_sampled
    for doc_id, text in collect_sorted_rows(texts_df.select("doc_id", "text")):
        word_count_diffs[doc_id] -= len(split_words(text))
    assert not any(word_count_diffs.values())


def test_shards_have_equal_size_and_follow_source_weights(spark, corpus):
    weights = weights_by_source({"a": 1, "b": 3})
    mixture = mix_sources(
        create_df(spark, SCHEMA, corpus), weights, 0.5, block_words=4, shard_blocks=400
    )
    blocks_by_shard = defaultdict(list)
    for shard, slot, source_no, num_words in collect_sorted_rows(
        mixture.pieces.groupBy("shard", "slot", "source_no").sum("length")
    ):
        blocks_by_shard[shard].append((slot, source_no, num_words))
    assert (
        sum(
            num_words != 4
            for blocks in blocks_by_shard.values()
            for *_, num_words in blocks
        )
        <= 3
    )
    full_shards = [blocks_by_shard[shard] for shard in range(len(blocks_by_shard) - 1)]
    assert all(
        sorted(slot for slot, *_ in blocks) == list(range(400))
        for blocks in full_shards
    )
    source_b_counts = [
        sum(source_no == 1 for _, source_no, _ in blocks) for blocks in full_shards
    ]
    assert len(set(source_b_counts)) > 1 and all(
        abs(count - 300) < 40 for count in source_b_counts
    )


def test_epoch_samples_without_replacement_and_is_deterministic_per_seed(
    spark, unusual_spark, corpus
):
    def sample_words(session, rows: list[tuple], seed: int) -> list[str]:
        mixture = mix_sources(
            create_df(session, SCHEMA, rows), lit(1), 0.4, block_words=16, seed=seed
        )
        return sorted(
            word
            for (text,) in collect_sorted_rows(mixture.texts().select("text"))
            for word in text.split()
        )

    sample = sample_words(spark, corpus, 0)
    assert len(set(sample)) == len(sample)
    assert (
        sample
        == sample_words(unusual_spark, corpus[::-1], 0)
        != sample_words(spark, corpus, 1)
    )


def test_texts_are_shuffled_only_once(unusual_spark, corpus, capsys):
    mix_sources(create_df(unusual_spark, SCHEMA, corpus), lit(1)).texts().explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_empty_input_returns_no_rows(spark):
    mixture = mix_sources(create_df(spark, SCHEMA, []), lit(1))
    assert (
        collect_sorted_rows(mixture.usage())
        == collect_sorted_rows(mixture.texts())
        == []
    )


def test_query_meets_source_targets(spark):
    data_dir = data_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(data_dir, "documents")
    ]
    assert_on_target(collect_sorted_rows(source_mix(spark, data_dir)), rows)
