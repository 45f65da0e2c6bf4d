from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playmart.llm.queries import document_shards
from playmart.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.support import (
    prose,
    read_table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, list_data_files, collect_sorted_rows

NUM_KEYS = 40_000


def moves(spark, old_weights: list[float], new_weights: list[float]) -> Counter:
    shards_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(col("id"), weights) for weights in (old_weights, new_weights))
    )
    return Counter(collect_sorted_rows(shards_df.toDF("before", "after")))


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = moves(spark, [1, 0, 2, 5], [1, 0, 2, 5])
    fractions = [counts[shard, shard] / NUM_KEYS for shard in range(4)]
    assert (
        fractions == pytest.approx([1 / 8, 0, 2 / 8, 5 / 8], abs=0.01)
        and not fractions[1]
    )


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(spark):
    reassigned_counts = {
        pair: n
        for pair, n in moves(spark, [1, 2, 3], [1, 2, 3, 2]).items()
        if len(set(pair)) > 1
    }
    assert {new_shard for _, new_shard in reassigned_counts} == {3}
    assert sum(reassigned_counts.values()) / NUM_KEYS == pytest.approx(1 / 4, abs=0.01)


def test_removing_shard_reassigns_only_its_rows(spark):
    assert set(moves(spark, [1, 1, 1], [1, 0, 1])) == {(0, 0), (2, 2), (1, 0), (1, 2)}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(
    spark, unusual_spark
):
    rows = [
        *((n, f"text {n}") for n in range(300)),
        (7, "text 7"),
        (None, None),
        (None, None),
    ]
    rows += [(-1, ""), (2**62, prose(0, 100_000))]
    assigned_dfs = [
        assign_shards(
            with_conflicting_columns(
                create_texts_df(session, rows).repartition(num_partitions)
            ),
            [1, 3],
            stripes=7,
        )
        for session, num_partitions in ((spark, 1), (unusual_spark, 5))
    ]
    assert_rows(
        assigned_dfs[0].select("doc_id", "text", "key"),
        [(*row, "own key") for row in rows],
    )
    assert_contiguous_slots(
        collect_sorted_rows(assigned_dfs[0].select("shard", "slot"))
    )
    assert_rows(assigned_dfs[1], collect_sorted_rows(assigned_dfs[0]))


def test_empty_input_has_no_shard_assignments(spark):
    assert_rows(assign_shards(create_texts_df(spark, []), [1, 1]), [])


def test_shard_files_contain_ordered_contiguous_slots(spark, tmp_path):
    assigned_df = assign_shards(spark.range(500).toDF("doc_id"), [1, 1])
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=100)
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns),
        collect_sorted_rows(assigned_df),
    )
    for path in list_data_files(str(tmp_path)):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert (
            slots == list(range(slots[0], slots[0] + len(slots)))
            and slots[0] % 100 == 0
        )


def test_document_shards_query_returns_metadata_and_shard_for_every_document(spark):
    folder = data_folder("sf0.01")
    result = document_shards(spark, folder).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table(folder, "documents")
    }
    expected_metadata = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(result.select(["doc_id", "size", "text_crc32"]), expected_metadata)
    assert_contiguous_slots(collect_sorted_rows(result.select(["shard", "slot"])))
    shard_pairs = collect_sorted_rows(result.select(["shard", "grown_shard"]))
    assert {shard for shard, _ in shard_pairs} == set(range(24))
    assert {new_shard for shard, new_shard in shard_pairs if new_shard != shard} == {24}
