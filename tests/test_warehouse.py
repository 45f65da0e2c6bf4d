"""Test warehouse guarantees: atomic writes, idempotent loads and no changes to unrelated data."""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path

import pytest

from playmart.sources import warehouse as storage
from playmart.sources.scratch import materialized, create_scratch_folder
from playmart.sources.warehouse import Warehouse
from playmart.spec import DayPartitioning, MonthPartitioning, Table, fields
from tests.support import (
    assert_rows,
    at,
    day,
    with_read_failure,
    list_data_files,
    create_df,
)

PLAIN = Table("plain", fields(id="bigint", ts="timestamp_ntz"), key="id")
MONTHLY = Table("monthly", PLAIN.fields, key="id", split=MonthPartitioning("ts"))
DAILY = Table("daily", PLAIN.fields, split=DayPartitioning("ts"))
NOTES = Table("notes", PLAIN.fields, owner=PLAIN)

ROWS = [(1, at(days=0)), (2, at(days=40)), (3, None)]


@pytest.fixture
def rows(spark):
    return create_df(spark, PLAIN.schema, ROWS)


@pytest.mark.parametrize("table", [PLAIN, MONTHLY, DAILY], ids=lambda table: table.name)
def test_create_overwrite_and_truncate_table(warehouse, rows, table):
    warehouse.create(table)
    assert (
        warehouse.stored_schema(table).simpleString()
        == "struct<id:bigint,ts:timestamp_ntz>"
    )
    assert warehouse.replace(table, rows) == 3
    warehouse.create(table)
    assert_rows(warehouse.read(table), ROWS)
    assert warehouse.replace(table, warehouse.read(table).filter("id = 2")) == 1
    assert_rows(warehouse.read(table), ROWS[1:2])
    assert warehouse.replace(table, rows.filter("false")) == 0
    assert warehouse.exists(table) and warehouse.read(table).isEmpty()


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace(MONTHLY, rows)
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace(MONTHLY, rows.union(with_read_failure(rows)))
    assert_rows(warehouse.read(MONTHLY), ROWS)


@pytest.mark.parametrize("fails_at", range(5))
def test_replace_after_appends_is_atomic_at_every_failure_point(
    spark, warehouse, rows, monkeypatch, fails_at
):
    for row_id in (1, 2, 3):
        warehouse.append(MONTHLY, rows.filter(f"id = {row_id}"))
    call_counter = count()

    def inject_failure(method):
        def wrapper(*args):
            if next(call_counter) == fails_at:
                raise InterruptedError("made-up fault")
            return method(*args)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for name in ("_erase_leftovers", "write_note", "_write_rows"):
            patch.setattr(Warehouse, name, inject_failure(getattr(Warehouse, name)))
        warehouse.replace(MONTHLY, rows.filter("id < 3"))

    monkeypatch.setattr(storage, "_THIS_RUN", "restarted")
    restarted_warehouse = Warehouse(spark, warehouse.location.uri())
    expected = ROWS[: 2 if fails_at == 4 else 3]
    assert_rows(restarted_warehouse.read(MONTHLY), expected)
    restarted_warehouse.append(MONTHLY, rows.limit(0))
    assert_rows(
        spark.read.parquet(warehouse.path(MONTHLY)).select(MONTHLY.columns), expected
    )


def test_truncated_manifest_falls_back_to_previous_version(warehouse, rows):
    warehouse.replace(PLAIN, rows)
    manifests = Path(warehouse.path(PLAIN).removeprefix("file:")).glob("_contents*")
    next_manifest = min(
        manifests, key=lambda path: json.loads(path.read_text())["version"]
    )
    next_manifest.write_text('{"version": 99, "folders": ["made-up damage')
    assert_rows(warehouse.read(PLAIN), ROWS)


def test_compaction_preserves_rows_and_leaves_one_load_per_month(warehouse, rows):
    for _ in range(3):
        warehouse.append(MONTHLY, rows)
    assert warehouse.compact(MONTHLY) == 9
    files = list_data_files(warehouse.path(MONTHLY))
    load_dirs = list(
        Path(warehouse.path(MONTHLY).removeprefix("file:")).glob("*/*/load=*")
    )
    assert len(files) == len(load_dirs) == 3
    assert (
        warehouse.compact(MONTHLY) == 0
        and list_data_files(warehouse.path(MONTHLY)) == files
    )
    assert_rows(warehouse.read(MONTHLY), ROWS * 3)


def test_delete_rewrites_only_affected_partitions(warehouse, rows):
    warehouse.append(MONTHLY, rows, "spared")
    unaffected_files = list_data_files(warehouse.path(MONTHLY))
    warehouse.append(
        MONTHLY, rows.selectExpr("explode(array(7, 8)) AS id", "ts").dropna(), "hit"
    )
    assert (
        warehouse.delete(
            MONTHLY,
            lambda df, join_type: df.filter(f"id = 8 = {join_type == 'left_semi'}"),
        )
        == 2
    )
    assert_rows(warehouse.read(MONTHLY, load="hit"), [(7, ts) for _, ts in ROWS[:2]])
    assert (
        unaffected_files <= list_data_files(warehouse.path(MONTHLY))
        and warehouse.largest_key(MONTHLY) == 8
    )


def test_append_with_same_load_label_overwrites_previous_attempt(warehouse, rows):
    warehouse.append(MONTHLY, rows, "first")
    warehouse.append(MONTHLY, rows, "second")
    warehouse.append(MONTHLY, rows.filter("id = 1"), "second")
    assert_rows(warehouse.read(MONTHLY), [*ROWS, ROWS[0]])
    assert warehouse.largest_key(MONTHLY) == 3


def test_partition_overwrite_leaves_other_partitions_unchanged(warehouse, rows):
    warehouse.replace(DAILY, rows)
    unaffected_files = list_data_files(f"{warehouse.path(DAILY)}/day={day(40)}")
    warehouse.replace(
        DAILY, rows.filter("id = 1").selectExpr("9 AS id", "ts"), [day(0), None]
    )
    assert_rows(warehouse.read(DAILY), [(9, at(days=0)), ROWS[1]])
    assert_rows(warehouse.read(DAILY, [day(40)]), [ROWS[1]])
    assert unaffected_files and unaffected_files <= list_data_files(
        warehouse.path(DAILY)
    )


def test_drop_cascades_only_to_owned_tables(warehouse, rows):
    for table in (PLAIN, NOTES, MONTHLY):
        warehouse.replace(table, rows)
    warehouse.drop(PLAIN)
    warehouse.drop(PLAIN)
    assert [warehouse.exists(table) for table in (PLAIN, NOTES, MONTHLY)] == [
        False,
        False,
        True,
    ]


def test_drop_rejects_non_table_directory(warehouse, tmp_path):
    unmanaged_file = tmp_path / "warehouse" / PLAIN.name / "thesis.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("someone's own work")
    with pytest.raises(FileExistsError):
        warehouse.drop(PLAIN)
    assert unmanaged_file.exists()


def test_rejects_path_traversal_in_names_labels_and_manifests(warehouse, rows):
    with pytest.raises(ValueError):
        Table("../outside", PLAIN.fields)
    with pytest.raises(ValueError):
        warehouse.append(PLAIN, rows, "../outside")
    warehouse.write_note(
        PLAIN, "contents0", {"version": 2, "superseded": ["../../outside"]}
    )
    with pytest.raises(ValueError):
        warehouse.append(PLAIN, rows)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with materialized(session.range(5)) as materialized_df:
        assert materialized_df.count() == 5
        assert list_data_files(str(tmp_path))
    assert not list(tmp_path.iterdir())
    assert (
        Path(create_scratch_folder(session, "test").removeprefix("file:")).parent
        == tmp_path
    )


def test_small_scratch_table_has_few_files_despite_many_shuffle_partitions(spark):
    num_partitions = 20 * spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with materialized(
        session.range(5000).selectExpr("id % 4000").distinct()
    ) as materialized_df:
        assert (
            materialized_df.count() == 4000
            and len(materialized_df.inputFiles()) <= num_partitions / 20
        )
