"""Validated writes of raw JSON to staging tables and candidate rows to star schema tables.

Invalid records are quarantined or, in `strict` mode, fail the load before any rows are written.
`append_as` is the load label to append under; if omitted, the table is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, when

from playmart.functions.times import Days, to_date, is_on_dates
from playmart.model import row_quarantine, text_quarantine_table
from playmart.operators.constraints import (
    filter_complete_rows,
    filter_incomplete_rows,
    with_identity,
)
from playmart.operators.joins import fits_broadcast
from playmart.operators.repeats import digest, unseen
from playmart.operators.sieve import Sieve, mark
from playmart.session import run_concurrently
from playmart.sources import json_records
from playmart.sources.json_records import JsonPathMapping
from playmart.sources.scratch import cached
from playmart.sources.warehouse import Warehouse, cluster_by_month
from playmart.spec import Table

MAX_BROADCAST_DIGESTS = 1_000_000


@dataclass(frozen=True)
class LoadResult:
    """Written and rejected row counts for a single table load."""

    table: str
    rows: int
    rejected: int


class LoadRefused(Exception):
    """Raised when a strict load finds invalid rows. `causes` maps each reason to its row count."""

    def __init__(self, table: str, causes: dict[str, int]) -> None:
        self.table = table
        self.causes = causes
        self.violations = sum(causes.values())
        details = "; ".join(
            f"{count} with {cause}" for cause, count in sorted(causes.items())
        )
        super().__init__(f"{table} was not loaded. Refused rows: {details}")


def write(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    append_as: str | None,
    days: Days | None = None,
) -> int:
    """Append or overwrite without validation, and return the number of rows written."""
    if append_as is None:
        return warehouse.replace(table, rows.select(table.columns), days)
    return warehouse.append(table, rows, append_as)


def load_json(
    warehouse: Warehouse,
    table: Table,
    texts: DataFrame,
    layout: JsonPathMapping,
    *,
    append_as: str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Parse, clean and write `texts`, which must have `file_path`, `line_no` and `json_text`."""
    if user_path := {field.name: path for field, path in layout.items()}.get("user_id"):
        _register_user_path(warehouse, user_path)
    # Parsing dominates the cost, so cache the result. Only rejected rows need the raw JSON.
    rejected_json = when(json_records.is_rejected(), col("json_text"))
    with cached(
        json_records.conform_to_schema(texts, layout).withColumn(
            "json_text", rejected_json
        )
    ) as parsed:
        valid_rows, rejected_rows = json_records.accepted(
            parsed
        ), json_records.rejected(parsed)
        if strict:
            cause = coalesce(concat(lit("bad "), "bad_columns"), lit("malformed JSON"))
            _raise_on_rejects(table, rejected_rows.select(cause.alias("cause")))
        valid_rows = cluster_by_month(table, valid_rows)
        return _write_with_quarantine(
            warehouse,
            {table: valid_rows, text_quarantine_table(table): rejected_rows},
            append_as,
        )


def user_paths(warehouse: Warehouse) -> list[str]:
    """Return the `user_id` JSON paths used by past loads, which identify users in rejected lines."""
    return (warehouse.read_note(None, "user_paths") or {"paths": []})["paths"]


def _register_user_path(warehouse: Warehouse, path: str) -> None:
    if path not in (known_paths := user_paths(warehouse)):
        warehouse.write_note(None, "user_paths", {"paths": [*known_paths, path]})


def insert(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    *,
    append_as: str | None = None,
    days: Days | None = None,
    strict: bool = False,
) -> LoadResult:
    """Write candidates that satisfy NOT NULL constraints, generating surrogate keys if declared.

    With `days`, only the partitions containing those dates are overwritten.
    """
    rejected_rows = filter_incomplete_rows(candidates, table)
    if strict:
        _raise_on_rejects(
            table,
            rejected_rows.select(concat(lit("null "), "null_columns").alias("cause")),
        )
        rejected_rows = rejected_rows.limit(0)
    keeps_existing_rows = append_as is not None or days is not None
    valid_rows = _assign_surrogate_keys(
        warehouse, table, filter_complete_rows(candidates, table), keeps_existing_rows
    )
    return _write_with_quarantine(
        warehouse,
        {table: valid_rows, row_quarantine(table): rejected_rows},
        append_as,
        days,
    )


def insert_unseen(
    warehouse: Warehouse, table: Table, candidates: DataFrame, load: str
) -> LoadResult:
    """Append like `insert`, skipping duplicates and rows already loaded or quarantined."""
    outputs = {
        table: filter_complete_rows(candidates, table),
        row_quarantine(table): filter_incomplete_rows(candidates, table),
    }
    appends = (
        partial(append_unseen, warehouse, t, rows, load) for t, rows in outputs.items()
    )
    return LoadResult(table.name, *run_concurrently(warehouse.spark, appends))


def append_unseen(
    warehouse: Warehouse, table: Table, rows: DataFrame, load: str
) -> int:
    """Append distinct `rows` not already in the table, ignoring earlier attempts at this `load`."""
    rows = rows.selectExpr(
        *(f"CAST(`{f.name}` AS {f.type})" for f in table.supplied_fields)
    )

    def append_with_keys(new_rows: DataFrame) -> int:
        return warehouse.append(
            table,
            _assign_surrogate_keys(warehouse, table, new_rows, others_remain=True),
            load,
        )

    if warehouse.exists(table):
        existing_rows = _find_duplicate_candidates(warehouse, table, rows).filter(
            col("load") != load
        )
        return append_with_keys(unseen(rows, existing_rows))
    if not table.has_long_rows or fits_broadcast(rows):
        return append_with_keys(rows.distinct())
    # The initial load is the largest, so shuffle full rows only when their hash is duplicated.
    row_hash = mark(rows.columns, table.time_column)
    hash_counts = rows.groupBy(row_hash.alias("mark")).count()
    with Sieve(hash_counts.filter("count > 1"), col("mark")) as duplicate_filter:
        return append_with_keys(
            duplicate_filter.cleared(rows, row_hash).union(
                duplicate_filter.suspects(rows, row_hash).distinct()
            )
        )


def _find_duplicate_candidates(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Return existing rows that may duplicate `rows`, without shuffling a large table.

    The scan is pruned to the dates in `rows`. A few late-arriving records can span many dates, so
    the dates with the fewest incoming rows are further filtered with a broadcast semi join on up
    to `MAX_BROADCAST_DIGESTS` row hashes.
    """
    if not table.split and fits_broadcast(all_rows := warehouse.scan(table)):
        return all_rows
    event_date = to_date(table.time_column or lit(None))
    counts_by_date = dict(rows.groupBy(event_date).count().collect())
    existing_rows = warehouse.scan(table, counts_by_date if table.split else None)
    if table.time_column:
        existing_rows = existing_rows.filter(
            is_on_dates(table.time_column, counts_by_date)
        )
    if fits_broadcast(existing_rows):
        return existing_rows
    sorted_dates = sorted(counts_by_date, key=counts_by_date.get)
    running_totals = accumulate(map(counts_by_date.get, sorted_dates))
    sparse_dates = {
        date
        for date, total in zip(sorted_dates, running_totals)
        if total <= MAX_BROADCAST_DIGESTS
    }

    filter_columns = {"_day": event_date, "_digest": digest(rows.columns)}
    existing_rows = existing_rows.withColumns(filter_columns)
    digests = (
        rows.withColumns(filter_columns)
        .filter(is_on_dates("_day", sparse_dates))
        .select("_digest")
    )
    digest_matches = existing_rows.filter(is_on_dates("_day", sparse_dates)).join(
        broadcast(digests), "_digest", "semi"
    )
    return digest_matches.unionByName(
        existing_rows.filter(is_on_dates("_day", counts_by_date.keys() - sparse_dates))
    )


def _assign_surrogate_keys(
    warehouse: Warehouse, table: Table, rows: DataFrame, others_remain: bool
) -> DataFrame:
    if not table.identity:
        return rows
    return with_identity(
        rows, table.key, warehouse.largest_key(table) if others_remain else 0
    )


def _raise_on_rejects(table: Table, causes: DataFrame) -> None:
    if counts := dict(causes.groupBy("cause").count().collect()):
        raise LoadRefused(table.name, counts)


def _write_with_quarantine(
    warehouse: Warehouse,
    outputs: dict[Table, DataFrame],
    append_as: str | None,
    days: Days | None = None,
) -> LoadResult:
    """Write a table and its quarantine concurrently. `outputs` must list them in that order."""
    writes = (
        partial(write, warehouse, t, rows, append_as, days)
        for t, rows in outputs.items()
    )
    written_count, rejected_count = run_concurrently(warehouse.spark, writes)
    return LoadResult(next(iter(outputs)).name, written_count, rejected_count)
