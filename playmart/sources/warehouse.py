"""A warehouse of named tables, stored as plain partitioned Parquet under one location.

    <location>/<table>/[<date or bucket folders>/]load=<label>.<write_id>/part-*.parquet

Every write goes to new folders. A small manifest lists the table's active folders, and saving that
manifest commits the write. As a result, writes are atomic, a table can be overwritten from its own
rows, and retrying a write under the same load label is idempotent.
Each table supports one writer at a time, and there are no multi-table transactions.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    substring_index,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from playmart.session import (
    TASK_OPEN_FILES,
    fits_one_task,
    run_concurrently,
    scan_parquet,
    with_concurrent_writers,
)
from playmart.sources.filesystem import Location
from playmart.sources.scratch import create_scratch_folder
from playmart.spec import MonthPartitioning, Field, Table, to_ddl

BASE_LOAD = "base"
MAX_ROWS_PER_FILE = 10_000_000
RANGE_ROWS = 250_000

# Partition values from `table.split.part()`: dates or buckets. None selects rows with a null date.
Partitions = Collection
# Takes a DataFrame and a join type: "left_semi" returns the matching rows, "left_anti" the rest.
Selection = Callable[[DataFrame, str], DataFrame]

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_FOLDER_PATTERN = re.compile(r"(?:\w+=[\w+-]+/)*load=[\w+-]+\.[\w-]+")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A task streams rows directly to at most this many shuffle partitions. Above that, it buffers them.
_STREAMED_RANGES = 200
# Run ID included in the name of every folder that this process writes.
_THIS_RUN = uuid.uuid4().hex[:12]


def new_load_label(kind: str) -> str:
    """Generate a unique load label prefixed with `kind`."""
    return f"{kind}-{uuid.uuid4().hex[:16]}"


def daily_load_label(day_column: str) -> Column:
    """Build a load label column with one load per day, e.g. `log-2024-12-06`."""
    return concat(lit("log-"), col(day_column).cast("string"))


def cluster_by_load(rows: DataFrame) -> DataFrame:
    """Cluster `rows` by `load` to avoid small files, shuffling only if the loads are fragmented."""
    task_loads_df = rows.select(spark_partition_id().alias("task"), "load").distinct()
    counts_df = task_loads_df.agg(
        count("*"), count_distinct("task"), count_distinct("load")
    )
    num_files, num_tasks, num_loads = counts_df.first()
    return (
        rows.hint("rebalance", "load")
        if num_files > 2 * (num_tasks + num_loads)
        else rows
    )


def cluster_by_month(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster `rows` so that each task writing to `table` handles few months or few rows.

    A task that reaches its open file limit sorts all its remaining rows, and a few outlier
    timestamps can trigger that. Only in that case are rows outside the largest months
    range-partitioned by time. Large inputs are read more than once, so should be stored or cached.
    """
    if not isinstance(table.split, MonthPartitioning) or fits_one_task(rows):
        return rows
    time_column = table.split.column
    month = coalesce(year(time_column) * 100 + F.month(time_column), lit(0))
    task_months_df = rows.select(spark_partition_id().alias("task"), month).distinct()
    if (
        task_months_df.groupBy("task")
        .count()
        .filter(col("count") >= TASK_OPEN_FILES)
        .isEmpty()
    ):
        return rows

    month_counts = Counter(dict(rows.groupBy(month).count().collect()))
    top_months = dict(month_counts.most_common(TASK_OPEN_FILES - 1))
    required_ranges = math.ceil(
        (month_counts.total() - sum(top_months.values())) / RANGE_ROWS
    )
    num_ranges = min(
        required_ranges,
        max(_STREAMED_RANGES, rows.sparkSession.sparkContext.defaultParallelism),
    )
    is_top_month = month.isin(list(top_months))
    # The hash spreads rows with identical timestamps across partitions to avoid skew.
    remaining_df = rows.filter(~is_top_month).repartitionByRange(
        num_ranges, time_column, xxhash64(*table.columns)
    )
    return rows.filter(is_top_month).union(remaining_df)


def get_affected_partitions(table: Table, rows: DataFrame) -> set:
    """Collect the distinct partition values of `rows`, bounded by the number of dates or buckets."""
    return {
        partition
        for (partition,) in rows.select(table.split.part()).distinct().collect()
    }


@dataclass(frozen=True)
class _TableManifest:
    """A table's active `folders`, last `superseded` folders, and pending write ID (`begun`)."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    largest_key: int = 0
    superseded: list[str] = field(default_factory=list)
    begun: str | None = None

    def __post_init__(self) -> None:
        names = [*self.folders, *self.superseded, f"load={BASE_LOAD}.{self.begun}"]
        if not all(map(_FOLDER_PATTERN.fullmatch, names)):
            raise ValueError(
                "a table's note names a folder that no write can have made"
            )


class Warehouse:
    """Manages the tables under one location, leaving unrelated files untouched."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = Location(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder for this application's lifetime."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return self.location.uri(_table_folder(table))

    def exists(self, table: Table) -> bool:
        return bool(self._contents(table).folders)

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table):
            self._write(table, None, BASE_LOAD, lambda folder: False)

    def drop(self, table: Table) -> None:
        """Drop the table, its data and its bookkeeping tables, if it exists.

        Raises FileExistsError if the folder lacks the table's layout, to protect unrelated data.
        """
        if not self.location.is_folder(_table_folder(table)):
            return
        expected_prefix = f"{table.folder_fields[0].name}="
        if not all(
            name.startswith(expected_prefix)
            for name in self.location.names(_table_folder(table))
        ):
            raise FileExistsError(
                f"{self.path(table)} holds files that are not of this warehouse"
            )
        self._note_contents(table, _TableManifest(self._contents(table).version))
        self._overwrite_with_nothing(self.path(table))

    def scan(
        self,
        table: Table,
        partitions: Partitions | None = None,
        load: str | None = None,
    ) -> DataFrame:
        """Scan the table with its partition columns, optionally pruned to `partitions` or one `load`.

        Matching folders are read in full; no others are listed or opened. A missing table is empty.
        """
        folders = filter(
            _partition_filter(table, partitions), self._contents(table).folders
        )
        return self._scan(
            table, [name for name in folders if load in (None, _parse_load_label(name))]
        )

    def read(
        self,
        table: Table,
        partitions: Partitions | None = None,
        load: str | None = None,
    ) -> DataFrame:
        """Read the table's declared columns, optionally filtered to `partitions` or one `load`."""
        rows = self.scan(table, partitions, load)
        if partitions is not None:
            rows = rows.filter(table.split.selects(partitions))
        return rows.selectExpr(*(f"`{name}`" for name in table.columns))

    def replace(
        self, table: Table, rows: DataFrame, partitions: Partitions | None = None
    ) -> int:
        """Overwrite the table, or only the folders containing `partitions`, with `rows`.

        Rows that come from `scan` keep their load label. Returns the number of rows written.
        """
        load = None if "load" in rows.columns else BASE_LOAD
        return self._write(table, rows, load, _partition_filter(table, partitions))

    def append(self, table: Table, rows: DataFrame, load: str | None = None) -> int:
        """Append `rows` as one load, replacing any previous attempt with the same label."""
        load = load or new_load_label("append")
        if not _LABEL_PATTERN.fullmatch(load):
            raise ValueError(f"{load!r} is not a label of letters, digits, '_' and '-'")
        return self._write(
            table, rows, load, lambda folder: _parse_load_label(folder) == load
        )

    def withdraw(self, table: Table, load: str) -> None:
        """Delete a load from the table, if present."""
        if load in self.loads(table):
            self._write(
                table, None, BASE_LOAD, lambda folder: _parse_load_label(folder) == load
            )

    def relabel(self, table: Table, load: str) -> None:
        """Rewrite a load under a new label so that reusing the old label does not overwrite it."""
        self._merge(
            table,
            {
                name
                for name in self._contents(table).folders
                if _parse_load_label(name) == load
            },
        )

    def compact(self, table: Table) -> int:
        """Compact partitions that contain multiple loads, and return the number of rows rewritten.

        A compacted load can no longer be replaced or withdrawn by its original label.
        """
        folders = self._contents(table).folders
        load_counts = Counter(map(_partition_prefix, folders))
        return self._merge(
            table,
            {name for name in folders if load_counts[_partition_prefix(name)] > 1},
        )

    def delete(
        self, table: Table, selector: Selection, partitions: Partitions | None = None
    ) -> int:
        """Delete matching rows from the table or the given `partitions`, and return their count.

        Only folders that contain matching rows are rewritten.
        """
        manifest = self._contents(table)
        self._erase_leftovers(table, manifest)
        folder_expr = expr(_folder_sql(table.folder_fields))
        match_counts = dict(
            selector(self.scan(table, partitions), "left_semi")
            .groupBy(folder_expr)
            .count()
            .collect()
        )
        if affected_folders := {
            name for name in manifest.folders if name.rpartition(".")[0] in match_counts
        }:
            remaining_df = selector(self._scan(table, affected_folders), "left_anti")
            self._write(table, remaining_df, None, affected_folders.__contains__)
        return sum(match_counts.values())

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def register(self, table: Table) -> None:
        """Register the table's current snapshot as a temporary view with the same name."""
        self.read(table).createOrReplaceTempView(table.name)

    def loads(self, table: Table) -> set[str]:
        """Return the load labels of the table's active folders."""
        return set(map(_parse_load_label, self._contents(table).folders))

    def stored_schema(self, table: Table) -> StructType:
        """Return the schema of the table's Parquet files, regardless of the declared schema."""
        paths = (f"{self.path(table)}/{name}" for name in self._contents(table).folders)
        return self.spark.read.parquet(*paths, recursiveFileLookup=True).schema

    def largest_key(self, table: Table) -> int:
        """Return the largest integer key ever written to the table, or 0."""
        return self._contents(table).largest_key

    def read_note(self, table: Table | None, name: str) -> dict | None:
        """Read a table- or warehouse-level JSON metadata file. Returns None if missing or corrupt."""
        try:
            return json.loads(
                self.location.read_text(_metadata_path(table, name)) or "null"
            )
        except (json.JSONDecodeError, EOFError):
            return None

    def write_note(self, table: Table | None, name: str, metadata: dict) -> None:
        self.location.write_text(_metadata_path(table, name), json.dumps(metadata))

    def _contents(self, table: Table) -> _TableManifest:
        manifests = filter(
            None, (self.read_note(table, f"contents{slot}") for slot in (0, 1))
        )
        return _TableManifest(
            **max(manifests, key=lambda manifest: manifest["version"], default={})
        )

    def _note_contents(self, table: Table, manifest: _TableManifest) -> _TableManifest:
        """Save the next manifest version, alternating two files so the previous one survives a partial write."""
        manifest = replace(manifest, version=manifest.version + 1)
        self.write_note(table, f"contents{manifest.version % 2}", asdict(manifest))
        return manifest

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema_fields = (*_file_fields(table), *table.folder_fields)
        if not folders:
            return self._no_rows(schema_fields)
        base_path = self.path(table)
        paths = (f"{base_path}/{name}" for name in folders)
        rows = scan_parquet(
            self.spark, to_ddl(schema_fields), *paths, basePath=base_path
        )
        return rows.withColumn("load", substring_index("load", ".", 1))

    def _merge(self, table: Table, folders: set[str]) -> int:
        """Rewrite `folders` as one new load, sorted by time so that each file covers few days."""
        if not folders:
            return 0
        rows = self._scan(table, folders)
        sort_column = table.time_column or table.columns[0]
        partition_columns = [level.name for level in table.folder_fields[:-1]]
        sorted_df = rows.repartitionByRange(sort_column).sortWithinPartitions(
            *partition_columns, sort_column
        )
        return self._write(
            table, sorted_df, new_load_label("merged"), folders.__contains__
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame | None,
        load: str | None,
        is_superseded: Callable[[str], bool],
    ) -> int:
        """Write `rows` to new folders, commit the manifest, and clean up superseded folders."""
        manifest = self._contents(table)
        self._erase_leftovers(table, manifest)
        write_id = f"{manifest.version}-{_THIS_RUN}"
        manifest = self._note_contents(
            table, replace(manifest, superseded=[], begun=write_id)
        )

        row_count, max_key, folders = 0, 0, []
        if rows is not None:
            row_count, max_key, folders = self._write_rows(table, rows, load, write_id)
        folders += [name for name in manifest.folders if not is_superseded(name)]
        if not folders:
            folders = [f"{_partition_folder(table, None)}load={BASE_LOAD}.{write_id}"]
            self._no_rows(_file_fields(table)).write.parquet(
                f"{self.path(table)}/{folders[0]}"
            )

        superseded = list(filter(is_superseded, manifest.folders))
        new_manifest = _TableManifest(
            manifest.version,
            sorted(folders),
            max(manifest.largest_key, max_key),
            superseded,
        )
        self._erase_leftovers(table, self._note_contents(table, new_manifest))
        return row_count

    def _write_rows(
        self, table: Table, rows: DataFrame, load: str | None, write_id: str
    ) -> tuple[int, int, list[str]]:
        """Write `rows` as Parquet and return the row count, maximum key and output folders."""
        label = concat(lit(load) if load else col("load"), lit(f".{write_id}"))
        partition_exprs = table.split.folder_columns() if table.split else {}
        partition_columns = [level.name for level in table.folder_fields]
        rows = rows.withColumns({**partition_exprs, "load": label}).selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`"
                for f in _file_fields(table)
            ),
            *partition_columns,
        )
        if isinstance(table.split, MonthPartitioning):
            # Rows with their own load labels can span far more folders than months.
            rows = with_concurrent_writers(rows) if load else rows
        elif partition_exprs:
            # Rebalance to avoid every task writing a small file to every partition.
            rows = rows.hint("rebalance", *partition_exprs)

        key_expr = next(
            (f.name for f in table.fields if (f.name, f.type) == (table.key, "bigint")),
            0,
        )
        observation = Observation()
        observed_df = rows.observe(
            observation,
            expr("count(*) AS rows"),
            expr(f"max({key_expr}) AS key"),
            expr(f"collect_set({_folder_sql(table.folder_fields)}) AS folders"),
        )
        # The writer sorts by every partition column that it cannot identify as a constant.
        writer = (observed_df.withColumn("load", label) if load else observed_df).write
        writer.save(
            self.path(table),
            "parquet",
            "append",
            partition_columns,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
        metrics = observation.get
        return metrics["rows"], metrics["key"] or 0, list(metrics["folders"])

    def _erase_leftovers(self, table: Table, manifest: _TableManifest) -> None:
        """Clean up data from superseded folders and uncommitted writes.

        Folders created by this process are deleted. Others are only emptied by an overwrite.
        """
        table_folder, folders = _table_folder(table), manifest.superseded
        if manifest.begun:
            partition_glob = "/".join(
                f"{level.name}=*" for level in table.folder_fields
            )
            folders = folders + self.location.matching(
                table_folder, f"{partition_glob}.{manifest.begun}"
            )

        def clean_folder(folder: str) -> None:
            if folder.endswith(_THIS_RUN):
                self.location.remove_own_folder(folder)
            elif self.location.names(folder):
                self._overwrite_with_nothing(self.location.uri(folder))

        run_concurrently(
            self.spark,
            (partial(clean_folder, f"{table_folder}/{name}") for name in folders),
        )

    def _overwrite_with_nothing(self, path: str) -> None:
        # A partitioned overwrite with an empty DataFrame leaves no files, not even a schema-only one.
        writer = self._no_rows((Field("value"), Field("load"))).write.partitionBy(
            "load"
        )
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")

    def _no_rows(self, schema_fields: tuple[Field, ...]) -> DataFrame:
        columns = (
            f"CAST(NULL AS {column.type}) AS `{column.name}`"
            for column in schema_fields
        )
        return self.spark.range(1).selectExpr(*columns).filter("false")


def _table_folder(table: Table) -> str:
    return (
        f"{_table_folder(table.owner)}/_bookkeeping/{table.name}"
        if table.owner
        else table.name
    )


def _metadata_path(table: Table | None, name: str) -> str:
    return f"{_table_folder(table)}/_{name}.json" if table else f"_{name}.json"


def _file_fields(table: Table) -> tuple[Field, ...]:
    partition_columns = {level.name for level in table.folder_fields}
    return tuple(
        column for column in table.fields if column.name not in partition_columns
    )


def _parse_load_label(folder: str) -> str:
    return folder.rpartition("=")[2].partition(".")[0]


def _partition_prefix(folder: str) -> str:
    return folder.rpartition("load=")[0]


def _partition_folder(table: Table, partition) -> str:
    values = table.split.folder_values(partition).items() if table.split else ()
    return "".join(
        f"{f.name}={_NULL_PARTITION if value is None else value}/"
        for f, value in values
    )


def _partition_filter(
    table: Table, partitions: Partitions | None
) -> Callable[[str], bool]:
    """Return a predicate matching folders that contain any of `partitions`, or all folders if None."""
    prefixes = {_partition_folder(table, partition) for partition in partitions or ()}
    return lambda folder: partitions is None or _partition_prefix(folder) in prefixes


def _folder_sql(levels: tuple[Field, ...]) -> str:
    """Build a SQL expression for each row's partition path."""
    segments = (
        f"'{level.name}=' || coalesce(CAST(`{level.name}` AS string), '{_NULL_PARTITION}')"
        for level in levels
    )
    return " || '/' || ".join(segments)
