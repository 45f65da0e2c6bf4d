"""Materialization of intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.session import with_scaled_shuffle_partitions, input_bytes, scan_parquet
from playmart.sources.filesystem import TemporaryFolder

_FILES_PER_CORE = 16
_SMALL_BYTES_PER_CORE = 32 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return _create_temp_folder(spark, purpose).uri()


def materialize(rows: DataFrame, *, small_tasks: bool = False) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint directory and read the result back.

    This truncates the lineage, freezes non-deterministic values and gives the optimizer accurate
    size statistics. The files are kept until `release` is called or the application exits.
    If `small_tasks` is set, the write uses `with_scaled_shuffle_partitions`.
    """
    temp_dir = _create_temp_folder(rows.sparkSession, "rows")
    (with_scaled_shuffle_partitions(rows) if small_tasks else rows).write.mode(
        "append"
    ).parquet(temp_dir.uri())
    materialized_df = scan_parquet(rows.sparkSession, rows.schema, temp_dir.uri())
    _MATERIALIZED_FOLDERS[materialized_df] = temp_dir
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and also return the aggregate `metrics` observed during the write."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    materialized_df = materialize(
        rows.observe(observation, *(m.alias(name) for m, name in zip(metrics, names)))
    )
    values = observation.get
    return materialized_df, [values[name] for name in names]


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with scaled shuffle partitions if the input is large, else stay lazy."""
    return (
        rows
        if with_scaled_shuffle_partitions(rows) is rows
        else materialize(rows, small_tasks=True)
    )


def compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition results of small inputs to avoid writing one tiny file per shuffle partition.

    This matters in sessions tuned for much larger tables, and in pipelines with many steps.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if int(spark.conf.get("spark.sql.shuffle.partitions")) <= _FILES_PER_CORE * cores:
        return rows
    return (
        rows.repartition(cores)
        if input_bytes(rows) < _SMALL_BYTES_PER_CORE * cores
        else rows
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _MATERIALIZED_FOLDERS.pop(df, None):
            temp_dir.remove()


class MaterializationScope:
    """Context manager that materializes intermediate DataFrames and releases them on exit."""

    def __init__(self) -> None:
        self._tables: list[DataFrame] = []

    def __enter__(self) -> MaterializationScope:
        return self

    def __exit__(self, *exc_info) -> None:
        release(*self._tables)

    def store(self, rows: DataFrame) -> DataFrame:
        return self.adopt(materialize(compact_small_output(rows)))

    def store_and_measure(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, list]:
        materialized_df, values = materialize_and_measure(
            compact_small_output(rows), *metrics
        )
        return self.adopt(materialized_df), values

    def adopt(self, materialized_df: DataFrame) -> DataFrame:
        """Register an already materialized DataFrame for release when this scope exits."""
        self._tables.append(materialized_df)
        return materialized_df


@contextmanager
def lean_workspace(spark: SparkSession) -> Iterator[MaterializationScope]:
    """Yield a `MaterializationScope` that deletes shuffle files as soon as each result is written.

    Spark otherwise keeps them until garbage collection runs, so a long chain of large jobs
    would need disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with MaterializationScope() as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block only, so long-running streams do not leak files."""
    with MaterializationScope() as scope:
        yield scope.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk for a `with` block. Lost partitions are recomputed.

    Each row is packed into one struct, as encoding every column costs more than a few reads save.
    """
    packed_df = rows.selectExpr("struct(*) AS row").persist(StorageLevel.DISK_ONLY)
    try:
        yield packed_df.selectExpr("row.*")
    finally:
        packed_df.unpersist()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_folder(spark), f"playmart-{purpose}")
