"""SparkSession setup and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing call sites adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Rows expand to 10-20x their compressed size when a task sorts or aggregates them.
TASK_FILE_BYTES = 16 << 20
TASK_SHUFFLE_BYTES = 16 << 20
FILE_BYTES_PER_PARTITION = 2 << 20
# A write task buffers one row group per open file.
TASK_OPEN_FILES = 16
ROW_GROUP_BYTES = 8 << 20

_MAX_PARTITIONS = 20_000
_MAX_THREADS = 32
_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 128 << 10


def start_session(name: str = "playmart") -> SparkSession:
    """Get or create the CLI session. Master, memory and other settings come from `spark-submit`."""
    return SparkSession.builder.appName(name).config(map=SPARK_SETTINGS).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` as overrides, leaving the caller's config unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session


def scan_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet in splits of about `TASK_FILE_BYTES` or one row group, at any input size."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).options(**options).parquet(*paths)

    rows = read(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = estimated_bytes(rows) // spark.sparkContext.defaultParallelism
    if min(bytes_per_core, max_partition_bytes) <= TASK_FILE_BYTES:
        return rows
    # Split sizes come from the session that created the scan, not the one that runs the query.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(TASK_FILE_BYTES),
        "spark.sql.files.openCostInBytes": str(TASK_FILE_BYTES // 16),
    }
    return _rebind_to_session(read(clone_session(spark, split_conf)), spark)


def with_scaled_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Rebind `rows` to a session whose shuffle partition count, not size, grows with the input.

    Small inputs are returned unchanged.
    """
    spark = rows.sparkSession
    required_partitions = min(
        max(_table_sizes(rows)) // FILE_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if required_partitions <= spark.sparkContext.defaultParallelism:
        return rows
    num_partitions = max(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_SHUFFLE_BYTES),
    }
    return _rebind_to_session(rows, clone_session(spark, shuffle_conf))


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Rebind `rows` to a session that uses concurrent output writers for partitioned writes.

    By default Spark first sorts a task's rows by output partition, and a task reads at least one
    row group, however large. With concurrent writers it only sorts the rows that remain once it
    reaches `TASK_OPEN_FILES` partitions. Small inputs are returned unchanged.
    """
    if fits_one_task(rows):
        return rows
    write_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(TASK_OPEN_FILES),
        "parquet.block.size": str(ROW_GROUP_BYTES),
    }
    return _rebind_to_session(rows, clone_session(rows.sparkSession, write_conf))


def fits_one_task(rows: DataFrame) -> bool:
    """Return True if the source files of `rows` total at most `TASK_FILE_BYTES`."""
    # The optimized plan would report a cached relation's estimated size, not its source file size.
    return sum(_leaf_sizes(rows._jdf.queryExecution().analyzed())) <= TASK_FILE_BYTES


def _rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind `rows` to `session`. This works because a union uses the session of its left side."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return session.range(1).select(*null_cols).where("false").union(rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks overlap with other work.

    Waits for all actions to finish, then raises the first failure in input order, if any.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. It uses file sizes and triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of `rows`."""
    return sum(_table_sizes(rows))


def _table_sizes(rows: DataFrame) -> list[int]:
    return _leaf_sizes(rows._jdf.queryExecution().optimizedPlan())


def _leaf_sizes(plan) -> list[int]:
    leaves = plan.collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark assigns each task at least 4 MB of files, which can take seconds to parse. An input that
    is already large enough to use every core is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_partitions = min(cores, size_bytes // _MIN_PARTITION_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _SPLIT_BYTES
        else rows
    )
