"""Run a streaming job on a file source, or replay an existing table through it.

Records can arrive weeks late and must still be counted exactly once, so no watermark is safe, and
without one the executors' state store grows unbounded. Jobs keep their state in warehouse tables
instead, partitioned by date or key, and read only the partitions a batch affects. Every write is
either tagged with its batch label or is an idempotent merge, so retries never double count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.sources import inputs
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
# Number of hash buckets for state tables with one row per key. Each is rewritten independently.
STATE_BUCKETS = 32

_ROWS_PER_FEED_FILE = 100_000


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its zero-based ID (`number`) and its `label` are stable across restarts."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class StreamJob:
    """A named micro-batch handler and the input columns it requires."""

    name: str
    columns: tuple[str, ...]
    apply: Callable[[Warehouse, MicroBatch], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    job: StreamJob, stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start `job` on a streaming DataFrame, resuming from its checkpoint in the warehouse.

    `every` is the trigger interval, e.g. `"1 minute"`. If omitted, the query stops once caught up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.apply(warehouse, MicroBatch(batch_df, batch_id, f"{job.name}-{batch_id}"))

    writer = stream_df.select(*job.columns).writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=warehouse.location.uri(f"_streams/{job.name}")
    )


def replay(
    job: StreamJob,
    table_path: str,
    schema: str,
    warehouse: Warehouse,
    num_batches: int = REPLAY_BATCHES,
) -> Warehouse:
    """Replay a Parquet table through `job` in several batches, restarting after the first.

    The table's files are streamed directly, unless there are too few and they must be split first.
    """
    df = warehouse.spark.read.schema(schema).parquet(table_path).select(*job.columns)
    folder = table_path
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        folder, num_files = _split_into_files(df, num_batches)
    stream_df = read_parquet_stream(
        warehouse.spark, folder, df.schema, ceil(num_files / num_batches)
    )

    initial_query = start(job, stream_df, warehouse, every="365 days")
    try:
        while not (initial_query.lastProgress or initial_query.awaitTermination(0.02)):
            continue
    finally:
        initial_query.stop()
    start(job, stream_df, warehouse).awaitTermination()
    return warehouse


def replay_log(job: StreamJob, spark: SparkSession, data_dir: str) -> Warehouse:
    """Replay the activity log in `data_dir` into a scratch warehouse."""
    table_path = inputs.table_path(data_dir, "activity_log")
    return replay(job, table_path, inputs.ACTIVITY_SCHEMA, Warehouse.scratch(spark))


def _split_into_files(df: DataFrame, min_files: int) -> tuple[str, int]:
    """Split `df` into Parquet files in a scratch folder, and return the folder and file count."""
    folder = create_scratch_folder(df.sparkSession, "feed")
    rows_per_file = min(ceil(df.count() / min_files), _ROWS_PER_FEED_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, "append")
    return folder, len(
        df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles()
    )
