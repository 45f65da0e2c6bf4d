"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.catalog import build_sql
from playmart.model import STAGING_EVENTS, STAGING_SONGS
from playmart.session import create_small_dataframe
from playmart.sources.inputs import ACTIVITY_SCHEMA, FILES_SCHEMA, LINES_SCHEMA

INPUT_SCHEMAS = {
    "activity_log": ACTIVITY_SCHEMA,
    "song_catalog": STAGING_SONGS.schema,
    "log_lines": LINES_SCHEMA,
    "song_files": FILES_SCHEMA,
    "log_paths": "path_no bigint, json_path string",
}
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]
START = datetime(2024, 12, 2)
EDGE_CASE_FILE_NAMES = [
    *(
        "a/x.json",
        "a/_y.json",
        "a/.z.json",
        "_late/w.json",
        "_late/.old/_v.json",
        "_late/.old/u",
    ),
    *(
        "a/b c.json",
        "a/events",
        "a/[1]{2}*%41+.json",
        "_day=1/t.json",
        f"a/{'long' * 50}.json",
    ),
]


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def day(offset: int) -> date:
    return at(days=offset).date()


def play(ts: datetime | None = START, **values) -> dict:
    """Build a valid play event for the default song, with optional field overrides."""
    return {
        "page": "NextSong",
        "ts": ts,
        "user_id": 1,
        "session_id": 1,
        "first_name": "Ada",
        "level": "free",
        "song": "Aurora",
        "artist": "North Pier",
        "log_day": ts.date() if ts else START.date(),
        **values,
    }


def song(title: str | None = "Aurora", **values) -> dict:
    """Build a catalog record that matches `play`, with optional field overrides."""
    ids = {"song_id": f"S-{title}", "artist_id": "A1"}
    return {"title": title, "artist_name": "North Pier", **ids, **values}


def _arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def create_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    schema = INPUT_SCHEMAS[table_name]
    return spark.createDataFrame(
        _arrow_table(records, schema), StructType.fromDDL(schema)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with multiple partitions from tuples."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def log_line(ts: datetime = START, **values) -> str:
    """Serialize a `play` event as a raw JSON log line, with overrides keyed by column name."""
    record = {
        **play(ts, **values),
        "ts": (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
    }
    json_keys = dict(zip(STAGING_EVENTS.columns, LOG_KEYS))
    return json.dumps(
        {json_keys[name]: value for name, value in record.items() if name in json_keys}
    )


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Parquet files under a local directory or `file:` URI."""
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def with_read_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails any task that reads a row of `df`."""
    return df.where(
        assert_true(monotonically_increasing_id() < 0, "made-up fault").isNull()
    )


def lines(texts: list[str], file_path: str = "log/a.json") -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "json_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def files(texts: list[str]) -> list[dict]:
    return [
        {"file_path": f"songs/{n}.json", "json_text": text}
        for n, text in enumerate(texts)
    ]


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all five input tables. `log_paths` defaults to `LOG_PATHS`, the rest to empty."""
    paths = [
        {"path_no": path_no, "json_path": path}
        for path_no, path in enumerate(LOG_PATHS, 1)
    ]
    tables = {"log_paths": paths[::-1], **tables}
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_file(sql_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    return run_sql(build_sql(sql_name), data_dir)


def _sort_key(row: tuple) -> list:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_equal, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}, expected {expected_row}")
    if len(actual_rows) != len(expected_rows):
        raise AssertionError(
            f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
        )


def assert_matches_sql(actual: pa.Table, sql_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL file's result in DuckDB."""
    expected = run_sql_file(sql_name, data_dir)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        raise AssertionError(f"found columns {schemas[0]}, expected {schemas[1]}")
    assert_rows(actual, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def track_executor_metric(
    spark: SparkSession, metric: str = "shuffleBytesWritten"
) -> Callable[[], int]:
    """Return a function that reports a local executor counter's increase since this call."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    counter = (
        metrics.getSourcesByName("executor").head().metricRegistry().counter(metric)
    )
    initial_count = counter.getCount()
    return lambda: counter.getCount() - initial_count


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list of the block's task metrics, populated on exit from an event log in `folder`."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as events:
        metrics += filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        )
