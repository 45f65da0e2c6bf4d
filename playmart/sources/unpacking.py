"""Write a DataFrame of lines back to its original file layout."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    expr,
    forall,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sha2,
    split,
    transform,
    when,
)

from playmart.operators.joins import lookup
from playmart.session import run_concurrently
from playmart.sources.files import MARKER, in_groups, list_files
from playmart.sources.filesystem import Location, TemporaryFolder
from playmart.sources.scratch import materialize

UNSAFE_PATHS_FOLDER = "unstorable.d"

# Paths that would escape the output folder, are invalid in Hadoop, or would be read as compressed.
_UNSAFE_PATH_PATTERN = (
    rf"(?:\A|/)\.{{0,2}}(?:/|\z)|[\x00-\x1F:\\]|\A{UNSAFE_PATHS_FOLDER}(?:/|\z)|\._COPYING_/"
    r"|(?i:\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd))\z"
)
# Common file system limits, leaving room for a checksum file name and the output folder's path.
_LONGEST_NAME_BYTES = 249
_LONGEST_PATH_BYTES = 768
# Maps Hadoop URI schemes to Arrow's, for the file systems that both support.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3a": "s3", "gs": "gs"}


def write_line_files(
    lines_df: DataFrame, folder: str, lines_per_file: int | None = None
) -> DataFrame:
    """Write each line to the file at its `file_path` under `folder`.

    Paths are preserved unless they cannot be stored safely inside the folder, in which case their
    hash is used. Each file is written by one task; set `lines_per_file` to split longer files into
    numbered parts. Returns each output file's `stored_path` and original `file_path`.
    """
    spark = lines_df.sparkSession
    part_expr = (
        f"(greatest(line_no, 1) - 1) DIV {lines_per_file}" if lines_per_file else "0"
    )
    parts_df = lines_df.withColumn("part", expr(part_expr))
    paths_df = materialize(
        _assign_stored_paths(parts_df.select("file_path", "part").distinct())
    )

    # Spark chooses its own file names, so stage each file in its own folder, then move it into place.
    with TemporaryFolder(spark, folder, "_unpacking") as staging:
        (
            lookup(
                parts_df, paths_df.drop("stored_path"), ["file_path", "part"], hot={}
            )
            .repartition("number")
            .sortWithinPartitions("number", "line_no")
            .select("number", "json_text")
            .write.partitionBy("number")
            .save(staging.uri(), "text", "append", maxRecordsPerFile=0)
        )
        staged_df = list_files(spark, staging.uri()).select(
            regexp_extract("file_path", r"number=(\d+)/", 1)
            .cast("bigint")
            .alias("number"),
            concat(lit(f"{posixpath.basename(staging.uri())}/"), "file_path").alias(
                "source"
            ),
        )
        _move_files(
            staged_df.join(paths_df, "number").select("source", "stored_path"),
            Location(spark, folder),
        )
    return paths_df.select("stored_path", "file_path")


def _assign_stored_paths(parts_df: DataFrame) -> DataFrame:
    """Assign a `stored_path` and a unique `number` to each (`file_path`, `part`) pair."""
    path = col("file_path")
    segments = split("file_path", "/")
    ancestors = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    folders_df = parts_df.select(
        explode(ancestors).alias("file_path"), lit(True).alias("is_folder")
    )
    can_keep_path = (
        (col("part") == 0)
        & col("is_folder").isNull()
        & ~path.rlike(f"{_UNSAFE_PATH_PATTERN}|{MARKER}")
        & (octet_length(path) <= _LONGEST_PATH_BYTES)
        & forall(segments, lambda segment: octet_length(segment) <= _LONGEST_NAME_BYTES)
    )
    if parts_df.sparkSession._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        can_keep_path &= octet_length(path) == length(path)
    hashed_path = format_string(
        f"{UNSAFE_PATHS_FOLDER}/%s-%d.json", sha2(path, 256), "part"
    )
    return parts_df.join(folders_df.distinct(), "file_path", "left").select(
        "file_path",
        "part",
        when(can_keep_path, path).otherwise(hashed_path).alias("stored_path"),
        monotonically_increasing_id().alias("number"),
    )


def _move_files(moves_df: DataFrame, folder: Location) -> None:
    """Move each `source` to its `stored_path`, on the executors if Arrow supports the file system."""
    scheme, _, address = folder.uri().partition(":")
    if scheme not in _ARROW_SCHEMES:
        for group in in_groups(moves_df):
            run_concurrently(
                moves_df.sparkSession, (partial(folder.rename, *move) for move in group)
            )
        return
    host = address.removesuffix(folder.plain_path()).strip("/")
    root_uri = f"{_ARROW_SCHEMES[scheme]}://{host}/"
    folder_path = folder.plain_path()

    def move_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = (
                    f"{root.rstrip('/')}{folder_path}/{name}" for name in row.values()
                )
                # A previous task attempt may have already moved the file.
                if (
                    fs.get_file_info(source).is_file
                    or not fs.get_file_info(target).is_file
                ):
                    fs.create_dir(posixpath.dirname(target))
                    fs.move(source, target)
            yield batch

    moves_df.mapInArrow(move_batches, moves_df.schema).write.format("noop").mode(
        "append"
    ).save()
