"""Data quality checks on raw deliveries: what a load would reject, modify or silently ignore."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    json_object_keys,
    lit,
    octet_length,
    when,
)

from playmart.functions.cleaning import is_blank
from playmart.model import REJECTED_TEXT_FIELDS, STAGING_EVENTS, STAGING_SONGS
from playmart.plans.inventory import labelled_union
from playmart.session import create_small_dataframe
from playmart.sources import inputs, json_records
from playmart.sources.files import list_files, read_line_files
from playmart.sources.inputs import Delivery
from playmart.sources.json_records import (
    JsonPathMapping,
    conform_to_schema,
    build_path_mapping,
    extract_raw_values,
    non_text_mapping,
)
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.unpacking import write_line_files
from playmart.sources.warehouse import Warehouse
from playmart.spec import Field, Table, fields

_LINE_COUNTS = ("lines", "blank_lines", "rejected_lines", "loaded_lines")

DELIVERY_REJECTS = Table(
    "quarantine_delivery", (Field("dataset"), *REJECTED_TEXT_FIELDS)
)
LOG_MANIFEST = Table(
    "log_file_manifest",
    (
        Field("file_path"),
        *(Field(name, "bigint") for name in _LINE_COUNTS),
        *fields(first_ts="timestamp_ntz", last_ts="timestamp_ntz"),
    ),
)

DeliveryCheck = Callable[[DataFrame, JsonPathMapping], DataFrame]


def rejected_texts(texts: DataFrame, layout: JsonPathMapping) -> DataFrame:
    """Return the raw records a load would reject, with the rejection reason."""
    return json_records.rejected(conform_to_schema(texts, non_text_mapping(layout)))


def cleaning_effects(texts: DataFrame, layout: JsonPathMapping) -> DataFrame:
    """Count the raw values per string column that are null, empty, blank, too long or intact."""
    string_fields = [field for field in layout if field.type == "string"]
    column_structs = (
        expr(f"named_struct('column_name', '{f.name}', 'value', `{f.name}`)").withField(
            "width", lit(f.width)
        )
        for f in string_fields
    )
    value = col("value")
    size = octet_length("value")
    status = (
        when(value.isNull(), "null")
        .when(size == 0, "empty")
        .when(is_blank("value"), "blank")
        .when(size > col("width"), "cut")
        .otherwise("intact")
    )
    count_cols = {
        f"{name}_values": name for name in ("null", "empty", "blank", "cut", "intact")
    }
    column_stats = (
        extract_raw_values(texts, {field: layout[field] for field in string_fields})
        .filter("is_object")
        .select(inline(array(*column_structs)))
        .select("column_name", status.alias("fate"), size.alias("size"))
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("fate") == name).alias(column)
                for column, name in count_cols.items()
            ),
            F.max("size").alias("max_bytes"),
        )
    )
    names = ([field.name] for field in string_fields)
    schema_columns = create_small_dataframe(
        texts.sparkSession, names, "column_name string"
    )
    return schema_columns.join(column_stats, "column_name", "left").fillna(
        0, list(count_cols)
    )


def key_usage(texts: DataFrame, layout: JsonPathMapping) -> DataFrame:
    """Count records and files per top-level JSON key, and flag the keys a load reads."""
    mapped_keys = set(map(json_records.top_level_key, layout.values()))
    record_keys = array_distinct(json_object_keys(json_records.quote_long_numbers()))
    json_key = explode(record_keys).alias("json_key")
    return (
        extract_raw_values(texts, {})
        .filter("is_object")
        .select("file_path", json_key)
        .groupBy("json_key", "file_path")
        .count()
        .groupBy("json_key", col("json_key").isin(mapped_keys - {None}).alias("mapped"))
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
    )


def check_delivery(delivery: Delivery, check: DeliveryCheck) -> dict[str, DataFrame]:
    """Run `check` on the `log` and `song` files and return the results by dataset."""
    return {
        "log": check(
            delivery.log_lines, build_path_mapping(STAGING_EVENTS, delivery.log_paths)
        ),
        "song": check(delivery.song_files, build_path_mapping(STAGING_SONGS)),
    }


def folder_manifest(
    spark: SparkSession, folder: str, json_paths: list[str]
) -> DataFrame:
    """Return line counts and the timestamp range per log file in `folder`, including empty files."""
    lines = read_line_files(spark, folder)
    status = col("verdict")
    loaded_ts = when(status == json_records.ACCEPTED, col("ts"))
    line_stats = conform_to_schema(
        lines, non_text_mapping(build_path_mapping(STAGING_EVENTS, json_paths))
    ).select(
        "file_path",
        lit(True).alias("lines"),
        (status == json_records.BLANK).alias("blank_lines"),
        json_records.is_rejected().alias("rejected_lines"),
        (status == json_records.ACCEPTED).alias("loaded_lines"),
        loaded_ts.alias("first_ts"),
        loaded_ts.alias("last_ts"),
    )
    return _aggregate_per_file(
        line_stats.unionByName(list_files(spark, folder), allowMissingColumns=True)
    )


def _aggregate_per_file(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("file_path").agg(
        *(
            expr(f"coalesce(sum(CAST({name} AS bigint)), 0) AS {name}")
            for name in _LINE_COUNTS
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every delivered log line and song file that cannot be loaded."""
    rejects = check_delivery(inputs.delivery(spark, data_dir), rejected_texts)
    return Warehouse.scratch(spark).publish(
        DELIVERY_REJECTS, labelled_union("dataset", rejects)
    )


def log_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivered log lines into files, then publish and return per-file load statistics."""
    folder = create_scratch_folder(spark, "logs")
    written_files = write_line_files(inputs.log_lines(spark, data_dir), folder)
    manifest = folder_manifest(spark, folder, inputs.log_paths(spark, data_dir))
    partial_stats = manifest.withColumnRenamed("file_path", "stored_path").join(
        written_files, "stored_path"
    )
    return Warehouse.scratch(spark).publish(
        LOG_MANIFEST, _aggregate_per_file(partial_stats)
    )


def load_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the load would set to null or truncate, per staging string column."""
    reports = check_delivery(inputs.delivery(spark, data_dir), cleaning_effects)
    by_table = {
        STAGING_EVENTS.name: reports["log"],
        STAGING_SONGS.name: reports["song"],
    }
    return labelled_union("table_name", by_table)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys in the delivered JSON to detect schema drift the load would ignore."""
    return labelled_union(
        "dataset", check_delivery(inputs.delivery(spark, data_dir), key_usage)
    )
