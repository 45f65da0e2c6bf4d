"""Readers for the corpus tables, and word tokenization helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from playmart.sources.inputs import table_path

# Words are separated by ASCII whitespace: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def text_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, the format that tasks receive. Nulls become empty bytes."""
    return text_or_empty(column).cast("binary")


def word_count(column: str) -> Column:
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("bigint")
