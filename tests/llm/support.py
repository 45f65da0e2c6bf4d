"""Synthetic text generators and reference operator implementations for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.catalog import build_sql
from playmart.llm.corpus import WORD_PATTERN
from tests.support import assert_rows, collect_sorted_rows, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# The operators' output and intermediate column names, used to test for name collisions.
CONFLICTING_COLUMNS = """id key row size words blocks odds digest bands component kept shard slot start hash
    doc pool turn guess vector origin copies group_size _word _bits _salt _stripe _base""".split()


def prose(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate random text with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: object = "x") -> str:
    """Replace the words at `positions` with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}-{position}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates_by_brute_force(texts: dict) -> dict:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    )
    return find_connected_components(texts, edges)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(actual: pa.Table, sql_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(build_sql(sql_name)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_sorted_rows(expected))
