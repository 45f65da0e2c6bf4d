"""Table statistics: columns, row counts and distinct values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playmart.model import ALL_TABLES
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's key in `dfs`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """Return the row count per `table_name`, so that one action counts all tables."""
    counts = {name: df.agg(count("*").alias(column)) for name, df in dfs.items()}
    return labelled_union("table_name", counts)


def stored_row_counts(
    warehouse: Warehouse,
    tables: Sequence[Table] = ALL_TABLES,
    column: str = "row_count",
) -> DataFrame:
    """Return the number of stored rows per `table_name`, aliased as `column`."""
    return row_counts({table.name: warehouse.read(table) for table in tables}, column)


def stored_columns(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """List the columns in the file schema of each existing table, sorted by table and position."""
    existing = sorted(filter(warehouse.exists, tables), key=lambda table: table.name)
    schemas = run_concurrently(
        warehouse.spark, (partial(warehouse.stored_schema, t) for t in existing)
    )
    return create_small_dataframe(
        warehouse.spark,
        (
            (table.name, field.name, position, field.dataType.simpleString())
            for table, schema in zip(existing, schemas)
            for position, field in enumerate(schema, 1)
        ),
        "table_name string, column_name string, position int, data_type string",
    )


def stored_column_counts(
    warehouse: Warehouse, column: str = "column_count"
) -> DataFrame:
    """Return the number of stored columns per `table_name`, aliased as `column`."""
    by_table = stored_columns(warehouse).groupBy("table_name")
    return by_table.agg(F.max("position").alias(column))
