"""Create and reset the seven warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.staging import build_staging_warehouse
from playmart.model import ALL_TABLES
from playmart.plans.inventory import stored_column_counts, stored_row_counts
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create each of the seven tables if it does not exist."""
    run_concurrently(
        warehouse.spark, (partial(warehouse.create, table) for table in ALL_TABLES)
    )


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the seven tables. Other tables, including quarantines, are kept."""
    run_concurrently(
        warehouse.spark, (partial(warehouse.drop, table) for table in ALL_TABLES)
    )
    create_tables(warehouse)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a partially loaded warehouse twice, and report table statistics before and after."""
    warehouse = build_staging_warehouse(spark, data_dir)
    existing_tables = [table for table in ALL_TABLES if warehouse.exists(table)]
    counts_before = materialize(
        stored_row_counts(warehouse, existing_tables, "rows_before")
    )
    reset(warehouse)
    reset(warehouse)
    return (
        stored_column_counts(warehouse)
        .join(counts_before, "table_name", "left")
        .join(stored_row_counts(warehouse, column="rows_after"), "table_name")
    )
