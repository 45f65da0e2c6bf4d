"""Compaction and maintenance for a warehouse receiving batch loads, streams and backfills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, struct

from playmart.jobs.repairs import add_songs, rebuild_month
from playmart.jobs.staging import build_staging_warehouse
from playmart.jobs.star_tables import fill_star
from playmart.model import FACT_SONGPLAYS, STAGING_TABLES, STAR_TABLES, row_quarantine
from playmart.operators.constraints import filter_complete_rows, with_identity
from playmart.operators.repeats import digest
from playmart.plans.inventory import row_counts, stored_row_counts
from playmart.plans.plays import PLAY_KEYS, play_records
from playmart.plans.star import collapsed_matches, filter_songs_with_ids, play_details
from playmart.session import run_concurrently, create_small_dataframe
from playmart.sources import inputs
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse, daily_load_label
from playmart.streaming.ingest import log_to_star_job
from playmart.streaming.runner import replay

_MONTH_COLUMNS = ["year", "month"]


def compact_star(warehouse: Warehouse) -> dict[str, int]:
    """Compact the star tables and their quarantines, and return rewritten row counts per table.

    Incremental loads skip rows already in these tables, so replaying a compacted delivery adds
    nothing. Staging is not compacted because deliveries are replayed or rolled back by load
    label.
    """
    tables = [*STAR_TABLES, *map(row_quarantine, STAR_TABLES)]
    counts = run_concurrently(
        warehouse.spark, (partial(warehouse.compact, table) for table in tables)
    )
    return {table.name: count for table, count in zip(tables, counts)}


def compact_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact load per log day, then compare IDs and load counts across a compaction."""
    warehouse = Warehouse.scratch(spark)
    events = inputs.activity_log(spark, data_dir)
    songs = inputs.song_catalog(spark, data_dir)
    plays = play_details(play_records(events, *PLAY_KEYS), "log_day")

    def keep_earliest_log_day(df: DataFrame) -> DataFrame:
        columns = FACT_SONGPLAYS.supplied_columns
        by_fact = df.groupBy(*columns, *df.drop(*columns, "log_day").columns)
        return by_fact.agg(F.min("log_day").alias("log_day"))

    with collapsed_matches(
        plays, filter_songs_with_ids(songs), keep_earliest_log_day
    ) as candidates:
        valid_facts = filter_complete_rows(candidates, FACT_SONGPLAYS)
        daily_loads = valid_facts.withColumn("load", daily_load_label("log_day")).hint(
            "rebalance", "load"
        )
        warehouse.replace(
            FACT_SONGPLAYS, with_identity(daily_loads, FACT_SONGPLAYS.key)
        )

    def count_loads_per_month(output_column: str) -> DataFrame:
        by_month = warehouse.scan(FACT_SONGPLAYS).groupBy(_MONTH_COLUMNS)
        return broadcast(
            materialize(by_month.agg(count_distinct("load").alias(output_column)))
        )

    fact_key = struct("start_time", digest(FACT_SONGPLAYS.supplied_columns)).alias(
        "fact"
    )
    ids_before = materialize(
        warehouse.read(FACT_SONGPLAYS).select(
            fact_key, expr("songplay_id AS id_before")
        )
    )
    load_counts_before = count_loads_per_month("loads_before")
    warehouse.compact(FACT_SONGPLAYS)
    compacted_facts = (
        warehouse.scan(FACT_SONGPLAYS)
        .select("*", fact_key)
        .join(ids_before, "fact", "left")
    )
    comparison = compacted_facts.join(load_counts_before, _MONTH_COLUMNS, "left").join(
        count_loads_per_month("loads_after"), _MONTH_COLUMNS
    )
    return comparison.select(
        *FACT_SONGPLAYS.columns, "id_before", "loads_before", "loads_after"
    )


def maintain_warehouse(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 1
) -> DataFrame:
    """Load, stream new logs, add new songs and backfill a month; report counts after each stage."""
    warehouse = build_staging_warehouse(spark, data_dir)
    log_lines_path = inputs.table_path(data_dir, "log_lines")
    streaming_job = log_to_star_job(inputs.log_paths(spark, data_dir))
    stages = {
        "load": lambda: fill_star(warehouse, *map(warehouse.read, STAGING_TABLES)),
        "stream_log": lambda: replay(
            streaming_job, log_lines_path, inputs.LINES_SCHEMA, warehouse
        ),
        "add_songs": lambda: add_songs(warehouse, inputs.song_files(spark, data_dir)),
        "backfill": lambda: rebuild_month(
            warehouse, *map(warehouse.read, STAGING_TABLES), year, month
        ),
    }
    report_rows = []
    for step, (stage, run_stage) in enumerate(stages.items(), 1):
        run_stage()
        distinct_keys = {
            t.name: warehouse.read(t).select(t.key).distinct() for t in STAR_TABLES
        }
        table_stats = stored_row_counts(warehouse).join(
            row_counts(distinct_keys, "keys"), "table_name", "left"
        )
        report_rows += [(step, stage, *row) for row in table_stats.collect()]
    schema = "step int, stage string, table_name string, row_count bigint, distinct_keys bigint"
    return create_small_dataframe(spark, report_rows, schema)
