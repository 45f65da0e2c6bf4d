"""Export jobs: denormalized songplays, a deduplicated activity log and a user-level sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, shiftrightunsigned, xxhash64

from playmart.functions.times import calendar_fields
from playmart.jobs.star_tables import build_star_warehouse
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS
from playmart.operators.joins import lookup
from playmart.plans.plays import all_not_null, is_play
from playmart.plans.star import artist_labels, filter_songs_with_ids, song_labels
from playmart.session import with_scaled_shuffle_partitions
from playmart.sources import inputs
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse
from playmart.spec import MonthPartitioning, Table, fields

WIDE_SONGPLAYS = Table(
    "songplays_wide",
    (
        *FACT_SONGPLAYS.supplied_fields,
        *fields(title="string", artist_name="string", release_year="int"),
        *fields(year="int", month="int", hour="int", weekday="int"),
    ),
    split=MonthPartitioning("start_time"),
)
CLEAN_LOG = Table(
    "activity_log_clean",
    (*STAGING_EVENTS.fields, *fields(log_day="date", copies="bigint")),
)
SAMPLED_LOG = Table(
    "activity_log_sample", (*STAGING_EVENTS.fields, *fields(log_day="date"))
)


def denormalize_facts(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per fact, enriched with song, artist and calendar attributes.

    Song and artist attributes are combined into one lookup so the facts are joined only once.
    """
    join_keys = ["song_id", "artist_id"]
    attributes = filter_songs_with_ids(songs).select(join_keys).distinct()
    attributes = lookup(attributes, song_labels(songs), ["song_id"])
    attributes = materialize(lookup(attributes, artist_labels(songs), ["artist_id"]))
    enriched_facts = lookup(
        facts.select(FACT_SONGPLAYS.supplied_columns), attributes, join_keys, "left"
    )
    return enriched_facts.withColumns(calendar_fields("start_time")).select(
        WIDE_SONGPLAYS.columns
    )


def export_wide(target: Warehouse, facts: DataFrame, songs: DataFrame) -> int:
    """Overwrite the wide table in `target` and check that its row count matches the facts."""
    exported_count = target.replace(WIDE_SONGPLAYS, denormalize_facts(facts, songs))
    expected_count = facts.count()
    if exported_count != expected_count:
        raise RuntimeError(f"exported {exported_count} rows for {expected_count} facts")
    return exported_count


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, counting `copies` and keeping the min `item_in_session` and `log_day`."""
    dedup_keys = [name for name in STAGING_EVENTS.columns if name != "item_in_session"]
    deduplicated = events.groupBy(dedup_keys).agg(
        F.min("item_in_session").alias("item_in_session"),
        F.min("log_day").alias("log_day"),
        count("*").alias("copies"),
    )
    return deduplicated.select(CLEAN_LOG.columns)


def sample_users(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a hash-sampled `fraction` of users.

    Sampling depends only on the user ID and seed, so it selects the same users across tables and
    runs, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "user_id"), 11) / 2.0**53
    )
    return df.filter(all_not_null("user_id") & (normalized_hash < fraction))


def export_songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized songplays partitioned by year and month, and read the table back."""
    warehouse = build_star_warehouse(spark, data_dir, [FACT_SONGPLAYS])
    export_wide(
        warehouse, warehouse.read(FACT_SONGPLAYS), inputs.song_catalog(spark, data_dir)
    )
    return warehouse.read(WIDE_SONGPLAYS)


def dedupe_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated activity log."""
    deduplicated = deduplicate_events(inputs.activity_log(spark, data_dir))
    return Warehouse.scratch(spark).publish(
        CLEAN_LOG, with_scaled_shuffle_partitions(deduplicated)
    )


def sample_listeners(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Write all events for a deterministic user sample; return per-user record and play counts."""
    sample = sample_users(inputs.activity_log(spark, data_dir), fraction, seed)
    by_user = Warehouse.scratch(spark).publish(SAMPLED_LOG, sample).groupBy("user_id")
    return by_user.agg(
        count("*").alias("records"), count_if(is_play()).alias("play_records")
    )
