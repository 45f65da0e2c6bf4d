"""Approximate aggregates from mergeable, bounded-size sketches, where exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from playmart.functions.times import to_date, week_start
from playmart.plans.plays import (
    PLAY_KEYS,
    SONG_KEYS,
    play_records,
    valid_duration_seconds,
)
from playmart.session import create_small_dataframe
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.spec import MonthPartitioning, Table, fields

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAILY_AUDIENCE = Table(
    "daily_audience",
    fields(day="date", records="bigint", listeners="binary", songs="binary"),
    split=MonthPartitioning("day"),
)


def _hll_sketch_agg(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K)


def artist_audiences(events: DataFrame) -> DataFrame:
    """Return the exact `records` count and approximate distinct `listeners` per artist name."""
    by_artist = play_records(events, "artist", "user_id").groupBy("artist")
    return by_artist.agg(
        count("*").alias("records"),
        hll_sketch_estimate(_hll_sketch_agg("user_id")).alias("listeners"),
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one row per day with HyperLogLog sketches of its listeners and songs."""
    by_day = play_records(events, *PLAY_KEYS).groupBy(to_date("ts").alias("day"))
    return by_day.agg(
        count("*").alias("records"),
        _hll_sketch_agg("user_id").alias("listeners"),
        _hll_sketch_agg(*SONG_KEYS).alias("songs"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners and songs per day, week, month and all time.

    Only the output of `build_daily_sketches` is needed.
    """
    periods = create_map(
        *(lit("day"), col("day")),
        *(lit("week"), week_start("day")),
        *(lit("month"), trunc("day", "month")),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.min(coalesce("period", "day")).alias("period_start"),
            F.sum("records").alias("records"),
            *(
                hll_sketch_estimate(hll_union_agg(c)).alias(c)
                for c in ("listeners", "songs")
            ),
        )
        .drop("period")
    )


def length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of played song length per week and level."""
    quantiles = percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        play_records(events, "ts")
        .filter(valid_duration_seconds("length").isNotNull())
        .groupBy(week_start("ts").alias("week_start"), "level")
        .agg(
            count("*").alias("records"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
        )
    )


def heavy_songs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the heavy hitters: songs with at least `share` of all play records.

    To avoid one counter per song, a Misra-Gries summary with 2 / `share` counters yields at most
    that many candidates, with no false negatives. A second pass computes exact counts for only
    those candidates.
    """
    hashed_plays = play_records(events, *SONG_KEYS).select(
        *SONG_KEYS, xxhash64(*SONG_KEYS).alias("fingerprint")
    )
    candidates = hashed_plays.freqItems(["fingerprint"], share / 2).first()[0]
    is_candidate = expr(
        f"fingerprint IN ({','.join(f'{c}L' for c in candidates) or 'NULL'})"
    )
    counts = (
        hashed_plays.groupBy(*(when(is_candidate, col(name)) for name in SONG_KEYS))
        .count()
        .collect()
    )
    total = sum(record_count for _, _, record_count in counts)
    return create_small_dataframe(
        events.sparkSession,
        (
            (*row, total)
            for row in counts
            if row[0] is not None and row[2] / total >= share
        ),
        "song string, artist string, records bigint, total_records bigint",
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners using small, fixed memory per artist."""
    return artist_audiences(inputs.activity_log(spark, data_dir))


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily audience sketches and roll them up into weekly, monthly and all-time reach."""
    sketches = build_daily_sketches(inputs.activity_log(spark, data_dir))
    return estimate_reach(Warehouse.scratch(spark).publish(DAILY_AUDIENCE, sketches))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of played song length per week and subscription level."""
    return length_quantiles(inputs.activity_log(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the songs that account for at least 0.1% of all plays."""
    return heavy_songs(inputs.activity_log(spark, data_dir))
