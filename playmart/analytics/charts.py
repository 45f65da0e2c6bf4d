"""Song and artist charts and rankings, all aggregated from the songplay fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    unix_date,
)

from playmart.functions.times import to_date, week_start
from playmart.operators.joins import null_safe_join, lookup
from playmart.operators.ranking import rank_all, top_per_group
from playmart.plans.star import artist_labels, read_songplays, song_labels
from playmart.sources import inputs
from playmart.sources.scratch import materialize


def aggregate_plays_and_listeners(
    facts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count `plays` and exact distinct `listeners` per group."""
    return facts.groupBy(*group_cols).agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )


def weekly_chart(facts: DataFrame, places: int = 20) -> DataFrame:
    """Return each week's most played songs with their previous rank and weeks on the chart.

    The previous week's rank may be far outside the chart. To avoid sorting a full week, it is
    computed as one plus the number of higher-ranked songs, which are counted in parallel.
    """
    weekly_counts = materialize(
        aggregate_plays_and_listeners(
            facts, week_start("start_time").alias("week_start"), "song_id"
        )
    )
    chart = top_per_group(
        weekly_counts, ["week_start"], [desc("plays"), "song_id"], places
    )
    previous_week = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "plays"
    )

    # Both broadcast tables have at most `places` rows per calendar week.
    chart_keys = broadcast(chart.select("week_start", "song_id"))
    previous_plays = broadcast(
        previous_week.join(chart_keys, ["week_start", "song_id"])
    )
    previous_ranks = (
        previous_week.toDF("week_start", "rival", "rival_plays")
        .join(previous_plays, "week_start")
        .filter("rival_plays > plays OR (rival_plays = plays AND rival <= song_id)")
        .groupBy("week_start", "song_id")
        .agg(count("*").alias("previous_place"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, ["week_start", "song_id"], "left").select(
        "week_start",
        "place",
        "song_id",
        "plays",
        "listeners",
        "previous_place",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def fastest_risers(facts: DataFrame, places: int = 5) -> DataFrame:
    """Return each day's top songs by `lift`: listeners divided by the prior 7-day daily mean.

    Add-one smoothing of the numerator and denominator keeps the lift finite for new songs.
    """
    song_window = Window.partitionBy("song_id").orderBy(unix_date("play_date"))
    prior_week_window = song_window.rangeBetween(-7, -1)
    daily_listeners = (
        facts.groupBy(to_date("start_time").alias("play_date"), "song_id")
        .agg(count_distinct("user_id").alias("listeners"))
        .withColumn(
            "prior_listeners",
            coalesce(F.sum("listeners").over(prior_week_window), lit(0)),
        )
    )
    smoothed_current = col("listeners") + 1
    smoothed_prior = col("prior_listeners") + 7
    # The quotient has 26 decimal places, enough to distinguish ratios that would tie as doubles.
    exact_lift = smoothed_current.cast("decimal(12,0)") / smoothed_prior.cast(
        "decimal(25,0)"
    )
    order_by = [exact_lift.desc(), desc("listeners"), "song_id"]
    return top_per_group(daily_listeners, ["play_date"], order_by, places).select(
        "play_date",
        "place",
        "song_id",
        "listeners",
        "prior_listeners",
        (7 * smoothed_current / smoothed_prior).alias("lift"),
    )


def local_favourites(facts: DataFrame, songs: DataFrame, places: int = 3) -> DataFrame:
    """Return the most played artists per listener location, with their `share` of its plays."""
    artist_counts = materialize(
        aggregate_plays_and_listeners(facts, "location", "artist_id")
    )
    totals = artist_counts.groupBy("location").agg(F.sum("plays").alias("all_plays"))
    top_artists = top_per_group(
        artist_counts, ["location"], [desc("plays"), "artist_id"], places
    )
    with_names = lookup(top_artists, artist_labels(songs), ["artist_id"], "left")
    return null_safe_join(with_names, totals, ["location"], "inner").select(
        "location",
        "place",
        "artist_id",
        "artist_name",
        "plays",
        "listeners",
        (col("plays") / col("all_plays")).alias("share"),
    )


def play_shares(facts: DataFrame) -> DataFrame:
    """Rank all artists by play count, with their share and cumulative share of total plays."""
    artist_counts = facts.groupBy("artist_id").agg(
        count("*").alias("plays"), count_if(col("level") == "paid").alias("paid_plays")
    )
    return rank_all(artist_counts, [desc("plays"), "artist_id"], "plays").selectExpr(
        "artist_id",
        "place",
        "plays",
        "paid_plays",
        "plays / total AS share",
        "running_total / total AS cumulative_share",
    )


def coverage_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Count how many catalog songs have been played, per release decade (null if unknown)."""
    song_decades = song_labels(songs).selectExpr(
        "song_id", "CAST(release_year div 10 * 10 AS int) AS decade"
    )
    play_counts = facts.groupBy("song_id", "user_id").count()
    play_stats = (
        lookup(play_counts, song_decades, ["song_id"])
        .groupBy("decade")
        .agg(
            count_distinct("song_id").alias("played_songs"),
            F.sum("count").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    catalog_counts = song_decades.groupBy("decade").agg(count("*").alias("songs"))
    return (
        null_safe_join(catalog_counts, play_stats, ["decade"], "left")
        .fillna(0, ["played_songs", "plays", "listeners"])
        .withColumn("played_share", col("played_songs") / col("songs"))
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's 20 most played songs with their current and previous rank."""
    return weekly_chart(
        read_songplays(spark, data_dir, "start_time", "user_id", "song_id")
    )


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top five songs by listener growth relative to the previous week."""
    return fastest_risers(
        read_songplays(spark, data_dir, "start_time", "user_id", "song_id")
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most played artists per listener location."""
    facts = read_songplays(spark, data_dir, "location", "user_id", "artist_id")
    return local_favourites(facts, inputs.song_catalog(spark, data_dir))


def artist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by actual play count to show how plays concentrate among the top artists."""
    return play_shares(read_songplays(spark, data_dir, "artist_id", "level"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of the catalog played at least once, by release decade."""
    facts = read_songplays(spark, data_dir, "user_id", "song_id")
    return coverage_by_decade(facts, inputs.song_catalog(spark, data_dir))
