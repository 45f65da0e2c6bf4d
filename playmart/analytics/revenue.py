"""Revenue reports: subscriber movements and the allocation of subscription fees to artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lag, struct, trunc

from playmart.functions.times import to_date, week_start
from playmart.operators.joins import lookup
from playmart.operators.ranking import rank_all
from playmart.plans.plays import all_not_null
from playmart.plans.star import read_songplays
from playmart.sources import inputs
from playmart.sources.scratch import materialize


def royalty_shares(facts: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of fees from paid plays under two common royalty models.

    `pro_rata_share` pools all fees and splits them by plays, so one heavy user can skew it.
    `user_centric_share` splits each listener's fee among the artists that listener played.
    """
    month = trunc(to_date("start_time"), "month").alias("month")
    paid_plays = facts.filter(col("level") == "paid")
    play_counts = materialize(paid_plays.groupBy(month, "user_id", "artist_id").count())
    user_totals = play_counts.groupBy("month", "user_id").agg(
        F.sum("count").alias("user_plays")
    )
    monthly_totals = user_totals.groupBy("month").agg(
        F.sum("user_plays").alias("all_plays"), count("*").alias("all_listeners")
    )
    return (
        lookup(play_counts, user_totals, ["month", "user_id"])
        .groupBy("month", "artist_id")
        .agg(
            F.sum("count").alias("plays"),
            count("*").alias("listeners"),
            F.sum(col("count") / col("user_plays")).alias("fees"),
        )
        .join(broadcast(monthly_totals), "month")
        .selectExpr(
            "month",
            "artist_id",
            "plays",
            "listeners",
            "plays / all_plays AS pro_rata_share",
            "fees / all_listeners AS user_centric_share",
        )
    )


def weekly_movements(events: DataFrame) -> DataFrame:
    """Compute weekly changes in `subscribers` from each user's last known subscription level.

    A user's level carries forward through weeks with no events. Timestamp ties are broken by the
    largest level.
    """
    week = week_start("ts").alias("week_start")
    is_paid = F.max(struct("ts", "level"))["level"] == "paid"
    was_paid = lag("pays").over(Window.partitionBy("user_id").orderBy("week_start"))
    movements = (
        events.filter(all_not_null("user_id", "ts", "level"))
        .groupBy("user_id", week, "level")
        .agg(F.max("ts").alias("ts"))
        .groupBy("user_id", "week_start")
        .agg(is_paid.alias("pays"))
        .withColumn("paid_before", was_paid)
        .groupBy("week_start")
        .agg(
            count("*").alias("users"),
            expr("count_if(pays AND paid_before IS NULL) AS joined"),
            expr("count_if(pays AND NOT paid_before) AS upgraded"),
            expr("count_if(paid_before AND NOT pays) AS downgraded"),
        )
    )
    net_changes = movements.withColumn("net", expr("joined + upgraded - downgraded"))
    running_totals = rank_all(net_changes, ["week_start"], "net")
    return running_totals.select(
        *movements.columns, col("running_total").alias("subscribers")
    )


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's monthly pro-rata and user-centric shares of subscription fees."""
    facts = read_songplays(
        spark, data_dir, "start_time", "user_id", "artist_id", "level"
    )
    return royalty_shares(facts)


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's new, upgraded and downgraded subscribers, and the end-of-week total."""
    return weekly_movements(inputs.activity_log(spark, data_dir))
