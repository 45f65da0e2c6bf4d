"""Churn and upgrade propensity models with a four-week prediction horizon.

Features come from `aggregate_daily_activity` rows before a cutoff. To prevent data leakage, the
model is trained on features from one horizon earlier, whose labels were known at the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exp,
    expr,
    lit,
    size,
    struct,
    when,
)

from playmart.functions.times import to_date, timestamp_literal, seconds_between
from playmart.plans.plays import all_not_null
from playmart.sources import inputs
from playmart.sources.scratch import materialize, create_scratch_folder

HORIZON = timedelta(days=28)
# Upgrade offer views are rare, so they use a longer lookback window.
OFFER_LOOKBACK = 2 * HORIZON
DEFAULT_CUTOFF = date(2024, 12, 23)


@dataclass(frozen=True)
class PropensityTask:
    """A prediction task defined by SQL expressions.

    `population` and `features` reference the columns of `aggregate_recent_behaviour`. `outcome`
    references a user's `later_records` and `later_paid_records` within the horizon.
    """

    label: str
    population: str
    features: tuple[str, ...]
    outcome: str


CHURN = PropensityTask(
    label="churned",
    population="true",
    features=(
        "idle_days",
        "log1p(active_days)",
        "log1p(active_days_lately)",
        "log1p(records)",
        # Expected visits since the user was last seen, given their past visit frequency.
        "log1p(idle_days * (active_days - 1) / (known_days - idle_days + 1))",
    ),
    outcome="later_records = 0",
)
UPGRADE = PropensityTask(
    label="upgraded",
    population="level = 'free'",
    features=(
        # Offer view rate, smoothed towards a prior for users with little history.
        "ln((offer_views + 0.5) / (free_records + 40))",
        "log1p(records)",
        "idle_days",
    ),
    outcome="later_paid_records > 0",
)


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate the log into the models' input: one row per user, day and level."""
    valid_events = events.filter(all_not_null("user_id", "ts"))
    return valid_events.groupBy("user_id", to_date("ts").alias("day"), "level").agg(
        count("*").alias("records"),
        count_if(col("page") == "Upgrade").alias("offer_views"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )


def aggregate_recent_behaviour(daily_activity: DataFrame, cutoff: date) -> DataFrame:
    """Return one row of activity metrics per user active in the horizon before `cutoff`."""

    def when_recent(column: str, lookback: timedelta = HORIZON) -> Column:
        return when(col("day") >= cutoff - lookback, col(column))

    def days_since(timestamp: Column) -> Column:
        return (
            seconds_between(timestamp, timestamp_literal(cutoff)).cast("double")
            / 86_400
        )

    timestamped_level = when(when_recent("level").isNotNull(), struct("last", "level"))
    by_user = _filter_date_range(
        daily_activity, cutoff - OFFER_LOOKBACK, cutoff
    ).groupBy("user_id")
    return by_user.agg(
        size(collect_set(when_recent("day"))).alias("active_days"),
        size(collect_set(when_recent("day", HORIZON / 2))).alias("active_days_lately"),
        F.sum(when_recent("records")).alias("records"),
        days_since(F.min(when_recent("first"))).alias("known_days"),
        days_since(F.max("last")).alias("idle_days"),
        F.max(timestamped_level)["level"].alias("level"),
        F.sum("offer_views").alias("offer_views"),
        F.sum(expr("IF(level = 'free', records, 0)")).alias("free_records"),
    ).filter(col("active_days") > 0)


def with_outcome(
    users: DataFrame, task: PropensityTask, daily_activity: DataFrame, cutoff: date
) -> DataFrame:
    """Add the task's label column: the observed outcome in the horizon starting at `cutoff`."""
    by_user = _filter_date_range(daily_activity, cutoff, cutoff + HORIZON).groupBy(
        "user_id"
    )
    future_activity = by_user.agg(
        F.sum("records").alias("later_records"),
        F.sum(expr("IF(level = 'paid', records, 0)")).alias("later_paid_records"),
    )
    joined = users.join(future_activity, "user_id", "left").fillna(
        0, future_activity.columns[1:]
    )
    return joined.select(*users.columns, expr(task.outcome).alias(task.label))


def train(
    task: PropensityTask, daily_activity: DataFrame, cutoff: date, path: str
) -> LogisticRegressionModel:
    """Fit a model on data available at `cutoff`, and save it to `path`, which must not exist."""
    train_cutoff = cutoff - HORIZON
    examples = with_outcome(
        _build_population_features(task, daily_activity, train_cutoff),
        task,
        daily_activity,
        train_cutoff,
    ).selectExpr("inputs", f"CAST({task.label} AS double) AS label", "1D AS weight")
    # A weak prior for each class keeps the fit well defined when one or both classes are missing.
    prior = daily_activity.sparkSession.range(0, 2, 1, 1).selectExpr(
        f"array_repeat(0D, {len(task.features)})", "CAST(id AS double)", "0.01D"
    )
    train_df = materialize(examples.union(prior)).withColumn(
        "features", array_to_vector("inputs")
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01).fit(train_df)
    model.save(path)
    return model


def score(
    task: PropensityTask,
    model: LogisticRegressionModel | str,
    daily_activity: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict a `probability` for the task's users at `cutoff`, given a model or its path."""
    fitted_model = (
        LogisticRegressionModel.load(model) if isinstance(model, str) else model
    )
    terms = (
        float(weight) * col("inputs")[i]
        for i, weight in enumerate(fitted_model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(fitted_model.intercept))))
    return (
        _build_population_features(task, daily_activity, cutoff)
        .withColumn("probability", probability)
        .drop("inputs")
    )


def backtest(
    task: PropensityTask, events: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Train and score at a past `cutoff`, and return each probability with the observed outcome.

    The model is saved to `model_path`, which must not exist. By default it is saved to a scratch
    folder that lasts only as long as this application.
    """
    daily_activity = materialize(aggregate_daily_activity(events))
    path = (
        model_path
        or f"{create_scratch_folder(events.sparkSession, 'model')}/{task.label}"
    )
    scored = score(
        task, train(task, daily_activity, cutoff, path), daily_activity, cutoff
    )
    return with_outcome(scored, task, daily_activity, cutoff)


def _filter_date_range(daily_activity: DataFrame, start: date, end: date) -> DataFrame:
    return daily_activity.filter((col("day") >= start) & (col("day") < end))


def _build_population_features(
    task: PropensityTask, daily_activity: DataFrame, cutoff: date
) -> DataFrame:
    features = array(*map(expr, task.features)).cast("array<double>")
    return (
        aggregate_recent_behaviour(daily_activity, cutoff)
        .filter(task.population)
        .withColumn("inputs", features)
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each recently active user's probability of not returning within four weeks."""
    predictions = backtest(
        CHURN, inputs.activity_log(spark, data_dir), cutoff, model_path
    )
    return predictions.select("user_id", "active_days", "churned", "probability")


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each recently active free user's probability of upgrading within four weeks."""
    predictions = backtest(
        UPGRADE, inputs.activity_log(spark, data_dir), cutoff, model_path
    )
    return predictions.select("user_id", "upgraded", "probability")
