"""Forecast each chat's weekly message volume with exponential smoothing.

The smoothed level is a weighted sum of past weeks, so it is a plain aggregation: weeks without messages need no
rows, and one pass computes every chat's level for several smoothing factors at several backtest cutoffs. The
factor with the lowest backtest error is used for all chats.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.calendar import utc_week_start
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import checkpoint

SMOOTHING_FACTORS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8)
DEFAULT_SMOOTHING_FACTOR = 0.2
NUM_BACKTESTS = 6


def backtest_weekly_volume(
    messages: DataFrame, chats: DataFrame, model_dir: str, horizon: int = 4
) -> DataFrame:
    """Hold out the last ``horizon`` weeks and return each chat's ``actual`` and ``predicted`` count per ``week``.

    Chats with no messages before the holdout are excluded. Writes each chat's smoothed ``levels`` to ``model_dir``,
    along with ``quality.json``, which compares the squared error to a naive baseline repeating the last known week.
    """
    spark = messages.sparkSession
    weekly = messages.groupBy("chat_id", utc_week_start("send_date").alias("week")).agg(
        F.expr("count(*) AS actual")
    )
    weekly = checkpoint(
        weekly.join(chats.selectExpr("id AS chat_id"), "chat_id", "left_semi")
    )
    holdout_start = F.date_sub(
        F.lit(weekly.agg(F.max("week")).first()[0]).cast("date"), 7 * (horizon - 1)
    )

    # Age is measured in weeks; the last week before the holdout has age 1.
    training = weekly.withColumn(
        "age", (F.date_diff(holdout_start, "week") / 7).cast("int")
    ).where("age > 0")
    factor = _select_smoothing_factor(training, horizon)
    levels = training.groupBy("chat_id").agg(
        F.expr(f"{_smoothed_level_sql(factor, 'age')} AS predicted"),
        F.expr("sum(IF(age = 1, actual, 0)) AS last_week"),
    )
    levels.write.parquet(f"{model_dir}/levels")
    levels = spark.read.schema(levels.schema).parquet(f"{model_dir}/levels")

    forecasts = levels.selectExpr(
        "*", f"explode(sequence(0, {7 * (horizon - 1)}, 7)) AS days_ahead"
    )
    forecasts = forecasts.withColumn("week", F.date_add(holdout_start, "days_ahead"))
    holdout = weekly.where(F.col("week") >= holdout_start)
    results = forecasts.join(holdout, ["chat_id", "week"], "left").fillna(0, "actual")
    errors = results.selectExpr(
        "sum(pow(actual - predicted, 2)) AS squared_error",
        "sum(pow(actual - last_week, 2)) AS baseline_squared_error",
    )
    metrics = {"smoothing_factor": factor, **errors.first().asDict()}
    HadoopFolder(spark, model_dir).create_text("quality.json", json.dumps(metrics))
    return results.select("chat_id", "week", "actual", "predicted")


def _smoothed_level_sql(factor: float, age_col: str) -> str:
    """Build SQL for the smoothed count over weeks of positive age. Weights sum to 1 over the chat's lifetime."""
    weighted_sum = f"sum(IF({age_col} > 0, actual * {factor}D * pow(1 - {factor}D, {age_col} - 1), NULL))"
    return f"try_divide({weighted_sum}, 1 - pow(1 - {factor}D, max({age_col})))"


def _select_smoothing_factor(training: DataFrame, horizon: int) -> float:
    """Run a rolling-origin backtest and return the smoothing factor with the lowest squared error."""
    folds = training.selectExpr(
        "*",
        f"explode(sequence({horizon}, {horizon * NUM_BACKTESTS}, {horizon})) AS start",
    )
    folds = folds.withColumn("age_then", F.expr("age - start")).where(
        f"age_then > -{horizon}"
    )
    levels = [
        F.expr(f"{_smoothed_level_sql(factor, 'age_then')} AS level_{n}")
        for n, factor in enumerate(SMOOTHING_FACTORS)
    ]
    actual_mean = F.expr(f"sum(IF(age_then > 0, 0, actual)) / {horizon} AS outcome")
    backtests = folds.groupBy("chat_id", "start").agg(actual_mean, *levels)
    errors = backtests.selectExpr(
        *(f"sum(pow(level_{n} - outcome, 2))" for n in range(len(levels)))
    ).first()
    return (
        DEFAULT_SMOOTHING_FACTOR
        if errors[0] is None
        else min(zip(errors, SMOOTHING_FACTORS))[1]
    )
