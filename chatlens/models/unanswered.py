"""Predict unanswered conversations with logistic regression on the day's opening message and the chat's history."""

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.conversations import first_message_per_sender, opener_and_reply
from chatlens.operators.history import History
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import checkpoint

_OPENER_FEATURES = {
    "asks": "int(contains(message_text, '?'))",
    "exclaims": "int(contains(message_text, '!'))",
    "has_text": "int(message_text != '')",
    "log_length": "log1p(length(message_text))",
    "time_of_day": "hour / 24",
    "weekend": "int(weekday(day) >= 5)",
}

# Partition keys for the log odds of no reply on prior days, with additive smoothing of two days per outcome.
_HISTORICAL_FEATURE_KEYS = {
    "chat_silence": "chat_id",
    "starter_silence": "chat_id, starter_id",
}

FEATURES = (*_OPENER_FEATURES, *_HISTORICAL_FEATURE_KEYS)

# By default, conversations on or after this date are scored and excluded from training.
HOLDOUT_START_DATE = date(2022, 12, 1)


def conversation_features(history: History) -> DataFrame:
    """Return ``starter_id``, the ``unanswered`` label and features as of the opening, per ``chat_id`` and ``day``.

    Text is reduced to numeric features before the first shuffle. Historical feature windows hold one row per day.
    """
    feature_exprs = [
        f"coalesce(double({expr}), 0D) AS {name}"
        for name, expr in _OPENER_FEATURES.items()
    ]
    messages = history.daytime().selectExpr(
        "chat_id", "day", "send_date", "id", "sender_user_id", *feature_exprs
    )
    days = opener_and_reply(
        history.of_known_senders(first_message_per_sender(messages)), *_OPENER_FEATURES
    )
    days = days.selectExpr(
        "*", "opener.sender_user_id AS starter_id", "reply IS NULL AS unanswered"
    )

    def build_log_odds_sql(name: str, partition_keys: str) -> str:
        window = f"OVER (PARTITION BY {partition_keys} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return f"ln((count_if(unanswered) {window} + 2) / (count_if(NOT unanswered) {window} + 2)) AS {name}"

    historical_exprs = [
        build_log_odds_sql(name, keys)
        for name, keys in _HISTORICAL_FEATURE_KEYS.items()
    ]
    opener_cols = [f"opener.{name}" for name in _OPENER_FEATURES]
    return days.selectExpr(
        "chat_id", "day", "starter_id", "unanswered", *opener_cols, *historical_exprs
    )


def predict_unanswered(
    history: History, holdout_start: date, model_dir: str
) -> DataFrame:
    """Train on days before ``holdout_start`` and score each remaining conversation's ``probability`` of no reply.

    Writes the ``model`` and ``quality.json``, with the holdout ROC AUC, to ``model_dir``. If the training set is
    empty, no model is saved and predictions fall back to the chat's smoothed historical unanswered rate.
    """
    days = checkpoint(conversation_features(history))
    days = days.withColumns(
        {
            "features": array_to_vector(F.array(*FEATURES)),
            "label": F.expr("double(unanswered)"),
        }
    )
    training = days.where(F.col("day") < holdout_start)
    holdout = days.where(F.col("day") >= holdout_start)

    if training.isEmpty():
        log_odds = F.col("chat_silence")
    else:
        model = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-4, family="binomial"
        ).fit(training)
        model.save(f"{model_dir}/model")
        # Avoid ``transform``: it serializes the model's session, which fails once the session has used an Observation.
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients.toArray())
        )
        log_odds = sum(terms, F.lit(model.intercept))
    scored = holdout.withColumn("probability", 1 / (1 + F.exp(-log_odds)))

    label_counts = dict(scored.groupBy("unanswered").count().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(scored) if len(label_counts) == 2 else None
    metrics = {
        "features": FEATURES,
        "held_out_days": sum(label_counts.values()),
        "area_under_roc": auc,
    }
    HadoopFolder(days.sparkSession, model_dir).create_text(
        "quality.json", json.dumps(metrics)
    )
    return scored.select("chat_id", "day", "starter_id", "unanswered", "probability")
