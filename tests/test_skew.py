"""Data skew tests: rows are distributed across tasks even when half of all messages share one author, chat and day."""

import pytest
from pyspark.sql import functions as F

from chatlens import History
from chatlens.operators import authors, conversations, lengths, resume, shares
from chatlens.schemas import CHANNEL_POSTS

MESSAGE_COUNT = 120_000

# Scale cluster partition sizes down to the test data and disable automatic broadcast joins.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(scope="module")
def lopsided(spark) -> History:
    session = spark.newSession()
    for key, value in SCALED_DOWN_SETTINGS.items():
        session.conf.set(key, value)
    messages_df = session.range(MESSAGE_COUNT, numPartitions=8).selectExpr(
        "id",
        "timestamp_seconds(30000 + id % 50000 + IF(id % 2 = 0, 0, id % 7) * 86400) AS send_date",
        "IF(id % 2 = 0, 0, id % 200) AS chat_id",
        "IF(id % 2 = 0, 0, id % 400) AS sender_user_id",
        "'messageText' AS content_type",
        "string(id) AS message_text",
    )
    chats_df = session.range(200).selectExpr("id", "string(id) AS title")
    users_df = session.range(400).selectExpr(
        "id", "string(id) AS first_name", "'' AS last_name", "'' AS username"
    )
    return History.of(messages_df, chats_df, users_df)


def newer_posts(history: History):
    resume_points = resume.stored_resume_points(
        history.messages.withColumn("send_date", F.timestamp_seconds(F.lit(0)))
    )
    return resume.filter_incremental(
        history.messages.withColumn("fetch_id", F.col("id")),
        resume_points,
        CHANNEL_POSTS,
    )


def answered_openings(history: History):
    sender_expr = "IF(id = 0, 1, sender_user_id)"
    answered_history = History(
        history.messages.withColumn("sender_user_id", F.expr(sender_expr)),
        history.chats,
        history.authors,
    )
    return conversations.drop_starter_repeats(answered_history)


@pytest.mark.parametrize(
    "operator",
    [
        shares.message_hours,
        authors.messages_with_weekday_counts,
        lengths.text_lengths_with_mean,
        newer_posts,
        answered_openings,
    ],
)
def test_hot_key_is_distributed_across_tasks(lopsided, operator):
    partition_ids = (
        operator(lopsided).withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    rows_per_task = partition_ids.value_counts().field("counts").to_pylist()
    assert sum(rows_per_task) >= MESSAGE_COUNT / 2
    assert max(rows_per_task) < MESSAGE_COUNT / 5
