"""Incrementally maintained aggregate table of monthly message counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.calendar import utc_month_start
from chatlens.schemas import MESSAGES, Table
from chatlens.sources.archive import Archive

# ``added_count`` is the portion of ``message_count`` added since the last full refresh.
ACTIVITY_COUNTS = Table(
    "activity_counts",
    {
        "chat_id": "bigint",
        "sender_user_id": "bigint",
        "month": "date",
        "message_count": "bigint",
        "added_count": "bigint",
    },
    key=("chat_id", "sender_user_id", "month"),
)


def refresh_activity_counts(archive: Archive) -> None:
    """Update the counts with messages appended by any job since the last refresh.

    The last processed version is committed with the counts, so no batch is counted twice. A full refresh
    happens on the first run and after the messages table is reset or compacted.
    """
    last_processed_version = archive.marks.get(ACTIVITY_COUNTS.name)
    checkpoint = {ACTIVITY_COUNTS.name: archive.version}
    if (
        last_processed_version is None
        or archive.replaced_at(MESSAGES) > last_processed_version
    ):
        counts = _count_by_month(archive.read(MESSAGES), "message_count").withColumn(
            "added_count", F.lit(0)
        )
        archive.commit(replace={ACTIVITY_COUNTS: counts}, marks=checkpoint)
        return

    new_counts = archive.scratch.materialize(
        _count_by_month(
            archive.appended_since(MESSAGES, last_processed_version), "new_count"
        )
    )
    existing_counts = archive.lookup(ACTIVITY_COUNTS, new_counts)
    counts = new_counts.join(
        existing_counts, list(ACTIVITY_COUNTS.key), "left"
    ).selectExpr(
        *ACTIVITY_COUNTS.key,
        "coalesce(message_count, 0) + new_count AS message_count",
        "coalesce(added_count, 0) + new_count AS added_count",
    )
    archive.commit(upsert={ACTIVITY_COUNTS: counts}, marks=checkpoint)


def _count_by_month(messages: DataFrame, count_col: str) -> DataFrame:
    month = utc_month_start("send_date").alias("month")
    return messages.groupBy("chat_id", "sender_user_id", month).agg(
        F.expr(f"count(*) AS {count_col}")
    )
