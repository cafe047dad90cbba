"""Cohort retention of authors in each chat."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.numbers import percent_of
from chatlens.operators.history import History


def author_retention(history: History) -> DataFrame:
    """Compute retention per chat and ``cohort`` (first active month) for each of the chat's active months from then on.

    ``writing_count`` authors (``prop`` percent of the cohort) were active that month, and ``remaining_count`` that month
    or later. Rows are aggregated per chat and author before joining, and per chat, cohort and month before sorting.
    """
    active_months = F.collect_set(F.trunc(history.dimension("day"), "month")).alias(
        "months"
    )
    author_months = history.of_known_senders(
        history.messages.groupBy("chat_id", "sender_user_id").agg(active_months)
    )
    monthly_activity = author_months.selectExpr(
        "chat_id",
        "array_min(months) AS cohort",
        "array_max(months) AS last",
        "explode(months) AS month",
    )
    monthly_counts = monthly_activity.groupBy("chat_id", "cohort", "month").agg(
        F.expr(
            "struct(count(*) AS writing, count_if(month = last) AS leaving) AS counts"
        )
    )
    cohorts = monthly_counts.join(history.chats, "chat_id").withColumn(
        "months", F.collect_set("month").over(Window.partitionBy("chat_id"))
    )
    cohorts = cohorts.groupBy("chat_id", "cohort").agg(
        F.expr("any_value(months) AS months"),
        F.expr("map_from_entries(collect_list((month, counts))) AS by_month"),
    )
    cohort_months = (
        cohorts.withColumn("month", F.explode("months"))
        .where("month >= cohort")
        .selectExpr(
            "chat_id",
            "cohort",
            "month",
            "by_month[cohort].writing AS cohort_size",
            "coalesce(by_month[month].writing, 0) AS writing_count",
            "coalesce(by_month[month].leaving, 0) AS leaving",
        )
    )
    remaining_count = F.sum("leaving").over(
        Window.partitionBy("chat_id", "cohort").orderBy(F.desc("month"))
    )
    retention_pct = percent_of("writing_count", "cohort_size")
    return cohort_months.withColumns(
        {"remaining_count": remaining_count, "prop": retention_pct}
    ).drop("leaving")
