"""Message content analysis: topic mentions, trending terms and linked sites."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.calendar import utc_month_start
from chatlens.functions.numbers import percent_of
from chatlens.functions.text import distinct_terms, extract_link_hosts, contains_any
from chatlens.operators.lookups import reset_partitioning
from chatlens.operators.ranking import top_n_per_group, rank_large_groups
from chatlens.sources.scratch import ScratchFolder

Topics = Mapping[str, Iterable[str]]

# Sentinel term added to every message that has terms, so monthly totals do not need a second scan.
_ANY_TERM = ""


def topic_mentions(messages: DataFrame, topics: Topics) -> DataFrame:
    """Return one row per message and matching ``topic``. A topic matches if the text contains any of its stems."""
    matched_topics = F.array(
        *(
            F.when(contains_any("message_text", stems), topic)
            for topic, stems in topics.items()
        )
    )
    all_stems = [stem for stems in topics.values() for stem in stems]
    matched_messages = messages.where(contains_any("message_text", all_stems))
    return matched_messages.withColumn(
        "topic", F.explode(matched_topics.cast("array<string>"))
    ).dropna(subset="topic")


def topic_spread(messages: DataFrame, mentions: DataFrame, topics: Topics) -> DataFrame:
    """Aggregate ``topic_mentions`` output into mention, chat and sender counts per topic and archive month.

    ``new_chat_count`` counts chats mentioning the topic for the first time; ``top_chat_id`` has the most mentions.
    """
    month = utc_month_start("send_date").alias("month")
    keys = ["topic", "month"]
    topic_names = F.array(*map(F.lit, topics)).cast("array<string>")
    months = (
        messages.groupBy(month)
        .agg(F.expr("count(*) AS total"))
        .withColumn("topic", F.explode(topic_names))
    )
    senders = mentions.groupBy("topic", month).agg(
        F.expr("count(DISTINCT sender_user_id) AS sender_count")
    )
    by_chat = mentions.groupBy("topic", month, "chat_id").count()
    chats = by_chat.withColumn(
        "debut", F.min("month").over(Window.partitionBy("topic", "chat_id"))
    ).groupBy(*keys)
    chats = chats.agg(
        F.expr("sum(count) AS mention_count"),
        F.expr("count(*) AS chat_count"),
        F.expr("count_if(month = debut) AS new_chat_count"),
        F.expr("min_by(chat_id, (-count, chat_id)) AS top_chat_id"),
    )
    count_cols = ["chat_count", "sender_count", "new_chat_count"]
    stats = (
        months.join(chats, keys, "left")
        .join(senders, keys, "left")
        .fillna(0, ["mention_count", *count_cols])
    )
    mention_pct = percent_of("mention_count", "total").alias("prop")
    return stats.select(*keys, "mention_count", mention_pct, *count_cols, "top_chat_id")


def trending_terms(
    messages: DataFrame, top_n: int = 20, min_messages: int = 5
) -> DataFrame:
    """Return each month's ``top_n`` terms, ranked by how far ``message_count`` exceeds its expected value.

    The expected value is based on archive-wide frequency, and ``score`` is the excess in Poisson standard deviations.
    """
    tokenized = messages.select(
        utc_month_start("send_date").alias("month"),
        "chat_id",
        distinct_terms("message_text").alias("terms"),
    )
    term = F.explode(
        F.when(F.size("terms") > 0, F.array_append("terms", _ANY_TERM))
    ).alias("term")
    by_chat = (
        tokenized.select("month", "chat_id", term)
        .groupBy("month", "term", "chat_id")
        .count()
    )
    counts = by_chat.groupBy("month", "term").agg(
        F.expr("sum(count) AS message_count"), F.expr("count(*) AS chat_count")
    )
    counts = counts.withColumn(
        "total_count", F.sum("message_count").over(Window.partitionBy("term"))
    )
    counts = ScratchFolder(messages.sparkSession).materialize(
        counts.where(f"message_count >= {min_messages:d}")
    )

    monthly_totals = counts.where(F.col("term") == _ANY_TERM).selectExpr(
        "month", "message_count AS in_month", "total_count AS in_all"
    )
    trending = counts.join(monthly_totals, "month").where(
        "1BD * message_count * in_all > 1BD * total_count * in_month"
    )
    scored = trending.withColumn(
        "expected", F.expr("1D * total_count * in_month / in_all")
    ).withColumn("score", F.expr("(message_count - expected) / sqrt(expected)"))
    top_terms = top_n_per_group(
        scored, ["month"], [F.desc("score"), "term"], keep=top_n
    )
    return top_terms.selectExpr(
        *counts.columns, "expected", "score", "bigint(position) AS position"
    )


def linked_sites(messages: DataFrame) -> DataFrame:
    """Return the message count, date range and in-chat rank per chat and ``site``, plus the site's ``chat_count``.

    Links are extracted from the message text and, for web posts, from the metadata.
    """
    search_text = F.concat_ws(
        " ", "message_text", F.expr("IF(content_type = 'web', metadata, NULL)")
    )
    site = F.explode(extract_link_hosts(search_text)).alias("site")
    links = (
        messages.where(search_text.contains("://"))
        .select("chat_id", site, "send_date")
        .groupBy("chat_id", "site")
    )
    links = links.agg(
        F.expr("count(*) AS message_count"),
        F.expr("min(send_date) AS first_date"),
        F.expr("max(send_date) AS last_date"),
    )
    links = ScratchFolder(messages.sparkSession).materialize(links)
    chat_counts = reset_partitioning(
        links.groupBy("site").agg(F.expr("count(*) AS chat_count"))
    )
    ranked = rank_large_groups(links, ["chat_id"], "message_count")
    return ranked.join(chat_counts, "site").select(
        *links.columns, "place", "chat_count"
    )
