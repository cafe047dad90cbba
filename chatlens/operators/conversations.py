"""Conversation sizes, starters and responders. A conversation is one day of messages in one chat.

Sizes include all messages and use an early-morning day boundary. Openings consider only daytime messages,
so that late-night messages are not mistaken for the start of the next day's conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.numbers import percent_of
from chatlens.operators.history import MAX_PUSHED_CHAT_IDS, History, sum_message_counts
from chatlens.operators.lookups import salted_join
from chatlens.operators.ranking import (
    top_n_per_group,
    add_row_number_by_slices,
    rank_large_groups,
)
from chatlens.sources.scratch import ScratchFolder

# The size chart shows conversations with fewer messages than this.
CHARTED_BELOW = 105

# Skew threshold: a chat's day with more messages than this is sorted in short time slices instead of in one task.
CROWDED_ABOVE = 50_000
SLICE_SECONDS = 10

_DAY = ["chat_title", "day"]
_IN_ORDER = ["send_date", "chat_id", "id"]


def conversation_sizes(tally: DataFrame) -> DataFrame:
    """Return ``n_messages`` per title and ``day`` from counts aggregated by ``conversation_day``."""
    sizes = sum_message_counts(tally, "conversation_day")
    return sizes.selectExpr(
        "chat_title", "conversation_day AS day", "message_count AS n_messages"
    )


def conversation_histogram(
    sizes: DataFrame, charted_below: int = CHARTED_BELOW
) -> DataFrame:
    """Count conversations per chat and size, flagging the sizes within the chart's range."""
    counts = sizes.groupBy("chat_title", "n_messages").agg(
        F.expr("count(*) AS n_convos")
    )
    return counts.withColumn("charted", F.expr(f"n_messages < {charted_below:d}"))


def conversation_stats(sizes: DataFrame) -> DataFrame:
    """Return each chat's conversation count and exact median and mean size. Input has one row per chat and day."""
    return sizes.groupBy("chat_title").agg(
        F.expr("count(*) AS total_convos"),
        F.expr("median(n_messages) AS median_convo_length"),
        F.expr("avg(n_messages) AS mean_convo_length"),
    )


def daytime_messages(history: History) -> DataFrame:
    """Return the messages eligible to open or answer a conversation, with their author, day and hour."""
    return history.label(history.daytime()).select(
        "chat_id", "id", "chat_title", "name", "send_date", "day", "hour"
    )


def daily_openings(history: History, crowded_above: int = CROWDED_ABOVE) -> DataFrame:
    """Return the ``starter``, ``second_author`` (possibly the starter) and ``responder`` per title and day.

    A cheap count first finds chats that may have a skewed day. Their rows are reduced in stages, with one shuffle
    per stage. All other candidates are repartitioned once by title and day, so they need no further shuffles.
    """
    candidates = _get_opener_candidates(history)
    is_skewed = _is_high_volume_chat(history, crowded_above)
    return _get_opening_messages(candidates.where(~is_skewed).repartition(*_DAY)).union(
        _get_opening_messages(candidates.where(is_skewed))
    )


def opening_pairs(history: History) -> DataFrame:
    """Return ``daily_openings`` without the responder, which avoids the count that detects skewed days."""
    first_two = top_n_per_group(
        _get_opener_candidates(history), _DAY, _IN_ORDER, keep=2
    )
    return _pivot_names_by_turn(first_two, "starter", "second_author")


def opening_pair_counts(openings: DataFrame) -> DataFrame:
    """Count the days on which each ordered pair of authors wrote the first two messages."""
    return _count_days(
        openings.where("second_author IS NOT NULL"), "starter", "second_author"
    )


def responder_pair_counts(openings: DataFrame) -> DataFrame:
    """Count the days on which each author was the first to reply to each starter."""
    return _count_days(openings.where("responder IS NOT NULL"), "starter", "responder")


def starter_counts(openings: DataFrame) -> DataFrame:
    """Count the days on which each author started the conversation."""
    return _count_days(openings, "starter")


def responder_counts(openings: DataFrame) -> DataFrame:
    """Count the days on which each author replied first. The row with a null responder counts unanswered days."""
    return _count_days(openings, "responder")


def unanswered_rate(openings: DataFrame) -> DataFrame:
    """Return each starter's percentage of unanswered conversations, omitting starters who always got a reply."""
    starters = openings.groupBy("chat_title", "starter").agg(
        F.expr("count_if(responder IS NULL) AS n_single"), F.expr("count(*) AS n_total")
    )
    return starters.where("n_single > 0").withColumn(
        "percent", percent_of("n_single", "n_total")
    )


def drop_starter_repeats(
    history: History, crowded_above: int = CROWDED_ABOVE
) -> DataFrame:
    """Keep each day's opening message and all messages from other authors, numbered by ``position``.

    A cheap count first finds any skewed days. All other days use a single window.
    """
    messages = history.label(history.daytime()).select(
        "chat_id", "id", *_DAY, "name", "send_date"
    )
    skewed_days = (
        sum_message_counts(history.chat_tally("day"), "day")
        .where(f"message_count > {crowded_above:d}")
        .select(*_DAY)
    )
    skewed_days = ScratchFolder(messages.sparkSession).materialize(skewed_days)
    if skewed_days.isEmpty():
        return _rank_within_days(messages)
    regular, skewed = (
        salted_join(messages, skewed_days, _DAY, "id", how)
        for how in ("left_anti", "left_semi")
    )
    return (
        _rank_within_days(regular)
        .unionByName(_rank_within_sliced_days(skewed))
        .select(*messages.columns, "position")
    )


def first_message_per_sender(messages: DataFrame) -> DataFrame:
    """Return each sender's first message per ``chat_id`` and ``day``."""
    return top_n_per_group(
        messages, ["chat_id", "day", "sender_user_id"], ["send_date", "id"]
    ).drop("position")


def opener_and_reply(first_messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the ``opener`` and the first ``reply`` from another sender, if any, per ``chat_id`` and ``day``.

    Expects the output of ``first_message_per_sender``. Both columns are structs of ``send_date, id, sender_user_id``
    and ``extra_fields``.
    """
    message_struct = (
        f"struct({', '.join(['send_date', 'id', 'sender_user_id', *extra_fields])})"
    )
    first_two = top_n_per_group(
        first_messages, ["chat_id", "day"], ["send_date", "id"], keep=2
    )
    return first_two.groupBy("chat_id", "day").agg(
        F.expr(f"min({message_struct}) AS opener"),
        F.expr(f"min(IF(position = 2, {message_struct}, NULL)) AS reply"),
    )


def _get_opener_candidates(history: History) -> DataFrame:
    """Return each sender's first two daytime messages per chat and day, joining labels to these rows only."""
    messages = history.daytime().select(
        "chat_id", "day", "sender_user_id", "send_date", "id"
    )
    return history.label(
        top_n_per_group(
            messages, ["chat_id", "day", "sender_user_id"], ["send_date", "id"], keep=2
        )
    )


def _is_high_volume_chat(history: History, crowded_above: int) -> Column:
    """Build a predicate for titles whose chats' peak daily counts sum to more than ``crowded_above``.

    It filters on chat id to allow predicate pushdown. If there are too many ids to push down, or one of them also
    appears under a low-volume title, the predicate matches every row.
    """
    daily_counts = history.daytime().groupBy("chat_id", "day").count()
    peak_counts = history.with_title(
        daily_counts.groupBy("chat_id").agg(F.max("count").alias("message_count"))
    )
    skewed_titles = sum_message_counts(peak_counts).where(
        f"message_count > {crowded_above:d}"
    )
    skewed_chats = history.chats.join(skewed_titles, "chat_title", "left_semi").where(
        "chat_id IS NOT NULL"
    )
    chat_ids = [row.chat_id for row in skewed_chats.take(MAX_PUSHED_CHAT_IDS + 1)]
    if not chat_ids:
        return F.lit(False)
    predicate = F.col("chat_id").isin(chat_ids)
    if len(chat_ids) > MAX_PUSHED_CHAT_IDS or history.chats.where(
        predicate
    ).count() > len(chat_ids):
        return F.lit(True)
    return predicate


def _get_opening_messages(candidates: DataFrame) -> DataFrame:
    """Find each day's starter, second author and responder.

    With at most two messages per author, a day's first three include both its second message and any first reply.
    """
    by_author = top_n_per_group(candidates, [*_DAY, "name"], _IN_ORDER, keep=2)
    pivoted = _pivot_names_by_turn(
        top_n_per_group(by_author, _DAY, _IN_ORDER, keep=3),
        "starter",
        "second_author",
        "third_author",
    )
    responder_sql = (
        "IF(second_author = starter, third_author, second_author) AS responder"
    )
    return pivoted.selectExpr(*_DAY, "starter", "second_author", responder_sql)


def _rank_within_days(messages: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_DAY).orderBy(*_IN_ORDER)
    row_number = F.row_number().over(window).cast("bigint")
    ranked = messages.withColumns(
        {"turn": row_number, "starter": F.first("name").over(window)}
    )
    return ranked.where("turn = 1 OR name != starter").select(
        *messages.columns, row_number.alias("position")
    )


def _rank_within_sliced_days(messages: DataFrame) -> DataFrame:
    openers = messages.groupBy(*_DAY).agg(
        F.min(F.struct(*_IN_ORDER, "name")).alias("opener")
    )
    joined = salted_join(messages, openers, _DAY, "id")
    joined = joined.where(
        "name != opener.name OR (chat_id = opener.chat_id AND id = opener.id)"
    )
    sliced = joined.withColumn(
        "slice", F.expr(f"floor(unix_seconds(send_date) / {SLICE_SECONDS})")
    )
    return add_row_number_by_slices(sliced, _DAY, "slice", _IN_ORDER).select(
        *messages.columns, "position"
    )


def _pivot_names_by_turn(ranked: DataFrame, *columns: str) -> DataFrame:
    names = [
        F.expr(f"max(IF(position = {pos}, name, NULL)) AS {column}")
        for pos, column in enumerate(columns, 1)
    ]
    return ranked.groupBy(*_DAY).agg(*names)


def _count_days(openings: DataFrame, *authors: str) -> DataFrame:
    counts = openings.groupBy("chat_title", *authors).agg(F.expr("count(*) AS n_days"))
    return rank_large_groups(counts, ["chat_title"], "n_days").select(
        "chat_title", *authors, "n_days", "place"
    )
