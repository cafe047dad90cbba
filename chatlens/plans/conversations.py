"""Daily conversation statistics per chat: sizes, starters and responders."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import conversations
from chatlens.plans.data_folder import read_history
from chatlens.plans.shared_sql import LABELLED, OPENINGS, SIZES, percent, rank_sql


def _load_conversation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations.conversation_sizes(
        read_history(spark, data_dir).author_tally("conversation_day")
    )


def _load_daily_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations.daily_openings(read_history(spark, data_dir))


def _day_count_sql(authors: str, condition: str = "true") -> str:
    return f"""
WITH {LABELLED}, {OPENINGS}
SELECT chat_title, {authors}, count(*) AS n_days, {rank_sql('count(*) DESC')}
FROM openings WHERE {condition} GROUP BY chat_title, {authors}"""


CONVERSATION_SIZES_SQL = f"WITH {LABELLED}, {SIZES} FROM sizes"


def conversation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per chat and day, assigning early-morning messages to the previous day."""
    return _load_conversation_sizes(spark, data_dir)


CONVERSATION_HISTOGRAM_SQL = f"""
WITH {LABELLED}, {SIZES}
SELECT chat_title, n_messages, count(*) AS n_convos, n_messages < 105 AS charted FROM sizes GROUP BY ALL"""


def conversation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations by chat and size."""
    return conversations.conversation_histogram(
        _load_conversation_sizes(spark, data_dir)
    )


CONVERSATION_STATS_SQL = f"""
WITH {LABELLED}, {SIZES}
SELECT chat_title, count(*) AS total_convos, median(n_messages) AS median_convo_length,
       avg(n_messages) AS mean_convo_length
FROM sizes GROUP BY ALL"""


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's conversation count and median and mean conversation size."""
    return conversations.conversation_stats(_load_conversation_sizes(spark, data_dir))


DAYTIME_MESSAGES_SQL = f"""
WITH {LABELLED}, {OPENINGS}
SELECT chat_id, id, chat_title, name, send_date, day, hour(send_date)::INT AS hour FROM daytime"""


def daytime_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages eligible to start or respond to a conversation, with the day they belong to."""
    return conversations.daytime_messages(read_history(spark, data_dir))


OPENING_PAIRS_SQL = (
    f"WITH {LABELLED}, {OPENINGS} SELECT * EXCLUDE (responder) FROM openings"
)


def opening_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of the first two messages of each day."""
    return conversations.opening_pairs(read_history(spark, data_dir))


OPENING_PAIR_COUNTS_SQL = _day_count_sql(
    "starter, second_author", "second_author IS NOT NULL"
)


def opening_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each pair of authors sent the first two messages."""
    return conversations.opening_pair_counts(opening_pairs(spark, data_dir))


DROP_STARTER_REPEATS_SQL = f"""
WITH {LABELLED}, {OPENINGS},
kept AS (
    FROM daytime WINDOW talk AS (PARTITION BY chat_title, day ORDER BY send_date, chat_id, id)
    QUALIFY row_number() OVER talk = 1 OR name != first_value(name) OVER talk)
SELECT chat_id, id, chat_title, day, name, send_date,
       row_number() OVER (PARTITION BY chat_title, day ORDER BY send_date, chat_id, id) AS position
FROM kept"""


def drop_starter_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's conversation, dropping all of the starter's messages except the first."""
    return conversations.drop_starter_repeats(read_history(spark, data_dir))


STARTER_RESPONDER_SQL = f"WITH {LABELLED}, {OPENINGS} FROM openings"


def starter_responder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's starter, second-message author and first responder."""
    return _load_daily_openings(spark, data_dir)


RESPONDER_PAIR_COUNTS_SQL = _day_count_sql(
    "starter, responder", "responder IS NOT NULL"
)


def responder_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations for each pair of starter and responder."""
    return conversations.responder_pair_counts(_load_daily_openings(spark, data_dir))


STARTER_COUNTS_SQL = _day_count_sql("starter")


def starter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chat's authors by the number of conversations they started."""
    return conversations.starter_counts(opening_pairs(spark, data_dir))


RESPONDER_COUNTS_SQL = _day_count_sql("responder")


def responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chat's authors by how often they respond first. Unanswered days have a null responder."""
    return conversations.responder_counts(_load_daily_openings(spark, data_dir))


UNANSWERED_RATE_SQL = f"""
WITH {LABELLED}, {OPENINGS}
SELECT *, {percent('n_single', 'n_total')} AS "percent"
FROM (SELECT chat_title, starter, count(*) - count(responder) AS n_single, count(*) AS n_total
      FROM openings GROUP BY ALL)
WHERE n_single > 0"""


def unanswered_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each starter's conversations that received no response."""
    return conversations.unanswered_rate(_load_daily_openings(spark, data_dir))
