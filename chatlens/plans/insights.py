"""Plans for advanced analytics: chat and author graphs, approximate aggregates and small ML models."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.models.forecast import backtest_weekly_volume
from chatlens.models.rhythm import cluster_hourly_profiles, hourly_profiles
from chatlens.models.unanswered import HOLDOUT_START_DATE, predict_unanswered
from chatlens.operators import coverage, lengths, network, retention
from chatlens.plans.data_folder import read_history
from chatlens.plans.shared_sql import LABELLED, MONTH, STORED, percent
from chatlens.schemas import CHATS, MESSAGES
from chatlens.sources.scratch import ScratchFolder
from chatlens.sources.tables import read_table, read_tables

_MEMBERS = """
members AS (
    SELECT DISTINCT chat_id, sender_user_id FROM messages
    WHERE chat_id IN (SELECT id FROM chats) AND sender_user_id IN (SELECT id FROM users))"""


def _correlation_sql(authors: str) -> str:
    return f"""CASE WHEN count(DISTINCT total) FILTER ({authors}) > 1 AND count(DISTINCT mean) FILTER ({authors}) > 1
                    THEN round(corr(total, mean) FILTER ({authors}), 6) END"""


VERBOSITY_CORRELATION_SQL = f"""
WITH {LABELLED}
SELECT chat_title, count(*) AS author_count, {_correlation_sql('true')} AS correlation,
       count(*) FILTER (total > 100) AS active_count, {_correlation_sql('total > 100')} AS active_correlation
FROM (SELECT chat_title, name, count(*) AS total, avg(text_length) AS mean FROM authored GROUP BY ALL)
WHERE mean IS NOT NULL GROUP BY chat_title"""


def verbosity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between authors' message counts and mean text lengths in each chat."""
    return lengths.verbosity_correlation(
        read_history(spark, data_dir).author_tally(text_totals=True)
    )


CHAT_AUTHOR_OVERLAP_SQL = f"""
WITH {_MEMBERS}, sized AS (SELECT *, count(*) OVER (PARTITION BY chat_id) AS authors FROM members)
SELECT a.chat_id AS chat_a, b.chat_id AS chat_b, count(*) AS shared_authors,
       a.authors AS authors_a, b.authors AS authors_b, count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.sender_user_id = b.sender_user_id AND a.chat_id < b.chat_id
GROUP BY chat_a, chat_b, a.authors, b.authors"""


def chat_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared author count and Jaccard similarity for each pair of chats with authors in common."""
    return network.chat_author_overlap(read_history(spark, data_dir))


CHAT_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_MEMBERS},
links AS (SELECT DISTINCT a.chat_id AS near, b.chat_id AS far FROM members a JOIN members b USING (sender_user_id)),
reach AS (
    SELECT id AS chat_id, id AS origin FROM chats
    UNION SELECT far, origin FROM reach JOIN links ON near = chat_id WHERE origin < far)
SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size
FROM (SELECT chat_id, min(origin) AS community_id FROM reach GROUP BY ALL)"""


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of chats linked by shared authors."""
    return network.chat_communities(read_history(spark, data_dir))


AUTHOR_RETENTION_SQL = f"""
WITH {STORED},
written AS (
    SELECT DISTINCT chat_id, sender_user_id, {MONTH} FROM stored
    WHERE chat_id IN (SELECT id FROM chats) AND sender_user_id IN (SELECT id FROM users)),
careers AS (
    SELECT chat_id, min(month) AS cohort, max(month) AS last_month, list(month) AS months
    FROM written GROUP BY chat_id, sender_user_id)
SELECT chat_id, cohort, month, count(*) AS cohort_size, count(*) FILTER (list_contains(months, month)) AS writing_count,
       count(*) FILTER (last_month >= month) AS remaining_count, {percent('writing_count', 'cohort_size')} AS prop
FROM careers JOIN (SELECT DISTINCT chat_id, month FROM written) USING (chat_id)
WHERE month >= cohort GROUP BY chat_id, cohort, month"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention per chat, with cohorts defined by the month of each author's first message."""
    return retention.author_retention(read_history(spark, data_dir))


def starter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the influence of each chat's authors based on who responds when they send the day's first message."""
    return network.starter_influence(read_history(spark, data_dir))


def approx_monthly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per chat and month, with totals per chat, per month and overall."""
    return coverage.approx_monthly_authors(read_table(spark, data_dir, MESSAGES))


def approx_text_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quartiles for each chat."""
    return lengths.approx_length_quartiles(read_history(spark, data_dir))


def author_rhythm_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group active authors into up to four clusters by their hourly activity profiles."""
    profiles = hourly_profiles(read_history(spark, data_dir))
    return cluster_hourly_profiles(
        profiles, model_dir or ScratchFolder(spark).path("rhythms")
    )


def unanswered_prediction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of no reply for each conversation from December 2022 on, training on earlier data."""
    return predict_unanswered(
        read_history(spark, data_dir),
        HOLDOUT_START_DATE,
        model_dir or ScratchFolder(spark).path("silence"),
    )


def chat_volume_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the message volume forecast on each chat's last four weeks, training on its earlier weeks."""
    messages, chats = read_tables(spark, data_dir, MESSAGES, CHATS)
    return backtest_weekly_volume(
        messages, chats, model_dir or ScratchFolder(spark).path("volume")
    )
