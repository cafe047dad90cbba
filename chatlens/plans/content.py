"""Message content analysis: topics, trending terms, linked sites and edit history."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.text import KEYWORD_STEMS
from chatlens.jobs.topics import track_topics
from chatlens.operators import content
from chatlens.operators.edits import edit_history
from chatlens.plans.data_folder import Sandbox, read_accepted
from chatlens.plans.shared_sql import (
    GROUP_MESSAGES,
    MONTH,
    STORED,
    percent,
    rank_sql,
    utc,
)
from chatlens.schemas import CHANNEL_POSTS, GROUP_HISTORY, MESSAGES
from chatlens.sources.tables import read_table

# Example topics: virus mentions, advertising and positive sentiment.
TOPICS = {
    "virus": KEYWORD_STEMS,
    "promo": ("50%", "#brizo", "?a=1"),
    "cheer": ("))", "🔥", "👍"),
}

TOPIC_SPREAD_SQL = f"""
WITH {STORED}, dated AS (SELECT *, {MONTH} FROM stored),
stems(topic, stem) AS (VALUES {', '.join(str((topic, stem)) for topic, stems in TOPICS.items() for stem in stems)}),
mentions AS (
    SELECT *, min(month) OVER (PARTITION BY topic, chat_id) AS debut,
           count(*) OVER (PARTITION BY topic, month, chat_id) AS in_chat
    FROM (SELECT DISTINCT topic, month, chat_id, id, sender_user_id
          FROM dated JOIN stems ON contains(message_text, stem)))
SELECT topic, month, count(id) AS mention_count, {percent('count(id)', 'total')} AS prop,
       count(DISTINCT chat_id) AS chat_count, count(DISTINCT sender_user_id) AS sender_count,
       count(DISTINCT chat_id) FILTER (month = debut) AS new_chat_count,
       first(chat_id ORDER BY in_chat DESC, chat_id) AS top_chat_id
FROM (SELECT month, count(*) AS total, unnest({list(TOPICS)}) AS topic FROM dated GROUP BY month)
LEFT JOIN mentions USING (topic, month) GROUP BY topic, month, total"""


def topic_spread(
    spark: SparkSession, data_dir: str, topics: content.Topics = TOPICS
) -> DataFrame:
    """Extract mentions of each keyword topic and summarize its spread across chats and months."""
    sandbox = Sandbox(spark, data_dir)
    return track_topics(sandbox.archive, sandbox.scratch.path("topics"), topics)


TRENDING_TERMS_SQL = rf"""
WITH {STORED},
uses AS (
    SELECT DISTINCT month, chat_id, id, lower(replace(word, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT *, {MONTH}, unnest(regexp_extract_all(message_text, '[\p{{L}}\p{{M}}]+')) AS word FROM stored)),
months AS (
    SELECT month, count(*) AS in_month, sum(count(*)) OVER () AS in_all
    FROM (SELECT DISTINCT month, chat_id, id FROM uses) GROUP BY month),
counts AS (
    SELECT month, term, count(*) AS message_count, count(DISTINCT chat_id) AS chat_count,
           (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS total_count
    FROM uses GROUP BY month, term),
scored AS (
    SELECT counts.*, total_count * in_month / in_all AS expected,
           (message_count - expected) / sqrt(expected) AS score
    FROM counts JOIN months USING (month))
SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, term) AS position
FROM scored WHERE message_count >= 5 AND message_count > expected QUALIFY position <= 20"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 most overrepresented terms relative to the whole archive, as candidate keywords."""
    return content.trending_terms(read_table(spark, data_dir, MESSAGES))


LINKED_SITES_SQL = rf"""
WITH {STORED},
searched AS (SELECT *, unnest([message_text, IF(content_type = 'web', metadata, NULL)]) AS text FROM stored),
hosts AS (
    SELECT *, unnest(regexp_extract_all(text, '[Hh][Tt][Tt][Pp][Ss]?://([\p{{L}}0-9.-]*)', 1)) AS host FROM searched)
SELECT chat_id, site, count(DISTINCT id) AS message_count, min(send_date) AS first_date, max(send_date) AS last_date,
       {rank_sql('message_count DESC', 'chat_id')}, count(*) OVER (PARTITION BY site) AS chat_count
FROM (SELECT *, regexp_replace(rtrim(lower(host), '.'), '^www\.', '') AS site FROM hosts)
WHERE site != '' GROUP BY chat_id, site"""


def linked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites each chat links to, with the date range and the number of chats linking to each site."""
    return content.linked_sites(read_table(spark, data_dir, MESSAGES))


MESSAGE_EDIT_HISTORY_SQL = f"""
WITH {STORED}, {GROUP_MESSAGES},
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY chat_id, id ORDER BY source, fetch_id) AS turn,
           row_number() OVER (PARTITION BY chat_id, id, message_text ORDER BY source, fetch_id) AS turn_of_text
    FROM (SELECT chat_id, id, message_text, 1 AS source, fetch_id, fetched_at FROM group_messages
          UNION SELECT chat_id, id, message_text, 0, NULL, NULL FROM stored
          UNION SELECT channel_id, id, message, 2, fetch_id, {utc('fetched_at')} FROM channel_posts
                WHERE id IS NOT NULL AND channel_id IS NOT NULL AND date IS NOT NULL)),
runs AS (
    SELECT chat_id, id, message_text, count(*) AS sighting_count, min(turn) AS first_turn,
           first(fetched_at ORDER BY turn) AS first_seen
    FROM sightings GROUP BY chat_id, id, message_text, turn - turn_of_text)
SELECT chat_id, id, row_number() OVER in_order AS version, message_text, sighting_count, first_seen,
       lead(first_seen) OVER in_order AS replaced_at
FROM runs WINDOW in_order AS (PARTITION BY chat_id, id ORDER BY first_turn)
QUALIFY count(*) OVER (PARTITION BY chat_id, id) > 1"""


def message_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text version of each edited message, across the stored table and both feeds."""
    feed_dfs = (
        read_accepted(spark, data_dir, feed) for feed in (GROUP_HISTORY, CHANNEL_POSTS)
    )
    return edit_history(read_table(spark, data_dir, MESSAGES), *feed_dfs)
