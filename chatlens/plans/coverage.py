"""Data completeness checks for the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import coverage
from chatlens.plans.shared_sql import COVERAGE_MEASURES, MIN_FETCH_DATE, STORED
from chatlens.schemas import ARCHIVE_TABLES, CHATS, MESSAGES
from chatlens.sources.tables import read_table, read_tables

CHAT_COVERAGE_SQL = f"""
WITH {STORED}
SELECT chats.id, username, {COVERAGE_MEASURES}
FROM chats JOIN stored ON chat_id = chats.id GROUP BY ALL ORDER BY username NULLS LAST, chats.id"""


def chat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's archived date range and its message, media and upload counts, ordered by username."""
    coverage_df = coverage.chat_coverage(*read_tables(spark, data_dir, MESSAGES, CHATS))
    return coverage_df.orderBy(F.asc_nulls_last("username"), "id")


LATE_START_CHATS_SQL = f"FROM ({CHAT_COVERAGE_SQL}) WHERE min_date > {MIN_FETCH_DATE}"


def late_start_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chats whose earliest archived message is later than the minimum fetch date."""
    return coverage.late_start_chats(*read_tables(spark, data_dir, MESSAGES, CHATS))


PENDING_MEDIA_COUNT_SQL = """
SELECT count(*) AS pending_count FROM messages
WHERE uploaded IS NULL AND content_type IN ('photo', 'video') AND chat_id IN (SELECT id FROM chats)"""


def pending_media_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many photos and videos still wait to be uploaded."""
    return coverage.pending_media_count(*read_tables(spark, data_dir, MESSAGES, CHATS))


CHANNEL_HISTORY_GAPS_SQL = f"""
WITH {STORED}
SELECT chat_id, id + 1 AS first_missing, lead(id) OVER by_id - 1 AS last_missing,
       lead(id) OVER by_id - id - 1 AS missing_count,
       send_date AS date_before, lead(send_date) OVER by_id AS date_after
FROM stored WHERE sender_user_id = chat_id
WINDOW by_id AS (PARTITION BY chat_id ORDER BY id) QUALIFY missing_count > 0"""


def channel_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of post ids missing from each channel's archive, for use in a backfill."""
    return coverage.channel_history_gaps(read_table(spark, data_dir, MESSAGES))


UNREPORTED_MESSAGES_SQL = """
SELECT chat_id,
       CASE WHEN c.id IS NULL THEN 'no_chat' WHEN c.title IS NULL THEN 'no_title'
            WHEN sender_user_id = chat_id THEN 'channel_post' ELSE 'no_user' END AS reason,
       count(*) AS message_count, count(DISTINCT sender_user_id) AS sender_count
FROM messages LEFT JOIN chats c ON c.id = chat_id LEFT JOIN users u ON u.id = sender_user_id
WHERE c.title IS NULL OR u.id IS NULL GROUP BY ALL"""


def unreported_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages excluded from reports, by chat and reason."""
    return coverage.unreported_messages(*read_tables(spark, data_dir, *ARCHIVE_TABLES))
