"""Compute a batch's changes to the archive. Each function returns only the batch's keys, never the whole table.

For a ``messages`` argument, passing the batch's ``get_stored_state`` result is sufficient and much cheaper.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.ranking import top_n_per_group
from chatlens.schemas import MESSAGES, Table
from chatlens.sources.key_filter import KeyFilter

MESSAGE_KEY = list(MESSAGES.key)
STATE_COLUMNS = [*MESSAGES.key, *MESSAGES.revisable]

# Messages of these types have no media to archive, so later fetches never update them.
HAS_FINAL_TYPE = "content_type IN ('text', 'web')"
IS_SETTLED = f"(uploaded IS NOT NULL OR coalesce({HAS_FINAL_TYPE}, false))"


def get_stored_state(messages: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the key and mutable columns of stored messages matching the batch's keys. Message text is not read."""
    return KeyFilter(batch, MESSAGES.key)(messages.select(STATE_COLUMNS))


def profile_changes(stored: DataFrame, profiles: DataFrame, table: Table) -> DataFrame:
    """Add the upsert ``action`` to profiles (one per key). Incoming values, including nulls, overwrite stored ones."""
    values = f"struct({', '.join(table.values)})"
    existing = stored.selectExpr(*table.key, f"{values} AS before")
    action = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before <=> {values} THEN 'unchanged' ELSE 'updated' END"
    return profiles.join(existing, list(table.key), "left").selectExpr(
        *table.columns, f"{action} AS action"
    )


def distinct_senders(messages: DataFrame) -> DataFrame:
    """Return the ``id`` of each distinct message sender."""
    return messages.selectExpr("sender_user_id AS id").distinct()


def deduplicate_group_messages(group_messages: DataFrame) -> DataFrame:
    """Convert accepted group messages to archive rows, keeping the earliest fetch of each message."""
    earliest = top_n_per_group(group_messages, MESSAGE_KEY, ["fetch_id"])
    return earliest.selectExpr(
        "*", "string(NULL) AS metadata", "string(NULL) AS uploaded"
    ).select(*MESSAGES.columns)


def new_group_messages(messages: DataFrame, group_messages: DataFrame) -> DataFrame:
    """Return group messages not yet in the archive. Stored messages are never updated, even if they were edited."""
    return deduplicate_group_messages(group_messages).join(
        messages, MESSAGE_KEY, "left_anti"
    )


def merge_posts(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Merge accepted channel posts into one message row per key, with its upsert ``action``.

    Posts are applied in fetch order. The first post for a new key inserts it. Later posts update only type and
    metadata, and only until the row is settled (see ``IS_SETTLED``). This reduces to one aggregation per key:
    use the first post with a final type, falling back to the latest post.

    Date, sender and text always come from the first post and are used only for inserts.
    """
    media = "struct(content_type, metadata)"
    first_final_media = f"min_by({media}, IF({HAS_FINAL_TYPE}, fetch_id, NULL))"
    incoming = posts.groupBy(*MESSAGE_KEY).agg(
        F.expr(
            "min_by(struct(send_date, sender_user_id, message_text), fetch_id) AS body"
        ),
        F.expr(f"coalesce({first_final_media}, max_by({media}, fetch_id)) AS media"),
    )
    stored = messages.selectExpr(
        *MESSAGE_KEY, f"{media} AS stored_media", f"{IS_SETTLED} AS settled"
    )
    action = """CASE WHEN settled IS NULL THEN 'inserted'
                     WHEN settled OR media <=> stored_media THEN 'unchanged'
                     ELSE 'updated' END AS action"""
    joined = incoming.join(stored, MESSAGE_KEY, "left")
    return joined.selectExpr(
        *MESSAGE_KEY, "body.*", "media.*", "string(NULL) AS uploaded", action
    )


def receipt_outcomes(receipts: DataFrame) -> DataFrame:
    """Return each message's ``link`` from its latest successful copy (null if none) and its ``last_error``."""
    return receipts.groupBy(*MESSAGE_KEY).agg(
        F.expr(
            "max_by(url, IF(url IS NOT NULL AND error IS NULL, receipt_id, NULL)) AS link"
        ),
        F.expr("max_by(error, IF(error IS NOT NULL, receipt_id, NULL)) AS last_error"),
    )


def get_link_updates(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``uploaded`` from ``links`` (one per key) and return the key and mutable columns of changed messages."""
    joined = messages.join(
        links.where("link IS NOT NULL").select(*MESSAGE_KEY, "link"), MESSAGE_KEY
    )
    changed = joined.where("NOT uploaded <=> link")
    return changed.selectExpr(
        *MESSAGE_KEY, "content_type", "metadata", "link AS uploaded"
    )


def receipt_problems(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return receipts needing manual review: ``no_message`` if the message is not stored, else ``only_failures``."""
    stored = messages.selectExpr(*MESSAGE_KEY, "true AS stored")
    problem = "CASE WHEN stored IS NULL THEN 'no_message' WHEN link IS NULL THEN 'only_failures' END AS problem"
    problems = outcomes.join(stored, MESSAGE_KEY, "left").selectExpr(
        *MESSAGE_KEY, problem, "last_error"
    )
    return problems.where("problem IS NOT NULL")
