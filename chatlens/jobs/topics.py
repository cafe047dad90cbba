"""Track user-defined keyword topics across the archive."""

from pyspark.sql import DataFrame

from chatlens.operators.content import Topics, topic_mentions, topic_spread
from chatlens.schemas import MESSAGES
from chatlens.sources.archive import Archive
from chatlens.sources.tables import write_result


def track_topics(archive: Archive, output_dir: str, topics: Topics) -> DataFrame:
    """Write topic ``mentions`` and their ``monthly`` summary under a new ``output_dir``, and return the summary."""
    messages = archive.read(MESSAGES)
    message_texts = messages.select(
        *MESSAGES.key, "send_date", "sender_user_id", "message_text"
    )
    mentions = write_result(
        topic_mentions(message_texts, topics), f"{output_dir}/mentions"
    )
    return write_result(
        topic_spread(messages, mentions, topics), f"{output_dir}/monthly"
    )
