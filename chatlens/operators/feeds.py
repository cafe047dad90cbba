"""Convert raw feed records to archive rows and flag invalid records with a rejection reason.

``check`` validates each record in a single pass. Its result has a ``reason`` column, null for valid records,
and is split by ``get_accepted_records`` and ``get_rejected_records``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.files import object_name
from chatlens.operators.ranking import top_n_per_group
from chatlens.schemas import CHANNEL_POSTS, GROUP_HISTORY, Table
from chatlens.sources.dumps import JSON_OUTPUT_OPTIONS, RAW_LINE

# Larger timestamps are assumed to have been sent in milliseconds by mistake.
MAX_EPOCH_SECONDS = 10**10

# Media, document attribute and web page types reported by the messenger.
PHOTO = "MessageMediaPhoto"
DOCUMENT = "MessageMediaDocument"
WEB_PAGE = "MessageMediaWebPage"
FILE_NAME_ATTRIBUTE = "DocumentAttributeFilename"
VIDEO_ATTRIBUTE = "DocumentAttributeVideo"
RESOLVED_PAGE = "WebPage"

# bigint fields accept only unquoted 64-bit integers. The date is a variant to preserve its JSON type and precision.
_WRAPPED_PAYLOAD_SCHEMA = """array<struct<
    id: bigint, date: variant, chat_id: bigint, sender_user_id: bigint,
    content: struct<`@type`: string, text: struct<text: string>>,
    seal: bigint>>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WATCH_LIST_NAME_SQL = (
    "CASE kind WHEN 'group' THEN title WHEN 'channel' THEN username END AS chat_name"
)


def check(
    records: DataFrame, feed: Table, extra_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate a feed and, for the two message feeds, flatten it into message columns.

    ``extra_rules`` maps additional rejection reasons to the SQL conditions that trigger them.
    """
    rules = {"unreadable": "fetch_id IS NULL OR fetched_at IS NULL"}
    if feed is GROUP_HISTORY:
        records = _with_payload_fields(records)
        rules |= {
            "not_object": "message IS NULL",
            "id": "id IS NULL",
            "date": "send_date IS NULL",
        }
        rules |= not_null_checks("chat_id", "sender_user_id")
        columns = [
            "id",
            "send_date",
            "chat_id",
            "sender_user_id",
            "content_type",
            "message_text",
        ]
    elif feed is CHANNEL_POSTS:
        records = classify_media(records)
        rules |= not_null_checks("id", "date", "channel_id")
        columns = [
            "id",
            "date AS send_date",
            "channel_id AS chat_id",
            "channel_id AS sender_user_id",
        ]
        columns += [
            "content_type",
            "message AS message_text",
            "filename",
            "url",
            "metadata",
        ]
    else:
        rules |= not_null_checks("id")
        columns = [
            column
            for column in feed.columns
            if column not in ("fetch_id", "fetched_at")
        ]
    if RAW_LINE in records.columns:
        rules["wrong_type"] = f"{RAW_LINE} IS NOT NULL"
    flagged = flag_invalid_records(records, feed, {**rules, **(extra_rules or {})})
    return flagged.selectExpr("fetch_id", "fetched_at", *columns, "reason", "record")


def not_null_checks(*columns: str) -> dict[str, str]:
    """Build a not-null rule for each column, using the column name as the rejection reason."""
    return {column: f"{column} IS NULL" for column in columns}


def flag_invalid_records(
    records: DataFrame, table: Table, rules: Mapping[str, str]
) -> DataFrame:
    """Add ``reason`` (the first matching rejection rule) and, for invalid rows, ``record`` (the row as JSON).

    For a line that did not match the schema, ``record`` holds the raw line.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    record = F.to_json(F.struct(*table.columns), JSON_OUTPUT_OPTIONS)
    if RAW_LINE in records.columns:
        record = F.coalesce(RAW_LINE, record)
    flagged = records.withColumn("reason", F.expr(f"CASE {cases} END"))
    return flagged.withColumn("record", F.when(F.isnotnull("reason"), record))


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the valid records. Redelivered records are not deduplicated."""
    return validated.where("reason IS NULL").drop("reason", "record")


def get_rejected_records(validated: DataFrame, source: Table) -> DataFrame:
    """Return the deduplicated invalid records as quarantine table rows."""
    fetch_id = (
        "fetch_id" if "fetch_id" in validated.columns else "bigint(NULL) AS fetch_id"
    )
    columns = [
        f"'{source.name}' AS source",
        "sha2(record, 256) AS fingerprint",
        fetch_id,
        "reason",
        "record",
    ]
    return validated.where("reason IS NOT NULL").selectExpr(*columns).distinct()


def deduplicate_by_fetch_id(records: DataFrame) -> DataFrame:
    """Drop redelivered records, which share a ``fetch_id`` and are identical in every column."""
    return records.distinct()


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the most recently fetched accepted profile for each ``id``."""
    return top_n_per_group(profiles, ["id"], [F.desc("fetch_id")]).drop("position")


def filter_watched_profiles(profiles: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Filter current chat profiles to exact watch list matches: groups by title, channels by username."""
    named_profiles = profiles.selectExpr("*", _WATCH_LIST_NAME_SQL)
    return named_profiles.join(
        watch_list.select("chat_name"), "chat_name", "left_semi"
    ).drop("chat_name")


def watch_list_audit(profiles: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Report the match status of each watch list name against all accepted chat profiles.

    ``status`` is ``watched`` if current profiles match (counted in ``chat_count``), ``outdated`` if only earlier
    profiles match, and ``unknown`` otherwise. Imports silently skip outdated and unknown names.
    """
    profile_names = profiles.selectExpr("id", "fetch_id", _WATCH_LIST_NAME_SQL)
    occurrences = (
        watch_list.selectExpr("chat_name", "'listed' AS seen")
        .union(profile_names.selectExpr("chat_name", "'once'"))
        .union(get_latest_profiles(profile_names).selectExpr("chat_name", "'now'"))
    )
    name_stats = occurrences.where("chat_name IS NOT NULL").groupBy("chat_name")
    name_stats = name_stats.agg(
        F.expr("count_if(seen = 'listed') AS times_listed"),
        F.expr("count_if(seen = 'now') AS chat_count"),
        F.expr("any(seen = 'once') AS ever_used"),
    )
    status = "CASE WHEN chat_count > 0 THEN 'watched' WHEN ever_used THEN 'outdated' ELSE 'unknown' END AS status"
    return name_stats.where("times_listed > 0").selectExpr(
        "chat_name", status, "chat_count", "times_listed"
    )


def classify_media(posts: DataFrame) -> DataFrame:
    """Add ``content_type``, the staging ``filename``, ``url`` and ``metadata`` to each channel post.

    A document is classified as a video only if it has a video attribute before any file name attribute. Other
    documents are classified as ``text`` but keep their file name, so they are downloaded but never uploaded.
    """
    attributes = f"IF(media.kind = '{DOCUMENT}', media.document.attributes, NULL)"
    with_positions = posts.selectExpr(
        "*",
        f"nullif(array_position({attributes}.kind, '{FILE_NAME_ATTRIBUTE}'), 0) AS name_at",
        f"nullif(array_position({attributes}.kind, '{VIDEO_ATTRIBUTE}'), 0) AS video_at",
    )
    original_name = F.expr(
        "try_element_at(media.document.attributes, int(name_at)).file_name"
    )
    classified = with_positions.withColumn(
        "document_name", object_name("id", original_name)
    ).selectExpr(
        *posts.columns,
        f"""CASE WHEN media.kind = '{PHOTO}' THEN 'photo'
                 WHEN media.kind = '{WEB_PAGE}' THEN 'web'
                 WHEN video_at <= coalesce(name_at, video_at) THEN 'video'
                 ELSE 'text' END AS content_type""",
        f"""CASE WHEN media.kind = '{PHOTO}' THEN id || '.jpeg'
                 WHEN name_at IS NOT NULL THEN document_name
                 WHEN video_at IS NOT NULL THEN id || '.mp4' END AS filename""",
        f"IF(media.kind = '{WEB_PAGE}' AND media.webpage.kind = '{RESOLVED_PAGE}', media.webpage.url, NULL) AS url",
    )
    return classified.withColumn("metadata", F.coalesce("filename", "url"))


def _with_payload_fields(records: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``message`` (null unless it is exactly one JSON object) and extract message columns.

    ``from_json`` is lenient in two ways. It tolerates some syntax errors, so the stricter ``json_array_length``
    validates the text first. It also ignores trailing content, so the payload is wrapped in an array with its
    own hash as a sentinel. The sentinel parses as the second element only if the payload is one complete value.
    ``explode`` prevents predicate pushdown from repeating the parse in downstream filters.
    """
    wrapped = F.expr("""'[' || payload || ',{"seal":' || xxhash64(payload) || '}]'""")
    values = F.when(
        F.json_array_length(wrapped) == 2,
        F.from_json(wrapped, _WRAPPED_PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    parsed = records.withColumn("parsed", F.explode_outer(F.array(values)))
    parsed = parsed.selectExpr(
        "*", "IF(get(parsed, 1).seal = xxhash64(payload), parsed[0], NULL) AS message"
    )
    is_number = "substring_index(schema_of_variant(message.date), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    in_range = f"try_variant_get(message.date, '$', 'double') BETWEEN 0 AND {MAX_EPOCH_SECONDS}"
    timestamp = (
        "timestamp_seconds(try_variant_get(message.date, '$', 'decimal(17, 6)'))"
    )
    return parsed.selectExpr(
        "*",
        "message.id AS id",
        f"IF({is_number} AND {in_range}, {timestamp}, NULL) AS send_date",
        "message.chat_id AS chat_id",
        "message.sender_user_id AS sender_user_id",
        "message.content.`@type` AS content_type",
        "message.content.text.text AS message_text",
    )
