"""DuckDB SQL expressions and common table expressions (CTEs) shared across plans."""

from chatlens.plans.data_folder import PLAN_SALT
from chatlens.schemas import Table


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def percent(part: str, total: str) -> str:
    """Return SQL for a percentage, rounded half up to two decimals using exact integer arithmetic."""
    return f"((20000 * {part} + {total}) // (2 * {total}))::DOUBLE / 100"


def rank_sql(order_by: str, partition_by: str = "chat_title") -> str:
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"


def extension(filename: str) -> str:
    return rf"coalesce(regexp_extract({filename}, '(?:^|/)\.*[^./][^/]*(\.[^./]*)$', 1), '')"


def mentions_keywords(text: str) -> str:
    return f"regexp_matches({text}, 'коронави|коронови|вирус')"


def satisfies_constraints(table: Table) -> str:
    """Return a SQL predicate that checks a row against the table's constraints."""
    conditions = [f"{column} IS NOT NULL" for column in table.key + table.required]
    return " AND ".join(
        conditions + [f"coalesce(length({column}), 0) <= 255" for column in table.short]
    )


DISPLAY_NAME = "coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA')"
MESSAGE_COLUMNS = "id, send_date, chat_id, sender_user_id, content_type, message_text, metadata, uploaded"
MIN_FETCH_DATE = "TIMESTAMP '2022-02-24'"
MONTH = "date_trunc('month', send_date)::DATE AS month"

STORED = f"stored AS (SELECT * REPLACE ({utc('send_date')} AS send_date) FROM messages)"


def labelled_ctes(
    messages: str = "stored", chats: str = "chats", users: str = "users"
) -> str:
    """Build the CTEs that join messages to their chats and authors.

    ``titled`` holds messages from chats that have a title. ``authored`` restricts those to known users and adds
    the author's message count per chat title.
    """
    return f"""
titled AS (
    SELECT m.*, c.title AS chat_title FROM {messages} m JOIN {chats} c ON c.id = m.chat_id WHERE c.title IS NOT NULL),
authored AS (
    SELECT t.*, username, first_name, last_name, {DISPLAY_NAME} AS name,
           CASE WHEN content_type = 'messageText' THEN length(message_text)::INT END AS text_length,
           count(*) OVER (PARTITION BY chat_title, {DISPLAY_NAME}) AS user_message_count
    FROM titled t JOIN {users} u ON u.id = t.sender_user_id)"""


LABELLED = f"{STORED}, {labelled_ctes()}"

SIZES = """
sizes AS (
    SELECT chat_title, (send_date - INTERVAL 6 HOUR)::DATE AS day, count(*) AS n_messages FROM authored GROUP BY ALL)"""

OPENINGS = """
daytime AS (SELECT *, send_date::DATE AS day FROM authored WHERE hour(send_date) >= 7),
openings AS (
    SELECT chat_title, day, voices[1] AS starter, voices[2] AS second_author,
           [voice FOR voice IN voices IF voice != voices[1]][1] AS responder
    FROM (SELECT chat_title, day, list(name ORDER BY send_date, chat_id, id) AS voices FROM daytime GROUP BY ALL))"""

COVERAGE_MEASURES = """
    min(send_date) AS min_date, max(send_date) AS max_date, count(*) AS message_count,
    count(metadata) AS media_count, count(uploaded) AS uploaded_count"""


def _json_integer(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '$.{field}' AS BIGINT) END AS {field}"""


GROUP_MESSAGES = f"""
payloads AS (
    SELECT fetch_id, {utc('fetched_at')} AS fetched_at, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           {_json_integer('id')}, {_json_integer('chat_id')}, {_json_integer('sender_user_id')},
           CASE WHEN json_type(doc, '$.date') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(doc ->> '$.date' AS DOUBLE) BETWEEN 0 AND 1e10
                THEN make_timestamp((TRY_CAST(doc ->> '$.date' AS DECIMAL(30, 6)) * 1000000)::BIGINT) END AS send_date,
           doc ->> '$.content."@type"' AS content_type, doc ->> '$.content.text.text' AS message_text,
           NULL::VARCHAR AS metadata, NULL::VARCHAR AS uploaded
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM group_history))),
group_messages AS (
    SELECT * FROM payloads
    WHERE id IS NOT NULL AND send_date IS NOT NULL AND chat_id IS NOT NULL AND sender_user_id IS NOT NULL)"""

NEW_GROUP_MESSAGES = f"""{STORED}, {GROUP_MESSAGES},
new_messages AS (
    SELECT {MESSAGE_COLUMNS} FROM group_messages ANTI JOIN stored USING (chat_id, id)
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY chat_id, id))"""

POSTS = f"""
post_attributes AS (
    SELECT *,
           attributes[:coalesce(list_position([a.kind FOR a IN attributes], 'DocumentAttributeFilename'), -1)] AS seen
    FROM (SELECT DISTINCT ON (fetch_id) *,
                 CASE WHEN media.kind = 'MessageMediaDocument' THEN media.document.attributes END AS attributes
          FROM channel_posts WHERE id IS NOT NULL AND channel_id IS NOT NULL AND date IS NOT NULL)),
posts AS (
    SELECT fetch_id, id, {utc('date')} AS send_date, channel_id AS chat_id, channel_id AS sender_user_id,
           message AS message_text, NULL::VARCHAR AS uploaded,
           CASE WHEN list_contains([a.kind FOR a IN seen], 'DocumentAttributeVideo') THEN 'video'
                WHEN media.kind = 'MessageMediaPhoto' THEN 'photo'
                WHEN media.kind = 'MessageMediaWebPage' THEN 'web' ELSE 'text' END AS content_type,
           id || CASE WHEN seen[-1].kind = 'DocumentAttributeFilename' THEN {extension('seen[-1].file_name')}
                      WHEN content_type = 'video' THEN '.mp4' WHEN content_type = 'photo' THEN '.jpeg' END AS filename,
           CASE WHEN content_type = 'web' AND media.webpage.kind = 'WebPage' THEN media.webpage.url END AS url,
           coalesce(filename, url) AS metadata
    FROM post_attributes)"""


def merged(posts: str = "posts") -> str:
    """Build the CTEs that upsert posts into the stored messages.

    ``effective`` holds the posts whose target row is not yet final, i.e. not uploaded and not a text or web
    message. ``merged`` is the full table after applying them.
    """
    return f"""
effective AS (
    SELECT * FROM {posts} p
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.chat_id = p.chat_id AND s.id = p.id
                      AND (s.uploaded IS NOT NULL OR s.content_type IN ('text', 'web')))
      AND NOT EXISTS (SELECT 1 FROM {posts} e WHERE e.chat_id = p.chat_id AND e.id = p.id
                      AND e.fetch_id < p.fetch_id AND e.content_type IN ('text', 'web'))),
grown AS (
    SELECT {MESSAGE_COLUMNS} FROM stored
    UNION ALL
    SELECT {MESSAGE_COLUMNS} FROM effective ANTI JOIN stored USING (chat_id, id)
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY chat_id, id)),
merged AS (
    SELECT g.* REPLACE (coalesce(e.content_type, g.content_type) AS content_type,
                        CASE WHEN e.id IS NULL THEN g.metadata ELSE e.metadata END AS metadata)
    FROM grown g LEFT JOIN (FROM effective QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY chat_id, id)) e
    ON e.chat_id = g.chat_id AND e.id = g.id)"""


PROFILES = """
last_chats AS (SELECT DISTINCT ON (id) * FROM chat_profiles WHERE id IS NOT NULL ORDER BY fetch_id DESC),
last_users AS (SELECT DISTINCT ON (id) * FROM user_profiles WHERE id IS NOT NULL ORDER BY fetch_id DESC),
watched_groups AS (FROM last_chats WHERE kind = 'group' AND title IN (SELECT chat_name FROM watch_list)),
watched_channels AS (FROM last_chats WHERE kind = 'channel' AND username IN (SELECT chat_name FROM watch_list))"""

STAGED = "staged AS (FROM media_files WHERE store = 'staging')"


def original_names_sql(users: str = "users", chats: str = "chats") -> str:
    """Build a query for the distinct author names and chat titles that need an alias."""
    return f"""SELECT 'user' AS kind, {DISPLAY_NAME} AS original FROM {users}
               UNION SELECT 'chat', title FROM {chats} WHERE title IS NOT NULL"""


def alias_map(originals_sql: str, first_slot: str = "0") -> str:
    """Build a query for ``kind, original, anonymized`` from a query for the distinct original names."""
    return f"""
    SELECT kind, original, word || CASE kind WHEN 'user' THEN ' Anonymous' ELSE ' Chat' END
           || CASE WHEN slot >= pool_size THEN ' ' || (slot // pool_size + 1) ELSE '' END AS anonymized
    FROM (SELECT *, {first_slot} - 1
                    + row_number() OVER (ORDER BY sha256(concat_ws(chr(10), '{PLAN_SALT}', kind, original))) AS slot
          FROM ({originals_sql}) WHERE original != '')
    JOIN (SELECT word, count(*) OVER () AS pool_size, row_number() OVER (ORDER BY word) - 1 AS word_number
          FROM (SELECT DISTINCT upper(word[1]) || word[2:] AS word FROM alias_words))
    ON slot % pool_size = word_number
    UNION ALL SELECT kind, '', '' FROM ({originals_sql}) WHERE original = ''"""


def alias_lookup_sql(column: str, kind: str) -> str:
    return f"(SELECT anonymized FROM aliases WHERE kind = '{kind}' AND original = {column})"
