"""Plans that build, extend, apply and reverse the pseudonym map."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.jobs.aliases import AliasVault
from chatlens.operators import authors, pseudonyms
from chatlens.operators.history import History, sum_message_counts
from chatlens.operators.pseudonyms import (
    CHAT,
    USER,
    extract_original_names,
    pseudonymize_history,
)
from chatlens.plans.data_folder import PLAN_SALT, Sandbox, read_accepted, read_history
from chatlens.plans.shared_sql import (
    LABELLED,
    alias_map,
    alias_lookup_sql,
    original_names_sql,
)
from chatlens.schemas import ALIAS_WORDS, CHAT_PROFILES, USER_PROFILES
from chatlens.sources.scratch import ScratchFolder
from chatlens.sources.tables import read_table

PSEUDONYM_MAP_SQL = alias_map(original_names_sql())

_ALIASED = f"{LABELLED}, aliases AS ({PSEUDONYM_MAP_SQL})"
_BOTH_ALIASES = f"{alias_lookup_sql('chat_title', CHAT)} AS chat_alias, {alias_lookup_sql('name', USER)} AS author_alias"


def pseudonym_map(
    spark: SparkSession,
    data_dir: str,
    salt: str = PLAN_SALT,
    vault_dir: str | None = None,
) -> DataFrame:
    """Assign a unique, readable alias to each author name and chat title, and persist the map."""
    vault = AliasVault(
        vault_dir or ScratchFolder(spark).path("vault"),
        read_table(spark, data_dir, ALIAS_WORDS),
        salt,
    )
    return vault.extend(extract_original_names(read_history(spark, data_dir))).drop(
        "slot"
    )


_FETCHED_ORIGINALS = original_names_sql(
    "(FROM user_profiles WHERE id IS NOT NULL)",
    "(FROM chat_profiles WHERE id IS NOT NULL)",
)

PSEUDONYM_MAP_EXTEND_SQL = f"""
WITH first_map AS ({PSEUDONYM_MAP_SQL}),
unseen AS (FROM ({_FETCHED_ORIGINALS}) ANTI JOIN first_map USING (kind, original))
SELECT kind, original, false AS is_new, anonymized AS earlier, anonymized FROM first_map
UNION ALL
SELECT kind, original, true, NULL, anonymized
FROM ({alias_map("FROM unseen", "(SELECT count(*) FROM first_map WHERE original != '')")})"""


def pseudonym_map_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored map with names from fetched profiles, and return each alias before and after."""
    vault = Sandbox(spark, data_dir).vault
    history = read_history(spark, data_dir)
    before_df = vault.extend(extract_original_names(history)).selectExpr(
        "kind", "original", "anonymized AS earlier"
    )
    profile_dfs = [
        read_accepted(spark, data_dir, feed) for feed in (CHAT_PROFILES, USER_PROFILES)
    ]
    after_df = vault.extend(
        extract_original_names(History.of(history.messages, *profile_dfs))
    )
    comparison_df = after_df.join(before_df, ["kind", "original"], "left")
    return comparison_df.selectExpr(
        "kind", "original", "earlier IS NULL AS is_new", "earlier", "anonymized"
    )


ENRICHED_MESSAGES_SQL = f"""
WITH {_ALIASED}
SELECT chat_id, id, {_BOTH_ALIASES}, send_date, content_type, message_text,
       dayname(send_date) AS day_of_week, hour(send_date)::INT AS hour_of_day
FROM authored"""


def enriched_messages(
    spark: SparkSession, data_dir: str, use_aliases: bool = True
) -> DataFrame:
    """Build the report's base table: messages with aliases, weekday and hour. Message text is not redacted."""
    history = read_history(spark, data_dir)
    if use_aliases:
        vault = Sandbox(spark, data_dir).vault
        vault.extend(extract_original_names(history))
        history = vault.hide(history)
    return authors.enriched_messages(history)


DEPSEUDONYMIZE_SQL = f"""
WITH {_ALIASED}
SELECT chat_title, name, {_BOTH_ALIASES}, message_count
FROM (SELECT chat_title, name, count(*) AS message_count FROM authored GROUP BY ALL)"""


def depseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pseudonymized counts per chat and author, then restore the names using only the stored map."""
    sandbox = Sandbox(spark, data_dir)
    counts_df = sandbox.scratch.materialize(_aliased_counts(sandbox))
    aliased_df = counts_df.selectExpr(
        "chat_alias AS chat_title", "author_alias AS name", "*"
    )
    return pseudonyms.depseudonymize(
        aliased_df, sandbox.vault.aliases(), {"chat_title": CHAT, "name": USER}
    )


PSEUDONYMIZE_SQL = f"SELECT * EXCLUDE (chat_title, name) FROM ({DEPSEUDONYMIZE_SQL})"


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shareable message counts per chat and author, with names replaced by aliases."""
    return _aliased_counts(Sandbox(spark, data_dir))


CHAT_COUNTS_SQL = f"""
WITH {LABELLED},
counts AS (SELECT chat_title, count(*) AS message_count FROM titled GROUP BY ALL),
aliases AS ({alias_map("SELECT 'chat' AS kind, chat_title AS original FROM counts")})
SELECT chat_title, {alias_lookup_sql('chat_title', CHAT)} AS chat_alias, message_count,
       row_number() OVER (ORDER BY message_count DESC, chat_title) AS position
FROM counts"""


def chat_counts(
    spark: SparkSession, data_dir: str, title_pattern: str = "%"
) -> DataFrame:
    """Return chats whose title matches a ``LIKE`` pattern, ranked by message count, each with an alias."""
    ranking_df = authors.chat_ranking(
        read_history(spark, data_dir).titled_like(title_pattern)
    )
    titles_df = ranking_df.selectExpr(f"'{CHAT}' AS kind", "chat_title AS original")
    word_pool = pseudonyms.build_word_pool(read_table(spark, data_dir, ALIAS_WORDS))
    aliases_df = pseudonyms.assign_aliases(titles_df, word_pool, PLAN_SALT)
    ranking_df = ranking_df.selectExpr(
        "chat_title", "chat_title AS chat_alias", "message_count", "position"
    )
    return pseudonyms.pseudonymize(ranking_df, aliases_df, {"chat_alias": CHAT})


def _aliased_counts(sandbox: Sandbox) -> DataFrame:
    history = read_history(sandbox.spark, sandbox.data_dir)
    aliased_history = pseudonymize_history(
        history, sandbox.vault.extend(extract_original_names(history))
    )
    return sum_message_counts(aliased_history.author_tally(), "name").toDF(
        "chat_alias", "author_alias", "message_count"
    )
