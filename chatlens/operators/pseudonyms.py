"""Readable pseudonyms such as ``Heron Anonymous`` and ``Otter Chat 2`` for author names and chat titles.

An *alias map* has one row per ``kind`` and ``original``. Each original is assigned a unique ``slot``, which
determines a pool word and a cycle number, so aliases never collide. Message text is not modified: this masks
names in reports but does not anonymize the archive.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import alias_label
from chatlens.operators.history import NAME_COLUMNS, History
from chatlens.operators.ranking import add_row_number_by_slices
from chatlens.session import parallelism

USER, CHAT = "user", "chat"

# Suffix appended to the pool word for each kind of alias.
SUFFIXES = {USER: "Anonymous", CHAT: "Chat"}

# Use several slices per task so that hash partitioning distributes them evenly.
_SLICES_PER_TASK = 8


class WordPool(NamedTuple):
    """A pool of ``size`` words, indexed by a zero-based ``word_number``."""

    words: DataFrame
    size: int


def extract_original_names(history: History) -> DataFrame:
    """Return ``kind`` and ``original`` for every author name and chat title, including duplicates."""
    author_names = history.authors.selectExpr(f"'{USER}' AS kind", "name AS original")
    return author_names.union(
        history.chats.where("chat_title IS NOT NULL").selectExpr(
            f"'{CHAT}'", "chat_title"
        )
    )


def build_word_pool(words: DataFrame) -> WordPool:
    """Build a pool by capitalizing, deduplicating and alphabetically indexing the ``word`` column."""
    distinct_words = (
        words.dropna(subset="word")
        .selectExpr("upper(left(word, 1)) || substr(word, 2) AS word")
        .distinct()
    )
    numbered = add_row_number_by_slices(
        distinct_words.withColumn("initials", F.expr("left(word, 2)")),
        [],
        "initials",
        ["word"],
    )
    return WordPool(
        numbered.selectExpr("position - 1 AS word_number", "word"),
        distinct_words.count(),
    )


def assign_aliases(
    originals: DataFrame, pool: WordPool, salt: str, first_slot: int = 0
) -> DataFrame:
    """Build an alias map for the distinct originals, assigning consecutive slots from ``first_slot``.

    Originals are ordered by a salted hash, so the map is deterministic given their values, the pool and the
    salt. An empty title maps to itself and sorts last so that it does not consume a slot.
    """
    digest = F.sha2(F.concat_ws("\n", F.lit(salt), "kind", "original"), 256).alias(
        "digest"
    )
    num_slices = _SLICES_PER_TASK * parallelism(originals.sparkSession)
    slice_expr = f"IF(original = '', {num_slices}, shiftright(bigint(conv(left(digest, 8), 16, 10)) * {num_slices}, 32))"
    sliced = (
        originals.distinct()
        .select("kind", "original", digest)
        .withColumn("slice", F.expr(slice_expr))
    )
    slots = add_row_number_by_slices(sliced, [], "slice", ["digest"])
    slots = slots.selectExpr(
        "kind",
        "original",
        f"IF(original = '', NULL, position - 1 + {first_slot:d}) AS slot",
    )
    return map_slots_to_aliases(slots, pool)


def map_slots_to_aliases(slots: DataFrame, pool: WordPool) -> DataFrame:
    """Build an alias map by joining rows of ``kind``, ``original`` and ``slot`` to the word pool."""
    pool_size = max(pool.size, 1)
    with_words = slots.withColumn("word_number", F.col("slot") % pool_size).join(
        pool.words, "word_number", "left"
    )
    word = F.coalesce("word", F.raise_error("the pool of alias words is empty"))
    suffix = F.expr(f"IF(kind = '{CHAT}', '{SUFFIXES[CHAT]}', '{SUFFIXES[USER]}')")
    alias = F.when(F.isnull("slot"), "").otherwise(
        alias_label(word, suffix, F.expr(f"slot DIV {pool_size} + 1"))
    )
    return with_words.select("kind", "original", alias.alias("anonymized"), "slot")


def pseudonymize(
    df: DataFrame, aliases: DataFrame, column_kinds: Mapping[str, str]
) -> DataFrame:
    """Replace values with aliases in each column of ``column_kinds``. Unmapped values become null."""
    return _apply_alias_map(df, aliases, column_kinds, "original", "anonymized")


def depseudonymize(
    df: DataFrame, aliases: DataFrame, column_kinds: Mapping[str, str]
) -> DataFrame:
    """Restore the original values replaced by ``pseudonymize``."""
    return _apply_alias_map(df, aliases, column_kinds, "anonymized", "original")


def pseudonymize_history(history: History, aliases: DataFrame) -> History:
    """Replace chat titles and author names with aliases and null out the name parts. Messages are unchanged."""
    authors = history.authors.selectExpr(
        "sender_user_id", *(f"string(NULL) AS {c}" for c in NAME_COLUMNS), "name"
    )
    return replace(
        history,
        chats=pseudonymize(history.chats, aliases, {"chat_title": CHAT}),
        authors=pseudonymize(authors, aliases, {"name": USER}),
    )


def _apply_alias_map(
    df: DataFrame,
    aliases: DataFrame,
    column_kinds: Mapping[str, str],
    from_col: str,
    to_col: str,
) -> DataFrame:
    columns = df.columns
    for column, kind in column_kinds.items():
        lookup = aliases.where(F.col("kind") == kind).selectExpr(
            f"{from_col} AS {column}", f"{to_col} AS translated"
        )
        df = (
            df.join(lookup, column, "left")
            .drop(column)
            .withColumnRenamed("translated", column)
        )
    return df.select(*columns)
