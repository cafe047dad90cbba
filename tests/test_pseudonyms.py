"""Tests for pseudonymization and the alias mapping. All names and messages are synthetic."""

import re

import pytest
from pyspark.errors import PySparkException

from chatlens.jobs.aliases import AliasVault
from chatlens.operators.pseudonyms import (
    assign_aliases,
    depseudonymize,
    pseudonymize,
    build_word_pool,
)
from chatlens.schemas import ALIAS_WORDS, Table
from tests.builders import make_df
from tests.comparison import assert_rows, collect_sorted_rows

ORIGINALS = Table("originals", {"kind": "string", "original": "string"})
WORDS = ["otter", "ёж", "sea lion"]
NAMES = [("user", f"Name {n}") for n in range(5)] + [
    ("chat", "Name 0"),
    ("chat", "Club"),
    ("chat", ""),
]


@pytest.fixture
def words(spark):
    return make_df(spark, ALIAS_WORDS, [(word,) for word in WORDS])


def assert_pool_is_used_evenly(aliases_df):
    words_by_cycle = {}
    for kind, original, alias, _ in collect_sorted_rows(aliases_df):
        if original == "":
            assert alias == ""
            continue
        word, suffix, cycle = re.fullmatch(
            r"(Otter|Ёж|Sea lion) (Anonymous|Chat)(?: ([2-9]))?", alias
        ).groups()
        assert suffix == {"user": "Anonymous", "chat": "Chat"}[kind]
        words_by_cycle.setdefault(int(cycle or 1), []).append(word)
    assert sorted(words_by_cycle) == list(range(1, len(words_by_cycle) + 1))
    assert all(
        len(set(used_words)) == len(used_words)
        for used_words in words_by_cycle.values()
    )
    assert all(
        len(words_by_cycle[cycle]) == len(WORDS)
        for cycle in range(1, len(words_by_cycle))
    )


def test_aliases_depend_only_on_values_and_salt(spark, words):
    aliases_df = assign_aliases(
        make_df(spark, ORIGINALS, NAMES), build_word_pool(words), "pepper"
    )
    assert_pool_is_used_evenly(aliases_df)
    reordered_df = make_df(spark, ORIGINALS, NAMES[::-1] * 2).repartition(5)
    assert collect_sorted_rows(
        assign_aliases(reordered_df, build_word_pool(words.orderBy("word")), "pepper")
    ) == collect_sorted_rows(aliases_df)
    assert collect_sorted_rows(
        assign_aliases(reordered_df, build_word_pool(words), "other")
    ) != collect_sorted_rows(aliases_df)


def test_extending_vault_preserves_existing_aliases(spark, words, tmp_path):
    initial_rows = collect_sorted_rows(
        AliasVault(tmp_path, words, "one").extend(make_df(spark, ORIGINALS, NAMES))
    )
    incoming_df = make_df(
        spark, ORIGINALS, [("user", f"Name {n}") for n in range(3, 9)]
    )
    extended_df = AliasVault(tmp_path, words, "another").extend(incoming_df)
    assert (
        set(initial_rows) < set(collect_sorted_rows(extended_df))
        and extended_df.count() == len(initial_rows) + 4
    )
    assert_pool_is_used_evenly(extended_df)
    assert_rows(
        AliasVault(tmp_path, words, "one").extend(incoming_df),
        collect_sorted_rows(extended_df),
    )


def test_vault_rejects_different_word_pool(spark, words, tmp_path):
    AliasVault(tmp_path, words, "salt").extend(make_df(spark, ORIGINALS, NAMES))
    with pytest.raises(ValueError, match="pool"):
        AliasVault(tmp_path, words.where("word != 'otter'"), "salt").extend(
            make_df(spark, ORIGINALS, [("user", "New")])
        )


def test_pseudonymization_round_trips_without_leaking_unmapped_names(spark, words):
    aliases_df = assign_aliases(
        make_df(spark, ORIGINALS, NAMES), build_word_pool(words), "salt"
    )
    pseudonymized_df = pseudonymize(
        make_df(spark, ORIGINALS, [("a", "Name 0"), ("b", "Stranger")]),
        aliases_df,
        {"original": "user"},
    )
    assert not {"Name 0", "Stranger"} & {
        alias for _, alias in collect_sorted_rows(pseudonymized_df)
    }
    assert_rows(
        depseudonymize(pseudonymized_df, aliases_df, {"original": "user"}),
        [("a", "Name 0"), ("b", None)],
    )


def test_empty_pool_raises_only_when_alias_is_needed(spark):
    pool = build_word_pool(make_df(spark, ALIAS_WORDS))
    assert assign_aliases(make_df(spark, ORIGINALS), pool, "salt").collect() == []
    with pytest.raises(PySparkException, match="pool of alias words is empty"):
        assign_aliases(make_df(spark, ORIGINALS, NAMES), pool, "salt").collect()


def test_large_pool_is_exhausted_before_wrapping_around(spark):
    pool = build_word_pool(
        spark.range(100_001).selectExpr("reverse(string(id + 1000000)) AS word")
    )
    aliases_df = assign_aliases(
        make_df(spark, ORIGINALS, NAMES[:2]), pool, "salt", first_slot=100_000
    )
    assert_rows(
        aliases_df.select("slot", "anonymized"),
        [(100_000, "9999901 Anonymous"), (100_001, "0000001 Anonymous 2")],
    )
