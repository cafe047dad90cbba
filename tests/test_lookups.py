"""Tests that key filters and salted joins return the same rows as a regular join."""

import pytest

from chatlens.operators import lookups
from chatlens.sources import key_filter
from tests.comparison import assert_rows, collect_sorted_rows

KEY = ["chat_id", "id"]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.range(-20_000, 20_000).selectExpr(
        "id % 7 AS chat_id", "id * 1048576 AS id", "string(id) AS value"
    )


@pytest.fixture(scope="module")
def batch(stored):
    """Return a subset of the stored keys, each duplicated, plus one unmatched key for each."""
    matched = stored.where("value LIKE '%77'")
    return matched.union(matched).union(
        matched.selectExpr("chat_id + 1", "id", "value")
    )


@pytest.mark.parametrize("max_keys", [10_000, 0], ids=["broadcast", "joined"])
@pytest.mark.parametrize(
    "pushed", [(64, 64), (64, 1), (1, 1)], ids=["ranges per chat", "chats", "one range"]
)
def test_key_filter_is_exact_for_every_join_and_pushdown_strategy(
    stored, batch, monkeypatch, max_keys, pushed
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(key_filter, "MAX_PUSHED_VALUES", pushed[0])
    monkeypatch.setattr(key_filter, "MAX_PUSHED_RANGES", pushed[1])
    assert_rows(
        key_filter.KeyFilter(batch, KEY)(stored),
        collect_sorted_rows(stored.where("value LIKE '%77'")),
    )


def test_key_filter_returns_no_rows_for_empty_batch(stored, batch):
    assert key_filter.KeyFilter(batch.limit(0), KEY)(stored).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(batch, how):
    lookup = batch.where("chat_id < 4").groupBy("chat_id").count()
    salted = lookups.salted_join(batch, lookup, ["chat_id"], "id", how)
    assert_rows(salted, collect_sorted_rows(batch.join(lookup, "chat_id", how)))


def test_lookup_is_broadcast_only_if_salted_size_is_within_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    for lookup_rows, is_broadcast in ((100, True), (5000, False)):
        lookups.salted_join(
            session.range(10**6), session.range(lookup_rows), ["id"], "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
