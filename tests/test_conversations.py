"""Tests for conversation operators on four days of synthetic chat data, with manually computed expected results."""

from datetime import date

import pytest

from chatlens.operators import conversations
from tests.builders import parse_datetime, make_history, message
from tests.comparison import assert_rows

A, B, C = "A a", "B b", "C c"
TURNS = [
    ("02 06:30", 3),
    ("02 07:00", 1),
    ("02 07:05", 1),
    ("02 08:00", 2),
    ("02 09:00", 1),
    ("03 05:59", 2),
    ("03 10:00", 1),
    ("03 11:00", 1),
    ("04 12:00", 2),
    ("04 12:00", 3),
    ("05 06:00", 3),
]
USERS = [(1, "A", "a"), (2, "B", "b"), (3, "C", "c"), (4, "A", "a")]


def march(day: int) -> date:
    return date(2020, 3, day)


def make_conversation_history(spark, turns):
    messages = [
        message(n, sender=sender, sent=parse_datetime(f"2020-03-{sent_at}"))
        for n, (sent_at, sender) in enumerate(turns, 1)
    ]
    return make_history(spark, messages, users=USERS)


@pytest.fixture(scope="module")
def talk(spark):
    return make_conversation_history(spark, TURNS)


def test_early_morning_messages_count_toward_previous_day(talk):
    sizes_df = conversations.conversation_sizes(talk.author_tally("conversation_day"))
    assert_rows(
        sizes_df.drop("chat_title"),
        [(march(2), 6), (march(3), 2), (march(4), 2), (march(5), 1)],
    )
    assert_rows(conversations.conversation_stats(sizes_df), [("Club", 4, 2.0, 2.75)])
    histogram_df = conversations.conversation_histogram(sizes_df, charted_below=6)
    assert_rows(
        histogram_df.drop("chat_title"), [(1, 1, True), (2, 2, True), (6, 1, False)]
    )


def test_daytime_excludes_messages_before_7am(talk):
    assert_rows(
        talk.daytime().select("id"), [(2,), (3,), (4,), (5,), (7,), (8,), (9,), (10,)]
    )


def test_responder_is_first_author_other_than_starter(talk):
    openings_df = conversations.daily_openings(talk).drop("chat_title")
    assert_rows(
        openings_df, [(march(2), A, A, B), (march(3), A, A, None), (march(4), B, C, C)]
    )


def test_aggregates_openings_across_days(talk):
    openings_df = conversations.daily_openings(talk)
    assert_rows(
        conversations.opening_pair_counts(openings_df),
        [("Club", A, A, 2, 1), ("Club", B, C, 1, 2)],
    )
    assert_rows(
        conversations.responder_pair_counts(openings_df),
        [("Club", A, B, 1, 1), ("Club", B, C, 1, 1)],
    )
    assert_rows(
        conversations.starter_counts(openings_df),
        [("Club", A, 2, 1), ("Club", B, 1, 2)],
    )
    assert_rows(
        conversations.responder_counts(openings_df),
        [("Club", B, 1, 1), ("Club", C, 1, 1), ("Club", None, 1, 1)],
    )
    assert_rows(conversations.unanswered_rate(openings_df), [("Club", A, 1, 2, 50.0)])


@pytest.mark.parametrize(
    "crowded_above", [100, 3, 0], ids=["no day is sliced", "one is", "all are"]
)
def test_drops_all_subsequent_messages_from_starter(talk, crowded_above):
    filtered_df = conversations.drop_starter_repeats(talk, crowded_above).select(
        "id", "position"
    )
    assert_rows(filtered_df, [(2, 1), (4, 2), (7, 1), (9, 1), (10, 2)])


def test_user_with_same_name_as_starter_is_not_responder(spark):
    turns = [
        ("02 08:00", 1),
        ("02 08:01", 4),
        ("02 08:02", 1),
        ("02 08:03", 4),
        ("02 20:00", 2),
    ]
    openings_df = conversations.daily_openings(make_conversation_history(spark, turns))
    assert_rows(openings_df, [("Club", march(2), A, A, B)])


def test_daily_openings_ignore_unknown_senders(spark):
    openings_df = conversations.daily_openings(
        make_conversation_history(
            spark, [("02 08:00", 99), ("02 08:01", 99), ("02 09:00", 2)]
        )
    )
    assert_rows(openings_df, [("Club", march(2), B, None, None)])


@pytest.mark.parametrize(
    ("crowded_above", "max_ids", "relisted"),
    [(100, 9, False), (4, 9, False), (0, 9, False), (4, 1, False), (4, 9, True)],
    ids=[
        "no title is crowded",
        "one is",
        "all are",
        "too many chats are",
        "a crowded chat has a quiet title too",
    ],
)
def test_daily_openings_handle_nulls_and_duplicates_with_and_without_skew(
    spark, monkeypatch, crowded_above, max_ids, relisted
):
    monkeypatch.setattr(conversations, "MAX_PUSHED_CHAT_IDS", max_ids)
    chats_and_senders = [
        (2, 1),
        (1, 4),
        (2, 1),
        (2, 4),
        (2, 2),
        (3, 3),
        (4, 5),
        (5, 1),
        (None, 2),
        (3, None),
    ]
    messages = [
        message(n, *turn, sent=parse_datetime(f"2020-03-02 08:0{n}"))
        for n, turn in enumerate(chats_and_senders)
    ]
    messages += [messages[5], message(20, chat=3, sender=2, sent=None)]
    chats = [
        (1, "Club"),
        (2, "Club"),
        (None, "Club"),
        (3, "Quiet"),
        (4, "Lone"),
        (5, None),
    ] + [(1, "Quiet")] * relisted
    history = make_history(
        spark,
        messages,
        chats,
        [*USERS, (5, None, None), (5, None, None), (None, "No", "id")],
    )
    quiet_chat_opening = (A, C, C) if relisted else (C, C, None)
    expected = [
        ("Club", A, A, B),
        ("Quiet", *quiet_chat_opening),
        ("Lone", "NA NA", "NA NA", None),
    ]
    assert_rows(
        conversations.daily_openings(history, crowded_above).drop("day"), expected
    )


def test_empty_input_produces_no_openings(spark):
    assert conversations.daily_openings(make_conversation_history(spark, [])).isEmpty()
