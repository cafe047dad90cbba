"""Tests for message shares, author tables and text lengths, with manually computed expected results.

All names and messages are synthetic test data.
"""

import pytest

from chatlens.operators import authors, lengths, shares
from chatlens.operators import history as history_module
from tests.builders import parse_datetime, make_history, message, text_message
from tests.comparison import assert_rows

SAME_NAME_USERS = [
    (1, "Ann", "Lee", "ann"),
    (2, "Ann", "Lee", "ann"),
    (3, "Bo", None, None),
]


def messages_from_senders(*senders: int) -> list[dict]:
    return [
        text_message(message_id, "hi", sender=sender)
        for message_id, sender in enumerate(senders)
    ]


def test_unknown_senders_count_toward_chat_totals_but_not_user_totals(spark):
    history = make_history(
        spark, messages_from_senders(1, 1, 3, 99), users=SAME_NAME_USERS
    )
    assert_rows(
        shares.user_share(history).select("uid", "prop", "place"),
        [(1, 66.67, 1), (3, 33.33, 2)],
    )
    assert_rows(shares.weekday_share(history), [("Club", "Monday   ", 4, 100.0, 1)])


def test_same_name_users_are_distinct_by_id_and_merged_by_name(spark):
    history = make_history(spark, messages_from_senders(1, 1, 2), users=SAME_NAME_USERS)
    assert shares.user_share(history).count() == 2
    assert_rows(shares.user_weekday_share(history).select("message_count"), [(3,)])
    assert_rows(
        authors.author_counts(history.author_tally()),
        [("Club", "Ann Lee", 3, False, 1)],
    )


def test_ranking_merges_same_name_users_only_when_totals_are_equal(spark):
    def rank_users(*senders):
        result_df = shares.user_weekday_ranked(
            make_history(spark, messages_from_senders(*senders), users=SAME_NAME_USERS)
        )
        return result_df.select("user_message_count", "message_count", "place")

    assert_rows(rank_users(1, 1, 2), [(2, 2, 1), (1, 1, 2)])
    assert_rows(rank_users(1, 2, 3), [(1, 2, 1), (1, 1, 2)])


def test_chat_share_groups_by_title_including_null(spark):
    chats = [(1, "Club"), (2, "Club"), (3, None), (4, None), (5, "club")]
    history = make_history(
        spark, [message(1, chat=chat) for chat in range(1, 7)], chats
    )
    assert_rows(
        shares.chat_share(history),
        [("Club", 2, 40.0, 1), (None, 2, 40.0, 1), ("club", 1, 20.0, 3)],
    )


@pytest.mark.parametrize("pushed_ids", [1000, 1])
def test_title_filter_returns_same_rows_with_pushdown_and_join(
    spark, monkeypatch, pushed_ids
):
    monkeypatch.setattr(history_module, "MAX_PUSHED_CHAT_IDS", pushed_ids)
    chats = [(1, "Club"), (2, "Club"), (3, "club"), (4, "Clubhouse")]
    history = make_history(
        spark, [message(1, chat=chat) for chat in range(1, 6)], chats
    )
    assert_rows(history.titled("Club").messages.select("chat_id"), [(1,), (2,)])
    assert_rows(
        authors.chat_ranking(history.titled_like("Cl_b%")),
        [("Club", 2, 1), ("Clubhouse", 1, 2)],
    )
    assert history.titled("No such chat").messages.isEmpty()


def test_view_query_handles_quotes_in_title(spark):
    title = "x' OR '1' = '1"
    shares.create_user_counts_view(
        make_history(
            spark, [message(1), message(1, chat=2)], [(1, title), (2, "Other")]
        )
    )
    assert_rows(
        shares.most_active_users(spark, title).select("chat_title", "position"),
        [(title, 1)],
    )


def test_calendar_dimensions_use_configured_time_zone(spark):
    history = make_history(
        spark,
        [message(1, sent=parse_datetime("2023-01-01 22:30"))],
        time_zone="Asia/Tokyo",
    )
    assert_rows(
        shares.message_hours(history).select("hod", "dow"), [("07", "Monday   ")]
    )


def test_active_authors_require_more_than_100_messages(spark):
    history = make_history(
        spark, messages_from_senders(*[1] * 100, *[3] * 101), users=SAME_NAME_USERS
    )
    assert_rows(
        authors.active_authors(history.author_tally()), [("Club", "Bo NA", 101)]
    )


def test_activity_counts_all_weekdays_even_when_only_some_are_charted(spark):
    history = make_history(
        spark,
        [message(1), message(2), message(3, sent=parse_datetime("2023-01-06 09:15"))],
    )
    hours_df = authors.author_hours(
        history.author_tally("day_number", "hour"), active_above=2
    )
    assert_rows(hours_df, [("Club", "Ann Lee", "Friday", 9, 1, 3)])


def test_boxplot_interpolates_quartiles_and_excludes_outliers_from_whiskers(spark):
    texts = [text_message(size, "x" * size) for size in (1, 2, 4, 100)]
    history = make_history(
        spark, [*texts, text_message(200, None), message(201, message_text="caption")]
    )
    boxplot_df = lengths.length_boxplot(
        history.author_tally("text_length"), active_above=5
    )
    assert_rows(boxplot_df, [("Club", "Ann Lee", 1, 1.75, 3.0, 28.0, 4, 26.75, 6)])


def test_length_ranking_sorts_users_without_text_first(spark):
    texts = [
        text_message(1, "abc"),
        text_message(2, ""),
        text_message(3, None, sender=3),
    ]
    history = make_history(spark, texts, users=SAME_NAME_USERS)
    ranked_df = lengths.mean_length_ranking(history).select(
        "first_name", "mean_length", "place"
    )
    assert_rows(ranked_df, [("Bo", None, 1), ("Ann", 1.5, 2)])


def test_correlation_is_null_when_text_length_is_constant(spark):
    history = make_history(spark, messages_from_senders(1, 1, 3), users=SAME_NAME_USERS)
    assert_rows(
        lengths.verbosity_correlation(history.author_tally(text_totals=True)),
        [("Club", 2, None, 0, None)],
    )
