"""Check named queries against hand-computed results, to catch logic errors shared with their reference SQL.

All names, messages and links are synthetic.
"""

from datetime import date

import pytest

from chatlens.plans import catalog
from chatlens.plans.data_folder import LINK_PREFIX
from chatlens.schemas import (
    ALIAS_WORDS,
    CHANNEL_POSTS,
    CHAT_PROFILES,
    CHATS,
    COPY_RECEIPTS,
    GROUP_HISTORY,
    MEDIA_FILES,
    MESSAGES,
    USER_PROFILES,
    USERS,
    WATCH_LIST,
)
from tests.builders import (
    NOON,
    PHOTO,
    parse_datetime,
    group_records,
    message,
    payload,
    post,
    text_message,
    write_folder,
)
from tests.comparison import assert_rows

FLOOR = parse_datetime("2022-02-24")
EARLIER = parse_datetime("2022-01-05 09:30")
LATER = parse_datetime("2023-03-05 23:59")
JANUARY_22 = date(2022, 1, 1)
JANUARY_23 = date(2023, 1, 1)
MARCH_23 = date(2023, 3, 1)
LEGACY_LINK = "https://drive.example.com/file/d/a/view"

# Ann, Bo and unknown sender 9 post in chat 1. Chat 2 is a channel, chat 3 has no title and chat 4 has no CHATS row.
SMALL_DATASET = {
    CHATS: [(1, "Club"), (2, "News", "news"), (3, None, "quiet")],
    USERS: [(11, "Ann", "Lee"), (12, "Bo")],
    MESSAGES: [
        text_message(
            1, "вирус HTTP://www.A.org. http://a.org", sender=11, sent=EARLIER
        ),
        text_message(2, "коронавирус https://b.org/x", sender=11, sent=LATER),
        text_message(3, "вирус http://a.org", sender=12),
        text_message(4, "ВИРУС", sender=9),
        message(
            1,
            2,
            2,
            FLOOR,
            content_type="photo",
            metadata="1.jpeg",
            uploaded=LINK_PREFIX + "2/1.jpeg",
        ),
        message(
            4,
            2,
            2,
            content_type="web",
            metadata="https://b.org",
            uploaded=LINK_PREFIX + "2/4",
        ),
        message(1, 3, 11, uploaded=LEGACY_LINK),
        message(5, 4, 11, uploaded=""),
    ],
    GROUP_HISTORY: group_records(
        payload(4, text="x"),
        payload(5, sender=11),
        payload(5, 4),
        payload(6, 4),
        payload(1, 7),
    ),
    CHANNEL_POSTS: [
        post(1, 2, chat=2, sent=EARLIER),
        post(2, 5, PHOTO, chat=2),
        post(3, 1, chat=8),
        post(4, 2, chat=8, sent=EARLIER),
    ],
    CHAT_PROFILES: [
        (1, NOON, 2, "channel", "News", "olds"),
        (2, NOON, 2, "channel", "News", "news"),
    ],
    USER_PROFILES: [
        (2, NOON, 11, "Ann", "Ray", "ray"),
        (1, NOON, 11, "Ann", "Lee"),
        (3, NOON, None, "Nobody"),
    ],
    WATCH_LIST: [("news",), ("news",), ("olds",), ("News",), (None,)],
    MEDIA_FILES: [
        ("bucket", "2", "1.jpeg", 1),
        ("bucket", "2", "9", 1),
        ("staging", "2", "1.jpeg", 1),
        ("staging", "2", "5.jpeg", 1),
    ],
    COPY_RECEIPTS: [(1, NOON, 4, 6, LEGACY_LINK)],
}

# Only Ann, with 101 messages, counts as an active user. Her photos were sent on a Monday at noon.
BUSY_CHAT_DATASET = {
    CHATS: [(1, "Club")],
    USERS: [(11, "Ann", "Lee"), (12, "Bo")],
    MESSAGES: [
        *(
            message(
                message_id,
                sender=11,
                content_type="messagePhoto",
                message_text="Sun, sun",
            )
            for message_id in range(100)
        ),
        message(100, sender=11, sent=LATER, content_type="messageSticker"),
        *(
            message(
                message_id,
                sender=12,
                sent=LATER,
                content_type="messagePhoto",
                message_text="rain",
            )
            for message_id in range(101, 201)
        ),
    ],
}


def test_topic_spread_covers_every_month_in_archive(spark, tmp_path):
    spread_df = catalog()["topic_spread"].run(
        spark,
        str(write_folder(tmp_path, SMALL_DATASET)),
        {"virus": ["вирус", "корона"]},
    )
    expected_rows = [
        (JANUARY_22, 1, 100.0, 1, 1, 1, 1),
        (date(2022, 2, 1), 0, 0.0, 0, 0, 0, None),
        (JANUARY_23, 1, 20.0, 1, 1, 0, 1),
        (MARCH_23, 1, 100.0, 1, 1, 0, 1),
    ]
    assert_rows(spread_df, [("virus", *row) for row in expected_rows])
