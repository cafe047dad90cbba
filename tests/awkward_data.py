"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed payloads and unsafe file names.
"""

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from chatlens import schemas
from tests.builders import (
    PHOTO,
    VIDEO_ATTRIBUTE,
    parse_datetime,
    document,
    fetch_record,
    filename_attribute,
    web_page,
    write_folder,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "a,b",
    "\n",
    "\r",
    "\r\n",
    " pad ",
    "\ufeffmark",
]
EDGE_CASE_TEXTS += [
    "a\0b",
    "я🤖",
    "e\u0301",
    "вирус?",
    "Вирус",
    "коронавирус и коронови",
    "ви\u0301рус",
    "long " * 7000 + "вирус",
]

FILE_NAMES = [
    "",
    ".",
    "..",
    "a.b.c",
    ".hidden",
    "..two.x",
    "_under.jpeg",
    "dot.",
    "plain",
    "sp ace%20#?.mp4",
    "a:b",
]
FILE_NAMES += [
    "имя.gz",
    "../../escape.txt",
    "dir.d/file",
    "line.x\n",
    "nul\0.bin",
    "3.jpeg",
    "5.mp4",
]
FILE_NAMES += ["x" * 300 + ".png", "a." + "я" * 140]

LINKS = [
    "",
    "drive.example.com",
    "https://DRIVE.example.com/file/d/f1/view",
    "https://driveXexample.com/f1/view",
]
LINKS += [
    "drive.example.com/f2/",
    "https://drive.example.com//",
    "https://drive.example.com/open?id=f1",
]
LINKS += [
    f"https://drive.example.com/file/d/{file_id}/view"
    for file_id in ("f1", "f2", "f3", "f4", "f5", "d1", "gone")
]
LINKS += [
    f"https://objects.example.org/archive/7/{name}"
    for name in ("plain", "3.jpeg", "имя.gz", "gone")
]

BUSY_CHAT = -(2**62)
SILENT_CHAT = 12
UNKNOWN_CHAT = 404
NEW_GROUP = -500
NEW_CHANNEL = 600
CHATS = [
    (BUSY_CHAT, "Club", None),
    (-3, "Club", ""),
    (-2, "club", "same"),
    (-1, "Club ", "same"),
    (0, "", "../up"),
    (4, None, "a/b"),
    (7, 'O\'Hara "100%"', "имя"),
    (8, "\uffff", "u" * 300),
    (9, "😀", "Same"),
    (10, "t" * 256, None),
    (2**63 - 1, None, "news"),
    (SILENT_CHAT, "Silent", "quiet"),
]
CHAT_IDS, TITLES, USERNAMES = zip(*CHATS)

NAMES = [
    ("Ann", "Lee", "ann"),
    ("Ann", "Lee", "ann"),
    ("Ann", "Lee", None),
    ("Ann Lee", "", "x"),
    ("Bo", None, None),
]
NAMES += [
    ("Bo", "NA", None),
    (None, None, None),
    (None, None, None),
    ("", "", ""),
    ("Юля", "😀", "y"),
]
NAMES += [("n" * 256, "L", "z")]

TYPES = ["messageText"] * 8 + [
    "messagePhoto",
    "messageSticker",
    "photo",
    "video",
    "text",
    "web",
    "Photo",
    "",
    None,
]
DAYS = [
    "1969-12-31",
    "2021-03-14",
    "2021-11-07",
    "2022-02-23",
    "2022-02-24",
    "2022-11-30",
    "2022-12-31",
    "2023-01-06",
]
TIMES = [
    "00:00",
    "05:59:59.999999",
    "06:00",
    "06:59:59.5",
    "07:00",
    "08:30",
    "09:30:00.25",
    "23:59:59.999999",
]

MEDIA = [
    None,
    PHOTO,
    PHOTO,
    {"kind": "MessageMediaPoll"},
    {"kind": None},
    {"kind": "MessageMediaDocument"},
    document(),
]
MEDIA += [
    document(VIDEO_ATTRIBUTE),
    document(None, VIDEO_ATTRIBUTE, filename_attribute(None)),
    document(filename_attribute("a.b"), filename_attribute("c.d")),
]
MEDIA += [
    document(filename_attribute("x.mov"), VIDEO_ATTRIBUTE),
    {**document(VIDEO_ATTRIBUTE), "kind": "MessageMediaGeo"},
]
MEDIA += [
    web_page("https://example.org/a"),
    web_page("https://example.org/b", "WebPagePending"),
    web_page(None),
]
MEDIA += [document(VIDEO_ATTRIBUTE, filename_attribute(name)) for name in FILE_NAMES]

BAD_VALUES = [
    None,
    "7",
    7.5,
    True,
    [7],
    {"a": 7},
    2**63,
    -(2**63) - 1,
    -1,
    1_700_000_000_000,
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":1}]',
    "wait",
    '{"id":1',
    "{} {}",
    "{}x",
    "{'id':1}",
]


def write_edge_case_folder(folder: Path, seed: int = 7) -> Path:
    generator = _EdgeCaseGenerator(seed)
    messages = [generator.message() for _ in range(2000)]
    tables = {
        schemas.MESSAGES: {
            (row["chat_id"], row["id"]): row for row in messages
        }.values(),
        schemas.CHATS: CHATS,
        schemas.USERS: [(user_id, *names) for user_id, names in enumerate(NAMES, 1)],
        schemas.GROUP_HISTORY: generator.log(generator.group_record, range(-20, 480)),
        schemas.CHANNEL_POSTS: generator.log(generator.channel_post, range(400)),
        schemas.CHAT_PROFILES: generator.log(generator.chat_profile, range(40)),
        schemas.USER_PROFILES: generator.log(generator.user_profile, range(30)),
        schemas.COPY_RECEIPTS: generator.log(generator.receipt, range(90)),
        schemas.WATCH_LIST: [
            (name,)
            for name in (*TITLES[:9], *USERNAMES[:8], "news", "NEWS", "unheard of")
        ],
        schemas.ALIAS_WORDS: [("otter",), ("ёж",), ("sea lion",), ("heron",), ("yak",)],
        schemas.MEDIA_FILES: generator.media_files(),
        schemas.LEGACY_FILES: generator.legacy_files(),
    }
    return write_folder(folder, tables)


class _EdgeCaseGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def rarely_null(self, value):
        return None if self.random() < 0.05 else value

    def log(self, make_record, record_ids: range) -> list:
        """Generate one record per ID, duplicate every seventh record and shuffle the result."""
        records = [make_record(record_id) for record_id in record_ids]
        records += records[::7]
        return self.sample(records, len(records))

    def instant(self) -> datetime:
        return parse_datetime(f"{self.choice(DAYS)} {self.choice(TIMES)}")

    def chat(self) -> int:
        return self.one_of(*CHAT_IDS[:-1], *[BUSY_CHAT] * 6, *[-3] * 4, UNKNOWN_CHAT)

    def content(self) -> bytes | None:
        return self.one_of(None, b"", b"\0", self.randbytes(40))

    def message(self) -> dict:
        chat_id = self.chat()
        return {
            "id": self.one_of(
                self.randrange(-3, 25), self.randrange(900), self.randrange(300) << 20
            ),
            "send_date": self.instant(),
            "chat_id": chat_id,
            "sender_user_id": self.one_of(
                *range(len(NAMES) + 2), *[1, 5, 10] * 3, chat_id
            ),
            "content_type": self.choice(TYPES),
            "message_text": self.choice(EDGE_CASE_TEXTS),
            "metadata": self.one_of(None, self.choice(FILE_NAMES)),
            "uploaded": self.one_of(None, None, self.choice(LINKS)),
        }

    def group_record(self, fetch_id: int) -> dict:
        sent_at = self.instant()
        fields = {
            "id": self.one_of(self.randrange(-2, 9), self.randrange(296, 304) << 20),
            "date": (sent_at - datetime(1970, 1, 1)).total_seconds(),
            "chat_id": self.one_of(self.chat(), NEW_GROUP),
            "sender_user_id": self.randrange(20),
        }
        if self.random() < 0.15:
            fields[self.one_of(*fields)] = self.choice(BAD_VALUES)
        text_content = {
            "@type": "messageText",
            "text": {"text": self.choice(EDGE_CASE_TEXTS[:-1])},
        }
        content = self.one_of(
            text_content,
            text_content,
            text_content,
            {"caption": {"text": "c"}},
            {},
            None,
        )
        fields |= self.one_of(
            {},
            {"content": content},
            {"content": content, "reply_to": {"id": 1, "date": "x"}},
        )
        payload = json.dumps(
            dict(self.sample([*fields.items()], len(fields))),
            ensure_ascii=self.one_of(True, False),
        )
        delay = timedelta(
            hours=self.one_of(-1, 1, 72, 72, 73), microseconds=self.randrange(2)
        )
        return fetch_record(
            fetch_id,
            sent_at + delay,
            payload=(
                self.choice(NON_OBJECT_PAYLOADS) if self.random() < 0.1 else payload
            ),
        )

    def channel_post(self, fetch_id: int) -> dict:
        return fetch_record(
            fetch_id,
            id=self.rarely_null(self.randrange(12)),
            channel_id=self.rarely_null(
                self.one_of(7, 8, 9, -3, SILENT_CHAT, UNKNOWN_CHAT, NEW_CHANNEL)
            ),
            date=self.rarely_null(self.instant()),
            message=self.choice(EDGE_CASE_TEXTS[:-1]),
            media=self.choice(MEDIA),
        )

    def chat_profile(self, fetch_id: int) -> tuple:
        chat_id = self.one_of(*CHAT_IDS[1:], UNKNOWN_CHAT, NEW_GROUP, NEW_CHANNEL)
        chat_type = self.rarely_null("group" if chat_id <= 4 else "channel")
        names = self.one_of(*TITLES, "New"), self.choice(USERNAMES)
        return fetch_id, self.instant(), self.rarely_null(chat_id), chat_type, *names

    def user_profile(self, fetch_id: int) -> tuple:
        names = self.one_of(*NAMES, ("New", None, "n"))
        return (
            fetch_id,
            self.instant(),
            self.rarely_null(self.randrange(17)),
            *names,
            self.one_of(None, "bot"),
        )

    def receipt(self, receipt_id: int) -> tuple:
        outcome = self.one_of(None, "new link", *LINKS[:3]), self.one_of(
            None, None, "", "timeout"
        )
        return (
            receipt_id,
            self.instant(),
            self.one_of(7, 8, -3, 999),
            self.randrange(12),
            *outcome,
        )

    def media_files(self) -> list[tuple]:
        locations = itertools.product(
            ("staging", "bucket", "other"),
            ("7", "8", "-3", "07", "..", ".x"),
            FILE_NAMES,
        )
        return [
            (*location, self.randrange(3), self.content())
            for location in locations
            if self.random() < 0.8
        ]

    def legacy_files(self) -> list[tuple]:
        folders = [
            ("d1", "root", "7"),
            ("d2", "d1", "8"),
            ("d3", "d2", ".."),
            ("d4", "d3", "7"),
            ("d5", "lost", "9"),
        ]
        folders += [
            ("loop1", "loop2", "a"),
            ("loop2", "loop1", "b"),
            ("self", "self", "s"),
            ("under", "f1", "u"),
        ]
        folders += [("adrift", None, "n")] + [
            (f"deep{n}", f"deep{n - 1}" if n else "d4", f"a/{n}") for n in range(9)
        ]
        parent_ids = ["d1", "d2", "d3", "d4", "d5"] * 3 + [
            "root",
            "loop1",
            "deep8",
            "under",
            "f2",
            "lost",
            None,
        ]
        return [(*folder, True) for folder in folders] + [
            (
                f"f{n}",
                self.choice(parent_ids),
                self.choice(FILE_NAMES),
                False,
                self.rarely_null(1),
                self.content(),
            )
            for n in range(120)
        ]
