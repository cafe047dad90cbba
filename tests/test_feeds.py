"""Tests for feed parsing and validation. All malformed payloads and dump lines are synthetic."""

import json
import random
from datetime import datetime

from chatlens.jobs.imports import FEED_COUNTS, validate_dumps
from chatlens.operators import feeds
from chatlens.schemas import (
    CHANNEL_POSTS,
    CHAT_PROFILES,
    GROUP_HISTORY,
    QUARANTINE,
    USER_PROFILES,
)
from chatlens.sources.dumps import json_lines_path, read_dump, write_json_lines
from chatlens.sources.tables import read_table
from tests.builders import (
    PHOTO,
    VIDEO_ATTRIBUTE,
    document,
    make_df,
    group_records,
    filename_attribute,
    payload,
    post,
    web_page,
    write_folder,
)
from tests.comparison import assert_rows, collect_sorted_rows


def raw_payload(id="1", date="5", chat_id="2", sender_user_id="3", more="") -> str:
    return f'{{"id": {id}, "date": {date}, "chat_id": {chat_id}, "sender_user_id": {sender_user_id}{more}}}'


def check_payloads(spark, payloads):
    return feeds.check(
        make_df(spark, GROUP_HISTORY, group_records(*payloads)), GROUP_HISTORY
    )


def test_invalid_payload_gets_first_matching_rejection_reason(spark):
    valid = raw_payload()
    payloads_by_reason = {
        None: [
            valid,
            f" {valid}\n",
            raw_payload(id=2**63 - 1),
            raw_payload(date=0),
            raw_payload(date="1e10"),
            raw_payload(more=', "content": 7'),
        ],
        "not_object": [
            None,
            "",
            "null",
            "[]",
            f"[{valid}]",
            valid[:-1],
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
        ]
        + [
            valid + "]",
            valid.replace('"', "'"),
            raw_payload(date="NaN"),
            raw_payload(more=","),
            raw_payload(id="01"),
        ]
        + [valid + ',{"seal":0}]', valid + '],"more":[1', f"7,{valid}", f'"{valid}'],
        "id": [
            "{}",
            raw_payload(id='"1"'),
            raw_payload(id="1.0"),
            raw_payload(id="1e3"),
            raw_payload(id=2**63),
            raw_payload(id="null", date="null"),
        ],
        "date": [
            raw_payload(date='"5"'),
            raw_payload(date=-1),
            raw_payload(date="10000000000.5"),
            raw_payload(date="1e400"),
            raw_payload(date="true"),
        ],
        "chat_id": [raw_payload(chat_id="[2]", sender_user_id="null")],
        "sender_user_id": [raw_payload(sender_user_id='{"id": 3}')],
    }
    cases = [
        (text, reason) for reason, texts in payloads_by_reason.items() for text in texts
    ]
    validated = check_payloads(spark, [text for text, _ in cases])
    assert_rows(
        validated.select("fetch_id", "reason"),
        [(n, reason) for n, (_, reason) in enumerate(cases)],
    )


def expected_rejection_reason(text: str) -> str | None:
    try:
        fields = json.loads(text)
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    for name in ("id", "date", "chat_id", "sender_user_id"):
        types, low, high = (
            ((int, float), 0, 1e10) if name == "date" else ((int,), -(2**63), 2**63 - 1)
        )
        if type(fields.get(name)) not in types or not low <= fields[name] <= high:
            return name
    return None


def test_fuzzed_payload_validation_matches_python_reference(spark):
    rng = random.Random(5)
    content = ', "x": [1, {"y": null}], "content": {"@type": "messageText", "text": {"text": "a\\n\\u044f"}}'

    def corrupt_payload(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text))
            replacement = rng.choice(
                [*'{}[]",:\\-+.e09 x\t', "", "", "null", "[]", "{}", '"', "9" * 19]
            )
            text = (
                text[:start] + replacement + text[start + rng.choice([0, 0, 1, 1, 5]) :]
            )
        return text

    payloads = [
        corrupt_payload(raw_payload(more=rng.choice(["", content])))
        for _ in range(30_000)
    ]
    reasons = dict(
        check_payloads(spark, payloads).select("fetch_id", "reason").collect()
    )
    assert len(set(reasons.values())) == 6
    assert [
        (text, reasons[n])
        for n, text in enumerate(payloads)
        if reasons[n] != expected_rejection_reason(text)
    ] == []


def test_payload_parsing_preserves_numeric_precision_and_escaped_text(spark):
    content = (
        r', "content": {"text": {"text": " \"\ud83e\udd16\n"}, "@type": "messageText"}'
    )
    caption = ', "content": {"@type": "messagePhoto", "caption": {"text": "no"}}, "reply": {"id": 9, "id": 9}'
    validated = check_payloads(
        spark,
        [
            raw_payload(2**53 + 1, "1678000000.000001", more=content),
            raw_payload(more=caption),
        ],
    )
    assert_rows(
        feeds.get_accepted_records(validated).select(
            "id", "send_date", "content_type", "message_text"
        ),
        [
            (2**53 + 1, datetime(2023, 3, 5, 7, 6, 40, 1), "messageText", ' "🤖\n'),
            (1, datetime(1970, 1, 1, 0, 0, 5), "messagePhoto", None),
        ],
    )


def test_media_classification(spark):
    cases = [
        (None, "text", None),
        ({"kind": "MessageMediaPoll"}, "text", None),
        (PHOTO, "photo", "7.jpeg"),
        (web_page("https://example.org/a"), "web", "https://example.org/a"),
        (web_page("https://example.org/a", kind="WebPagePending"), "web", None),
        (document(VIDEO_ATTRIBUTE), "video", "7.mp4"),
        (document(VIDEO_ATTRIBUTE, filename_attribute("a.mov")), "video", "7.mov"),
        (document(None, VIDEO_ATTRIBUTE, filename_attribute(None)), "video", "7"),
        (document(filename_attribute("a.mov"), VIDEO_ATTRIBUTE), "text", "7.mov"),
        (
            document(filename_attribute("a.tar.gz"), filename_attribute("b.zip")),
            "text",
            "7.gz",
        ),
        (document(filename_attribute(".profile")), "text", "7"),
        (document({"kind": "DocumentAttributeAudio"}), "text", None),
    ]
    posts = feeds.classify_media(
        make_df(
            spark, CHANNEL_POSTS, [post(n, 7, case[0]) for n, case in enumerate(cases)]
        )
    )
    assert_rows(
        posts.select("fetch_id", "content_type", "metadata"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_feeds_round_trip_through_json_lines(spark, awkward_dir, tmp_path):
    for feed in (GROUP_HISTORY, CHANNEL_POSTS):
        records = read_table(spark, awkward_dir, feed)
        write_json_lines(records, json_lines_path(tmp_path, feed))
        assert_rows(
            read_dump(spark, tmp_path, feed).select(*feed.columns),
            collect_sorted_rows(records),
        )


def test_post_with_malformed_media_is_rejected_not_treated_as_text(spark, tmp_path):
    fields = {
        "fetch_id": 1,
        "fetched_at": "2023-01-02T12:00:00Z",
        "id": 5,
        "channel_id": 1,
        "date": "2023-01-02",
    }
    (tmp_path / "channel_posts.jsonl").write_text(
        json.dumps({**fields, "media": "a photo"})
    )
    validated = feeds.check(read_dump(spark, tmp_path, CHANNEL_POSTS), CHANNEL_POSTS)
    assert [
        (row.reason, json.loads(row.record)["media"]) for row in validated.collect()
    ] == [("wrong_type", "a photo")]


def test_validation_quarantines_invalid_records_verbatim_without_double_counting(
    archive, tmp_path
):
    valid_line = json.dumps(
        {"fetch_id": 1, "fetched_at": "2023-01-02T12:00:00Z", "payload": payload(1)}
    )
    truncated_line = valid_line[:50]
    posts = [post(1, None, PHOTO), post(1, None, PHOTO), post(2, 5)]
    dump_dir = write_folder(
        tmp_path / "dumps", {CHANNEL_POSTS: posts, CHAT_PROFILES: [], USER_PROFILES: []}
    )
    (dump_dir / "group_history.jsonl").write_text(
        "\n".join([valid_line, truncated_line, valid_line, "<html>"])
    )

    for _ in range(2):
        validate_dumps(archive, dump_dir)

    missing_id_record = (
        '{"fetch_id":1,"fetched_at":"2023-01-02T12:00:00.000000Z","channel_id":1,'
        '"date":"2023-01-02T12:00:00.000000Z","message":"","media":{"kind":"MessageMediaPhoto"}}'
    )
    assert_rows(
        archive.read(QUARANTINE).select("source", "reason", "record"),
        [
            ("group_history", "unreadable", truncated_line),
            ("group_history", "unreadable", "<html>"),
            ("channel_posts", "id", missing_id_record),
        ],
    )
    assert_rows(
        archive.read(FEED_COUNTS),
        [
            ("group_history", 1, 2),
            ("channel_posts", 1, 1),
            ("chat_profiles", 0, 0),
            ("user_profiles", 0, 0),
        ],
    )
