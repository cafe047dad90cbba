"""Tests for column expressions against Python reference results. All names and messages are synthetic."""

import itertools
import posixpath
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.functions import calendar, files, text
from chatlens.functions.numbers import percent_of
from chatlens.schemas import Table
from tests.builders import make_df
from tests.comparison import assert_rows, collect_sorted_rows

INSTANTS = Table("instants", {"t": "timestamp"})
TEXTS = Table("texts", {"a": "string", "b": "string"})
COUNTS = Table("counts", {"part": "bigint", "total": "bigint"})


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2286, 1, 1)),
        min_size=50,
        max_size=100,
    )
)
def test_calendar_fields_match_python(spark, instants):
    fields = make_df(spark, INSTANTS, [(ts,) for ts in instants]).select(
        calendar.utc_date("t"),
        calendar.utc_date("t", day_starts_at=6),
        calendar.utc_hour("t"),
        calendar.weekday_name(calendar.utc_day_of_week("t")),
        calendar.utc_month_start("t"),
        calendar.utc_week_start("t"),
    )

    def expected_fields(ts: datetime) -> tuple:
        day = ts.date()
        shifted_day = (ts - timedelta(hours=6)).date()
        return (
            day,
            shifted_day,
            ts.hour,
            f"{ts:%A}",
            day.replace(day=1),
            day - timedelta(day.weekday()),
        )

    assert_rows(fields, map(expected_fields, instants))


def test_timestamps_are_formatted_in_utc_with_fractional_seconds(spark):
    timestamps = make_df(
        spark,
        INSTANTS,
        [
            (datetime(2021, 11, 7, 9, 30),),
            (datetime(1969, 12, 31, 23, 59, 59, 250000),),
        ],
    )
    assert_rows(
        timestamps.select(calendar.format_utc_timestamp("t")),
        [("2021-11-07 09:30:00+00",), ("1969-12-31 23:59:59.25+00",)],
    )


def test_padded_labels_have_fixed_width(spark):
    numbers = spark.sql("SELECT 5 AS n")
    labels = numbers.select(
        calendar.weekday_name("n", padded=True), calendar.month_name("n", padded=True)
    )
    assert_rows(labels, [("Friday   ", "May      ")])


def test_percentages_are_exact_and_round_half_up(spark):
    fractions = [
        (part, total) for total in range(1, 200) for part in range(total + 1)
    ] + [(2**62, 2**63 - 1)]
    expected = [
        (p, t, float((Decimal(100 * p) / t).quantize(Decimal("0.01"), ROUND_HALF_UP)))
        for p, t in fractions
    ]
    assert (23, 160, 14.38) in expected and (1, 32, 3.13) in expected
    result = make_df(spark, COUNTS, fractions).select("*", percent_of("part", "total"))
    assert set(collect_sorted_rows(result)) == set(expected)


def test_file_extension_matches_splitext_on_all_short_paths(spark):
    paths = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a./\n", repeat=length)
    ]
    result = make_df(spark, TEXTS, [(path,) for path in [None, *paths]]).select(
        "a", files.file_extension("a")
    )
    assert_rows(
        result, [(None, "")] + [(path, posixpath.splitext(path)[1]) for path in paths]
    )


def test_file_id_is_second_to_last_url_segment(spark):
    cases = [
        ("h://x/d/ID/view", "ID"),
        ("h://x/d/ID/", "ID"),
        ("x//y", ""),
        ("a/b", "a"),
        ("whole", "whole"),
    ]
    assert_rows(
        make_df(spark, TEXTS, cases).select("a", files.extract_file_id("a")), cases
    )


def test_store_paths_are_unique_and_prevent_path_traversal(spark):
    names = [
        "ok.jpeg",
        ".hidden",
        "...",
        "",
        ".",
        "..",
        "a/b",
        "../x",
        "nul\0",
        "я" * 128,
    ]
    pairs = list(itertools.product(names, repeat=2))
    paths = [
        path
        for (path,) in collect_sorted_rows(
            make_df(spark, TEXTS, pairs).select(files.store_path("a", "b"))
        )
    ]
    assert len(set(paths)) == len(pairs) and ".hidden/ok.jpeg" in paths
    for path in paths:
        folder, name = path.split("/")
        assert (
            {folder, name}.isdisjoint({"", ".", ".."})
            and "\0" not in path
            and len(name.encode()) <= 255
        )


def test_display_name_uses_placeholder_for_null_parts(spark):
    names = make_df(
        spark, TEXTS, [("Ann", "Lee"), ("Ann", None), (None, None), ("", "")]
    )
    assert_rows(
        names.select(text.display_name("a", "b")),
        [("Ann Lee",), ("Ann NA",), ("NA NA",), (" ",)],
    )


def test_text_length_counts_code_points_and_is_null_for_non_text(spark):
    df = make_df(
        spark,
        TEXTS,
        [
            ("messageText", "я🤖"),
            ("messageText", ""),
            ("messagePhoto", "caption"),
            (None, "x"),
        ],
    )
    assert_rows(
        df.select(text.text_message_length("a", "b")), [(2,), (0,), (None,), (None,)]
    )


def test_contains_any_is_literal_and_case_sensitive(spark):
    df = make_df(spark, TEXTS, [("50% off",), ("500 off",), ("Sale",), ("wholesale",)])
    assert_rows(
        df.where(text.contains_any("a", ["50%", "sale"])).select("a"),
        [("50% off",), ("wholesale",)],
    )
    assert df.where(text.contains_any("a", [])).isEmpty()
