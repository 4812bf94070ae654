"""Text, JSON and arithmetic expressions. The broken JSON is made up for the tests."""

import json
from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql.functions import col

from rollcall.functions import text
from rollcall.functions.arithmetic import fraction_sort_key
from rollcall.functions.dates import utc_date, utc_week_start
from rollcall.functions.strict_json import parse_strict
from rollcall.operators import feeds
from rollcall.operators.subscriptions import parse_manifests
from tests.support import create_df, make_response, collect_sorted_rows, create_input_df


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    input_df = create_df(
        spark, f"number int, value {data_type}", list(enumerate(values))
    )
    outputs = collect_sorted_rows(input_df.select("number", expression(col("value"))))
    return dict(zip(values, (output for _, output in outputs)))


def test_trim_strips_control_characters_but_preserves_non_ascii_spaces(spark):
    expected = {"\x00\t a b\x1f\r\n": "a b", " a　": " a　", " ": "", None: None}
    assert evaluate_expression(spark, text.trim, expected) == expected


def test_length_counts_utf16_code_units(spark):
    expected = {"": 0, "é﻿": 2, "a😀": 3, None: None}
    assert evaluate_expression(spark, text.utf16_length, expected) == expected


def test_tokens_split_on_ascii_whitespace_only(spark):
    expected = {
        " A\ta\nb\x0bc\x0cd\re ": ["a", "b", "c", "d", "e"],
        "a b a　b a\x1fb a\x85b": ["a b", "a　b", "a\x1fb", "a\x85b"],
        "Zig, (Zig) ÉE": ["zig,", "(zig)", "ée"],
        "İI ΟΔΟΣ": ["i̇i", "οδος"],
        "": [],
    }
    assert evaluate_expression(spark, text.token_set, expected) == expected


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_expression(spark, text.lower, ["LIMA É"]) == {
            "LIMA É": "lima é"
        }
    finally:
        locale.setDefault(original_locale)


def test_words_keep_trailing_plus_and_hash(spark):
    expected = {
        "(C++), #F#x": "c++ f# x",
        "Node.js 2.0": "node js 2 0",
        "İz": "i̇z",
        "++": "",
    }
    assert evaluate_expression(spark, text.phrase, expected) == expected


def test_parse_strict_accepts_only_valid_json(spark):
    valid_json = [
        '{"a": 1}',
        ' \n{"b": [{}], "a": 1}\r\n',
        '{"\\u0061": 1}',
        '{"a": 1, "b": 1, "b": 2}',
    ]
    invalid_values = [
        "NaN",
        "Infinity",
        "01",
        "+1",
        ".5",
        "[1,]",
        '"\\q"',
        '"\n"',
        "'x'",
        "/**/1",
        "tru",
    ]
    suffixes = [" x", "]", "}", ",", ",null", '{"a": 1}', '],"seal":0}', '],"other":[1']
    invalid_json = [f'{{"a": 1, "b": {value}}}' for value in invalid_values]
    invalid_json += [valid_json[0] + suffix for suffix in suffixes]
    invalid_json += [
        '{"a": 1,}',
        "{a: 1}",
        '{"a": 1',
        '[{"a": 1}]',
        '﻿{"a": 1}',
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark,
        lambda raw: parse_strict(raw, "struct<a int>")["a"],
        valid_json + invalid_json,
    )

    assert parsed == {**dict.fromkeys(valid_json, 1), **dict.fromkeys(invalid_json)}


def test_feed_parsing_tolerates_duplicate_keys(spark):
    child = '{"data": {"id": 1, "id": 1, "title": "a", "title": "a", "selftext": "b"}}'
    bodies = [
        f'{{"data": {{"children": [{child}{suffix}]}}}}' for suffix in ("", ", 7")
    ]
    responses_df = create_input_df(
        spark, "feed_responses", [make_response(*pair) for pair in enumerate(bodies)]
    )

    statuses_df = feeds.parse_feeds(responses_df).select("fetch_id", "status")
    assert collect_sorted_rows(statuses_df) == [(0, "ok"), (1, "parse_failed")]
    assert collect_sorted_rows(feeds.salvage_posts(responses_df, "fetch_id")) == [
        (1, 1, 0, "a", "b")
    ]
    assert collect_sorted_rows(
        feeds.audit_fields(responses_df).select("field", "n", "share")
    ) == [(field, 2, 1.0) for field in ("id", "selftext", "title")]


def test_dates_are_utc_in_any_session(any_spark):
    expected = {
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC): (
            date(2025, 3, 9),
            date(2025, 3, 3),
        ),
        datetime(2025, 3, 10, tzinfo=UTC): (date(2025, 3, 10), date(2025, 3, 10)),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    }
    dates = evaluate_expression(any_spark, utc_date, expected, "timestamp")
    week_starts = evaluate_expression(any_spark, utc_week_start, expected, "timestamp")

    assert {ts: (dates[ts], week_starts[ts]) for ts in expected} == expected


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    n = 10**13
    pairs = [(n, n + 1), (n - 1, n), (1, 3), (n, 3 * n), (n + 1, n + 2)]
    keyed_df = create_df(spark, "part long, whole long", pairs).select(
        "*", fraction_sort_key("part", "whole")
    )
    keys = [
        (Fraction(numerator, denominator), key)
        for numerator, denominator, key in collect_sorted_rows(keyed_df)
    ]

    assert (n - 1) / n == n / (n + 1)
    assert all((a < b) == (key_a < key_b) for a, key_a in keys for b, key_b in keys)


def test_feed_parsing_tolerates_large_numbers_and_deep_nesting(spark):
    extreme_values = ["9" * 1200, "[" * 50_000 + "]" * 50_000]
    children = [
        f'{{"data": {{"title": "a", "selftext": "b", "x": {value}}}}}'
        for value in extreme_values
    ]
    children.append(f'{{"data": {{"title": {extreme_values[1]}, "selftext": "b"}}}}')
    bodies = [f'{{"data": {{"children": [{child}]}}}}' for child in children]
    responses_df = create_input_df(
        spark, "feed_responses", [make_response(*pair) for pair in enumerate(bodies)]
    )

    statuses_df = feeds.parse_feeds(responses_df).select("fetch_id", "status")
    assert collect_sorted_rows(statuses_df) == [
        (0, "ok"),
        (1, "ok"),
        (2, "parse_failed"),
    ]


def test_double_encoded_post_is_rejected_and_overflowing_number_stays_numeric(spark):
    valid_child = (
        '{"data": {"title": "a", "selftext": "b", "n": 1e400, "o": {"k": 1, "k": 2}}}'
    )
    double_encoded_child = json.dumps('{"data": {"title": "c", "selftext": "d"}}')
    body = f'{{"data": {{"children": [{double_encoded_child}, {valid_child}]}}}}'
    responses_df = create_input_df(spark, "feed_responses", [make_response(0, body)])

    assert collect_sorted_rows(feeds.salvage_posts(responses_df)) == [(1, 1, "a", "b")]
    assert collect_sorted_rows(
        feeds.audit_fields(responses_df).select("field", "kind", "share")
    ) == [
        ("n", "number", 1.0),
        ("o", "object", 1.0),
        ("selftext", "string", 1.0),
        ("title", "string", 1.0),
    ]


def test_non_string_name_invalidates_only_its_subscription(spark):
    content = (
        '[{"name": {"a": 1, "a": 2}, "url": "u"}, {"name": "\\"n\\\\", "url": ""}]'
    )
    manifests_df = create_input_df(
        spark, "manifests", [{"manifest_id": 1, "path": "p", "content": content}]
    )

    subscriptions_df = parse_manifests(manifests_df).select(
        "pos", "name", "url", "is_valid"
    )
    assert collect_sorted_rows(subscriptions_df) == [
        (0, None, "u", False),
        (1, '"n\\', "", True),
    ]
