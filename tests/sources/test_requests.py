from datetime import datetime

from replaylake.policy import NOW
from replaylake.sources.requests import parse_insert_payloads, parse_payloads
from replaylake.sources.schema import VIDEO_ATTRIBUTES
from tests.support.compare import collect_column, to_sorted_tuples

# Synthetic payloads. Those in the second list are intentionally malformed.
WELL_FORMED_PAYLOADS = [
    "{}",
    ' {"title": null} ',
    '{"unlisted": [1, {"title": 2}], "Title": 3}',
    '{"unlisted": 1, "title": "x", "unlisted": {"a": 1, "a": 2}}',
    '{"title": "\\ud83c\\udfac", "duration_min": -0}',
    '{"released_at": "2024-02-29", "expires_at": "2024-03-10 02:30:00"}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} {}",
    '{}, "x"',
    '{}, "x"] and more',
    '{"title": "x",}',
    "{'title': 'x'}",
    '{"title": "x", "title": "y"}',
    '{"title": {"a": 1, "a": 2}}',
    '{"duration_min": NaN}',
    '{"title": 5}',
    '{"title": {"text": "x"}}',
    '{"duration_min": "5"}',
    '{"duration_min": 5.0}',
    '{"duration_min": 1e2}',
    '{"duration_min": 2147483648}',
    '{"released_at": "2023-02-29"}',
    '{"released_at": "2024-01-05T10:00:00"}',
    '{"released_at": "2024-01-05 10:00"}',
    '{"released_at": "2024-01-05 10:00:60"}',
    '{"released_at": "2024-01-05\\n"}',
    '{"released_at": ""}',
]


def create_requests_df(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "request_id int, payload string"
    )


def test_flags_only_malformed_payloads(spark):
    parsed_df = parse_payloads(
        create_requests_df(spark, WELL_FORMED_PAYLOADS + MALFORMED_PAYLOADS),
        VIDEO_ATTRIBUTES,
    )
    actual = dict(
        zip(
            WELL_FORMED_PAYLOADS + MALFORMED_PAYLOADS,
            collect_column(parsed_df, "malformed", by="request_id"),
        )
    )
    assert actual == {payload: payload in MALFORMED_PAYLOADS for payload in actual}


def test_missing_keys_use_defaults_and_explicit_nulls_are_preserved(spark):
    payloads = [
        "{}",
        '{"released_at": null, "multilingual": null}',
        '{"released_at": "2024-03-10 02:30:00", "multilingual": "Y", "title": " spaced "}',
    ]
    parsed_df = parse_insert_payloads(
        create_requests_df(spark, payloads), VIDEO_ATTRIBUTES, NOW
    )
    assert to_sorted_tuples(
        parsed_df, "request_id", "released_at", "multilingual", "title"
    ) == [
        (0, NOW, "N", None),
        (1, None, None, None),
        (2, datetime(2024, 3, 10, 2, 30), "Y", " spaced "),
    ]
