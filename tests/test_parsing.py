"""Check both parsing dialects against Python's JSON parser. All messages are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from shoptally.functions import money, times
from shoptally.operators import parsing
from shoptally.schemas import MESSAGE_SCHEMA
from tests.archives import (
    NON_OBJECT_PAYLOADS,
    EDGE_CASE_ACTIVITY,
    EDGE_CASE_EVENTS,
    topic,
)
from tests.compare import assert_same_rows, create_df, collect_rows

EVENT_JSON = json.dumps(
    {
        "event_type": "login",
        "user_id": "u{1}",
        "timestamp": "2025-04-07T05:00:00",
        "metadata": {"ip": None},
    }
)
PURCHASE_JSON = '{"activity_type": "purchase", "user_id": "u", "details": {"price": 12.25, "quantity": 3}}'


def generate_corrupted_variants(text):
    """Yield variants of `text` with a truncation, deletion or random character insertion at each position."""
    rng = random.Random(1)
    for position in range(len(text) + 1):
        yield text[:position]
        yield text[:position] + text[position + 1 :]
        for char in rng.sample("{}[],:\"'\\ \n0x", 4):
            yield text[:position] + char + text[position:]


class RawNumber(float):
    """A float that retains its original JSON token."""

    def __init__(self, token):
        self.token = token


def parse_json_object(text):
    try:
        value = json.loads(text, parse_float=RawNumber)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def to_string_or_default(value, default=None):
    if isinstance(value, RawNumber):
        return value.token
    return (
        default
        if value is None
        else value if isinstance(value, str) else json.dumps(value)
    )


def is_number(value):
    return type(value) in (int, RawNumber)


def messages(spark, payloads):
    return create_df(spark, topic(*((0, text) for text in payloads)), MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def event_texts():
    return [
        *NON_OBJECT_PAYLOADS,
        *EDGE_CASE_EVENTS,
        *generate_corrupted_variants(EVENT_JSON),
        *generate_corrupted_variants('{"user_id": -1.50e+3}'),
    ]


@pytest.fixture(scope="module")
def activity_texts():
    return [
        *NON_OBJECT_PAYLOADS,
        *EDGE_CASE_ACTIVITY,
        *generate_corrupted_variants(PURCHASE_JSON),
    ]


def test_parse_events_matches_python_parser(spark, event_texts):
    def build_expected(body):
        arrival_time = "2025-04-07T04:30:00.000000"
        if body is None:
            return "unknown", "parse_error", arrival_time
        defaults = {
            "user_id": "unknown",
            "event_type": "unknown",
            "timestamp": arrival_time,
        }
        return [
            to_string_or_default(body.get(name), default)
            for name, default in defaults.items()
        ]

    parsed = parsing.parse_events(messages(spark, event_texts))
    assert_same_rows(
        parsed.select("msg_value", "user_id", "event_type", "ts_text"),
        [(text, *build_expected(parse_json_object(text))) for text in event_texts],
    )


def test_parse_activity_matches_python_parser(spark, activity_texts):
    def build_expected(body):
        if body is None:
            return "unknown", "parse_error", 0.0
        header = to_string_or_default(
            body.get("user_id"), "unknown"
        ), to_string_or_default(body.get("activity_type"), "unknown")
        details = body.get("details", {})
        if header[1] != "purchase":
            return *header, 0.0
        if not isinstance(details, dict):
            return build_expected(None)
        factors = details.get("price", 0), details.get("quantity", 1)
        return (
            (*header, float(factors[0] * factors[1]))
            if all(map(is_number, factors))
            else build_expected(None)
        )

    expected = [
        (text, *build_expected(parse_json_object(text))) for text in activity_texts
    ]
    columns = ("msg_value", "user_id", "activity_type", money.value("amount"))
    assert_same_rows(
        parsing.parse_activity(messages(spark, activity_texts)).select(*columns),
        expected,
    )
    assert_same_rows(
        parsing.parse_purchases(messages(spark, activity_texts)).select(*columns),
        [row for row in expected if row[2] == "purchase"],
    )


def test_parse_declared_activity_matches_python_parser(spark, activity_texts):
    def build_expected(body):
        details = body.get("details") if isinstance(body.get("details"), dict) else {}
        price = details.get("price")
        quantity = details.get("quantity")
        return (
            to_string_or_default(body.get("user_id")),
            to_string_or_default(details.get("product")),
            float(price) if is_number(price) else None,
            quantity if type(quantity) is int and abs(quantity) < 2**31 else None,
        )

    parsed = parsing.parse_declared_activity(messages(spark, activity_texts))
    assert_same_rows(
        parsed.select("msg_value", "user_id", "details.*"),
        [
            (text, *build_expected(parse_json_object(text)))
            for text in activity_texts
            if parse_json_object(text) is not None
        ],
    )


@pytest.mark.parametrize(
    "number",
    ["1743984000.123", "1.50", "1e3", "-0", "-0.0", "2E-07", "12345678901234567890"],
)
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, number):
    text = """{"\\u0075ser_id" : N, "timestamp":N, "event_type": "\\"user_id\\": N}", "activity_type": "purchase",
               "details": {"product": N , "price": 1.50, "quantity": 2}}""".replace(
        "N", number
    )
    df = messages(spark, [text, text.replace(number, f"{number}.", 1)])
    embedded_json = f'"user_id": {number}}}'

    def collect_readable(parsed, *columns):
        return collect_rows(parsed.filter("readable").select("user_id", *columns))

    assert collect_readable(parsing.parse_events(df), "ts_text", "event_type") == [
        (number, number, embedded_json)
    ]
    assert collect_readable(parsing.parse_declared_events(df), "timestamp") == [
        (number, number)
    ]
    assert collect_readable(parsing.parse_activity(df), money.value("amount")) == [
        (number, 3.0)
    ]
    assert collect_readable(parsing.parse_declared_activity(df), "details.*") == [
        (number, number, 1.5, 2)
    ]


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    original_conf = session.conf.getAll
    parsing.parse_activity(messages(session, [PURCHASE_JSON])).collect()
    assert session.conf.getAll == original_conf


def test_nonstandard_json_is_marked_unreadable(spark):
    payloads = [
        '{"a": NaN}',
        '{"a": Infinity}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": 1,}',
        '{"a": 1} // note',
    ]
    assert collect_rows(
        parsing.decode(messages(spark, payloads)).select("readable")
    ) == [(False,)] * len(payloads)


def test_event_time_requires_strict_timestamp_format(spark, finely_cut):
    cases = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-04-07T05:00:00.5": datetime(2025, 4, 7, 5, 0, 0, 500_000),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2025-02-29T00:00:00": None,
        "2025-04-07T05:00:00.": None,
        "2025-04-07T05:00:00+01:00": None,
        "2025-4-7T05:00:00": None,
        " 2025-04-07T05:00:00": None,
        "2025-04-07": None,
    }
    df = create_df(spark, [(text,) for text in cases], "text STRING")
    assert_same_rows(df.select("text", times.event_time(col("text"))), cases.items())
