"""Builders for small test archives. All records and messages, including malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shoptally.schemas import ARCHIVE_TABLES
from tests.compare import create_arrow_table

SALE_START = datetime(2025, 4, 7, 4, 30, tzinfo=UTC)
HISTORY_START = datetime(2025, 3, 3, tzinfo=UTC)

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "plain text",
    '[{"user_id": "ann"}]',
    '{"user_id": "ann", "activity_type": "purchase"',
    '{"user_id": "ann", "details": {"price": 5}',
    "{'user_id': 'ann'}",
    '{"user_id": "ann"} and more',
    '{"user_id": "ann"}}',
    '{"user_id": "ann"}{"user_id": "bob"}',
    '{"user_id": "ann"}, {"user_id": "bob"}',
    '{"user_id": "ann"}], "more": [{}',
    '{}],"items":[{"user_id": "ann", "event_type": "login"}',
    '{"user_id": "a\\qb"}',
]
EDGE_CASE_EVENTS = [
    "{}",
    ' \r\n{ "event_type" :\t"login" ,\n"user_id":"ann" } \n',
    '{"user_id": 7, "event_type": true, "timestamp": 20250407}',
    '{"user_id": null, "event_type": null, "timestamp": null, "metadata": null}',
    '{"user_id": "ann", "user_id": "bob", "event_type": "login", "event_type": "logout"}',
    '{"user_id": "ann", "user_id": null, "event_type": "login"}',
    '{"User_Id": "ann", "EVENT_TYPE": "login"}',
    '{"\\u0075ser_id": "caf\\u00e9 \\"x\\"", "event_type": "l\\u006fgin"}',
    '{"user_id": "a user name longer than its column", "event_type": "parse_error"}',
    '{"user_id": "ann", "event_type": "page_view", "metadata": "{\\"page\\": \\"/\\"}"}',
    '{"user_id": "ann", "event_type": "login", "metadata": [1], "extra": {"user_id": "bob", "": {}}}',
    '{"user_id": "ann", "event_type": "login", "_seal": 1, "damaged": "yes", "items": []}',
]
EDGE_CASE_DETAILS = [
    "null",
    "{}",
    "7",
    "[]",
    '"{\\"price\\": 5, \\"quantity\\": 1}"',
    '{"price": 9.5}',
    '{"quantity": 2}',
    '{"price": null, "quantity": 2}',
    '{"price": 9.5, "quantity": null}',
    '{"price": "9.5", "quantity": 2}',
    '{"price": 9.5, "quantity": "2"}',
    '{"price": true, "quantity": 2}',
    '{"price": [9.5], "quantity": 2, "product": 12}',
    '{"price": 9.5, "quantity": 2.5}',
    '{"price": 9.5, "quantity": 2.0}',
    '{"price": 1e2, "quantity": 1e1}',
    '{"price": 0.01, "quantity": 2147483647}',
    '{"price": 0.01, "quantity": 2147483648}',
    '{"price": 2.675, "quantity": -1}',
    '{"price": "old", "price": 4, "quantity": 3}',
]
EDGE_CASE_ACTIVITY = [
    "{}",
    '{"user_id": "ann", "activity_type": "purchase"}',
    '{"user_id": "ann", "activity_type": "p\\u0075rchase", "details": {"price": 3, "quantity": 1}}',
    '{"user_id": "ann", "activity_type": "purchase", "activity_type": "click", "details": "purchase"}',
    '{"activity_type": "purchase", "details": 1, "details": {"price": 8, "quantity": 1}}',
    *(
        f'{{"user_id": "bob", "activity_type": "purchase", "details": {details}}}'
        for details in EDGE_CASE_DETAILS
    ),
]

# Repeated entries increase a value's sampling weight. The last two users sort differently in UTF-16.
_USERS = ["hot"] * 7 + [
    "ann",
    "ann",
    "bob",
    "cy",
    "di",
    "Ann",
    "ann ",
    "",
    "unknown",
    None,
    "～",
    "😀",
]
_EVENT_TYPES = (
    ["page_view"] * 9
    + ["login"] * 3
    + ["logout", "logout", "Login", "", "unknown", None]
)
_ACTIVITY_TYPES = (
    ["purchase", "add_to_cart"] * 4
    + ["remove_from_cart", "click", "search"] * 2
    + ["wish", None]
)
_PAGES = ["/"] * 4 + [
    "/cart",
    "/cart",
    "/cart/",
    "/cart?a=1?b",
    "?x",
    "/é",
    "/deep",
    "",
    None,
]
_PRODUCTS = ["kettle"] * 3 + [
    "easel",
    "tent",
    "Tent",
    "lamp",
    "oar",
    "～",
    "😀",
    "",
    None,
]
_QUERIES = ["red tent", " Red\t\r\nTENT ", "ÉTÉ", "été", "a b", " ", "", None]
_PRICES = [9.99, 19.99, 19.99, 0.1, 0.2, 250.0, 500.0, 999.99, 1.005, 0.0, -5.0, None]
_CLOCK_SKEWS_SECONDS = [0] * 14 + [
    -10,
    -30,
    -40,
    -300,
    60,
    60.000001,
    600,
    -600,
    600.000001,
    -600.000001,
    -90_000,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-04-07T24:00:00",
    "2025-04-07T05:00:60",
    "2025-04-07 05:00:00",
    "2025-04-07T05:00:00Z",
    "2025-04-07T05:00:00\n",
    "2025-04-07T05:00:00.1234567",
    "1969-12-31T23:59:55.5",
    "2031-01-01T00:00:00",
]


def write_archive(folder, **tables):
    """Write each archive table to Parquet from a list of dicts. Omitted tables are written empty."""
    for name, fields in ARCHIVE_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), fields),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def format_timestamp(timestamp):
    return timestamp.replace(tzinfo=None).isoformat()


def topic(*timed_payloads):
    """Build a single-partition topic from (seconds after `SALE_START`, payload) pairs, with no clock skew."""
    messages = []
    for offset, (seconds, payload) in enumerate(timed_payloads):
        arrived_at = SALE_START + timedelta(seconds=seconds)
        if isinstance(payload, dict):
            payload = json.dumps({"timestamp": format_timestamp(arrived_at), **payload})
        position = {"partition_id": 0, "msg_offset": offset}
        messages.append({**position, "msg_value": payload, "arrived_at": arrived_at})
    return messages


def generate_edge_case_tables(seed=0, size=600):
    """Generate tables with a hot user key, nulls, duplicates, malformed messages and boundary timestamps."""
    dice = random.Random(seed)
    return {
        "events_topic": _generate_topic_messages(
            dice, _generate_event, NON_OBJECT_PAYLOADS + EDGE_CASE_EVENTS, size
        ),
        "activity_topic": _generate_topic_messages(
            dice, _generate_activity, NON_OBJECT_PAYLOADS + EDGE_CASE_ACTIVITY, size
        ),
        "events_history": _generate_history(dice, _generate_event, size),
        "activity_history": _generate_history(dice, _generate_activity, size),
        "offset_commits": _generate_commits(dice),
        "events": _generate_flat_events(dice, size),
    }


def _generate_event(dice):
    metadata = {
        "ip": dice.choice(
            [None, "", f"10.0.{dice.randrange(30)}.{dice.randrange(99)}"]
        ),
        "user_agent": dice.choice(["one/1", "two/2", None]),
        "page": dice.choice(_PAGES),
    }
    return {
        "event_id": dice.choice([None, *(f"e{i}" for i in range(300))]),
        "event_type": dice.choice(_EVENT_TYPES),
        "user_id": dice.choice(_USERS),
        "session_id": dice.choice(["s1", "s1", "s1", "s2", "", None]),
        "metadata": metadata if dice.random() < 0.95 else None,
    }


def _generate_activity(dice):
    details = {
        "element": dice.choice(["button", "link", "😀", "～", None]),
        "page": dice.choice([*_PAGES, "/never-viewed"]),
        "query": dice.choice(_QUERIES),
        "results_count": dice.choice([0, 0, 7, 50, 51, None]),
        "product": dice.choice(_PRODUCTS),
        "price": dice.choice(_PRICES),
        "quantity": dice.choice([1, 1, 1, 2, 2, 5, 6, 0, -1, None]),
    }
    return {
        "activity_id": dice.choice(["a1", "a2", None]),
        "activity_type": dice.choice(_ACTIVITY_TYPES),
        "user_id": dice.choice(_USERS),
        "details": details if dice.random() < 0.95 else None,
    }


def _generate_sender_timestamp(dice, arrived_at):
    if dice.random() < 0.06:
        return dice.choice(_EDGE_CASE_TIMESTAMPS)
    return format_timestamp(
        arrived_at + timedelta(seconds=dice.choice(_CLOCK_SKEWS_SECONDS))
    )


def _generate_sale_time(dice):
    seconds = dice.choice(
        [300 * dice.randrange(36), 300 * dice.randrange(36), 10 * dice.randrange(1080)]
    )
    return SALE_START + timedelta(
        seconds=seconds, milliseconds=dice.choice([0, 0, 0, 0, 1, -1])
    )


def _generate_topic_messages(dice, make_payload, edge_case_payloads, size):
    arrivals = [
        (_generate_sale_time(dice), None, value) for value in edge_case_payloads * 2
    ]
    for _ in range(size):
        arrived_at, payload = _generate_sale_time(dice), make_payload(dice)
        payload["timestamp"] = _generate_sender_timestamp(dice, arrived_at)
        key = payload["user_id"] if dice.random() < 0.9 else dice.choice(_USERS)
        value = json.dumps(
            {name: field for name, field in payload.items() if dice.random() < 0.97}
        )
        arrivals.append((arrived_at, key, value))
        while dice.random() < 0.15:
            arrived_at += timedelta(
                seconds=dice.choice([0, 5, 600, 600, 600.001, 3600])
            )
            arrivals.append((arrived_at, key, value))

    # Add jitter so that offset order only roughly matches arrival order.
    arrivals.sort(
        key=lambda entry: entry[0] + timedelta(seconds=dice.choice([0, 0, 0, 400]))
    )
    offsets, messages = [0, 60, 2**32 - 50], []
    for arrived_at, key, value in arrivals:
        partition = dice.choice([0, 0, 1, 2])
        offsets[partition] += dice.choice([1] * 20 + [2, 5, 64, 130])
        position = {"partition_id": partition, "msg_offset": offsets[partition]}
        messages.append(
            {**position, "msg_key": key, "msg_value": value, "arrived_at": arrived_at}
        )
    return dice.sample(messages, len(messages))


def _generate_history(dice, make_payload, size):
    records = []
    for _ in range(size):
        day_offset = dice.choice([0, 1, 6, 7, 14, 14, 20, 27, 28, 28, 34])
        arrived_at = HISTORY_START + timedelta(
            days=day_offset, minutes=10 * dice.randrange(-2, 9)
        )
        record = {
            **make_payload(dice),
            "ts_text": _generate_sender_timestamp(dice, arrived_at),
            "arrived_at": arrived_at,
        }
        if record.get("details") and dice.random() < 0.06:
            record["details"]["price"] = dice.choice(
                [float("nan"), float("inf"), float("-inf")]
            )
        records.append(record)
        while dice.random() < 0.15:
            records.append(
                {
                    **record,
                    "arrived_at": arrived_at + timedelta(hours=dice.choice([0, 1, 50])),
                }
            )
    record_ids = dice.sample(range(10 * size), len(records))
    return [
        {**record, "record_id": record_id}
        for record_id, record in zip(record_ids, records, strict=True)
    ]


def _generate_commits(dice):
    subscriptions = [
        ("a", "user-events"),
        ("b", "user-activity"),
        ("a", "user-activity"),
        ("c", "elsewhere"),
    ]
    commits = [
        {
            "group_id": group_id,
            "topic": topic_name,
            "partition_id": dice.choice([0, 0, 1, 9]),
            "next_offset": dice.choice([0, 300, 500, 900, 10**6]),
            "committed_at": _generate_sale_time(dice),
        }
        for group_id, topic_name in subscriptions * 25
    ]
    return commits + commits[:10]


def _generate_flat_events(dice, size):
    props = [
        *(json.dumps({"k": k}) for k in (3, 0, 2.0, "2", 2**32)),
        '{"k": 2} x',
        "{}",
        None,
    ]
    return [
        {
            "event_id": dice.randrange(size),
            "ts": (
                _generate_sale_time(dice).replace(tzinfo=None)
                if dice.random() < 0.95
                else None
            ),
            "user_id": dice.choice([1, 1, 2, 3, None]),
            "event_type": dice.choice(
                ["purchase", "purchase", "view", "unknown", None]
            ),
            "value": dice.choice([*_PRICES, float("nan"), float("inf")]),
            "props": dice.choice(props),
        }
        for _ in range(size)
    ]
