"""Tests for published messages and the Kafka connector's record schemas and options."""

import json
import math
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, MESSAGE_SCHEMA
from shoptally.sinks.console import ConsoleLog
from shoptally.sinks.topics import KafkaTopic, to_kafka_records
from shoptally.sources.kafka import KafkaSource, from_kafka_records
from tests.archives import read_table
from tests.compare import assert_same_rows, create_df, collect_rows

PRODUCT_FIELDS = ["product", "price", "quantity"]
DETAIL_FIELDS = {
    "click": ["element", "page"],
    "search": ["query", "results_count"],
    "purchase": PRODUCT_FIELDS,
    "add_to_cart": PRODUCT_FIELDS,
    "remove_from_cart": PRODUCT_FIELDS,
}


@dataclass
class RecordingTopic(KafkaTopic):
    """A fake Kafka topic that records writes and simulates a connection failure after `most_writes` writes."""

    writes: list = field(default_factory=list)
    most_writes: float = math.inf

    def send(self, records):
        if len(self.writes) >= self.most_writes:
            raise OSError("connection lost")
        self.writes.append(records.collect())


def build_expected_body(record):
    body = {
        "timestamp" if name == "ts_text" else name: value
        for name, value in record.items()
    }
    del body["record_id"], body["arrived_at"]
    if details := body.get("details"):
        details = {
            **details,
            "price": details["price"] if math.isfinite(details["price"] or 0) else None,
        }
        body["details"] = {
            name: details[name]
            for name in DETAIL_FIELDS.get(body["activity_type"], details)
        }
    return body


def test_console_log_emits_all_lines_in_batched_writes(spark, tmp_path):
    def emit(lines):
        (tmp_path / lines.split()[0]).write_text(lines, encoding="utf-8")

    df = spark.range(1000, numPartitions=2).selectExpr(
        "string(id) AS first", "'  → é' AS second"
    )
    assert ConsoleLog("first", "second", emit=emit).append(df, 0, lit(True)) == [1000]
    writes = [path.read_text(encoding="utf-8") for path in sorted(tmp_path.iterdir())]
    assert len(writes) == 2 and "\n".join(writes) == "\n".join(
        f"{i}\n  → é" for i in range(1000)
    )


def test_messages_round_trip_through_kafka_records(spark):
    now = datetime(2025, 4, 7, tzinfo=UTC)
    rows = [
        (2, 0, "é😀", "één", now),
        (2, 1, "é😀", "zwei", now),
        (2, 2, None, None, now),
    ]
    messages = create_df(spark, rows, MESSAGE_SCHEMA)
    records = collect_rows(to_kafka_records(messages))
    assert records == [
        ("é😀".encode(), "één".encode(), 2),
        ("é😀".encode(), b"zwei", 2),
        (None, None, 2),
    ]

    schema = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, topic STRING"
    consumed = create_df(
        spark,
        [(*record, offset, now, "t") for offset, record in enumerate(records)],
        schema,
    )
    consumed = consumed.withColumn("timestampType", lit(0))
    assert_same_rows(from_kafka_records(consumed).drop("topic"), collect_rows(messages))
    assert to_kafka_records(messages.select("msg_value")).columns == ["value"]


def test_kafka_reader_and_writer_options(spark):
    source = KafkaSource(spark, "broker.invalid:9092", options={"minPartitions": "64"})
    events_options = source.reader_options(EVENTS_TOPIC)
    activity_options = source.reader_options(ACTIVITY_TOPIC)
    assert (events_options["startingOffsets"], events_options["minPartitions"]) == (
        "earliest",
        "64",
    )
    assert events_options["groupIdPrefix"] != activity_options["groupIdPrefix"]

    writer_options = KafkaTopic("broker.invalid:9092", "results").writer_options()
    assert (
        writer_options["topic"],
        writer_options["kafka.acks"],
        writer_options["kafka.retries"],
    ) == ("results", "all", "3")
