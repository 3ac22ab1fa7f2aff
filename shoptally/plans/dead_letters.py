"""Recover intact records from messages that the jobs reject as parse errors.

Producers sometimes double-encode a record (`quoted`), wrap records in an array (`array`), or append
trailing data to one (`leading`). No repair is attempted for other kinds of corruption (`none`).
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, posexplode, when

from shoptally.functions.messages import message_key
from shoptally.operators import parsing
from shoptally.schemas import (
    EVENTS_TOPIC,
    INPUT_TOPICS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from shoptally.sinks.tables import AppendTable
from shoptally.sources import archive
from shoptally.storage import Folder, materialize, scratch_folder, create_work_folder

_MESSAGE_ID_COLUMNS = ["topic", *POSITION_COLUMNS]
_RAW_SCHEMA = f"topic STRING, {POSITION_SCHEMA}, msg_key STRING, msg_value STRING"


class DeadLetterStore:
    """A retry topic per input topic and a table of unrecoverable messages, stored under `folder`."""

    def __init__(self, folder: Folder):
        schema = f"{_RAW_SCHEMA}, piece INT, repair STRING, user_id STRING, record_type STRING"
        self.retries = {
            topic: AppendTable(folder / f"{topic}-retry", schema)
            for topic in INPUT_TOPICS
        }
        self.unrecovered = AppendTable(folder / "unrecovered", _RAW_SCHEMA)

    def recover(self, messages: DataFrame) -> None:
        """Write records recovered from malformed `messages` to the retry topics, and failures to `unrecovered`.

        Idempotent: each output skips message positions that it already contains.
        """
        rejected = parsing.decode(messages).filter("NOT readable")
        fragments = rejected.select(
            *_MESSAGE_ID_COLUMNS,
            "msg_key",
            "msg_value",
            _recover_json_objects(col("msg_value")).alias("found"),
        )
        with scratch_folder(messages.sparkSession, "dead-letters") as scratch:
            fragments = materialize(fragments, scratch)
            recovered = _fragments_to_messages(fragments)
            for topic, table in self.retries.items():
                _append_new(table, recovered.filter(col("topic") == topic))
            _append_new(self.unrecovered, fragments.filter("size(found.objects) = 0"))

    def report(self) -> DataFrame:
        """Return one row per recovered record, and one with `piece` 0 per unrecoverable message."""
        result = self.unrecovered.read().selectExpr(
            *_MESSAGE_ID_COLUMNS, "0 AS piece", "'none' AS repair"
        )
        for table in self.retries.values():
            recovered = (
                table.read()
                .withColumn("payload", col("msg_value"))
                .drop("msg_key", "msg_value")
            )
            result = result.unionByName(recovered, allowMissingColumns=True)
        return result


def _append_new(table: AppendTable, df: DataFrame) -> None:
    table.append(
        df.join(table.read(), _MESSAGE_ID_COLUMNS, "anti"), table.batch_count()
    )


def _fragments_to_messages(fragments: DataFrame) -> DataFrame:
    exploded = fragments.select(
        *_MESSAGE_ID_COLUMNS,
        "found.repair",
        posexplode("found.objects").alias("before", "msg_value"),
    )
    record_type = when(col("topic") == EVENTS_TOPIC, col("event_type")).otherwise(
        col("activity_type")
    )
    return parsing.decode(
        exploded, "user_id", "event_type", "activity_type"
    ).withColumns(
        {
            "piece": col("before") + 1,
            "msg_key": message_key(),
            "record_type": record_type,
        }
    )


def _recover_json_objects(payload: Column) -> Column:
    """Return a struct of the applicable `repair` type and the JSON `objects` extracted verbatim from `payload`.

    Spark's parsers do not report where a value ends, so the few rejected messages use Python's parser.
    """
    whitespace = re.compile(r"[ \t\n\r]*")
    array_separator = re.compile(r"[ \t\n\r,]*")

    def split_json_values(text: str, offset: int, separator: re.Pattern) -> list[str]:
        """Return the consecutive valid JSON values starting at `offset`. `int` rejects NaN and Infinity."""
        decoder = json.JSONDecoder(parse_constant=int, parse_int=str)
        values = []
        while True:
            start = separator.match(text, offset).end()
            try:
                offset = decoder.raw_decode(text, start)[1]
            except (ValueError, RecursionError):
                return values
            values.append(text[start:offset])

    def extract_single_value(text: str) -> str:
        text = text.strip(" \t\n\r")
        return text if split_json_values(text, 0, whitespace) == [text] else ""

    def repair_payload(text: str) -> tuple[str, list[str]]:
        document = extract_single_value(text)
        if document.startswith('"'):
            unquoted = (
                extract_single_value(json.loads(document))
                .encode(errors="backslashreplace")
                .decode()
            )
            return "quoted", [unquoted] if unquoted.startswith("{") else []
        if document.startswith("["):
            return "array", [
                value
                for value in split_json_values(document, 1, array_separator)
                if value.startswith("{")
            ]
        values = split_json_values(text, 0, whitespace)
        return (
            "leading",
            values[
                : next(
                    (i for i, value in enumerate(values) if value[0] != "{"),
                    len(values),
                )
            ],
        )

    @arrow_udf("repair STRING, objects ARRAY<STRING>")
    def repair_batch(payloads: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"repair": pa.string(), "objects": pa.list_(pa.string())}
        )
        return pa.array(
            [repair_payload(text or "") for text in payloads.to_pylist()], result_type
        )

    return repair_batch(make_valid_utf8(payload))


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact records from malformed messages and report them along with the unrecoverable messages."""
    store = DeadLetterStore(create_work_folder(spark, "recovery"))
    store.recover(archive.read_balanced_messages(spark, data_dir, *INPUT_TOPICS))
    return store.report()
