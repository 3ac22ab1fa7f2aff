"""Tests that skew-aware operators split hot keys and match plain Python reference results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit

from shoptally.operators import joins, ordered
from shoptally.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_ROWS_SETTING,
    BlockPartitioner,
)
from shoptally.session import settings
from tests.compare import assert_same_rows, create_df, collect_rows

SCHEMA = "key STRING, tick INT, id INT, value BIGINT"


@pytest.fixture(params=["whole keys", "divided keys"])
def either_way(request):
    if request.param == "divided keys":
        request.getfixturevalue("finely_cut")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    keys = ["hot"] * 8 + [None] * 3 + ["", "a", "b"]
    return [
        (
            rng.choice([*keys, f"rare{n}"]),
            rng.randrange(6),
            n,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for n in range(400)
    ]


def group_rows_by_key(rows, descending=False):
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), *row[1:3]), reverse=descending
    )
    return [
        list(group) for _, group in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_reference(spark, either_way, rows, descending):
    expected = []
    for group in group_rows_by_key(rows, descending):
        for i, row in enumerate(group):
            prior_values = [value for *_, value in group[:i] if value is not None]
            running_values = prior_values + [row[3]] * (row[3] is not None)
            total = sum(running_values) if running_values else None
            previous = prior_values[-1] if prior_values else None
            expected.append(
                (*row, i + 1, total, max(prior_values, default=None), previous)
            )

    result_df = ordered.with_running_aggregates(
        create_df(spark, rows, SCHEMA),
        ["key"],
        ["tick", "id"],
        descending,
        place=ordered.count(),
        total=ordered.total("value"),
        highest_before=ordered.running_max("value", exclusive=True),
        previous=ordered.previous_value("value"),
    )
    assert_same_rows(result_df, expected)


def test_fold_preserves_order_for_non_commutative_function(spark, either_way, rows):
    strings_df = create_df(spark, rows, SCHEMA).withColumn(
        "value", concat("id", lit(";"))
    )
    assert_same_rows(
        ordered.fold_by_key(strings_df, ["key"], ["tick", "id"], "value", concat),
        [
            (group[0][0], "".join(f"{row[2]};" for row in group))
            for group in group_rows_by_key(rows)
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [4, 3])
def test_lookup_join_returns_each_row_once(
    spark, either_way, rows, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", broadcast_rows)
    names = {"hot": "H", None: "N", "a": "A", "absent": "X"}
    lookup_df = create_df(spark, list(names.items()), "key STRING, name STRING")
    joined_df = joins.broadcast_or_salted_join(
        create_df(spark, rows, SCHEMA), lookup_df, ["key"], ["id"], "left"
    )
    assert_same_rows(joined_df, [(*row, names.get(row[0])) for row in rows])


def test_aqe_splits_skewed_join_with_aggregate_on_same_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(50_000, numPartitions=4).selectExpr(
        "IF(id % 10 > 0, -1, id % 1000) AS key", "id"
    )
    with settings(spark, skew_join_conf):
        joined_df = joins.adaptive_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_splits_hot_key_with_identical_timestamps(spark):
    num_rows = 600_000
    skewed_key_expr = "IF(id % 3 = 0, -1, id % 5000) AS key"
    df = spark.range(num_rows).selectExpr(
        skewed_key_expr, "timestamp_seconds(0) AS at", "id"
    )
    block_sizes_df = (
        BlockPartitioner(df, ["key"], ["at", "id"])
        .assign(df)
        .groupBy("key", BLOCK_COLUMN)
        .count()
    )
    total_rows, max_block_rows = block_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == num_rows
    assert max_block_rows < num_rows / 10


def test_codegen_handles_thousands_of_block_boundaries(spark):
    large_cluster_conf = {
        BLOCK_ROWS_SETTING: "8",
        "spark.sql.shuffle.partitions": "400",
        "spark.sql.codegen.fallback": "false",
    }
    with settings(spark, large_cluster_conf):
        numbered_df = ordered.with_running_aggregates(
            spark.range(30_000, numPartitions=2), [], ["id"], place=ordered.count()
        )
        assert collect_rows(
            numbered_df.agg(count_if(col("place") == col("id") + 1))
        ) == [(30_000,)]
