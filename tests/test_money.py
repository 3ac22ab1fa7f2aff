"""Check amounts against Python's decimal arithmetic, using synthetic prices of varying magnitude and precision."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoptally.functions import money
from shoptally.plans import running_values, topic_tables
from shoptally.streaming import windowed_job
from tests.archives import HISTORY_START, topic, write_archive
from tests.compare import assert_same_rows, create_df, collect_rows

PRICE_QUANTITY_PAIRS = [
    (19.99, 3),
    (900, 0.3333333333),
    (2, 10_000_000_000),
    (1e15, 1),
    (5_000_000, 2_147_483_647),
    (1e-15, -7),
    (0.1234567891, 2),
    (1e300, 3),
]


def product(price, quantity):
    return Decimal(repr(price)) * Decimal(repr(quantity))


def compute_amounts(spark, pairs):
    df = create_df(spark, pairs, "price DOUBLE, quantity DOUBLE")
    return df.select(money.amount(df.price, df.quantity).alias("amount"))


def test_finite_amounts_are_not_rounded_or_rejected(spark):
    actual = [
        value
        for (value,) in collect_rows(
            compute_amounts(spark, PRICE_QUANTITY_PAIRS).select(money.value("amount"))
        )
    ]
    assert actual == pytest.approx(
        [float(product(*pair)) for pair in PRICE_QUANTITY_PAIRS], rel=1e-15, abs=0
    )
    invalid_pairs = [
        (None, 1),
        (1, None),
        (float("nan"), 1),
        (float("inf"), 0),
        (1e300, 1e300),
    ]
    assert compute_amounts(spark, invalid_pairs).filter("amount IS NOT NULL").isEmpty()


def test_typical_totals_are_exact_and_amounts_format_to_two_decimals(spark):
    assert (
        compute_amounts(spark, [(0.1, 1)] * 1000)
        .agg(money.total_value("amount"))
        .first()[0]
        == 100
    )
    formatted = compute_amounts(
        spark, [(900, 0.3333333333), (1e30, 1), (1.005, 1)]
    ).select(money.format_amount("amount"))
    assert collect_rows(formatted) == [("300.00",), (f"1{'0' * 30}.00",), ("1.01",)]
    tripled = money.value(money.multiply("amount", lit(3)))
    assert (
        compute_amounts(spark, [(0.000001, 0.001)]).select(tripled).first()[0] == 3e-9
    )


def test_extreme_amounts_are_preserved_in_job_output(spark, tmp_path):
    purchases = [
        {
            "user_id": "ann",
            "activity_type": "purchase",
            "details": {"price": price, "quantity": quantity},
        }
        for price, quantity in PRICE_QUANTITY_PAIRS[:5]
    ]
    int32_purchases = [purchases[0], *purchases[3:]]
    data_dir = write_archive(
        tmp_path,
        activity_topic=topic(*enumerate(purchases)),
        activity_history=[
            {**record, "record_id": i, "arrived_at": HISTORY_START}
            for i, record in enumerate(int32_purchases)
        ],
    )
    total = sum(product(**record["details"]) for record in int32_purchases)

    parsed = topic_tables.parse_user_activity(spark, data_dir).select("amount")
    assert_same_rows(
        parsed,
        [(product(*pair),) for pair in PRICE_QUANTITY_PAIRS[:5]],
        tolerance=1e-15,
    )
    windows = windowed_job.windowed_metrics_sql_job(spark, data_dir).select(
        "metric_value"
    )
    running_spend = running_values.running_user_spend(spark, data_dir).agg(
        F.max("running_spend")
    )
    assert_same_rows(windows.union(running_spend), [(total,)] * 2, tolerance=1e-15)
