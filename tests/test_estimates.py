"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import bisect
import math

import pytest
from pyspark.sql.functions import coalesce, col, expr

from shoptally.catalog import with_shared_ctes
from shoptally.operators.frequent import estimate_frequent_values
from shoptally.plans import audience
from tests.compare import connect_duckdb, collect_rows


@pytest.fixture(params=["odd", "large"])
def data_dir(request, archives):
    return archives[request.param]


def exact(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_shared_ctes(sql)).fetchall()


def assert_distinct_counts_close(estimated_rows, exact_rows):
    """Assert that the last column is within max(2, 5%) of the exact count and all other columns match."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimated_counts.keys() == exact_counts.keys() and len(
        estimated_rows
    ) == len(exact_rows)
    assert all(
        abs(estimated_counts[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_distinct_users(spark, data_dir):
    sql = """
        SELECT grain, period_start, event_type, count(*), count(DISTINCT user_id)
        FROM (SELECT unnest(['day', 'week', 'all']) AS grain,
                     unnest([arrived_at::DATE, date_trunc('week', arrived_at)::DATE, NULL]) AS period_start,
                     coalesce(event_type, 'unknown') AS event_type, user_id
              FROM event_records WHERE user_id IS NOT NULL)
        GROUP BY ALL
    """
    estimates = collect_rows(audience.approx_distinct_users(spark, data_dir))
    assert_distinct_counts_close(estimates, exact(data_dir, sql))


def test_heavy_hitters(spark, data_dir):
    sql = """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (UNPIVOT (SELECT user_id, ip, page FROM event_records) ON COLUMNS(*))
        GROUP BY name, value
    """
    rows = collect_rows(audience.approx_heavy_hitters(spark, data_dir))
    estimates = {(name, value): counts for name, value, *counts in rows}
    for name, value, count, total in exact(data_dir, sql):
        if estimate := estimates.pop((name, value), None):
            assert (
                count >= 0.003 * total
                and abs(estimate[0] - count) <= 0.001 * total
                and estimate[1] == total
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 150 = 1 THEN 'over' WHEN id % 450 = 2 THEN 'under' END"
    values_df = spark.range(900_000).select(
        coalesce(expr(value_expr), col("id").cast("string")).alias("word")
    )
    counts = {
        value: count
        for _, value, count, _ in collect_rows(
            estimate_frequent_values(values_df, 0.004)
        )
    }
    assert counts == pytest.approx({"": 300_000, "over": 6_000}, abs=900)


def test_sample_keeps_all_records_for_ten_percent_of_users(spark, data_dir):
    sql = """
        SELECT user_id, count(*) FILTER (source_name = 'events'), count(*) FILTER (source_name = 'activity')
        FROM all_records WHERE user_id IS NOT NULL GROUP BY user_id
    """
    users = exact(data_dir, sql)
    sample = collect_rows(audience.consistent_user_sample(spark, data_dir))
    assert set(sample) <= set(users)
    assert abs(len(sample) - 0.1 * len(users)) <= 1.2 * math.sqrt(len(users)) + 1
