"""Tests for physical plan properties that results on small inputs would not reveal."""

import re

import pytest

from shoptally.plans import (
    navigation,
    offsets,
    quality,
    running_values,
    sessions,
    topic_tables,
)


@pytest.fixture
def plan_of(spark, archives, capsys):
    def explain_job(job):
        job(spark, archives["odd"]).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        topic_tables.parse_user_activity,
        topic_tables.declared_user_events,
        quality.dialect_reconciliation,
    ],
)
def test_messages_are_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_price_and_quantity_types_are_each_checked_once(plan_of):
    assert plan_of(topic_tables.parse_user_activity).count("schemaOfVariant") == 2


def test_event_time_is_parsed_once(plan_of):
    assert plan_of(sessions.session_summary).count("RLIKE") == 1


@pytest.mark.parametrize(
    "job",
    [
        running_values.running_event_type_count,
        running_values.dense_count_series,
        sessions.purchase_login_attribution,
        offsets.consumer_lag_history,
        navigation.page_transitions,
    ],
)
def test_skew_prone_jobs_avoid_single_partition_and_cross_joins(
    plan_of, finely_cut, job
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(job))
