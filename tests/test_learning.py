"""Tests that the models beat simple baselines on holdout data without data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from shoptally.learning import (
    forecast,
    intent,
    oddities,
    propensity,
    recommendations,
    segments,
)
from shoptally.learning.features import ACTION_COUNT_COLUMNS
from shoptally.learning.holdout import HOLDOUT_START
from shoptally.schemas import INPUT_TOPICS
from shoptally.session import settings
from shoptally.sources import archive
from shoptally.sources.replay import replay_topics
from shoptally.storage import materialize
from tests.archives import (
    HISTORY_START,
    format_timestamp,
    generate_edge_case_tables,
    topic,
    write_archive,
)
from tests.compare import assert_same_rows, connect_duckdb, create_df, collect_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def get_products_by_user(data_dir, comparison):
    sql = f"""
        SELECT user_id, list(DISTINCT details.product) FROM activity_history
        WHERE activity_type IN ('add_to_cart', 'purchase') AND arrived_at {comparison} $cutoff
          AND user_id IS NOT NULL AND details.product IS NOT NULL
        GROUP BY user_id
    """
    rows = connect_duckdb(data_dir).execute(sql, {"cutoff": HOLDOUT_START}).fetchall()
    return {user: set(products) for user, products in rows}


@pytest.mark.parametrize("size", ["medium", "large"])
def test_segments_have_lower_inertia_than_page_view_quintiles(spark, archives, size):
    users = to_pandas(segments.user_segments(spark, archives[size])).sort_values(
        ["page_views", "user_id"]
    )
    features = np.log1p(users[list(ACTION_COUNT_COLUMNS)])

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    baseline = compute_inertia(np.arange(len(users)) * 5 // len(users))
    assert set(users.segment) == set(range(5))
    assert compute_inertia(users.segment) <= 0.9 * baseline
    assert users.groupby(list(ACTION_COUNT_COLUMNS)).segment.nunique().max() == 1


def test_assigns_new_users_to_stored_centroids(spark, folder):
    schema = "user_id STRING, " + ", ".join(
        f"{name} BIGINT" for name in ACTION_COUNT_COLUMNS
    )
    train_df = create_df(
        spark,
        [("idle", 0, 0, 0, 0), ("twin", 0, 0, 0, 0), ("keen", 90, 9, 9, 9)],
        schema,
    )
    segments.centroid_table(folder).replace(segments.fit_centroids(train_df))

    new_users_df = create_df(
        spark, [("quiet", 1, 0, 0, 0), ("busy", 70, 5, 20, 4)], schema
    )
    assigned_df = segments.assign_segments(
        new_users_df, segments.centroid_table(folder).read()
    )
    assert_same_rows(
        assigned_df.select("user_id", "segment"), [("quiet", 0), ("busy", 1)]
    )


def test_propensity_beats_past_purchase_and_constant_baselines(spark, archives):
    users = to_pandas(propensity.purchase_propensity(spark, archives["large"]))
    assert users.score.between(0, 1).all()
    assert area_under_roc(users.score, users.bought) >= area_under_roc(
        users.past_purchases, users.bought
    )
    assert ((users.score - users.bought) ** 2).mean() < users.bought.var(ddof=0)


def test_propensity_and_forecast_beat_baselines_in_backtest(spark, archives):
    history_dfs = archive.read_history_tables(spark, archives["large"])
    events_df, activity_df = (
        df.where(df.arrived_at < HOLDOUT_START) for df in history_dfs
    )
    cutoff = HOLDOUT_START - timedelta(weeks=1)

    snapshots_df = materialize(
        propensity.build_user_snapshots(events_df, activity_df, cutoff.date())
    )
    users = to_pandas(
        propensity.score_users(
            snapshots_df.where("weeks_back = 0"),
            propensity.fit_propensity(snapshots_df),
        )
    )
    assert area_under_roc(users.score, users.bought) >= area_under_roc(
        users.past_purchases, users.bought
    )
    assert ((users.score - users.bought) ** 2).mean() < users.bought.var(ddof=0)

    train_counts = dict(
        collect_rows(
            events_df.where(events_df.arrived_at < cutoff).groupBy("event_type").count()
        )
    )
    for event_type, hourly in to_pandas(
        forecast.forecast_week(events_df, cutoff)
    ).groupby("event_type"):
        baseline = train_counts[event_type] / (21 * 24)
        assert ((hourly.forecast - hourly.actual) ** 2).mean() <= 0.5 * (
            (baseline - hourly.actual) ** 2
        ).mean()


def test_propensity_purchase_counts_and_labels_match_sql(spark, archives):
    sql = """
        SELECT user_id, count(*) FILTER (buys AND arrived_at < $cutoff),
               count(*) FILTER (buys AND arrived_at >= $cutoff AND arrived_at < $cutoff + INTERVAL 7 DAY) > 0
        FROM (SELECT user_id, arrived_at, false AS buys FROM events_history
              UNION ALL SELECT user_id, arrived_at, activity_type = 'purchase' FROM activity_history)
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(arrived_at) < $cutoff
    """
    expected = (
        connect_duckdb(archives["odd"])
        .execute(sql, {"cutoff": HOLDOUT_START})
        .fetchall()
    )
    assert_same_rows(
        propensity.purchase_propensity(spark, archives["odd"]).drop("score"), expected
    )


@pytest.mark.parametrize("users_per_item", [None, 50])
def test_recommendations_beat_popularity_baseline(spark, archives, users_per_item):
    data_dir = archives["large"]
    train_products = get_products_by_user(data_dir, "<")
    holdout_products = get_products_by_user(data_dir, ">=")
    popularity = pd.Series(
        [product for products in train_products.values() for product in products]
    ).value_counts()
    bestsellers = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )
    eval_users = train_products.keys() & holdout_products.keys()
    baseline = {
        user: [name for name in bestsellers if name not in train_products[user]][:10]
        for user in eval_users
    }
    baseline_hits = sum(
        not holdout_products[user].isdisjoint(baseline[user]) for user in eval_users
    )

    if users_per_item:
        assert popularity.max() > 2 * users_per_item
        train_df = materialize(
            recommendations.get_interactions(
                archive.activity(spark, data_dir), None, HOLDOUT_START
            )
        )
        result_df = recommendations.recommend_products(
            train_df,
            *recommendations.fit_latent_factors(
                train_df, users_per_item=users_per_item
            ),
        )
    else:
        result_df = recommendations.product_recommendations(spark, data_dir)
    recommended = to_pandas(result_df).groupby("user_id")["product"].agg(set)
    hits = sum(bool(recommended[user] & holdout_products[user]) for user in eval_users)
    assert hits >= 1.2 * baseline_hits
    assert all(
        len(recommended[user] - products) == 10
        for user, products in train_products.items()
    )

    holdout_df = recommendations.get_interactions(
        archive.activity(spark, data_dir), HOLDOUT_START, None
    )
    assert recommendations.hit_rate(result_df, holdout_df) == pytest.approx(
        hits / len(eval_users)
    )


def test_hash_colliding_users_get_distinct_factors_and_ranking_is_broadcast(
    spark, capsys
):
    names_df = spark.range(300_000).selectExpr("concat('user_', id) AS name")
    collision = (
        names_df.groupBy(F.hash("name"))
        .agg(collect_list("name").alias("names"))
        .where("size(names) = 2")
        .first()
    )
    rows = [
        (user, str(product))
        for product in range(10)
        for user in (collision.names[product < 2], "all")
    ]
    train_df = create_df(spark, rows, "user_id STRING, product STRING")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        user_factors, product_factors = recommendations.fit_latent_factors(
            train_df, tastes=2
        )
        recommendations.recommend_products(
            train_df, user_factors, product_factors
        ).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert (
        user_factors.where("user_id != 'all'")
        .select("taste", "weight")
        .distinct()
        .count()
        > 2
    )


def test_recommends_all_unseen_products_for_small_catalog(spark, archives):
    train_products = get_products_by_user(archives["odd"], "<")
    catalog = set().union(*train_products.values())
    recommended = to_pandas(
        recommendations.product_recommendations(spark, archives["odd"])
    )
    for user, products in train_products.items():
        user_recommendations = recommended[recommended.user_id == user]
        assert set(user_recommendations["product"]) == catalog - products
        assert sorted(user_recommendations.place) == list(
            range(1, len(catalog - products) + 1)
        )


def test_forecast_halves_mse_of_constant_baseline(spark, archives):
    sql = """
        SELECT event_type, date_trunc('hour', arrived_at) AS hour, count(*) AS n
        FROM events_history GROUP BY ALL
    """
    counts = connect_duckdb(archives["large"]).sql(sql).df()
    predictions = to_pandas(forecast.event_volume_forecast(spark, archives["large"]))
    assert predictions.groupby("event_type").hour_start.nunique().tolist() == [168] * 3
    for event_type, hourly in predictions.groupby("event_type"):
        type_counts = counts[counts.event_type == event_type].set_index("hour").n
        baseline = type_counts[type_counts.index < HOLDOUT_START].sum() / (28 * 24)
        assert (
            hourly.actual.tolist()
            == type_counts.reindex(hourly.hour_start, fill_value=0).tolist()
        )
        assert ((hourly.forecast - hourly.actual) ** 2).mean() <= 0.5 * (
            (baseline - hourly.actual) ** 2
        ).mean()


@pytest.mark.parametrize(
    ("days", "expected"), [(3, 1.0), (14, 1.0), (17, 1.0), (42, 2.0)]
)
def test_forecast_averages_over_all_available_history(spark, tmp_path, days, expected):
    hour_offsets = [
        hour
        for hour in range(1, 24 * days + 1)
        for _ in range(1 if hour <= 24 * 28 else 4)
    ]
    logins = [
        {
            "record_id": record_id,
            "event_type": "login",
            "arrived_at": HOLDOUT_START - timedelta(hours=hour),
        }
        for record_id, hour in enumerate(hour_offsets)
    ]
    forecast_df = forecast.event_volume_forecast(
        spark, write_archive(tmp_path, events_history=logins)
    )
    assert_same_rows(
        forecast_df.where("event_type = 'login'").select("forecast"),
        [(expected,)] * 168,
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (propensity.purchase_propensity, ["bought"]),
        (recommendations.product_recommendations, []),
        (forecast.event_volume_forecast, ["actual"]),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, archives, tmp_path, job, outcome
):
    train_tables = {
        name: [record for record in records if record["arrived_at"] < HOLDOUT_START]
        for name, records in generate_edge_case_tables().items()
        if name.endswith("_history")
    }
    without_holdout_df = job(spark, write_archive(tmp_path, **train_tables)).drop(
        *outcome
    )
    assert_same_rows(
        without_holdout_df, collect_rows(job(spark, archives["odd"]).drop(*outcome))
    )


def test_flags_only_injected_bot_and_shared_account(spark, tmp_path):
    rng, events = random.Random(5), []

    def add_session(user, hour, device, delays, pages):
        event_time = HISTORY_START + timedelta(hours=hour)
        session_id = f"s{len(events)}"
        for delay in delays:
            event_time += timedelta(seconds=delay)
            metadata = {
                "ip": f"10.0.0.{device}",
                "user_agent": f"b/{device}",
                "page": rng.choice(pages),
            }
            page_view = {
                "event_type": "page_view",
                "user_id": user,
                "session_id": session_id,
                "metadata": metadata,
            }
            timestamps = {
                "ts_text": format_timestamp(event_time),
                "arrived_at": event_time,
            }
            events.append({"record_id": len(events), **page_view, **timestamps})

    def add_human_session(user, hour, device):
        add_session(
            user,
            hour,
            device,
            [rng.lognormvariate(3, 1) for _ in range(12)],
            ["/", "/offers", "/cart"],
        )

    for i in range(40):
        for hour in rng.sample(range(600), 3):
            add_human_session(f"person{i}", hour, i)
    for hour in range(12):
        for device in range(3):
            add_human_session("terminals", hour, device)
    add_session("crawler", 5, 99, [1] * 400, [f"/item/{i}" for i in range(30)])

    scores_df = oddities.unusual_user_scores(
        spark, write_archive(tmp_path, events_history=events)
    )
    verdicts = dict(collect_rows(scores_df.select("user_id", "verdict")))
    assert len(verdicts) == 42
    assert {
        user: verdict for user, verdict in verdicts.items() if verdict != "normal"
    } == {
        "crawler": "script",
        "terminals": "shared",
    }


def test_anomaly_scores_are_finite_for_edge_case_users(spark, archives):
    scores = to_pandas(oddities.unusual_user_scores(spark, archives["odd"]))
    assert scores.user_id.is_unique and len(scores) == 11
    assert np.isfinite(scores[["script_score", "shared_score"]]).all(axis=None)


def test_intent_predicts_later_purchase_in_session(spark, archives):
    scores = to_pandas(intent.live_purchase_intent(spark, archives["medium"]))
    has_later_purchase = (
        scores.groupby(["user_id", "visit_start"]).purchases.transform("max")
        > scores.purchases
    )
    assert set(scores.model_version) == {0, 1}
    assert area_under_roc(scores.purchase_chance, has_later_purchase) > 0.7
    assert (
        (scores.purchase_chance - has_later_purchase) ** 2
    ).mean() < has_later_purchase.var(ddof=0)


def test_intent_trains_on_each_closed_session_once(spark, tmp_path, folder):
    def make_activity(user, activity_type):
        return {"user_id": user, "activity_type": activity_type}

    activity = topic(
        (0, make_activity("ann", "add_to_cart")),
        (1800, make_activity("ann", "purchase")),
        (1810, make_activity(None, "purchase")),
        (9000, "broken on purpose"),
        (9100, make_activity("bob", "add_to_cart")),
        (9110, make_activity("bob", "click")),
    )
    data_dir = write_archive(tmp_path, activity_topic=activity)
    pauses = [activity[i]["arrived_at"] for i in (1, 4)]
    with replay_topics(spark, data_dir, *INPUT_TOPICS, pauses=pauses) as source:
        for _ in range(len(pauses) + 1):
            scores, model = intent.run_intent(
                source, folder, *archive.read_history_tables(spark, data_dir)
            )
        intent.run_intent(source, folder, events=None, activity=None)

    assert_same_rows(model.read().select("seen", "bought"), [(2, 1), (1, 0)])
    pre_purchase_scores = dict(
        collect_rows(
            scores.read().where("purchases = 0").select("user_id", "purchase_chance")
        )
    )
    assert pre_purchase_scores["ann"] == 0.5 < pre_purchase_scores["bob"]
