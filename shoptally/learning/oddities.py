"""Anomaly scoring to detect bots and shared accounts.

There are no labels, so each user is compared with the population. Every signal below is computed per
user. Its baseline median and spread are estimated from quantiles, which are robust to outliers. A
score is the sum of a user's positive robust z-scores, divided by the square root of the number of
signals so that scores with different signal counts are comparable.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptally.functions import times
from shoptally.learning.features import action_counts
from shoptally.operators import history
from shoptally.operators.joins import salted_join
from shoptally.plans import navigation
from shoptally.sources import archive
from shoptally.storage import materialize

BOT_SIGNALS = {
    "haste": "-mean_pause",
    "regularity": "-pause_spread",
    "odd_steps": "mean_surprise",
    "bulk_viewing": "ln(1 + page_views / active_hours)",
    "no_buying": "ln((page_views + 1) / (cart_adds + purchases + 1))",
}
ACCOUNT_SHARING_SIGNALS = {
    "several_addresses": "hours_with_several_addresses / active_hours",
    "several_browsers": "hours_with_several_browsers / active_hours",
    "long_days": "ln(active_hours / active_days)",
}
SIGNALS = BOT_SIGNALS | ACCOUNT_SHARING_SIGNALS
ANOMALY_THRESHOLD = 5.0

# Scores are shrunk towards zero for users with little data. At this record count, they get half weight.
_HALF_WEIGHT_RECORDS = 30
# The first and last decile of a normal distribution are this many standard deviations apart.
_NORMAL_INTERDECILE_RANGE = 2.563
# Keeps z-scores finite when nearly all users have the same value.
_MIN_SPREAD = 0.1

Baselines = dict[str, tuple[float, float]]


def compute_user_signals(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each user's `records` count and signals. A signal is null if there is no data for it."""
    features = _activity_features(events, activity).join(
        _navigation_features(events), "user_id", "left"
    )
    signal_cols = (expr(formula).alias(name) for name, formula in SIGNALS.items())
    return features.select("user_id", "records", *signal_cols)


def fit_baselines(signals: DataFrame) -> Baselines:
    """Estimate the median and spread of each signal that has at least one non-null value."""
    signal_quantiles = signals.approxQuantile(list(SIGNALS), [0.1, 0.5, 0.9], 0.001)
    return {
        name: (
            quantiles[1],
            max((quantiles[2] - quantiles[0]) / _NORMAL_INTERDECILE_RANGE, _MIN_SPREAD),
        )
        for name, quantiles in zip(SIGNALS, signal_quantiles, strict=True)
        if quantiles
    }


def score_signals(signals: DataFrame, baselines: Baselines) -> DataFrame:
    """Return each user's bot and account-sharing scores, the resulting `verdict` and the strongest signal."""
    weight = col("records") / (col("records") + _HALF_WEIGHT_RECORDS)

    def weighted_z_score(name: str) -> Column:
        median, spread = baselines.get(name, (None, _MIN_SPREAD))
        return greatest((col(name) - lit(median)) / spread, lit(0.0)) * weight

    bot_score, sharing_score = (
        sum(map(weighted_z_score, names)) / math.sqrt(len(names))
        for names in (BOT_SIGNALS, ACCOUNT_SHARING_SIGNALS)
    )
    verdict = (
        when(greatest(bot_score, sharing_score) < ANOMALY_THRESHOLD, "normal")
        .when(bot_score > sharing_score, "script")
        .otherwise("shared")
    )
    top_signal = greatest(
        *(
            struct(weighted_z_score(name).alias("by"), lit(name).alias("sign"))
            for name in SIGNALS
        )
    )
    return signals.select(
        "user_id",
        "records",
        bot_score.alias("script_score"),
        sharing_score.alias("shared_score"),
        verdict.alias("verdict"),
        when(top_signal["by"] > 0, top_signal["sign"]).alias("strongest_sign"),
    )


def _activity_features(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Count each user's actions, active hours and days, and hours with multiple IP addresses or user agents."""

    def has_multiple_values(field: str) -> Column:
        value_hash = when(isnotnull(field), xxhash64(field))
        return F.min(value_hash) != F.max(value_hash)

    hourly_stats = (
        history.all_records(events, activity)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", times.window_start("arrived_at", times.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("records"),
            *action_counts(),
            has_multiple_values("metadata.ip").alias("several_addresses"),
            has_multiple_values("metadata.user_agent").alias("several_browsers"),
        )
    )
    return hourly_stats.groupBy("user_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "page_views", "cart_adds", "purchases")
        ),
        F.count("*").alias("active_hours"),
        count_distinct(times.utc_date("hour")).alias("active_days"),
        count_if("several_addresses").alias("hours_with_several_addresses"),
        count_if("several_browsers").alias("hours_with_several_browsers"),
    )


def _navigation_features(events: DataFrame) -> DataFrame:
    """Compute each user's log dwell time statistics and mean page transition surprisal relative to all users."""
    transition_keys = ["from_page", "to_page"]
    log_dwell = log1p("seconds")
    user_transitions = materialize(
        navigation.extract_page_transitions(events)
        .filter("from_page IS NOT NULL")
        .groupBy("user_id", *transition_keys)
        .agg(
            F.count("*").alias("steps"),
            F.sum(log_dwell).alias("pauses"),
            F.sum(log_dwell * log_dwell).alias("squares"),
        )
    )
    global_transitions = materialize(
        user_transitions.groupBy(*transition_keys).agg(
            F.sum("steps").alias("transitions")
        )
    )
    count = F.sum("steps")
    mean_log_dwell = F.sum("pauses") / count
    variance = try_divide(
        F.sum("squares") - count * mean_log_dwell * mean_log_dwell, count - 1
    )
    return (
        salted_join(
            user_transitions,
            navigation.with_transition_shares(global_transitions),
            transition_keys,
            ["user_id"],
        )
        .groupBy("user_id")
        .agg(
            mean_log_dwell.alias("mean_pause"),
            sqrt(F.abs(variance)).alias("pause_spread"),
            (F.sum(-log("share") * col("steps")) / count).alias("mean_surprise"),
        )
    )


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for bot activity and account sharing."""
    signals = materialize(
        compute_user_signals(*archive.read_history_tables(spark, data_dir))
    )
    return score_signals(signals, fit_baselines(signals))
