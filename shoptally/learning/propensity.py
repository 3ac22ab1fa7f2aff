"""Logistic regression model of each user's probability of purchasing in the next week.

Training examples are built by shifting the cutoff back by whole weeks: features are computed as of
that cutoff, and the label is whether the user purchased in the following week. The features are rates
and recencies rather than totals, so they are comparable regardless of how much history precedes a cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
    sequence,
    var_pop,
    when,
)

from shoptally.functions import times
from shoptally.learning.features import action_counts
from shoptally.learning.holdout import HOLDOUT_START, report_metrics
from shoptally.operators import history
from shoptally.sources import archive
from shoptally.storage import materialize, create_work_folder

HORIZON_DAYS = 7
TRAINING_CUTOFFS = 2

# Additive smoothing shrinks the rates of low-activity users towards typical values.
_FEATURES = (
    "ln((active_days + 0.5d) / (days_known + 7))",
    "ln(1 + recent_days)",
    "ln(days_absent)",
    "ln(records / active_days)",
    "ln((buying_days + 0.5d) / (active_days + 2))",
    "ln((past_cart_adds + 1) / (active_days + 2))",
    "ln((past_purchases + 0.5d) / (past_cart_adds + 2))",
)


def build_user_snapshots(
    events: DataFrame, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Build per-user snapshots as of `cutoff` (`weeks_back` 0) and earlier weekly cutoffs, with the `bought` label."""
    daily_counts = (
        history.all_records(events, activity)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", times.utc_date("arrived_at").alias("day"))
        .agg(count("*").alias("records"), *action_counts())
    )
    age_days = datediff(lit(cutoff), "day") - col("weeks_back") * HORIZON_DAYS
    is_past = age_days > 0
    has_purchase = col("purchases") > 0
    return (
        daily_counts.withColumn(
            "weeks_back", explode(sequence(lit(0), lit(TRAINING_CUTOFFS)))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            count_if(is_past).alias("active_days"),
            count_if(is_past & (age_days <= HORIZON_DAYS)).alias("recent_days"),
            count_if(is_past & has_purchase).alias("buying_days"),
            F.min(when(is_past, age_days)).alias("days_absent"),
            F.max(age_days).alias("days_known"),
            F.sum(when(is_past, col("records"))).alias("records"),
            F.sum(when(is_past, col("cart_adds"))).alias("past_cart_adds"),
            F.sum(when(is_past, col("purchases"))).alias("past_purchases"),
            bool_or(~is_past & (age_days > -HORIZON_DAYS) & has_purchase).alias(
                "bought"
            ),
        )
        .filter("active_days > 0")
    )


def fit_propensity(snapshots: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the earlier cutoffs only, whose labels were all known by the latest cutoff."""
    examples = snapshots.filter("weeks_back > 0").select(
        array(*map(expr, _FEATURES)).alias("x"), _label()
    )
    # Add one all-zero example per class so the fit is defined even when the history is too short.
    zero_features = array_repeat(lit(0.0), len(_FEATURES))
    examples = examples.union(
        snapshots.sparkSession.range(2, numPartitions=1).select(zero_features, "id")
    )
    return LogisticRegression(regParam=0.001).fit(
        examples.withColumn("features", array_to_vector("x"))
    )


def score_users(snapshots: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted probability as `score`, rounded because its last digits depend on task completion order."""
    terms = zip(model.coefficients.toArray().tolist(), _FEATURES, strict=True)
    log_odds = model.intercept + sum(
        weight * expr(feature) for weight, feature in terms
    )
    return snapshots.withColumn("score", F.round(1 / (1 + exp(-log_odds)), 6))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC and the mean squared errors of the model and of the best constant baseline."""
    scores_and_labels = predictions.select("score", _label())
    errors = scores_and_labels.agg(
        avg(F.pow(col("score") - col("label"), 2)).alias("squared_error"),
        var_pop("label").alias("constant_squared_error"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )
    return {"area_under_roc": auc, **errors.first().asDict()}


def _label() -> Column:
    return col("bought").cast("double").alias("label")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's purchase probability and actual outcome for the holdout week."""
    work_folder = create_work_folder(spark, "propensity")
    snapshots = build_user_snapshots(
        *archive.read_history_tables(spark, data_dir), HOLDOUT_START.date()
    )
    snapshots = materialize(snapshots, work_folder)
    model = fit_propensity(snapshots)
    model.save((work_folder / "model").path)
    predictions = score_users(snapshots.filter("weeks_back = 0"), model)
    report_metrics(work_folder, evaluate_predictions(predictions))
    return predictions.select("user_id", "past_purchases", "score", "bought")
