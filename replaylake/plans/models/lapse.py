"""Churn prediction: estimate each viewer's risk of lapsing."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, floor, lit, log1p, when

from replaylake.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_literal,
    to_epoch_micros,
    within,
)
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.snapshots import Draft, Source, open_site

LAPSE_DAYS = 14
ACTIVE_DAYS = 28
# Lookback windows for the activity features, in days before the cutoff.
_LOOKBACK_DAYS = (3, 7, 14, ACTIVE_DAYS, 56)


def viewer_lapse_risk(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Publish and return `lapse_risks`: each recently active user's `risk` of two inactive weeks from `cutoff`.

    Trains a logistic regression on features as of two weeks earlier, so all training labels are known by the
    cutoff. The cutoff defaults to two weeks before `now`, so that `lapsed` is also known and `quality` can report
    ROC AUC. Pass `cutoff=now` to predict future lapses. All windows use ingestion time (`logged_at`).
    """
    site = open_site(spark, source)
    cutoff = cutoff or now - timedelta(days=LAPSE_DAYS)
    in_scope = within(
        "logged_at",
        cutoff - timedelta(days=LAPSE_DAYS + max(_LOOKBACK_DAYS)),
        cutoff + timedelta(days=LAPSE_DAYS),
    )
    day_offset = floor(
        (to_epoch_micros("logged_at") - to_epoch_micros(timestamp_literal(cutoff)))
        / (DAY // MICROSECOND)
    )
    daily_views = materialize(
        deduplicate_viewings(
            site["viewings"].filter(in_scope).withColumn("day", day_offset),
            "user_id",
            "day",
        )
        .groupBy("user_id", "day")
        .agg(count("*").alias("n_views"))
        .join(site["site_users"], "user_id", "left_semi")
    )
    risks = _score(
        _build_viewer_features(daily_views, 0),
        materialize(_build_viewer_features(daily_views, -LAPSE_DAYS)),
    )
    with Draft(spark, output_dir) as draft:
        risks = draft.write(
            "lapse_risks", risks.select("user_id", "n_recent_views", "lapsed", "risk")
        )
        draft.write("quality", _evaluate_predictions(risks))
    return risks


def _build_viewer_features(daily_views: DataFrame, cutoff_day: int) -> DataFrame:
    """Return viewers active before `cutoff_day`, with `features` from before it and `lapsed` from that day onwards."""
    days_ago = cutoff_day - col("day")

    def count_views_within(n_days: int) -> Column:
        return F.sum(when(days_ago.between(1, n_days), col("n_views")).otherwise(0))

    days_ago_in_lookback = when(days_ago.between(1, max(_LOOKBACK_DAYS)), days_ago)
    feature_columns = [
        *(count_views_within(n_days) for n_days in _LOOKBACK_DAYS),
        *(count_if(days_ago.between(1, n_days)) for n_days in _LOOKBACK_DAYS),
        F.min(days_ago_in_lookback),
        F.max(days_ago_in_lookback),
    ]
    viewers = daily_views.groupBy("user_id").agg(
        count_views_within(ACTIVE_DAYS).alias("n_recent_views"),
        (count_if(days_ago.between(1 - LAPSE_DAYS, 0)) == 0).alias("lapsed"),
        array(*map(log1p, feature_columns)).alias("measures"),
    )
    return viewers.filter(col("n_recent_views") > 0).withColumn(
        "features", array_to_vector("measures")
    )


def _with_label(viewers: DataFrame) -> DataFrame:
    return viewers.withColumn("label", col("lapsed").cast("double"))


def _count_outcomes(viewers: DataFrame) -> tuple[int, int]:
    return viewers.agg(count("*"), count_if("lapsed")).first()


def _score(viewers: DataFrame, training_data: DataFrame) -> DataFrame:
    """Fit the model and add `risk`, or use the Laplace-smoothed lapse rate if the training data lacks either class."""
    n_examples, n_lapsed = _count_outcomes(training_data)
    if not 0 < n_lapsed < n_examples:
        return viewers.withColumn("risk", lit((n_lapsed + 1) / (n_examples + 2)))
    model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-5).fit(
        _with_label(training_data)
    )
    return model.transform(viewers).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def _evaluate_predictions(risks: DataFrame) -> DataFrame:
    n_viewers, n_lapsed = _count_outcomes(risks)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(_with_label(risks)) if 0 < n_lapsed < n_viewers else None
    return risks.agg(
        count("*").alias("n_viewers"),
        count_if("lapsed").alias("n_lapsed"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
