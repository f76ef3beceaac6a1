"""Predict a category for uncategorised videos, which are otherwise left out of the newsletter and suggestions."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log1p,
    lower,
    min_by,
    split,
    struct,
    zeroifnull,
)

from replaylake.functions.rules import first_match
from replaylake.functions.text import render
from replaylake.functions.times import timestamp_literal
from replaylake.operators.catalogue import build_catalogue, get_content_categories
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.snapshots import Draft, Source, open_site

_SMOOTHING = 0.1
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def learned_video_categories(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    test_period: timedelta = timedelta(days=21),
) -> DataFrame:
    """Predict categories from the words in each title and description, then publish and return the `predictions`.

    A naive Bayes model is trained on the categorised videos released before the last `test_period`. It scores
    the `unlabelled` videos and the remaining categorised ones, the `test` subset. `quality` reports test
    accuracy, counting a prediction as correct if it matches any of the video's categories.
    """
    site = open_site(spark, source)
    labels = (
        get_content_categories(site)
        .groupBy("content_id")
        .agg(collect_list("category_id").alias("labels"))
    )
    is_before_cutoff = col("released_at") < timestamp_literal(now - test_period)
    videos = materialize(
        build_catalogue(site)
        .join(labels, "content_id", "left")
        .select(
            "content_id",
            "labels",
            first_match(
                {"unlabelled": col("labels").isNull(), "train": is_before_cutoff},
                "test",
            ).alias("subset"),
            array_distinct(
                split(lower(render("{title} {description}")), _WORD_SEPARATOR_PATTERN)
            ).alias("words"),
        )
    )
    is_train = col("subset") == "train"
    training_examples = videos.filter(is_train).select(
        "words", explode("labels").alias("category_id")
    )
    predictions = _classify(videos.filter(~is_train), training_examples).select(
        "content_id", "subset", "predicted_category_id"
    )

    accuracy = avg(array_contains("labels", col("predicted_category_id")).cast("int"))
    with Draft(spark, output_dir) as draft:
        predictions = draft.write("predictions", predictions)
        test_predictions = predictions.filter(col("subset") == "test").join(
            videos.select("content_id", "labels"), "content_id"
        )
        draft.write(
            "quality",
            test_predictions.agg(
                count("*").alias("n_tested"), accuracy.alias("right_share")
            ),
        )
    return predictions


def _classify(videos: DataFrame, training_examples: DataFrame) -> DataFrame:
    """Classify videos with multinomial naive Bayes, keeping word counts distributed and joining them on word.

    A category's score is a baseline that treats all of the video's in-vocabulary words as unseen, plus a log-likelihood
    gain for each word seen in that category. This keeps the counts sparse: only observed word-category pairs have a row.
    """
    occurrences = training_examples.select(
        explode("words").alias("word"), "category_id"
    )
    word_counts = materialize(
        occurrences.groupBy("word", "category_id").agg(count("*").alias("n"))
    )
    examples_per_category = dict(
        training_examples.groupBy("category_id").count().collect()
    )
    if not examples_per_category:
        return videos.withColumn("predicted_category_id", lit(None).cast("long"))
    words_per_category = dict(
        word_counts.groupBy("category_id").agg(F.sum("n")).collect()
    )
    gain = struct("category_id", log1p(col("n") / _SMOOTHING).alias("score"))
    vocabulary = materialize(
        word_counts.groupBy("word").agg(collect_list(gain).alias("gains"))
    )
    vocabulary_size = vocabulary.count()

    def get_baseline_score(category_id: int) -> Column:
        unseen_log_prob = math.log(
            _SMOOTHING
            / (words_per_category[category_id] + _SMOOTHING * vocabulary_size)
        )
        score = (
            math.log(examples_per_category[category_id])
            + zeroifnull("n_known") * unseen_log_prob
        )
        return struct(
            lit(category_id).cast("long").alias("category_id"), score.alias("score")
        )

    known_words = skew_join(
        videos.select("content_id", explode("words").alias("word")), vocabulary, "word"
    )
    doc_lengths = videos.join(
        known_words.groupBy("content_id").agg(count("*").alias("n_known")),
        "content_id",
        "left",
    )
    baseline_scores = doc_lengths.select(
        "content_id", inline(array(*map(get_baseline_score, examples_per_category)))
    )
    best_category = min_by("category_id", struct(-col("score"), "category_id")).alias(
        "predicted_category_id"
    )
    predictions = (
        union_by_name(
            [baseline_scores, known_words.select("content_id", inline("gains"))]
        )
        .groupBy("content_id", "category_id")
        # Sum as fixed-point integers, which is order-independent, so identical texts get identical predictions.
        .agg(F.sum((col("score") * 1e9).cast("long")).alias("score"))
        .groupBy("content_id")
        .agg(best_category)
    )
    return videos.join(predictions, "content_id")
