"""Sentiment labelling jobs: batches and replies of the remote model, remote
labelling on the executors, and the offline classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import classifier, sentiment
from reviewlake.plans.context import Tables
from reviewlake.session import work_path

KEY = ["platform", "item_id", "reviewer_name", "review_time"]


def build_label_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Gated reviews cut into numbered batches of fifty for the model."""
    return sentiment.build_label_batches(Tables(spark, folder).gated)


def parse_label_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One label per review key sent, read from the model's replies."""
    return sentiment.parse_label_responses(Tables(spark, folder).read("label_replies"))


def label_sentiment_remote(spark: SparkSession, folder: str,
                           classify: Callable[[list[str]], list[str]] | None = None,
                           min_interval_s: float = 0.0) -> DataFrame:
    """Label gated reviews in batches of fifty through ``classify``.

    Without a client the keyword rule stands in for the remote model, so the
    batching, rate limiting and fallback path runs offline.
    """
    gated = Tables(spark, folder).gated
    tasks = spark.sparkContext.defaultParallelism
    return sentiment.label_sentiment_remote(
        gated, classify or sentiment.keyword_classifier, batch_size=50,
        min_interval_s=min_interval_s, concurrent_tasks=tasks)


def train_sentiment_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on stored labels, save the model, report held-out quality."""
    rows = classifier.labelled_rows(Tables(spark, folder).staged)
    train, held_out = classifier.split_held_out(rows)
    model = classifier.train(train)
    classifier.save(model, model_path or work_path(spark, "sentiment-model"))
    return classifier.quality_report(classifier.predict(model, held_out))


def predict_sentiment(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Label every gated review with a classifier trained on all stored labels."""
    t = Tables(spark, folder)
    path = model_path or work_path(spark, "sentiment-model")
    classifier.save(classifier.train(classifier.labelled_rows(t.staged)), path)
    model = classifier.load(path)
    labelled = classifier.labelled_by_model(model, t.gated.select(*KEY, "comment"))
    return labelled.select(*KEY, "sentiment_label", F.col("sentiment_score"))
