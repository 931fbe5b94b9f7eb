"""Running aggregates maintained while raw files or staging rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.keys import product_key
from reviewlake.operators.ingest_reports import RUN_KEY, count_runs, daily_survivors
from reviewlake.operators.marts import (MEASURES, PARTIALS, counterfeit_mention, finish_measures,
                                        partial_measures)
from reviewlake.operators.warehouse import PRODUCT_ATTRIBUTES, stg_reviews
from reviewlake.streaming.common import latest_per_key, maintain

GRAIN = ["item_id", "platform", "review_date"]


# -- run counts ---------------------------------------------------------------

def run_counts_from_state(spark: SparkSession, sink: str) -> DataFrame:
    return count_runs(latest_per_key(spark, sink, RUN_KEY))


def stream_run_counts(spark: SparkSession, aligned: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    maintain(daily_survivors(aligned), sink, checkpoint)
    return run_counts_from_state(spark, sink)


# -- product-day state for the daily mart and counterfeit alerts -------------------

def product_day_updates(staged: DataFrame) -> DataFrame:
    """Per (item, platform, review day): partial measures, fake-product
    mentions and the newest review's attributes seen so far."""
    stg = stg_reviews(staged).where(F.col("item_id").isNotNull())
    latest = F.max(F.struct(F.col("review_time").isNull().alias("_time_missing"),
                            F.col("review_time"), *[F.col(c) for c in PRODUCT_ATTRIBUTES]))
    return stg.groupBy(*GRAIN).agg(*partial_measures(),
                                   F.count_if(counterfeit_mention()).alias("mentions"),
                                   latest.alias("latest"))


def product_day_state(spark: SparkSession, staged: DataFrame, sink: str, checkpoint: str) -> None:
    maintain(product_day_updates(staged), sink, checkpoint)


def _with_names(spark: SparkSession, sink: str) -> DataFrame:
    state = latest_per_key(spark, sink, GRAIN)
    names = state.groupBy("item_id", "platform").agg(F.max("latest").alias("_newest")).select(
        "item_id", "platform", F.col("_newest.product_name").alias("product_name"))
    return state.join(names, ["item_id", "platform"]).withColumn("product_key", product_key())


def daily_sentiment_from_state(spark: SparkSession, sink: str) -> DataFrame:
    rows = _with_names(spark, sink)
    out = (rows.groupBy(F.col("review_date").alias("report_date"), "platform", "product_name")
           .agg(*[F.sum(c).alias(c) for c in PARTIALS]))
    return finish_measures(out).select("report_date", "platform", "product_name", *MEASURES)


def counterfeit_alerts_from_state(spark: SparkSession, sink: str, threshold: int = 1) -> DataFrame:
    rows = _with_names(spark, sink).where(F.col("mentions") >= threshold)
    return rows.select("product_key", "product_name", "platform", "review_date",
                       F.col("mentions").alias("mention_count"))
