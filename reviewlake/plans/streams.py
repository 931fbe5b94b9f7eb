"""Streaming jobs over the project's tables.

Each job reads its tables as file streams, processes everything available
and returns the result as a DataFrame.  Checkpoints and sinks go to a fresh
folder under the checkpoint root; pass ``work_dir`` to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import LAZADA_RAW, SHOPEE_RAW, STAGING
from reviewlake.session import work_path
from reviewlake.sources.raw import union_aligned
from reviewlake.sources.store import ReviewStore
from reviewlake.sources.tables import read_table
from reviewlake.streaming import aggregates, arrival
from reviewlake.streaming.common import table_stream


def _raw_streams(spark: SparkSession, folder: str):
    return (table_stream(spark, folder, "shopee_reviews_raw", SHOPEE_RAW),
            table_stream(spark, folder, "lazada_reviews_raw", LAZADA_RAW))


def ingest_on_arrival(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Raw files loaded into staging as they land; returns the appended rows."""
    base = work_dir or work_path(spark, "arrival")
    store = ReviewStore(spark, f"{base}/store")
    if store.read("staging", "archive") is None:
        store.commit({"staging": read_table(spark, folder, "staged_reviews")})
    shopee, lazada = _raw_streams(spark, folder)
    return arrival.ingest_on_arrival(spark, shopee, lazada, store, f"{base}/checkpoint")


def stream_run_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Read, distinct, passed and rejected counts maintained as files arrive."""
    base = work_dir or work_path(spark, "run-counts")
    shopee, lazada = _raw_streams(spark, folder)
    return aggregates.stream_run_counts(spark, union_aligned(shopee, lazada), f"{base}/state",
                                        f"{base}/checkpoint")


def _product_days(spark: SparkSession, folder: str, base: str) -> str:
    staged = table_stream(spark, folder, "staged_reviews", STAGING)
    aggregates.product_day_state(spark, staged, f"{base}/state", f"{base}/checkpoint")
    return f"{base}/state"


def stream_daily_sentiment(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The daily sentiment mart kept current as staging rows arrive."""
    base = work_dir or work_path(spark, "daily-sentiment")
    return aggregates.daily_sentiment_from_state(spark, _product_days(spark, folder, base))


def stream_counterfeit_alerts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Counterfeit alerts per product day kept current as staging rows arrive."""
    base = work_dir or work_path(spark, "counterfeit")
    return aggregates.counterfeit_alerts_from_state(spark, _product_days(spark, folder, base))
