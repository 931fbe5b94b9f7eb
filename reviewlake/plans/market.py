"""Jobs that watch products and compare brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import market
from reviewlake.plans.context import Tables


def negative_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose share of negative reviews suddenly rises above their own recent past."""
    t = Tables(spark, folder)
    return market.negative_surge_alerts(t.fact, t.dim)


def brand_market_pulse(spark: SparkSession, folder: str) -> DataFrame:
    """Share of voice and sentiment of every brand on both marketplaces."""
    t = Tables(spark, folder)
    return market.brand_market_pulse(t.fact, t.dim, t.read("fetched_payloads"))


def complaint_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that set each brand's negative reviews apart."""
    t = Tables(spark, folder)
    return market.complaint_phrases(t.fact, t.dim)
