"""Jobs that model staging into the star schema and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import marts
from reviewlake.plans.context import Tables


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed staging rows with a usable comment and rating."""
    return Tables(spark, folder).stg


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product with its latest attributes and review dates."""
    return Tables(spark, folder).dim


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staged review with its review and product keys."""
    return Tables(spark, folder).fact


def mart_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, rating and sentiment per product name and platform."""
    t = Tables(spark, folder)
    return marts.mart_daily_sentiment(t.fact, t.dim)


def mart_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary card per product name and platform."""
    t = Tables(spark, folder)
    return marts.mart_product_summary(t.fact, t.dim)


def mart_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and share per star rating of each product name."""
    t = Tables(spark, folder)
    return marts.mart_rating_distribution(t.fact, t.dim)


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: attributes, rating histogram, sentiment, fake complaints."""
    t = Tables(spark, folder)
    return marts.product_scorecard(t.fact, t.dim)


def order_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the three marts with its position in the order they are presented in."""
    t = Tables(spark, folder)
    out = None
    for mart in (marts.mart_daily_sentiment, marts.mart_product_summary, marts.mart_rating_distribution):
        rows = marts.mart_positions(mart(t.fact, t.dim), mart.__name__)
        out = rows if out is None else out.unionByName(rows)
    return out
