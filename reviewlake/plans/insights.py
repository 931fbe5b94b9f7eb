"""Analysis jobs over staging, the star schema and the object-store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import insights, sentiment
from reviewlake.plans.context import Tables


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures per brand with its share of the month's reviews."""
    t = Tables(spark, folder)
    return insights.brand_performance(t.fact, t.dim)


def delivery_vs_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery-time text against ratings and negative sentiment."""
    t = Tables(spark, folder)
    return insights.delivery_vs_sentiment(t.fact, t.dim)


def flash_sale_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Flash-sale against regular reviews per brand."""
    t = Tables(spark, folder)
    return insights.flash_sale_effect(t.fact, t.dim)


def counterfeit_alerts(spark: SparkSession, folder: str, threshold: int = 1) -> DataFrame:
    """Product days with negative reviews that mention fakes."""
    t = Tables(spark, folder)
    return insights.counterfeit_alerts(t.fact, t.dim, threshold)


def top_formulas(spark: SparkSession, folder: str) -> DataFrame:
    """The ten formulas with the highest positive share."""
    t = Tables(spark, folder)
    return insights.top_formulas(t.fact, t.dim)


def platform_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and sentiment per platform with day-over-day change."""
    return insights.platform_sentiment_trend(Tables(spark, folder).fact)


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, rating and sentiment per platform."""
    return insights.monthly_trends(Tables(spark, folder).fact)


def data_health_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline health figures of the staging table."""
    return insights.data_health_metrics(Tables(spark, folder).staged)


def lake_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and latest change per storage zone."""
    return insights.lake_file_inventory(Tables(spark, folder).read("lake_objects"))


def product_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Names of products that carried more than one."""
    return insights.product_rename_history(Tables(spark, folder).stg)


def shared_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several items on one platform."""
    return insights.shared_product_names(Tables(spark, folder).dim)


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Stored staging labels against the keyword rule."""
    return insights.label_agreement(Tables(spark, folder).staged)


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged review's score: stored, else derived from its label."""
    staged = sentiment.sentiment_score(Tables(spark, folder).staged)
    return staged.select("platform", "item_id", "reviewer_name", "review_time",
                         "sentiment_label", "sentiment_score")


def label_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-rule label and score of every gated review."""
    labelled = sentiment.label_sentiment_lexicon(Tables(spark, folder).gated)
    return labelled.select("platform", "item_id", "reviewer_name", "review_time",
                           "sentiment_label", F.col("sentiment_score"))
