"""Jobs that group related products and related texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import rings, similarity
from reviewlake.plans.context import Tables


def reviewer_product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Products connected through shared named reviewers."""
    return rings.reviewer_product_components(Tables(spark, folder).gated)


def near_duplicate_comment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical review texts."""
    return similarity.near_duplicate_comment_groups(Tables(spark, folder).gated)
