"""Staging view, product dimension and review fact of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import product_key, review_key
from reviewlake.functions.text import code_points, trim_spaces
from reviewlake.schemas import STAGING

PRODUCT_ATTRIBUTES = ["brand", "product_name", "skin_type", "formula"]


def stg_reviews(staged: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Typed, trimmed staging rows with a usable comment and a 1-5 rating.

    ``item_id`` is not checked here: rows without one stay, reach the fact
    with a null product key and are caught by the not-null test.
    """
    typed = staged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING.fields])
    kept = typed.where(
        F.col("comment").isNotNull()
        & (code_points(trim_spaces(F.col("comment"))) > min_comment_length)
        & F.col("rating").between(1, 5)
    )
    return kept.withColumns({
        "product_name": trim_spaces(F.col("product_name")),
        "comment": trim_spaces(F.col("comment")),
        "reviewer_name": trim_spaces(F.col("reviewer_name")),
    })


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per (item_id, platform) with attributes of its newest review.

    "Newest" is the greatest review_time with a null time counting as newest;
    ties go to the greatest (brand, product_name, skin_type, formula), nulls
    lowest.  A single ``max(struct)`` picks all four attributes from the same
    row and keeps a constant-size aggregation buffer, so a product with a
    third of all reviews is reduced map-side like any other.
    """
    latest = F.max(F.struct(
        F.col("review_time").isNull().alias("_time_missing"),
        F.col("review_time"),
        *[F.col(c) for c in PRODUCT_ATTRIBUTES],
    )).alias("_latest")
    agg = (stg.where(F.col("item_id").isNotNull())
              .groupBy("item_id", "platform")
              .agg(latest,
                   F.min("review_date").alias("first_seen_date"),
                   F.max("review_date").alias("last_seen_date")))
    return agg.select(
        product_key().alias("product_key"), "item_id", "platform",
        *[F.col(f"_latest.{c}").alias(c) for c in PRODUCT_ATTRIBUTES],
        "first_seen_date", "last_seen_date",
    )


FACT_COLUMNS = ["review_key", "product_key", "platform", "item_id", "rating", "sentiment_score",
                "sentiment_label", "total_like", "time_delivery", "price", "flash_sale",
                "review_time", "review_date", "year_month", "reviewer_name", "comment"]


def fact_reviews(stg: DataFrame) -> DataFrame:
    """One row per staged review with its review key and product key.

    The product dimension is built from these same rows, so every staged
    review with an item id has a dimension row whose key is the hash of
    (item_id, platform).  Computing that hash directly gives the same key as a
    left join to the dimension without shuffling the whole fact.
    """
    return stg.select(
        review_key().alias("review_key"),
        F.when(F.col("item_id").isNotNull(), product_key()).alias("product_key"),
        *FACT_COLUMNS[2:],
    )


def join_fact_dim(fact: DataFrame, dim: DataFrame, attributes=("product_name",)) -> DataFrame:
    """Inner star join: facts with a product, plus the product's attributes."""
    d = dim.select("product_key", *[F.col(a).alias(f"dim_{a}") for a in attributes])
    return fact.join(d, "product_key")
