"""The three marts and the per-product scorecard.

Facts are first reduced to partial sums per product and grouping key (for
example product x day).  Partial aggregation runs map-side, so the shuffle
carries one row per product and key per task instead of one per review, and
the join to the product dimension sees products x keys rows, never reviews.
Partial sums are exact (integers and DECIMAL), so merging them in any order
gives the same result; ratios are rounded once, exactly (see
``reviewlake.functions.measures``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.measures import mean, pct, score_decimal, score_mean
from reviewlake.operators.numbering import number_rows

LABELS = ("positive", "negative", "neutral")
PARTIALS = ["n", "rating_sum", "score_sum", "score_n", "positive_count", "negative_count",
            "neutral_count"]


def partial_measures() -> list[Column]:
    label = F.col("sentiment_label")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        F.sum(score_decimal(F.col("sentiment_score"))).alias("score_sum"),
        F.count("sentiment_score").alias("score_n"),
        *[F.count_if(label == F.lit(lab)).alias(f"{lab}_count") for lab in LABELS],
    ]


def merge_partials() -> list[Column]:
    return [F.sum(c).alias(c) for c in PARTIALS]


def finish_measures(df: DataFrame, rating_places: int = 2, score_places: int = 4,
                    pct_places: int = 2) -> DataFrame:
    """Turn partial sums into the reported volume, averages and shares."""
    return df.withColumns({
        "total_reviews": F.col("n"),
        "avg_rating": mean(F.col("rating_sum"), F.col("n"), rating_places),
        "avg_sentiment": score_mean(F.col("score_sum"), F.col("score_n"), score_places),
        "positive_pct": pct(F.col("positive_count"), F.col("n"), pct_places),
    })


MEASURES = ["total_reviews", "avg_rating", "avg_sentiment", "positive_count", "negative_count",
            "neutral_count", "positive_pct"]


def product_partials(fact: DataFrame, by: list[str], extra: list[Column] = ()) -> DataFrame:
    """Partial sums of facts that have a product, per product_key and ``by``."""
    return (fact.where(F.col("product_key").isNotNull())
                .groupBy("product_key", *by)
                .agg(*partial_measures(), *extra))


def with_product(partials: DataFrame, dim: DataFrame, attributes=("product_name",)) -> DataFrame:
    return partials.join(dim.select("product_key", *attributes), "product_key")


def mart_daily_sentiment(fact: DataFrame, dim: DataFrame) -> DataFrame:
    parts = product_partials(fact, ["platform", "review_date"])
    out = (with_product(parts, dim)
           .groupBy(F.col("review_date").alias("report_date"), "platform", "product_name")
           .agg(*merge_partials()))
    return finish_measures(out).select("report_date", "platform", "product_name", *MEASURES)


def mart_product_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    extra = [F.min("review_date").alias("first_review_date"),
             F.max("review_date").alias("last_review_date"),
             F.sum("total_like").alias("helpful")]
    parts = product_partials(fact, ["platform"], extra)
    out = (with_product(parts, dim)
           .groupBy("product_name", "platform")
           .agg(*merge_partials(), F.min("first_review_date").alias("first_review_date"),
                F.max("last_review_date").alias("last_review_date"),
                F.sum("helpful").alias("total_helpful_votes")))
    return finish_measures(out).select(
        "product_name", "platform", *MEASURES, "first_review_date", "last_review_date",
        "total_helpful_votes")


def pct_of_total(count_col: str, by: list[str], places: int = 2) -> Column:
    """A group's count as a percentage of its ``by`` total (whole-partition frame)."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return pct(F.col(count_col), total, places)


def mart_rating_distribution(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Review count per star rating of each product name and platform.

    The share window partitions by (product_name, platform) over at most one
    row per rating, so no window partition grows with the review count.
    """
    parts = (fact.where(F.col("product_key").isNotNull())
                 .groupBy("product_key", "platform", "rating").agg(F.count(F.lit(1)).alias("n")))
    out = (with_product(parts, dim)
           .groupBy("product_name", "platform", "rating")
           .agg(F.sum("n").alias("review_count")))
    return out.select("product_name", "platform", "rating", "review_count",
                      pct_of_total("review_count", ["product_name", "platform"]).alias("pct_of_total"))


def presentation_keys(mart: str) -> list[Column]:
    """What each mart is sorted by when it is presented: ascending, nulls first."""
    if mart == "mart_daily_sentiment":
        return [-F.unix_date("report_date"), -F.col("total_reviews")]
    if mart == "mart_product_summary":
        return [-F.col("total_reviews")]
    if mart == "mart_rating_distribution":
        return [F.col("product_name").isNull(), F.col("product_name"), F.col("platform").isNull(), F.col("platform"),
                -F.col("rating")]
    raise ValueError(f"unknown mart {mart!r}")


def order_marts(df: DataFrame, mart: str) -> DataFrame:
    """A mart with all its columns in the order in which it is presented; ties come in any order."""
    return df.orderBy(*[k.asc_nulls_first() for k in presentation_keys(mart)])


def mart_positions(mart_rows: DataFrame, mart: str) -> DataFrame:
    """Each row's position in its mart's order; tied rows share one and the next position skips.

    Rows are numbered over range partitions, and a tie takes its first row's
    number, so no task sees a whole mart.
    """
    count = "review_count" if "review_count" in mart_rows.columns else "total_reviews"
    keyed = mart_rows.select(
        F.lit(mart).alias("mart"), *[
            (F.col(c) if c in mart_rows.columns else F.lit(None)).cast(t).alias(c) for c, t in
            (("report_date", "date"), ("product_name", "string"), ("platform", "string"), ("rating", "smallint"))],
        F.col(count).cast("long").alias("review_count"),
        F.struct(*[k.alias(f"k{n}") for n, k in enumerate(presentation_keys(mart))]).alias("_at"))
    numbered = number_rows(keyed, ["_at"])
    first = numbered.groupBy("_at").agg((F.min("row_no") + 1).alias("position"))
    return numbered.join(first, "_at").select("mart", "position", "report_date", "product_name", "platform", "rating",
                                              "review_count")


FAKE_MENTIONS = ("fake", "hàng giả")


def counterfeit_mention() -> Column:
    """A negative review whose lower-cased comment mentions a fake product."""
    text = F.lower(F.col("comment"))
    hit = None
    for word in FAKE_MENTIONS:
        c = F.contains(text, F.lit(word))
        hit = c if hit is None else hit | c
    return (F.col("sentiment_label") == F.lit("negative")) & F.coalesce(hit, F.lit(False))


def product_scorecard(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per product (not per name) with histogram and complaints."""
    rating = F.col("rating")
    extra = [F.count_if(rating == i).alias(f"rating_{i}") for i in range(1, 6)]
    extra.append(F.count_if(counterfeit_mention()).alias("counterfeit_mentions"))
    parts = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        *partial_measures(), *extra)
    out = finish_measures(parts).join(
        dim.select("product_key", "item_id", "platform", "brand", "product_name"), "product_key")
    return out.select("product_key", "item_id", "platform", "brand", "product_name",
                      "total_reviews", "avg_rating", "avg_sentiment", "positive_pct",
                      *[f"rating_{i}" for i in range(1, 6)], "counterfeit_mentions")
