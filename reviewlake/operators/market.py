"""Alerts and comparisons across products, brands and marketplaces.

Reviews are first reduced to counts per product and day, per product, or per
brand and phrase; windows and joins then see those counts, never reviews.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.measures import DEC, pct
from reviewlake.operators.crawl import search_hits

PLATFORMS = ("shopee", "lazada")
#: Letters, the marks that combine with them, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _labelled(label: str) -> Column:
    return F.count_if(F.col("sentiment_label") == label)


def negative_surge_alerts(fact: DataFrame, dim: DataFrame, recent_days: int = 7, baseline_days: int = 28,
                          min_reviews: int = 5, rise_pct: int = 20) -> DataFrame:
    """Product days whose recent share of negative reviews is ``rise_pct`` points above the product's own past.

    The recent window ends with the day itself, the baseline lies right before
    it, and both need ``min_reviews``.  Shares are compared as whole numbers.
    """
    days = (fact.where(F.col("product_key").isNotNull() & F.col("review_date").isNotNull())
            .groupBy("product_key", "review_date")
            .agg(F.count(F.lit(1)).alias("n"), _labelled("negative").alias("neg"))
            .withColumn("day", F.unix_date("review_date")))
    history = Window.partitionBy("product_key").orderBy("day")
    recent = history.rangeBetween(1 - recent_days, 0)
    baseline = history.rangeBetween(1 - recent_days - baseline_days, -recent_days)
    counted = days.select("product_key", "review_date", *[
        F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name) for name, c, w in (
            ("recent_reviews", "n", recent), ("recent_negatives", "neg", recent),
            ("baseline_reviews", "n", baseline), ("baseline_negatives", "neg", baseline))])
    n, neg, n0, neg0 = (F.col(c).cast("decimal(18,0)") for c in counted.columns[2:])
    risen = 100 * (neg * n0 - neg0 * n) >= rise_pct * n * n0
    alerts = counted.where((F.col("recent_reviews") >= min_reviews) & (F.col("baseline_reviews") >= min_reviews) & risen)
    return alerts.join(dim.select("product_key", "product_name", "platform"), "product_key").select(
        "product_key", "product_name", "platform", *counted.columns[1:])


def searched_brands(payloads: DataFrame) -> DataFrame:
    """(platform, item_id, found_brand): the brand of the latest response that names each product.

    Review pages name their product, and so do Lazada's search results.
    Responses of the same time give the least brand.
    """
    pages = payloads.where("kind = 'reviews'").select("platform", "item_id", "brand", "fetched_at")
    hits = search_hits(payloads.where("platform = 'lazada'")).select(
        "platform", F.col("item_id").cast("string").alias("item_id"), "brand", "fetched_at")
    number = F.when(F.trim("item_id").rlike(r"^[0-9]+\z"), F.trim("item_id").try_cast("bigint"))
    named = pages.unionByName(hits).withColumn("item_id", number).where("item_id IS NOT NULL")
    return (named.groupBy("platform", "item_id", "fetched_at").agg(F.min("brand").alias("brand"))
            .groupBy("platform", "item_id").agg(F.max_by("brand", "fetched_at").alias("found_brand")))


def brand_market_pulse(fact: DataFrame, dim: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each brand's share of voice and sentiment on both marketplaces, side by side.

    A product without a brand counts under the one it was found under.
    """
    counts = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("n"), _labelled("positive").alias("positive"), _labelled("negative").alias("negative"))
    products = (counts.join(dim.select("product_key", "platform", "item_id", "brand"), "product_key")
                .join(searched_brands(payloads), ["platform", "item_id"], "left"))
    brands = products.groupBy(F.coalesce("brand", "found_brand").alias("brand")).agg(*[
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col(c))), F.lit(0)).alias(f"{p}_{c}")
        for p in PLATFORMS for c in ("n", "positive", "negative")])
    everything = Window.partitionBy()  # one row per brand is left
    return brands.select("brand", *[c for p in PLATFORMS for c in (
        F.col(f"{p}_n").alias(f"{p}_reviews"),
        pct(F.col(f"{p}_n"), F.sum(f"{p}_n").over(everything)).alias(f"{p}_share_pct"),
        pct(F.col(f"{p}_positive"), F.col(f"{p}_n")).alias(f"{p}_positive_pct"),
        pct(F.col(f"{p}_negative"), F.col(f"{p}_n")).alias(f"{p}_negative_pct"))])


@F.arrow_udf(T.StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in composed Unicode form, so that equal letters are equal characters."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def complaint_phrases(fact: DataFrame, dim: DataFrame, top: int = 20) -> DataFrame:
    """The word pairs whose share of a brand's negative reviews most exceeds their share of its other reviews."""
    reviews = fact.join(dim.select("product_key", "brand"), "product_key").select(
        "brand", F.coalesce(F.col("sentiment_label") == "negative", F.lit(False)).alias("negative"), "comment")
    sides = [F.count_if("negative").alias("neg"), F.count_if(~F.col("negative")).alias("other")]
    totals = reviews.groupBy(F.col("brand").alias("_brand")).agg(*sides).select(
        "_brand", F.col("neg").alias("all_neg"), F.col("other").alias("all_other"))
    words = reviews.select("brand", "negative", F.regexp_extract_all(
        F.lower(composed("comment")), F.lit(WORD), F.lit(0)).alias("w")).where(F.size("w") > 1)
    pairs = F.zip_with(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1),
                       lambda a, b: F.concat_ws(" ", a, b))
    phrases = words.select("brand", "negative", F.explode(F.array_distinct(pairs)).alias("phrase")).groupBy(
        "brand", "phrase").agg(*sides).where("neg > 0")
    known = phrases.join(totals, F.col("brand").eqNullSafe(F.col("_brand")))
    neg, other, all_neg, all_other = (F.col(c).cast("decimal(18,0)") for c in ("neg", "other", "all_neg", "all_other"))
    # The difference of both shares over their common denominator, which is the same for all of a brand's phrases.
    excess = F.when(F.col("all_other") > 0, neg * all_other - other * all_neg).otherwise(neg).cast(DEC)
    whole = F.when(F.col("all_other") > 0, all_neg * all_other).otherwise(all_neg).cast(DEC)
    best = Window.partitionBy("brand").orderBy(F.desc("excess"), "phrase")
    ranked = known.withColumns({"excess": excess, "whole": whole}).where("excess > 0").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("brand", "rank", "phrase", F.col("neg").alias("negative_reviews"),
                         F.col("other").alias("other_reviews"),
                         pct(F.col("excess"), F.col("whole")).alias("excess_pct"))
