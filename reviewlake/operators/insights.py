"""Business analyses over the star schema and the object-store listing.

Like the marts, the fact is reduced to partial sums per product first, so
joins to the product dimension and any totals see aggregates, never reviews.
Overall totals (one row) are attached with an explicit broadcast of that
single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.measures import DEC, mean, pct, round_ratio
from reviewlake.operators.marts import (MEASURES, counterfeit_mention, finish_measures,
                                        merge_partials, partial_measures, product_partials,
                                        with_product)
from reviewlake.operators.sentiment import lexicon_label


def _attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row totals frame to every row (broadcast of one row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def brand_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly measures per brand and each brand's share of the month."""
    parts = product_partials(fact, ["year_month"])
    per_brand = (with_product(parts, dim, ["brand"])
                 .groupBy("brand", "year_month").agg(*merge_partials()))
    # One row per brand within a month: the window never spans reviews.
    month_total = F.sum("n").over(Window.partitionBy("year_month"))
    out = finish_measures(per_brand).withColumn("month_share_pct", pct(F.col("n"), month_total))
    return out.select("brand", "year_month", *MEASURES, "month_share_pct")


def delivery_vs_sentiment(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per delivery-time text: volume, rating, negative share, and that share
    relative to the overall negative share."""
    neg = F.col("sentiment_label") == F.lit("negative")
    parts = (fact.where(F.col("product_key").isNotNull())
                 .groupBy("product_key", "time_delivery")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("r"),
                      F.count_if(neg).alias("neg")))
    groups = (with_product(parts, dim, []).groupBy("time_delivery")
              .agg(F.sum("n").alias("n"), F.sum("r").alias("r"), F.sum("neg").alias("neg")))
    totals = groups.agg(F.sum("n").alias("_n_all"), F.sum("neg").alias("_neg_all"))
    out = _attach_total(groups, totals)
    ratio = round_ratio(F.col("neg").cast(DEC) * F.col("_n_all").cast(DEC),
                        F.col("n").cast(DEC) * F.col("_neg_all").cast(DEC), 4)
    return out.select(
        "time_delivery", F.col("n").alias("review_count"),
        mean(F.col("r"), F.col("n"), 2).alias("avg_rating"),
        pct(F.col("neg"), F.col("n")).alias("negative_pct"),
        ratio.alias("negative_ratio"))


def price_value(price: Column) -> Column:
    """The number formed by the digits of a price text ('₫245.000' -> 245000)."""
    return F.regexp_replace(price, "[^0-9]", "").try_cast("double")


def flash_sale_effect(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per brand and flash-sale flag: rating, positive share, price spread.

    Reviews are first counted per product, flag and price text, so the join
    to the dimension and the price statistics see counts, never reviews.  A
    price may have any number of digits: the spread is the weighted squared
    distance from the group's mean, in doubles, which neither overflows nor
    cancels as a difference of two large sums would.
    """
    parts = (fact.where(F.col("product_key").isNotNull())
                 .groupBy("product_key", "flash_sale", price_value(F.col("price")).alias("p"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("r"),
                      F.count_if(F.col("sentiment_label") == F.lit("positive")).alias("pos")))
    by = ["brand", "flash_sale"]
    prices = (with_product(parts, dim, ["brand"]).groupBy(*by, "p")
              .agg(*[F.sum(c).alias(c) for c in ("n", "r", "pos")]))
    priced = F.when(F.col("p").isNotNull(), F.col("n"))
    g = prices.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("n", "r", "pos")],
                                F.sum(priced).alias("pn"), F.sum(F.col("p") * F.col("n")).alias("ps"))
    g = g.withColumn("avg_price", F.col("ps") / F.col("pn"))
    means = g.select(F.col("brand").alias("_b"), F.col("flash_sale").alias("_f"), "avg_price")
    spread = (prices.join(means, F.col("brand").eqNullSafe(F.col("_b")) & F.col("flash_sale").eqNullSafe(F.col("_f")))
              .groupBy("_b", "_f").agg(F.sum(F.col("n") * F.pow(F.col("p") - F.col("avg_price"), F.lit(2))).alias("_sq")))
    out = g.join(spread, F.col("brand").eqNullSafe(F.col("_b")) & F.col("flash_sale").eqNullSafe(F.col("_f")))
    return out.select(
        "brand", "flash_sale", F.col("n").alias("review_count"),
        mean(F.col("r"), F.col("n"), 2).alias("avg_rating"),
        pct(F.col("pos"), F.col("n")).alias("positive_pct"), "avg_price",
        F.when(F.col("pn") >= 2, F.col("_sq") / (F.col("pn") - 1)).alias("price_variance"))


def counterfeit_alerts(fact: DataFrame, dim: DataFrame, threshold: int = 1) -> DataFrame:
    """Product days with at least ``threshold`` negative reviews citing fakes."""
    mentions = (fact.where(F.col("product_key").isNotNull() & counterfeit_mention())
                .groupBy("product_key", "platform", "review_date")
                .agg(F.count(F.lit(1)).alias("mention_count"))
                .where(F.col("mention_count") >= threshold))
    return with_product(mentions, dim).select(
        "product_key", "product_name", "platform", "review_date", "mention_count")


def top_formulas(fact: DataFrame, dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` formulas with the highest positive share.

    Shares are ranked exactly: the sort key is floor(pos * 10^25 / count) in
    DECIMAL, which keeps distinct fractions apart and equal ones equal for
    counts up to 10^12.  ``orderBy(...).limit(n)`` runs as a distributed
    top-n (each task keeps n rows), and the rank window sees only those n.
    """
    parts = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("sentiment_label") == F.lit("positive")).alias("pos")))
    g = (with_product(parts, dim, ["formula"])
         .where(F.col("formula").isNotNull() & (F.col("formula") != F.lit("")))
         .groupBy("formula").agg(F.sum("n").alias("review_count"), F.sum("pos").alias("pos")))
    scaled = (F.col("pos").cast(DEC) * F.lit(str(10 ** 25)).cast(DEC)).cast(DEC)
    key = ((scaled - F.pmod(scaled, F.col("review_count").cast(DEC))) /
           F.col("review_count").cast(DEC)).cast(DEC)
    top = g.withColumn("_share_key", key).orderBy(
        F.col("_share_key").desc(), F.col("review_count").desc(), F.col("formula").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(
        F.col("_share_key").desc(), F.col("review_count").desc(), F.col("formula").asc()))
    return top.select(rank.cast("int").alias("rank"), "formula", "review_count",
                      pct(F.col("pos"), F.col("review_count")).alias("positive_pct"))


def platform_sentiment_trend(fact: DataFrame) -> DataFrame:
    """Daily volume and mean sentiment per platform, and the change from the
    platform's previous day with reviews.

    Every fact with a product key has a dimension row (the dimension is built
    from the same staged rows), so the star join reduces to that filter.
    """
    daily = (fact.where(F.col("product_key").isNotNull() & F.col("review_date").isNotNull())
             .groupBy("review_date", "platform").agg(*partial_measures()))
    avg = F.when(F.col("score_n") > 0, F.col("score_sum").cast("double") / F.col("score_n"))
    w = Window.partitionBy("platform").orderBy("review_date")
    out = daily.withColumn("avg_sentiment", avg)
    return out.select(
        "review_date", "platform", F.col("n").alias("review_count"), "avg_sentiment",
        (F.col("avg_sentiment") - F.lag("avg_sentiment").over(w)).alias("sentiment_change"))


def monthly_trends(fact: DataFrame) -> DataFrame:
    """The mart measures per month and platform."""
    g = (fact.where(F.col("product_key").isNotNull())
         .groupBy("year_month", "platform").agg(*partial_measures()))
    return finish_measures(g).select("year_month", "platform", *MEASURES)


def data_health_metrics(staged: DataFrame) -> DataFrame:
    """Headline figures of the staging table in one pass."""
    label = F.col("sentiment_label")
    platform = F.col("platform")
    return staged.agg(
        F.count(F.lit(1)).alias("staging_total_rows"),
        F.count_if(label == F.lit("positive")).alias("positive_count"),
        F.count_if(label == F.lit("negative")).alias("negative_count"),
        F.count_if(label == F.lit("neutral")).alias("neutral_count"),
        F.count_if(platform == F.lit("shopee")).alias("shopee_rows"),
        F.count_if(platform == F.lit("lazada")).alias("lazada_rows"),
        F.max("review_time").alias("last_ingest"),
    )


# Zones whose name takes two path segments ('raw/shopee', 'checkpoints/lazada').
TWO_SEGMENT_ZONES = ("raw", "checkpoints")


def lake_file_inventory(objects: DataFrame) -> DataFrame:
    """File count, bytes and latest change per storage zone."""
    parts = F.split(F.col("object_key"), "/")
    first = F.element_at(parts, 1)
    zone = F.when(first.isin(*TWO_SEGMENT_ZONES),
                  F.concat_ws("/", first, F.try_element_at(parts, F.lit(2)))).otherwise(first)
    files = objects.where(~F.col("object_key").endswith("/"))
    return files.groupBy(zone.alias("zone")).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"))


def product_rename_history(stg: DataFrame) -> DataFrame:
    """Every name of products that carried more than one.

    Rows are reduced per (product, name) first; the window that counts a
    product's names then spans one row per name, not per review.
    """
    names = (stg.where(F.col("item_id").isNotNull())
             .groupBy("platform", "item_id", "product_name")
             .agg(F.count(F.lit(1)).alias("review_count"),
                  F.min("review_time").alias("first_review_time"),
                  F.max("review_time").alias("last_review_time")))
    n_names = F.count(F.lit(1)).over(Window.partitionBy("platform", "item_id"))
    return names.withColumn("_names", n_names).where(F.col("_names") >= 2).drop("_names")


def shared_product_names(dim: DataFrame) -> DataFrame:
    """Names that two or more items share on one platform."""
    return (dim.where(F.col("product_name").isNotNull())
            .groupBy("product_name", "platform")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sort_array(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("item_count") >= 2))


def label_agreement(staged: DataFrame) -> DataFrame:
    """Stored labels against the keyword rule, with each pair's share."""
    pairs = (staged.groupBy(F.col("sentiment_label").alias("stored_label"),
                            lexicon_label(F.col("comment")).alias("lexicon_label"))
             .agg(F.count(F.lit(1)).alias("review_count")))
    totals = pairs.agg(F.sum("review_count").alias("_total"))
    out = _attach_total(pairs, totals)
    return out.select("stored_label", "lexicon_label", "review_count",
                      pct(F.col("review_count"), F.col("_total")).alias("share_pct"))
