"""Marketplace payloads: search hits, review rows and crawl checkpoints.

Fetched response bodies are parsed with ``from_json`` against declared
schemas, entirely in the JVM.  A body that is not one JSON value (HTML,
truncated text, text after the value) yields nothing.  In a valid body each
field is read on its own: numbers are read as text and cast, so a rating sent
as ``"5"`` or ``5.0`` counts and an unreadable one takes the field's default
without losing its review.  Blocked searches that returned HTML are mined
with ``regexp_extract_all``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.text import strip_whitespace

S = T.StringType()
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


_HIT_FIELDS = (("itemid", S), ("shopid", S), ("name", S))
SHOPEE_HIT = _struct(*_HIT_FIELDS, ("item_basic", _struct(*_HIT_FIELDS)))
# Bodies are read down to their lists; each element stays JSON text and is
# parsed on its own, so one odd element never costs the others.
SHOPEE_SEARCH_BODY = _struct(("data", _struct(("items", T.ArrayType(S)))), ("items", T.ArrayType(S)))
SHOPEE_REVIEWS_BODY = _struct(("data", _struct(("ratings", T.ArrayType(S)))))
SHOPEE_REVIEW = _struct(("comment", S), ("rating_star", S), ("liked_count", S), ("author_username", S), ("ctime", S))
LAZADA_REVIEWS_BODY = _struct(("model", _struct(("items", T.ArrayType(S)))))
LAZADA_REVIEW = _struct(("reviewContent", S), ("rating", S), ("buyerName", S))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, date or text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")

# Patterns of blocked Shopee pages and of Lazada search text.
SHOPEE_ITEMID = r'"itemid":(\d+)'
SHOPEE_SHOPID = r'"shopid":(\d+)'
LAZADA_ITEMID = r'"itemId"\s*:\s*"(\d+)"'
LAZADA_NAME = r'"name"\s*:\s*"([^"]+)"'

HIT_COLUMNS = ["payload_id", "brand", "position", "item_id", "shop_id", "product_name"]


def payloads_of(payloads: DataFrame, platform: str, kind: str, status: int | None = 200) -> DataFrame:
    cond = (F.col("platform") == platform) & (F.col("kind") == kind)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return payloads.where(cond)


def parse_json(body: Column, schema: T.StructType) -> Column:
    return F.from_json(body, schema, JSON_OPTIONS)


def is_json(body: Column) -> Column:
    """True when the body is exactly one JSON value, of any kind.

    The body becomes the first element of an array whose second element is a
    marker; only a single complete value leaves the array with those two.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(', "end"]')), T.ArrayType(S), JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == "end"), F.lit(False))


def is_text_field(body: Column, field: str) -> Column:
    """Whether ``field`` of a JSON object is a string; a number or an object only reads like one once parsed."""
    value = F.try_variant_get(F.try_parse_json(body), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(True))


def whole_number(text: Column, kind: str) -> Column:
    """The number a JSON value spells, without its fraction; null if it spells none."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint")).try_cast(kind)


# What later steps need to know of the payload a hit came from.
ORIGIN = ["payload_id", "brand", "platform", "fetched_at"]


def _shopee_json_hits(payloads: DataFrame) -> DataFrame:
    src = payloads_of(payloads, "shopee", "search").where(is_json(F.col("body")))
    parsed = src.select(*ORIGIN, parse_json(F.col("body"), SHOPEE_SEARCH_BODY).alias("j"))
    data_items = F.col("j.data.items")
    hits = F.when(F.coalesce(F.size(data_items) > 0, F.lit(False)), data_items).otherwise(
        F.coalesce(F.col("j.items"), F.array().cast(T.ArrayType(S))))
    exploded = parsed.select(*ORIGIN, F.posexplode(hits).alias("_pos", "_hit")).withColumn(
        "hit", parse_json(F.col("_hit"), SHOPEE_HIT))
    basic = F.col("hit.item_basic")

    def field(name):
        return F.when(basic.isNotNull(), basic[name]).otherwise(F.col("hit")[name])

    return exploded.select(
        *ORIGIN, (F.col("_pos") + 1).cast("int").alias("position"),
        field("itemid").alias("item_id"), field("shopid").alias("shop_id"),
        field("name").alias("product_name"))


def _pair_positions(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """Pair the k-th element of two arrays; leftovers of the longer are dropped."""
    n = F.least(F.size(left), F.size(right))
    return df.withColumn("_right", right).select(
        "*", F.posexplode(F.slice(left, 1, n)).alias("_pos", "_left")
    ).withColumn("_right_k", F.element_at(F.col("_right"), (F.col("_pos") + 1).cast("int")))


def parse_shopee_search(payloads: DataFrame) -> DataFrame:
    """Hits of Shopee searches answered with JSON (status 200)."""
    return _shopee_json_hits(payloads).drop("platform", "fetched_at")


def _shopee_html_hits(payloads: DataFrame) -> DataFrame:
    src = payloads_of(payloads, "shopee", "search", 403)
    ids = F.regexp_extract_all(F.col("body"), F.lit(SHOPEE_ITEMID), 1)
    shops = F.regexp_extract_all(F.col("body"), F.lit(SHOPEE_SHOPID), 1)
    paired = _pair_positions(src.select(*ORIGIN, "body"), ids, shops)
    return paired.select(
        *ORIGIN, (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_left").alias("item_id"), F.col("_right_k").alias("shop_id"),
        F.concat(F.col("brand"), F.lit(" Product "), F.col("_left")).alias("product_name"))


def extract_shopee_html(payloads: DataFrame) -> DataFrame:
    """Item and shop ids recovered from blocked (HTML) Shopee searches."""
    return _shopee_html_hits(payloads).drop("platform", "fetched_at")


def _lazada_hits(payloads: DataFrame) -> DataFrame:
    src = payloads_of(payloads, "lazada", "search")
    ids = F.regexp_extract_all(F.col("body"), F.lit(LAZADA_ITEMID), 1)
    names = F.regexp_extract_all(F.col("body"), F.lit(LAZADA_NAME), 1)
    paired = _pair_positions(src.select(*ORIGIN, "body"), ids, names)
    return paired.select(
        *ORIGIN, (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_left").alias("item_id"), F.col("_right_k").alias("product_name"))


def extract_lazada_products(payloads: DataFrame) -> DataFrame:
    """Item ids paired with names, in order of appearance, from Lazada searches."""
    return _lazada_hits(payloads).drop("platform", "fetched_at")


def search_hits(payloads: DataFrame) -> DataFrame:
    """All search hits of both marketplaces with their payload's platform and time."""
    shopee = _shopee_json_hits(payloads).unionByName(_shopee_html_hits(payloads))
    return shopee.drop("shop_id").unionByName(_lazada_hits(payloads))


def top_products_per_brand(payloads: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` hits of every search response (position is per payload)."""
    return search_hits(payloads).where(F.col("position") <= n).select(
        "payload_id", "platform", "brand", "fetched_at", "position", "item_id", "product_name")


def recent_markers(checkpoints: DataFrame, as_of, ttl_hours: int = 23) -> DataFrame:
    """Distinct (platform, trimmed item id) with a marker newer than as_of - ttl."""
    limit = ntz_literal(as_of) - F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    return (checkpoints.where(F.col("crawled_at") > limit)
            .select(F.col("platform").alias("_c_platform"),
                    F.trim(F.col("item_id")).alias("_c_item_id")).distinct())


def skip_recently_crawled(candidates: DataFrame, checkpoints: DataFrame, as_of,
                          ttl_hours: int = 23) -> DataFrame:
    """Candidates without a marker strictly newer than ``as_of - ttl``."""
    recent = recent_markers(checkpoints, as_of, ttl_hours)
    cond = (candidates["platform"] == recent["_c_platform"]) & (
        F.trim(candidates["item_id"]) == recent["_c_item_id"])
    return candidates.join(recent, cond, "left_anti")


def collect_shopee_reviews(payloads: DataFrame) -> DataFrame:
    """Raw Shopee review rows from fetched review pages.

    Besides the raw columns, ``payload_id``, ``payload_item_id`` and
    ``fetched_at`` say which fetch produced each row.
    """
    src = payloads_of(payloads, "shopee", "reviews").where(is_json(F.col("body")))
    j = parse_json(F.col("body"), SHOPEE_REVIEWS_BODY)
    rows = (src.select("payload_id", "brand", "item_id", "product_name", "fetched_at", j.alias("j"))
            .select("*", F.explode(F.col("j.data.ratings")).alias("_r"))
            .withColumn("r", parse_json(F.col("_r"), SHOPEE_REVIEW))
            .where(F.col("r.comment").isNotNull() & (F.col("r.comment") != F.lit("")) & is_text_field(F.col("_r"), "comment")))
    review_time = F.coalesce(F.timestamp_add(
        "SECOND", whole_number(F.col("r.ctime"), "bigint"), ntz_literal("1970-01-01 00:00:00")), F.col("fetched_at"))
    return rows.select(
        F.lit("shopee").alias("platform"), "brand",
        F.col("item_id").try_cast("bigint").alias("item_id"), "product_name",
        F.lit("").alias("skin_type"),
        F.coalesce(whole_number(F.col("r.liked_count"), "int"), F.lit(0)).alias("total_like"),
        F.lit("").alias("formula"), F.lit("").alias("time_delivery"), F.lit("").alias("price"),
        F.lit("No").alias("flash_sale"),
        F.coalesce(whole_number(F.col("r.rating_star"), "int"), F.lit(0)).alias("rating"),
        F.col("r.comment").alias("comment"),
        F.coalesce(F.col("r.author_username"), F.lit("anon")).alias("reviewer_name"),
        review_time.alias("review_time"), F.to_date("fetched_at").alias("ingest_date"),
        "payload_id", F.col("item_id").alias("payload_item_id"), "fetched_at")


def collect_lazada_reviews(payloads: DataFrame) -> DataFrame:
    """Raw Lazada review rows from fetched review pages.

    Elements keep their array number even when skipped, and the review time
    is the fetch time plus that number in milliseconds, so two reviews of
    one page never share a natural key.
    """
    src = payloads_of(payloads, "lazada", "reviews").where(is_json(F.col("body")))
    j = parse_json(F.col("body"), LAZADA_REVIEWS_BODY)
    rows = (src.select("payload_id", "brand", "item_id", "product_name", "fetched_at", j.alias("j"))
            .select("*", F.posexplode(F.col("j.model.items")).alias("_n", "_r"))
            .withColumn("r", parse_json(F.col("_r"), LAZADA_REVIEW))
            .withColumn("_comment", strip_whitespace(F.col("r.reviewContent")))
            .where(F.col("_comment").isNotNull() & (F.col("_comment") != F.lit(""))))
    return rows.select(
        F.lit("lazada").alias("platform"), "item_id", "product_name",
        F.coalesce(whole_number(F.col("r.rating"), "int"), F.lit(0)).alias("rating"),
        F.col("_comment").alias("comment"),
        F.coalesce(F.col("r.buyerName"), F.lit("anon")).alias("reviewer_name"),
        F.lit(0).alias("helpful_count"),
        F.timestamp_add("MILLISECOND", F.col("_n"), F.col("fetched_at")).alias("review_time"),
        F.lit(True).alias("is_verified_purchase"), F.col("fetched_at").alias("scraped_at"),
        F.to_date("fetched_at").alias("ingest_date"),
        "payload_id", "brand", F.col("item_id").alias("payload_item_id"), "fetched_at")


SHOPEE_RAW_COLUMNS = ["platform", "brand", "item_id", "product_name", "skin_type", "total_like",
                      "formula", "time_delivery", "price", "flash_sale", "rating", "comment",
                      "reviewer_name", "review_time", "ingest_date"]
LAZADA_RAW_COLUMNS = ["platform", "item_id", "product_name", "rating", "comment", "reviewer_name",
                      "helpful_count", "review_time", "is_verified_purchase", "scraped_at",
                      "ingest_date"]


def fetch_markers(collected: DataFrame) -> DataFrame:
    """One crawl marker per review fetch that yielded at least one row."""
    return collected.select("platform", F.trim("payload_item_id").alias("item_id"),
                            F.col("fetched_at").alias("crawled_at")).distinct()


def renew_checkpoints(checkpoints: DataFrame, markers: DataFrame) -> DataFrame:
    """Latest marker per (platform, trimmed item id) over old and new markers."""
    old = checkpoints.select("platform", F.trim("item_id").alias("item_id"), "crawled_at")
    return (old.unionByName(markers.select("platform", "item_id", "crawled_at"))
            .groupBy("platform", "item_id").agg(F.max("crawled_at").alias("crawled_at")))


def crawl_yield_by_brand(payloads: DataFrame, candidates: DataFrame,
                         collected: DataFrame) -> DataFrame:
    """Per platform and brand: fetch outcomes, candidates and reviews gathered."""
    status_ok = F.col("status") == 200
    parsed_kind = (F.col("kind") == "reviews") | (
        (F.col("kind") == "search") & (F.col("platform") == "shopee"))
    malformed = status_ok & parsed_kind & ~is_json(F.col("body"))
    fetches = payloads.groupBy("platform", "brand").agg(
        F.count_if(F.col("kind") == "search").alias("search_payloads"),
        F.count_if(F.col("kind") == "reviews").alias("review_payloads"),
        F.count_if(~status_ok).alias("blocked_payloads"),
        F.count_if(malformed).alias("malformed_payloads"))
    cands = candidates.groupBy("platform", "brand").agg(F.count(F.lit(1)).alias("candidate_products"))
    got = collected.groupBy("platform", "brand").agg(F.count(F.lit(1)).alias("reviews_collected"))
    out = fetches.join(cands, ["platform", "brand"], "left").join(got, ["platform", "brand"], "left")
    return out.select(
        "platform", "brand", "search_payloads", "review_payloads", "blocked_payloads",
        "malformed_payloads",
        F.coalesce("candidate_products", F.lit(0)).cast("long").alias("candidate_products"),
        F.coalesce("reviews_collected", F.lit(0)).cast("long").alias("reviews_collected"))


def recrawl_due_products(products: DataFrame, checkpoints: DataFrame, as_of,
                         ttl_hours: int = 23) -> DataFrame:
    """Each product's last marker and whether it is due for a new crawl."""
    last = (checkpoints.groupBy(F.col("platform").alias("_p"),
                                F.trim("item_id").alias("_i"))
            .agg(F.max("crawled_at").alias("last_crawled_at")))
    joined = products.join(last, (products["platform"] == last["_p"]) &
                           (products["item_id"] == last["_i"]), "left")
    limit = ntz_literal(as_of) - F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    due = F.col("last_crawled_at").isNull() | (F.col("last_crawled_at") <= limit)
    return joined.select("platform", "item_id", "last_crawled_at", due.alias("due"))


def raw_products(shopee: DataFrame, lazada: DataFrame) -> DataFrame:
    """Distinct (platform, item id as trimmed text) seen in the raw landings."""
    s = shopee.where(F.col("item_id").isNotNull()).select(
        "platform", F.trim(F.col("item_id").cast("string")).alias("item_id"))
    lz = lazada.where(F.col("item_id").isNotNull()).select(
        "platform", F.trim(F.col("item_id")).alias("item_id"))
    return s.unionByName(lz).distinct()
