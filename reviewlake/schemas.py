"""Declared schemas of every table the library reads or writes.

Reading with a declared schema avoids footer inference on every scan, keeps
types stable across sources, and lets streaming readers start without
sampling files.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOPEE_RAW = _schema(
    ("platform", S), ("brand", S), ("item_id", L), ("product_name", S),
    ("skin_type", S), ("total_like", I), ("formula", S), ("time_delivery", S),
    ("price", S), ("flash_sale", S), ("rating", I), ("comment", S),
    ("reviewer_name", S), ("review_time", TS), ("ingest_date", D),
)

LAZADA_RAW = _schema(
    ("platform", S), ("item_id", S), ("product_name", S), ("rating", I),
    ("comment", S), ("reviewer_name", S), ("helpful_count", I),
    ("review_time", TS), ("is_verified_purchase", T.BooleanType()),
    ("scraped_at", TS), ("ingest_date", D),
)

# Canonical types of the aligned union of both raw sources, in output order.
ALIGNED = _schema(
    ("brand", S), ("comment", S), ("flash_sale", S), ("formula", S),
    ("helpful_count", I), ("ingest_date", D), ("is_verified_purchase", T.BooleanType()),
    ("item_id", L), ("platform", S), ("price", S), ("product_name", S),
    ("rating", I), ("review_time", TS), ("reviewer_name", S), ("scraped_at", TS),
    ("skin_type", S), ("time_delivery", S), ("total_like", I),
)

STAGING = _schema(
    ("platform", S), ("brand", S), ("item_id", L), ("product_name", S),
    ("skin_type", S), ("total_like", I), ("formula", S), ("time_delivery", S),
    ("price", S), ("flash_sale", S), ("rating", T.ShortType()), ("comment", S),
    ("reviewer_name", S), ("review_time", TS), ("sentiment_score", T.DoubleType()),
    ("sentiment_label", S), ("review_date", D), ("year_month", S),
)

STAGING_COLUMNS = [f.name for f in STAGING.fields]

FETCHED_PAYLOADS = _schema(
    ("payload_id", L), ("platform", S), ("kind", S), ("brand", S),
    ("item_id", S), ("product_name", S), ("status", I), ("fetched_at", TS),
    ("body", S),
)

CRAWL_CHECKPOINTS = _schema(("platform", S), ("item_id", S), ("crawled_at", TS))

LABEL_REPLIES = _schema(
    ("batch_id", S), ("review_keys", T.ArrayType(S)), ("response", S),
)

LAKE_OBJECTS = _schema(("object_key", S), ("size_bytes", L), ("last_modified", TS))

TABLES = {
    "shopee_reviews_raw": SHOPEE_RAW,
    "lazada_reviews_raw": LAZADA_RAW,
    "staged_reviews": STAGING,
    "fetched_payloads": FETCHED_PAYLOADS,
    "crawl_checkpoints": CRAWL_CHECKPOINTS,
    "label_replies": LABEL_REPLIES,
    "lake_objects": LAKE_OBJECTS,
}

# Natural key of a review.  The reviewer part is compared trimmed of spaces.
NATURAL_KEY = ["platform", "item_id", "reviewer_name", "review_time"]
