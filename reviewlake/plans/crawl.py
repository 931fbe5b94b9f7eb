"""Crawl jobs over fetched payloads and crawl checkpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import crawl
from reviewlake.plans.context import Tables
from reviewlake.session import checkpointed, work_path
from reviewlake.sources import lake as sinks
from reviewlake.sources.lake import Lake

AS_OF = dt.datetime(2025, 6, 1)


def parse_shopee_search(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate products from Shopee searches answered with JSON."""
    return crawl.parse_shopee_search(Tables(spark, folder).read("fetched_payloads"))


def extract_shopee_html(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids recovered from blocked Shopee searches."""
    return crawl.extract_shopee_html(Tables(spark, folder).read("fetched_payloads"))


def extract_lazada_products(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate products from Lazada search responses."""
    return crawl.extract_lazada_products(Tables(spark, folder).read("fetched_payloads"))


def top_products_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten hits of every search response."""
    return crawl.top_products_per_brand(Tables(spark, folder).read("fetched_payloads"))


def skip_recently_crawled(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Candidates whose crawl checkpoint is not fresh at ``as_of``."""
    t = Tables(spark, folder)
    candidates = crawl.top_products_per_brand(t.read("fetched_payloads"))
    return crawl.skip_recently_crawled(candidates, t.read("crawl_checkpoints"), as_of)


def _collected(t: Tables) -> DataFrame:
    payloads = t.read("fetched_payloads")
    shopee = crawl.collect_shopee_reviews(payloads)
    lazada = crawl.collect_lazada_reviews(payloads)
    cols = ["platform", "brand", "payload_id", "payload_item_id", "fetched_at"]
    return shopee.select(*cols).unionByName(lazada.select(*cols))


def renew_checkpoints(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Latest crawl marker per product after the fetched crawl; replaces the store."""
    t = Tables(spark, folder)
    renewed = crawl.renew_checkpoints(t.read("crawl_checkpoints"), crawl.fetch_markers(_collected(t)))
    lk = lake or Lake(work_path(spark, "lake"))
    return sinks.replace_with(renewed, lk.checkpoints)


def _collect(spark: SparkSession, folder: str, platform: str, lake: Lake | None) -> DataFrame:
    t = Tables(spark, folder)
    payloads = t.read("fetched_payloads")
    if platform == "shopee":
        rows, columns = crawl.collect_shopee_reviews(payloads), crawl.SHOPEE_RAW_COLUMNS
    else:
        rows, columns = crawl.collect_lazada_reviews(payloads), crawl.LAZADA_RAW_COLUMNS
    lk = lake or Lake(work_path(spark, "lake"))
    rows = checkpointed(rows)
    landing = lk.raw_shopee if platform == "shopee" else lk.raw_lazada
    sinks.write_raw_landing(rows.select(*columns), landing)
    old = sinks.read_if_exists(spark, lk.checkpoints)
    if old is None:
        old = t.read("crawl_checkpoints")
    renewed = crawl.renew_checkpoints(old, crawl.fetch_markers(rows))
    sinks.replace_with(renewed, lk.checkpoints)
    return rows.select(*columns)


def collect_shopee_reviews(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Raw Shopee rows from fetched review pages, landed by ingest date."""
    return _collect(spark, folder, "shopee", lake)


def collect_lazada_reviews(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Raw Lazada rows from fetched review pages, landed by ingest date."""
    return _collect(spark, folder, "lazada", lake)


def crawl_yield_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes, candidates and reviews gathered per platform and brand."""
    t = Tables(spark, folder)
    payloads = t.read("fetched_payloads")
    return crawl.crawl_yield_by_brand(payloads, crawl.top_products_per_brand(payloads), _collected(t))


def recrawl_due_products(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every landed product's last crawl marker and whether it is due."""
    t = Tables(spark, folder)
    products = crawl.raw_products(t.read("shopee_reviews_raw"), t.read("lazada_reviews_raw"))
    return crawl.recrawl_due_products(products, t.read("crawl_checkpoints"), as_of)
