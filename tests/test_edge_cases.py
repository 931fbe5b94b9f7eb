"""Edge cases on small rows built here.  All names, ids and texts are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import checks, clean, crawl, dedup, insights, marts, warehouse
from reviewlake.schemas import ALIGNED, LAZADA_RAW, SHOPEE_RAW, STAGING
from reviewlake.sources import lake as sinks
from reviewlake.sources.raw import read_sources, union_aligned
from reviewlake.sources.store import ReviewStore

T0 = dt.datetime(2025, 5, 1, 10, 0, 0)
D0 = dt.date(2025, 5, 2)


def aligned_rows(spark, rows):
    """Rows given as dicts over the aligned columns (missing keys are null)."""
    names = [f.name for f in ALIGNED.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ALIGNED)


def review(**kw):
    base = {"platform": "shopee", "item_id": 1, "reviewer_name": "u1", "review_time": T0,
            "ingest_date": D0, "rating": 5, "comment": "good", "total_like": 0}
    base.update(kw)
    return base


def test_gate_boundaries(spark):
    rows = [review(reviewer_name="keep1", rating=1), review(reviewer_name="keep5", rating=5),
            review(reviewer_name="r0", rating=0), review(reviewer_name="r6", rating=6),
            review(reviewer_name="noitem", item_id=None), review(reviewer_name="ok", comment="ok"),
            review(reviewer_name="tot", comment="tốt"), review(reviewer_name="nullr", rating=None),
            review(reviewer_name="nullc", comment=None),
            review(reviewer_name="tab", comment="\tok\n")]
    cleaned = clean.clean_and_enrich(aligned_rows(spark, rows))
    good, bad = clean.split_gate(cleaned)
    assert sorted(r.reviewer_name for r in good.collect()) == ["keep1", "keep5", "tab"]
    reasons = {r.reviewer_name: list(r.reject_reasons) for r in bad.collect()}
    assert reasons == {"r0": ["bad_rating"], "r6": ["bad_rating"], "noitem": ["null_item_id"],
                       "ok": ["short_comment"], "tot": ["short_comment"],
                       "nullr": ["bad_rating"], "nullc": ["short_comment"]}
    assert good.count() + bad.count() == cleaned.count()


def test_union_types(spark):
    shopee = spark.createDataFrame([("shopee", "b", 11, None, None, None, None, None, None, None,
                                     5, "good", "u", T0, D0)], SHOPEE_RAW)
    lazada = spark.createDataFrame([("lazada", "12", "p", 4, "fine", "v", 0, T0, True, T0, D0),
                                    ("lazada", " 13", "p", 4, "fine", "w", 0, T0, True, T0, D0)],
                                   LAZADA_RAW)
    out = union_aligned(shopee, lazada)
    assert dict(out.dtypes)["item_id"] == "bigint"
    assert dict(out.dtypes)["is_verified_purchase"] == "boolean"
    assert out.columns == sorted(out.columns)
    assert sorted((r.item_id is None, r.item_id or 0) for r in out.collect()) == [
        (False, 11), (False, 12), (True, 0)]


def test_dedup_is_partitioning_independent(spark):
    rows = [review(comment="first copy", total_like=3), review(comment="second copy", total_like=3),
            review(reviewer_name="u1 ", comment="third copy", total_like=1)]
    df = aligned_rows(spark, rows)
    a = clean.clean_and_enrich(df).collect()
    b = clean.clean_and_enrich(df.repartition(3)).collect()
    assert len(a) == 1 and a == b


def test_null_safe_keys_and_separator_collisions(spark):
    staged = spark.createDataFrame(
        [("shopee", None, 1, None, None, None, None, None, None, None, 5, "good", None, T0,
          None, None, None, None),
         ("shopee", None, 1, None, None, None, None, None, None, None, 5, "good", "23", T0,
          None, None, None, None)], STAGING)
    incoming = aligned_rows(spark, [review(reviewer_name=None), review(item_id=12, reviewer_name="3")])
    left = dedup.dedup_against_existing(incoming, staged).collect()
    assert [(r.item_id, r.reviewer_name) for r in left] == [(12, "3")]


def test_dim_latest_row(spark):
    staged = spark.createDataFrame(
        [("shopee", None, 1, "new name", None, None, None, None, None, None, 5, "good one", "a",
          T0 + dt.timedelta(days=1), None, None, None, None),
         ("shopee", "brand", 1, "old name", None, None, None, None, None, None, 5, "good one", "b",
          T0, None, None, None, None),
         ("shopee", "b2", 2, "timed", None, None, None, None, None, None, 5, "good one", "c",
          T0, None, None, None, None),
         ("shopee", "b3", 2, "untimed", None, None, None, None, None, None, 5, "good one", "d",
          None, None, None, None, None)], STAGING)
    dim = {r.item_id: r for r in warehouse.dim_product(warehouse.stg_reviews(staged)).collect()}
    assert dim[1].brand is None and dim[1].product_name == "new name"
    assert dim[2].product_name == "untimed"


def _fact(spark, ratings, likes=None, name="same"):
    rows = []
    for i, r in enumerate(ratings):
        rows.append(("lazada", None, 1 + i % 2, name, None, None if likes is None else likes[i], None,
                     None, None, None, r, "good one", f"u{i}", T0, None, "positive", D0, "2025-05"))
    stg = warehouse.stg_reviews(spark.createDataFrame(rows, STAGING))
    return warehouse.fact_reviews(stg), warehouse.dim_product(stg)


def test_exact_rounding_and_merged_names(spark):
    fact, dim = _fact(spark, [1] * 199 + [2])
    rows = marts.mart_product_summary(fact, dim).collect()
    assert len(rows) == 1  # two items, one name: merged
    assert rows[0].avg_rating == 1.01 and rows[0].total_helpful_votes is None
    fact, dim = _fact(spark, [1, 3, 5])
    dist = marts.mart_rating_distribution(fact, dim).collect()
    assert sorted(r.pct_of_total for r in dist) == [33.33, 33.33, 33.33]


def test_checkpoint_age_boundary(spark):
    as_of = dt.datetime(2025, 6, 1)
    ck = spark.createDataFrame([("shopee", "1", as_of - dt.timedelta(hours=22, minutes=59)),
                                ("shopee", " 2", as_of - dt.timedelta(hours=23))],
                               "platform string, item_id string, crawled_at timestamp_ntz")
    cands = spark.createDataFrame([("shopee", "1"), ("shopee", "2")], "platform string, item_id string")
    kept = crawl.skip_recently_crawled(cands, ck, as_of).collect()
    assert [r.item_id for r in kept] == ["2"]


def test_html_pairs_stop_at_shorter_list(spark):
    body = '"itemid":1 "shopid":7 "itemid":2 "shopid":8 "itemid":3'
    p = spark.createDataFrame([(1, "shopee", "search", "B", None, None, 403, T0, body)],
                              "payload_id long, platform string, kind string, brand string, "
                              "item_id string, product_name string, status int, "
                              "fetched_at timestamp_ntz, body string")
    rows = crawl.extract_shopee_html(p).collect()
    assert [(r.item_id, r.shop_id, r.product_name) for r in rows] == [
        ("1", "7", "B Product 1"), ("2", "8", "B Product 2")]


def test_missing_sources(spark, scratch):
    path = os.path.join(scratch, "shopee")
    spark.createDataFrame([("shopee", "b", 11, None, None, None, None, None, None, None, 5, "good",
                            "u", T0, D0)], SHOPEE_RAW).write.parquet(path)
    out = read_sources(spark, {"shopee": path, "lazada": os.path.join(scratch, "nothing")})
    assert out.count() == 1
    with pytest.raises(FileNotFoundError):
        read_sources(spark, {"shopee": os.path.join(scratch, "x"), "lazada": os.path.join(scratch, "y")})


def test_incremental_load_twice_adds_nothing(spark, sf001, scratch):
    from reviewlake.plans import loads

    store = ReviewStore(spark, os.path.join(scratch, "store"))
    store.commit({"staging": spark.read.parquet(os.path.join(sf001, "staged_reviews.parquet"))})
    sources = loads.raw_paths(sf001)
    first = loads.run_incremental_load(spark, sources, store, "2025-05-30").count()
    sizes = {t: store.read(t).count() for t in ("staging", "processed", "quarantine")}
    second = loads.run_incremental_load(spark, sources, store, "2025-05-30").count()
    assert first > 0 and second == 0
    assert {t: store.read(t).count() for t in sizes} == sizes
    assert store.read("quarantine").where(F.size("reject_reasons") == 0).count() == 0
    assert sinks.read_if_exists(spark, os.path.join(scratch, "absent")) is None


def test_archive_moves_rows_out_of_staging(spark, sf001, scratch):
    from reviewlake.plans import loads

    store = ReviewStore(spark, os.path.join(scratch, "store"))
    original = spark.read.parquet(os.path.join(sf001, "staged_reviews.parquet"))
    store.commit({"staging": original})
    archived = loads.run_archive(store, "2025-06-01").count()
    left = store.read("staging")
    assert archived > 0 and archived + left.count() == original.count()
    assert left.where(F.col("review_date") < F.lit("2025-05-02").cast("date")).count() == 0
    assert left.where(F.col("review_date").isNull()).count() == \
        original.where(F.col("review_date").isNull()).count()
    assert loads.held_reviews(store).exceptAll(original.select(*STAGING.fieldNames())).isEmpty()
    assert loads.held_reviews(store).count() == original.count()
    assert loads.run_archive(store, "2025-06-01").count() == 0


def test_price_spread_of_very_long_prices(spark):
    fact = spark.createDataFrame(
        [("k", "No", 5, "positive", price) for price in ("9" * 20, "9" * 20, "1" + "0" * 20, None, "free")],
        "product_key string, flash_sale string, rating int, sentiment_label string, price string")
    dim = spark.createDataFrame([("k", None)], "product_key string, brand string")
    row = insights.flash_sale_effect(fact, dim).first()
    assert row.review_count == 5 and row.avg_price == pytest.approx(1e20) and row.price_variance < 1e10


def test_fact_row_without_product_is_reported(spark):
    fact = spark.createDataFrame([("r1", "p1"), ("r2", "gone"), ("r3", None)], "review_key string, product_key string")
    dim = spark.createDataFrame([("p1",)], "product_key string")
    assert "gone" in str(checks.check_relationships(fact, dim).collect())
    assert checks.check_relationships(fact.where("review_key = 'r1'"), dim).isEmpty()
