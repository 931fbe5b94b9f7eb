"""Brands on both marketplaces, against a plain count over the same rows."""

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reviewlake.plans import crawl, market
from reviewlake.plans.context import Tables


def _pct(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_brand_market_pulse(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    t = Tables(spark, folder)
    payloads = {p.payload_id: p for p in t.read("fetched_payloads").drop("body").collect()}
    named = [(p.platform, int(p.item_id), p.fetched_at, p.brand) for p in payloads.values()
             if p.kind == "reviews" and (p.item_id or "").strip().isdigit()]
    for hit in crawl.extract_lazada_products(spark, folder).collect():
        p = payloads[hit.payload_id]
        named.append(("lazada", int(hit.item_id), p.fetched_at, p.brand))
    found = {}
    for platform, item, at, brand in sorted(named, key=lambda n: n[3], reverse=True):
        if (platform, item) not in found or at >= found[platform, item][0]:
            found[platform, item] = at, brand
    brand_of = {d.product_key: d.brand if d.brand is not None else found.get((d.platform, d.item_id), (0, None))[1]
                for d in t.dim.collect()}
    count, every = Counter(), Counter()
    for f in t.fact.select("product_key", "platform", "sentiment_label").collect():
        if f.product_key in brand_of:
            count[brand_of[f.product_key], f.platform, f.sentiment_label] += 1
            count[brand_of[f.product_key], f.platform, "all"] += 1
            every[f.platform] += 1
    got = {r.brand: tuple(r)[1:] for r in market.brand_market_pulse(spark, folder).collect()}
    assert got == {b: tuple(v for p in ("shopee", "lazada") for n in [count[b, p, "all"]] for v in (
        n, _pct(n, every[p]), _pct(count[b, p, "positive"], n), _pct(count[b, p, "negative"], n)))
        for b in {key[0] for key in count}}
