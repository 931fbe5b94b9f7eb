"""Streaming jobs: several micro-batches and a restart give the batch results."""

import os
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reviewlake.plans import ingest_sql, insights_sql, warehouse_sql
from reviewlake.schemas import LAZADA_RAW, SHOPEE_RAW, STAGING
from reviewlake.sources.raw import union_aligned
from reviewlake.sources.store import ReviewStore
from reviewlake.streaming import aggregates, arrival
from reviewlake.streaming.common import folder_stream
from tests.oracle import assert_same, duck


def _land_by_day(src_folder, name, out_root, parts_per_day=2):
    """Write one table's rows as files, landing day by landing day."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    root = os.path.join(out_root, name)
    os.makedirs(root)
    days = sorted(d for d in pc.unique(table["ingest_date"]).to_pylist() if d is not None)
    n = 0
    for d in days:
        day = table.filter(pc.equal(table["ingest_date"], d))
        step = max(1, -(-day.num_rows // parts_per_day))
        for start in range(0, day.num_rows, step):
            pq.write_table(day.slice(start, step), os.path.join(root, f"{n:05d}.parquet"),
                           coerce_timestamps="us")
            n += 1
    return root


def _land_in_chunks(src_folder, name, out_root, chunks=5):
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    root = os.path.join(out_root, name)
    os.makedirs(root)
    step = -(-table.num_rows // chunks)
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(root, f"{i:05d}.parquet"),
                       coerce_timestamps="us")
    return root


@pytest.fixture(scope="module")
def landed(data_root):
    out = tempfile.mkdtemp(prefix="reviewlake-landed-")
    src = os.path.join(data_root, "sf0.01")
    return {"src": src,
            "shopee": _land_by_day(src, "shopee_reviews_raw", out),
            "lazada": _land_by_day(src, "lazada_reviews_raw", out),
            "staged": _land_in_chunks(src, "staged_reviews", out)}


def test_run_counts_stream(spark, landed, scratch):
    def run():
        aligned = union_aligned(folder_stream(spark, landed["shopee"], SHOPEE_RAW, 7),
                                folder_stream(spark, landed["lazada"], LAZADA_RAW, 7))
        return aggregates.stream_run_counts(spark, aligned, f"{scratch}/state", f"{scratch}/ckpt")

    first = run()
    assert_same(first, duck(landed["src"]), ingest_sql.RUN_COUNTS_SQL)
    again = run()  # restart on the same checkpoint: nothing is repeated
    assert_same(again, duck(landed["src"]), ingest_sql.RUN_COUNTS_SQL)


def test_product_day_streams(spark, landed, scratch):
    staged = folder_stream(spark, landed["staged"], STAGING, 1)
    aggregates.product_day_state(spark, staged, f"{scratch}/state", f"{scratch}/ckpt")
    con = duck(landed["src"])
    assert_same(aggregates.daily_sentiment_from_state(spark, f"{scratch}/state"), con,
                warehouse_sql.MART_DAILY_SENTIMENT_SQL)
    assert_same(aggregates.counterfeit_alerts_from_state(spark, f"{scratch}/state"), con,
                insights_sql.COUNTERFEIT_ALERTS_SQL)


def _sequential_daily_keys(src):
    """Natural keys that one incremental load per landing day would append."""
    con = duck(src)
    daily = con.execute("WITH" + ingest_sql.ALIGNED_CTE + """,
        e AS (SELECT * REPLACE (trim(comment, ' ') AS comment) FROM aligned),
        r AS (SELECT *, row_number() OVER (
                PARTITION BY platform, ingest_date, item_id, trim(reviewer_name, ' '), review_time
                ORDER BY """ + ingest_sql.SURVIVOR_TIES + """) AS rn FROM e)
        SELECT platform, item_id, trim(reviewer_name, ' ') AS reviewer, review_time, ingest_date
        FROM r WHERE rn = 1 AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
          AND length(comment) > 3""").df()
    staged = con.execute("SELECT platform, item_id, trim(reviewer_name, ' ') AS reviewer, "
                         "review_time FROM staged_reviews").df()

    def key(r):
        return tuple(None if pd.isna(v) else v for v in
                     (r.platform, r.item_id, r.reviewer, r.review_time))

    loaded = {key(r) for r in staged.itertuples()}
    appended = []
    for _day, rows in sorted(daily.groupby("ingest_date"), key=lambda x: x[0]):
        new = [key(r) for r in rows.itertuples() if key(r) not in loaded]
        loaded.update(new)
        appended += new
    return appended


def test_ingest_on_arrival_equals_daily_loads(spark, landed, scratch):
    store = ReviewStore(spark, f"{scratch}/store")
    store.commit({"staging": spark.read.parquet(os.path.join(landed["src"], "staged_reviews.parquet"))})

    def run():
        return arrival.ingest_on_arrival(
            spark, folder_stream(spark, landed["shopee"], SHOPEE_RAW, 40),
            folder_stream(spark, landed["lazada"], LAZADA_RAW, 40), store, f"{scratch}/ckpt")

    out = run()
    got = [tuple(None if v is None else v for v in (r.platform, r.item_id,
                                                    None if r.reviewer_name is None else r.reviewer_name.strip(" "),
                                                    r.review_time))
           for r in out.collect()]
    want = _sequential_daily_keys(landed["src"])
    got_keys = sorted([(p, i, n, t.to_pydatetime() if hasattr(t, "to_pydatetime") else t)
                     for p, i, n, t in got], key=repr)
    want_keys = sorted([(p, None if i is None else int(i), n,
                       t.to_pydatetime() if hasattr(t, "to_pydatetime") else t) for p, i, n, t in want], key=repr)
    assert len(got_keys) == len(set(got_keys))
    assert got_keys == want_keys
    assert run().count() == len(got_keys)  # restart adds nothing
