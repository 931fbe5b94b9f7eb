"""The review store: changes show at once or not at all, and loads, archive and streams agree on what is held."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.sentiment import label_sentiment_lexicon
from reviewlake.plans import loads, streams, warehouse_sql
from reviewlake.plans.ingest_sql import QUARANTINE_ROWS_SQL, RUN_COUNTS_SQL
from reviewlake.schemas import LAZADA_RAW, SHOPEE_RAW, STAGING
from reviewlake.session import checkpoint_root
from reviewlake.sources.raw import union_aligned
from reviewlake.sources.store import MONTH, ReviewStore, not_held
from reviewlake.streaming.arrival import ingest_on_arrival, load_batch
from reviewlake.streaming.common import folder_stream
from tests.oracle import assert_same, duck

T0 = dt.datetime(2025, 5, 1, 9)
DAY = dt.date(2025, 5, 2)


def raw(spark, *rows):
    """Shopee landings made up for the test: (item, likes, comment, landing day)."""
    return spark.createDataFrame(
        [("shopee", "B", item, "name", None, likes, None, None, None, "No", 5, comment, "ann", T0, day)
         for item, likes, comment, day in rows], SHOPEE_RAW)


@pytest.fixture()
def store(spark, scratch):
    return ReviewStore(spark, os.path.join(scratch, "store"))


def test_interrupted_change_leaves_the_store_as_it_was(spark, store, sf001, monkeypatch):
    staged = spark.read.parquet(os.path.join(sf001, "staged_reviews.parquet"))
    store.commit({"staging": staged})
    write = ReviewStore._write

    def stop_at_archive(self, table, *args):
        if table == "archive":
            raise OSError("stopped")
        return write(self, table, *args)

    monkeypatch.setattr(ReviewStore, "_write", stop_at_archive)
    with pytest.raises(OSError):
        loads.run_archive(store, "2025-06-01")
    again = ReviewStore(spark, store.root)
    assert again.read("staging").count() == staged.count() and again.read("archive") is None
    monkeypatch.undo()
    moved = loads.run_archive(again, "2025-06-01").count()
    assert moved == again.read("archive").count() == staged.count() - again.read("staging").count() > 0


def test_only_touched_months_are_read(spark, store, sf001):
    store.commit({"staging": spark.read.parquet(os.path.join(sf001, "staged_reviews.parquet"))})
    new = store.read("staging").where(F.col(MONTH) == "2025-05").drop(MONTH)
    plan = not_held(new, store.read("staging"))._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_columns_of_earlier_parts_stay(spark, store):
    one = spark.createDataFrame([(T0, "x")], "review_time timestamp_ntz, extra string")
    store.commit({"processed": one})
    store.commit({"processed": one.select("review_time", F.lit(7).alias("other"))})
    assert {(r.extra, r.other) for r in store.read("processed").collect()} == {("x", None), (None, 7)}


def test_split_day_gives_the_best_copy(spark, store, scratch):
    """The better copy of a review arrives in a later piece of its landing day."""
    shopee, lazada = os.path.join(scratch, "shopee"), os.path.join(scratch, "lazada")
    spark.createDataFrame([], LAZADA_RAW).write.parquet(lazada)

    def arrive(*rows):
        raw(spark, *rows).coalesce(1).write.mode("append").parquet(shopee)
        found = ingest_on_arrival(spark, folder_stream(spark, shopee, SHOPEE_RAW), folder_stream(spark, lazada, LAZADA_RAW),
                                  store, os.path.join(scratch, "progress"))
        return sorted((r.item_id, r.total_like, r.comment) for r in found.collect())

    assert arrive((1, 3, "first copy", DAY), (2, 1, "other", DAY)) == [(1, 3, "first copy"), (2, 1, "other")]
    assert arrive((1, 9, "better copy", DAY)) == [(1, 9, "better copy"), (2, 1, "other")]
    later = arrive((1, 50, "next day", DAY + dt.timedelta(1)), (3, 0, "late one", DAY + dt.timedelta(1)))
    assert later == [(1, 9, "better copy"), (2, 1, "other"), (3, 0, "late one")]
    assert store.read("staging").count() == 3


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The same tables, each a folder of files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("shopee_reviews_raw", "lazada_reviews_raw", "staged_reviews"):
        spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")).repartition(3).write.parquet(
            f"{out}/{name}.parquet")
    return out


def test_streams_read_tables_that_are_folders(spark, folders, sf001):
    assert_same(streams.stream_run_counts(spark, folders), duck(sf001), RUN_COUNTS_SQL)


def test_stream_over_an_empty_table(spark, scratch):
    spark.createDataFrame([], STAGING).write.parquet(f"{scratch}/staged_reviews.parquet")
    assert streams.stream_daily_sentiment(spark, scratch).collect() == []


def test_daily_refresh_equals_the_summary_of_all_reviews(spark, data_root):
    """Archiving changes no figure, and neither does running the whole again."""
    folder = os.path.join(data_root, "odd")
    store = loads.new_store(spark, folder)
    con = duck(folder)
    for _ in range(2):
        found = loads.daily_refresh(spark, folder, store=store)
        con.register("added", store.read("processed").select(*STAGING.fieldNames()).toArrow())
        every = "(SELECT * FROM staged_reviews UNION ALL BY NAME SELECT * FROM added)"
        assert_same(found, con, warehouse_sql.MART_PRODUCT_SUMMARY_SQL.replace("staged_reviews", every))


def test_quarantine_after_replays(spark, sf001):
    assert_same(loads.quarantine_table_contents(spark, sf001), duck(sf001), QUARANTINE_ROWS_SQL)


def test_repair_keeps_valid_rows_once_and_can_run_again(spark, store):
    """Staging rows made up for the test, dirty in one way each."""
    def row(item, likes, comment, score, label, rating=5):
        return ("shopee", "B", item, "name", None, likes, None, None, None, "No", rating, comment, "ann", T0, score, label,
                None, None)

    store.commit({"staging": spark.createDataFrame([
        row(1, 1, " good cream ", 0.5, " Positive "), row(1, 9, "good cream", 0.5, "positive"), row(2, 1, "bad smell", None, "?"),
        row(3, 1, "plain text", 0.3, None), row(None, 1, "good cream", 1.0, "positive"), row(4, 1, "ok ", 1.0, "positive"),
        row(5, 1, "good cream", 1.0, "positive", 6)], STAGING)})
    fixed = {(r.item_id, r.total_like, r.comment, r.sentiment_label, r.sentiment_score, r.year_month)
             for r in loads.run_repair(store).collect()}
    assert fixed == {(1, 9, "good cream", "positive", 0.5, "2025-05"), (2, 1, "bad smell", "negative", -1.0, "2025-05"),
                     (3, 1, "plain text", "neutral", 0.0, "2025-05")}
    rejected = store.read("quarantine")
    assert {tuple(r.reject_reasons) for r in rejected.collect()} == {("null_item_id",), ("short_comment",), ("bad_rating",)}
    before = sorted(map(str, store.read("staging").collect()))
    loads.run_repair(store)
    assert sorted(map(str, store.read("staging").collect())) == before and store.read("quarantine").count() == 3


def _label_and_note(plans):
    def label(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return label_sentiment_lexicon(df)
    return label


def test_full_load_cleans_rows_once(spark, store, sf001):
    """Passing and rejected rows come from one cleaned table, not from a deduplication each."""
    plans = []
    loads.run_full_load(spark, loads.raw_paths(sf001), store, _label_and_note(plans))
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_replay_judges_rows_once(spark, store, sf001):
    """A load compares, deduplicates and judges in one step, before labelling."""
    plans, sources = [], loads.raw_paths(sf001)
    loads.run_full_load(spark, sources, store)
    loads.run_incremental_load(spark, sources, store, None, _label_and_note(plans))
    assert len(plans) == 1 and "Exchange" not in plans[0] and "Join" not in plans[0]


def test_arriving_rows_are_not_copied_before_they_are_judged(spark, store):
    work = f"{checkpoint_root(spark)}/reviewlake".removeprefix("file:")
    before = set(os.listdir(work)) if os.path.exists(work) else set()
    batch = union_aligned(raw(spark, *((1, likes, "good cream", DAY) for likes in range(5))), spark.createDataFrame([], LAZADA_RAW))
    load_batch(store, "progress")(batch, 0)
    assert [r.total_like for r in store.read("staging").collect()] == [4]
    written = [spark.read.parquet(f"{work}/{name}").count() for name in set(os.listdir(work)) - before]
    assert written and max(written) == 1


def test_archiving_writes_rows_only_to_the_store(spark, store, sf001):
    store.commit({"staging": spark.read.parquet(os.path.join(sf001, "staged_reviews.parquet"))})
    files = loads.run_archive(store, "2025-06-01").inputFiles()
    assert files and all("/staging/" in f for f in files)
