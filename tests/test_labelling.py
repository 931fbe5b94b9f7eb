"""Labelling jobs: batches, reply parsing, remote labelling and the classifier."""

import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlake.operators import sentiment
from reviewlake.plans import ingest_sql, insights, labelling
from reviewlake.plans.context import Tables
from tests.oracle import duck


def _ts_text(t):
    if t is None or pd.isna(t):
        return None
    s = t.strftime("%Y-%m-%d %H:%M:%S")
    frac = f"{t.microsecond:06d}".rstrip("0")
    return s + ("." + frac if frac else "")


def _fingerprint(r):
    parts = [r["platform"], None if pd.isna(r["item_id"]) else str(int(r["item_id"])),
             r["reviewer_name"], _ts_text(r["review_time"])]
    return hashlib.md5("".join(p for p in parts if p is not None).encode()).hexdigest()


def _nulls_first(v):
    return (0, "") if v is None or (not isinstance(v, str) and pd.isna(v)) else (1, v)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_label_batches_match_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    gated = duck(folder).execute("WITH" + ingest_sql.GATED_CTE + " SELECT * FROM gated").df()
    gated["fp"] = gated.apply(_fingerprint, axis=1)
    recs = gated.to_dict("records")
    recs.sort(key=lambda r: (r["fp"], _nulls_first(r["platform"]), _nulls_first(r["item_id"]),
                             _nulls_first(r["reviewer_name"]), _nulls_first(r["review_time"])))
    want = []
    for b in range(0, len(recs), 50):
        chunk = recs[b:b + 50]
        lines = [f"{i + 1}. {r['comment'] if r['comment'] is not None else ''}"
                 for i, r in enumerate(chunk)]
        want.append((b // 50, len(chunk), [r["fp"] for r in chunk], "\n".join(lines)))
    got = [(r.batch_no, r.review_count, list(r.review_fingerprints), r.numbered_list)
           for r in labelling.build_label_batches(spark, folder).orderBy("batch_no").collect()]
    assert got == want


def test_batches_sent_to_a_model_come_back_as_labels(spark):
    batches = spark.createDataFrame([(0, ["k1", "k2"], "1. great\n2. awful")],
                                    "batch_no int, review_fingerprints array<string>, numbered_list string")
    replies = sentiment.send_label_batches(
        batches, lambda prompt: "positive\nnegative" if prompt.endswith("2. awful") else None)
    got = {r.review_key: r.sentiment_label for r in sentiment.parse_label_responses(replies).collect()}
    assert got == {"k1": "positive", "k2": "negative"}


def test_reply_edge_cases(spark):
    rows = [("b1", ["k1", "k2", "k3"], "1. Positive\n\n2. NEGATIVE"),
            ("b2", ["k4"], "not positive\nnegative"),
            ("b3", ["k5", "k6"], None)]
    df = spark.createDataFrame(rows, "batch_id string, review_keys array<string>, response string")
    got = {(r.batch_id, r.review_key): r.sentiment_label
           for r in sentiment.parse_label_responses(df).collect()}
    assert got == {("b1", "k1"): "positive", ("b1", "k2"): "negative", ("b1", "k3"): "neutral",
                   ("b2", "k4"): "positive", ("b3", "k5"): "neutral", ("b3", "k6"): "neutral"}


def test_remote_labelling_paths(spark, sf001):
    keys = ["platform", "item_id", "reviewer_name", "review_time"]
    lexicon = insights.label_sentiment_lexicon(spark, sf001)
    remote = labelling.label_sentiment_remote(spark, sf001)
    assert remote.count() == lexicon.count()
    cond = None
    for c in keys + ["sentiment_label", "sentiment_score"]:
        e = remote[c].eqNullSafe(lexicon[c])
        cond = e if cond is None else cond & e
    assert remote.join(lexicon, cond, "left_anti").count() == 0

    gated = Tables(spark, sf001).gated

    def failing(_comments):
        raise RuntimeError("service unavailable")

    def short(comments):
        return ["positive"] * (len(comments) // 2)

    out = sentiment.label_sentiment_remote(gated, failing, min_interval_s=0)
    assert out.where(F.col("sentiment_label") != "neutral").count() == 0
    assert out.count() == gated.count()
    none = sentiment.label_sentiment_remote(gated, None)
    assert none.where(F.col("sentiment_label") != "neutral").count() == 0
    padded = sentiment.label_sentiment_remote(gated.limit(50).repartition(1), short, min_interval_s=0)
    labels = [r.sentiment_label for r in padded.collect()]
    assert labels.count("positive") == 25 and labels.count("neutral") == 25


def test_classifier_laws(spark, sf001):
    from reviewlake.operators import classifier

    rows = classifier.labelled_rows(Tables(spark, sf001).staged)
    train, held = classifier.split_held_out(rows)
    model = classifier.train(train)
    acc = classifier.accuracy_vs_lexicon(classifier.predict(model, held)).first()
    assert acc.model_accuracy >= acc.lexicon_accuracy - 0.02

    pred = labelling.predict_sentiment(spark, sf001)
    gated = Tables(spark, sf001).gated
    keys = ["platform", "item_id", "reviewer_name", "review_time"]
    g = gated.select(*[F.col(k).alias(f"g_{k}") for k in keys], "comment")
    cond = None
    for k in keys:
        e = pred[k].eqNullSafe(g[f"g_{k}"])
        cond = e if cond is None else cond & e
    joined = pred.join(g, cond)
    assert joined.count() == gated.count() == pred.count()
    assert pred.where(F.col("sentiment_label").isNull()).count() == 0
    agree = joined.select((F.col("sentiment_label") == sentiment.lexicon_label(F.col("comment")))
                          .cast("double").alias("a")).agg(F.avg("a")).first()[0]
    assert agree >= 0.8
    per_comment = joined.groupBy("comment").agg(F.countDistinct("sentiment_label").alias("n"))
    assert per_comment.where("n > 1").count() == 0


def test_attach_labels_by_key(spark, scratch):
    import datetime as dt

    from reviewlake.sources.store import MONTH, ReviewStore, month_of, read_existing_keys

    t = dt.datetime(2025, 5, 1, 9, 30)
    rows = spark.createDataFrame(
        [("shopee", 1, "a", t, "great"), ("shopee", 1, None, t, "fine"), ("lazada", 2, "b", None, "meh")],
        "platform string, item_id long, reviewer_name string, review_time timestamp_ntz, comment string")
    labels = spark.createDataFrame(
        [("shopee", 1, None, t, "negative", -1.0), ("shopee", 1, "a", t, "positive", 1.0)],
        "platform string, item_id long, reviewer_name string, review_time timestamp_ntz, "
        "sentiment_label string, sentiment_score double")
    got = {r.comment: (r.sentiment_label, r.sentiment_score)
           for r in sentiment.attach_labels(rows, labels).collect()}
    assert got == {"great": ("positive", 1.0), "fine": ("negative", -1.0), "meh": ("neutral", 0.0)}

    store = ReviewStore(spark, os.path.join(scratch, "store"))
    store.commit({"staging": rows.unionByName(rows).withColumn("reviewer_name", F.concat_ws("", "reviewer_name", F.lit(" ")))})
    months = rows.select(month_of().alias(MONTH)).distinct()
    assert read_existing_keys(store.read("staging"), months).count() == 3
    assert store.read("archive") is None


def test_remote_calls_respect_the_rate_budget(spark):
    import datetime as dt
    import time

    # Made-up reviews for the test.
    rows = [("shopee", i, f"user{i}", dt.datetime(2025, 5, 1), f"good product {i}") for i in range(120)]
    df = spark.createDataFrame(rows, "platform string, item_id long, reviewer_name string, "
                                     "review_time timestamp_ntz, comment string").repartition(1)
    calls = spark.sparkContext.accumulator(0)

    def classify(comments):
        calls.add(1)
        return sentiment.keyword_classifier(comments)

    start = time.monotonic()
    out = sentiment.label_sentiment_remote(df, classify, batch_size=50, min_interval_s=0.3,
                                           concurrent_tasks=1).collect()
    elapsed = time.monotonic() - start
    assert len(out) == 120 and calls.value == 3
    assert elapsed >= 0.6  # three calls in one task: at least two pauses


def test_training_rows_are_dealt_out_by_their_number(spark):
    """One file split holds more rows than one task should keep as features."""
    from reviewlake.operators import classifier

    rows = spark.range(500).selectExpr("concat('good ', id) AS comment", "'positive' AS sentiment_label").coalesce(1)
    tasks = classifier.dealt_out(rows, rows_each=10).rdd.glom().map(len).collect()
    assert sum(tasks) == 500 and len(tasks) >= 50 and max(tasks) <= 20


def test_comment_features_are_the_hashed_words_and_ngrams(spark):
    """Hashing a batch of comments at once finds what hashing each token as a string does."""
    from pyspark.ml.feature import HashingTF

    from reviewlake.operators import classifier

    # Made-up comments for the test.
    comments = ["Hàng GIẢ, hàng giả!!", "ok", "", None, "...", "\t đẹp\n quá  w: 5*", "x" * 70 + " bad", "好评 很好", "end "] * 40
    tokens = []
    for text in ((c or "").lower() for c in comments):
        padded = f" {text} "
        words = "".join(c if c.isalnum() else " " for c in text).split()
        tokens.append([f"w:{w}" for w in words] + [padded[k:k + n] for n in (3, 4) for k in range(len(padded) - n + 1)])
    rows = spark.createDataFrame(list(zip(range(len(comments)), comments, tokens)), "id int, comment string, tokens array<string>")
    expected = HashingTF(inputCol="tokens", outputCol="expected", numFeatures=classifier.NUM_FEATURES, binary=True)
    got = expected.transform(rows).coalesce(1).select(
        "id", "expected", classifier.comment_features(F.col("comment")).alias("features")).collect()
    assert len(got) == len(comments)
    assert all(r.features == r.expected for r in got)
    one = spark.createDataFrame([("đẹp 😍",), ("😍",), ("",), ("😍 ok",)], "comment string").select(
        classifier.comment_features(F.col("comment")).alias("features")).collect()
    assert [len(r.features.indices) for r in one] == [1 + 5 + 4, 1, 0, 1 + 4 + 3 + 2]
