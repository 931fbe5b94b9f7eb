"""Held-out accuracy of the classifiers, and recall of the neighbour search."""

import math
import os
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm.language import fit_language_model, identify_languages
from reviewlake.llm.neighbours import nearest
from reviewlake.llm.toxicity import fit_toxicity_model, score_toxicity


def _documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_languages_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = _documents(spark, sf001)
    model = fit_language_model(docs.where("doc_id % 5 != 0"))
    told = identify_languages(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r.lang_pred for r in identify_languages(odd_docs, model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {3, 4, 5, 6}
    assert identify_languages(no_docs, model).count() == 0
    assert fit_language_model(no_docs) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, odd_docs, no_docs):
    # Made up for the test: mild insults mark the toxic documents.
    draw = np.random.default_rng(2)
    words, insults = [f"w{n}" for n in range(300)], ["silly", "clumsy", "daft"]
    rows = []
    for n in range(900):
        text = draw.choice(words, 60).tolist()
        if n % 3 == 0:
            text[int(draw.integers(60))] = str(draw.choice(insults))
        rows.append((n, " ".join(text), "en", int(n % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity_model(docs.drop("toxic"), docs.where("doc_id < 700").select("doc_id", "toxic"))
    right = [(r.score >= 0.3) == (r.doc_id % 3 == 0)
             for r in score_toxicity(docs.where("doc_id >= 700"), model).collect()]
    assert sum(right) / len(right) > 0.9
    scores = [r.score for r in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(no_docs, model).count() == 0
    assert fit_toxicity_model(docs, docs.where("toxic = 0")) is None


def _marked_documents(spark, n, length, languages):
    """Made up for the tests: every third document holds a mild insult."""
    draw = np.random.default_rng(3)
    rows = []
    for k in range(n):
        text = [f"w{w}" for w in draw.integers(0, 300, length)]
        if k % 3 == 0:
            text[int(draw.integers(length))] = str(draw.choice(["silly", "clumsy", "daft"]))
        rows.append((k, " ".join(text), f"l{k % languages}", int(k % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_toxicity_learnt_in_parts(spark):
    docs = _marked_documents(spark, 3000, 40, 2)
    model = fit_toxicity_model(docs.drop("toxic"), docs.where("doc_id < 2400").select("doc_id", "toxic"), words_each=16_000)
    right = [(r.score >= 0.3) == (r.doc_id % 3 == 0)
             for r in score_toxicity(docs.where("doc_id >= 2400"), model).collect()]
    assert sum(right) / len(right) > 0.9


def test_every_labelled_document_calibrates(spark):
    docs = _marked_documents(spark, 15_000, 3, 15_000)  # each has a language of its own
    model = fit_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"), epochs=1)
    held_back = [k for k in range(0, 15_000, 3) if crc32(b"calibrate%d" % k) % 5 == 0]
    assert model.thresholds.keys() == {None, *(f"l{k}" for k in held_back)}


def _brute_force(vectors, query, k):
    scores = sorted((-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_neighbours_against_all_rows(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=16).astype(np.float32).astype(float) for i in range(3000)}
    for i in range(100, 140):  # copies: ties go to the smaller id
        vectors[i] = vectors[0]
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [None] * 16), (5080, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + bad,
                                 "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    is_query = F.col("vec_id") % 20 == 0
    exact, found = {}, {}
    for r in sorted(nearest(rows, is_query, k=5, visit=1.0).collect(), key=lambda r: r["rank"]):
        exact.setdefault(r.query_id, []).append(r.vec_id)
    assert exact == {q: _brute_force(vectors, q, 5) for q in range(0, 3000, 20)}
    for r in nearest(rows, is_query, k=5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(found[q] & set(e)) for q, e in exact.items()) / (5 * len(exact)) >= 0.9
    assert nearest(rows.where("false"), is_query).count() == 0
