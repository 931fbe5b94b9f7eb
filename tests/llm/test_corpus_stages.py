"""Stages of corpus preparation on rows that repeat or have no id."""

from collections import Counter

import corpus_pipeline as corpus

COLUMNS = "doc_id long, text string, lang string, source string"
#: Made up for the tests: texts without any word in common.
RIVER, STONE, CLOUD, HORSE = ("\n".join(f"{w}{n} {w[::-1]}{n * 7}" for n in range(40))
                              for w in ("river", "stone", "cloud", "horse"))


def _counts(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_dedup_stages_keep_one_row_of_each_text(spark):
    rows = [(1, RIVER), (1, RIVER), (1, RIVER), (None, STONE), (None, STONE), (None, CLOUD), (2, HORSE), (None, HORSE)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], COLUMNS)
    once = Counter({(1, RIVER): 1, (None, STONE): 1, (None, CLOUD): 1, (2, HORSE): 1})
    assert _counts(corpus.drop_exact_copies(spark, docs, "")) == once
    assert _counts(corpus.drop_near_copies(spark, docs, "")) == once


def test_near_copies_without_id_leave_one_row(spark):
    rows = [(None, RIVER), (None, RIVER.upper()), (None, STONE)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], COLUMNS)
    assert sorted(r.text.lower() for r in corpus.drop_near_copies(spark, docs, "").collect()) == [RIVER, STONE]


def test_mixing_never_repeats_a_row_more_than_three_times(spark):
    rows = [(1, RIVER, "a")] * 4 + [(None, STONE, "b"), (None, CLOUD, "b")] + [(n, HORSE, "c") for n in range(5, 9)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, t, s in rows], COLUMNS)
    before, after = _counts(docs), _counts(corpus.mix_sources(spark, docs, ""))
    assert after and all(n <= 3 * before[row] for row, n in after.items())


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, RIVER), (None, STONE), (3, None), (4, "12 34 !!"), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], COLUMNS)
    assert _counts(corpus.keep_known_languages(spark, docs, "")) == Counter(rows[:2])


def test_missing_languages_are_read_from_the_text(spark):
    german, english = "der die und das nicht ist ein zu ", "the of and to in that is was "
    rows = [(n, (german if n % 2 else english) * 12, "de" if n % 2 else "en", "s") for n in range(80)]
    rows += [(100, german * 20, None, "s"), (101, english * 20, None, "s"), (102, german * 20, "kept", "s"), (103, "12", None, "s")]
    kept = corpus.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    assert {r.doc_id: r.lang for r in kept.where("doc_id >= 100").collect()} == {100: "de", 101: "en", 102: "kept"}


def test_every_stage_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_all_stages_pack_each_distinct_text(spark, tmp_path):
    rows = [(1, RIVER, "en", "a"), (2, RIVER, "en", "a"), (3, STONE, None, "b"), (4, None, "en", "b"), (5, CLOUD, "en", None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= {2, 3, 5} and pieces
    assert all(p.offset + p.length <= 2048 for p in pieces)


def test_mixing_sends_the_plan_to_the_documents(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(n, RIVER, "en", f"s{n % 3}") for n in range(30)], COLUMNS).write.parquet(path)
    mixed = corpus.mix_sources(spark, spark.read.parquet(path), "")
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "hashpartitioning" not in plan
