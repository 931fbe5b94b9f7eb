"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as (spark, docs,
folder), and returns the documents it keeps, with the same columns; the last
one returns where each piece of each document lies in its training sequence.
Between stages the documents are written to the shared work folder, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import exact_dedup, language, mixing, packing, simhash
from reviewlake.session import checkpointed, work_path
from reviewlake.sources.tables import read_table

MIX_WEIGHTS = [1, 2, 3]


#: What tells rows apart: the id, null last, and the text's digest.  Rows alike in both are one document.
KEY_TYPE = "struct<no_id: boolean, id: bigint, digest: binary>"


def _key(digest: Column) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("id"),
                    digest.alias("digest")).cast(KEY_TYPE)


def _text_key() -> Column:
    return _key(F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)))


def _one_row_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each value of ``keys``' column ``key``, however often either lists it."""
    listed = checkpointed(keys.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
    kept = docs.withColumn("_key", _text_key()).join(listed, "_key")
    if not listed.where("_rows > 1").isEmpty():
        kept = kept.where("_rows = 1").unionByName(kept.where("_rows > 1").dropDuplicates(["_key"]))
    return kept.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text to tell a language from (null, or no letter).

    Documents that come without a language get the one that the model reads from their text.
    """
    return language.with_known_language(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts: the one with the largest id."""
    index = exact_dedup.DigestIndex(spark, work_path(spark, "digest-index"))
    kept = exact_dedup.dedup_batch(docs, index).where("kept")
    return _one_row_each(docs, kept.select(_key(F.col("digest")).alias("key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    keyed = docs.select(_text_key().alias("doc_id"), "text")
    groups = simhash.near_duplicate_groups(keyed, shingle_words=3, max_bits=2, id_type=KEY_TYPE)
    return _one_row_each(docs, groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words.

    Documents without a source form one of their own; those without words are
    left out, rows that repeat are mixed as separate documents, and no rows give none.
    """
    return mixing.repeat_documents(docs, MIX_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 2,048 tokens.

    A null text is an end mark alone, each row is packed for itself even if it
    repeats another, and no rows give no pieces.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(docs, tokenizer)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{n}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
