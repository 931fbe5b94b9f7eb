"""Each operator of this package applied to a table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import exact_dedup, language, licenses, minhash, mixing, neighbours, packing, simhash, toxicity
from reviewlake.llm.repeats import remove_repeats
from reviewlake.session import spread, work_path
from reviewlake.sources.tables import read_table

MIX_WEIGHTS = [1, 2, 3]
FLAG_FROM = 0.3


def _fold(folds: int):
    """A fixed split of documents: the checksum of the id, written in digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes, weighted 1, 2, 3 in turn."""
    return mixing.mix(read_table(spark, folder, "documents"), MIX_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(spread(read_table(spark, folder, "documents")), tokenizer)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                      "doc_tokens")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and detected licenses of each document."""
    return licenses.license_report(licenses.scan_licenses(spread(read_table(spark, folder, "documents"))))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of identical texts, against a new digest index."""
    index = exact_dedup.DigestIndex(spark, work_path(spark, "digest-index"))
    return exact_dedup.dedup_batch(read_table(spark, folder, "documents"), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = _fold(4) == 2
    model = toxicity.fit_toxicity_model(spread(docs.where(~held_out)), labels.where(~held_out))
    return toxicity.score_toxicity(spread(docs), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"),
        "threshold", "flagged")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(spread(docs), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    return remove_repeats(spread(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most, linked transitively."""
    return simhash.near_duplicate_groups(spread(read_table(spark, folder, "documents"))).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_near_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    return minhash.near_duplicates(spread(read_table(spark, folder, "documents")), words_each=2)
