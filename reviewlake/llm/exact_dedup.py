"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A new
batch is reduced to one row per digest, anti-joined with the index (the index
side needs no shuffle: it is bucketed on the join key), and its unseen digests
are appended.  Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import checkpointed
from reviewlake.sources.lake import read_if_exists


class DigestIndex:
    """Digests of every text seen so far, and the id of the document kept for each.

    ``path`` is a folder on storage that all executors share.  The index
    survives the session: opening the same path again finds it as it was.
    ``buckets`` counts when the index is created and is kept beside it; an
    index that is opened again has the number it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        layout = f"{path.rstrip('/')}-layout"
        made = read_if_exists(spark, layout)
        if made is None:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
        else:
            buckets = made.first()["buckets"]
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, index_keep_id BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, unseen: DataFrame) -> None:
        """Add (digest, index_keep_id) rows whose digests the index lacks, one file per bucket."""
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def dedup_batch(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add new texts to the index.

    Uses ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    digest (binary), keep_id, group_size and kept, one row per input row.

    - Texts are equal when identical; a null text equals an empty one.
    - Of equal texts in one batch the largest doc_id stays, unless an earlier
      batch brought the text: then that batch's document stays.
    - group_size counts the rows of this batch that have the text.
    - Rows that repeat both text and doc_id are one document listed twice and
      share one decision.  A null doc_id stays only if all its copies have none.
    - Running a batch again changes nothing and returns the same decisions.
    """
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)).alias("digest")))
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("batch_keep_id"),
                                        F.count(F.lit(1)).alias("group_size"))
    decided = checkpointed(groups.join(index.read().withColumn("known", F.lit(True)), "digest", "left"))
    index.append(decided.where(F.col("known").isNull())
                 .select("digest", F.col("batch_keep_id").alias("index_keep_id")))
    keep = F.when(F.col("known"), F.col("index_keep_id")).otherwise(F.col("batch_keep_id"))
    return rows.join(decided.select("digest", keep.alias("keep_id"), "group_size"), "digest").select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
