"""Near-identical review texts, linked by word-trigram Jaccard similarity.

Finding every pair with Jaccard >= t exactly, without comparing all pairs,
uses prefix filtering: order shingles globally from rarest to most common;
two sets with Jaccard >= t share at least one shingle among the first
``|s| - ceil(t * |s|) + 1`` shingles of each.  Candidate pairs therefore come
only from texts sharing a rare prefix shingle, a size filter drops pairs
whose sizes alone rule them out, and each candidate is verified exactly.
Linked texts are then grouped with the connected-components operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import squeeze_whitespace
from reviewlake.operators.graph import connected_components
from reviewlake.session import checkpointed, saved

MIN_WORDS = 5
THRESHOLD = 0.8


def normalized_texts(gated: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct normalised comments of at least ``min_words`` words, with row counts."""
    norm = squeeze_whitespace(F.col("comment"))
    texts = (gated.select(norm.alias("comment_norm"))
             .where(F.size(F.split("comment_norm", " ")) >= min_words)
             .groupBy("comment_norm").agg(F.count(F.lit(1)).alias("review_count")))
    return texts


def numbered(texts: DataFrame) -> DataFrame:
    """``texts`` written once with a ``text_id`` each, in no order.

    Numbering in text order would sort by whole texts, and a sort sends samples
    of its keys to the driver.
    """
    return saved(texts.withColumn("text_id", F.monotonically_increasing_id()))


def shingles(texts: DataFrame) -> DataFrame:
    """(text_id, shingle): the distinct consecutive word triples of each text.

    The triples come from zipping the word array with itself shifted by one
    and two, so the split runs a fixed number of times per text (a lambda
    that sliced the split text would redo the split for every word).
    """
    words = F.split("comment_norm", " ")
    n = F.size(words)
    zipped = F.arrays_zip(words.alias("w1"), F.slice(words, 2, n).alias("w2"),
                          F.slice(words, 3, n).alias("w3"))
    full = F.filter(zipped, lambda z: z["w3"].isNotNull())
    triples = F.transform(full, lambda z: F.concat_ws(" ", z["w1"], z["w2"], z["w3"]))
    return texts.select("text_id", F.explode(F.array_distinct(triples)).alias("shingle"))


def similar_pairs(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(src, dst) text ids of distinct texts with shingle-set Jaccard >= ``threshold``.

    The shingle table feeds three branches (frequencies, prefixes, sets), so
    it is checkpointed once instead of being re-derived from the texts.
    """
    sh = checkpointed(shingles(texts))
    freq = sh.groupBy("shingle").agg(F.count(F.lit(1)).alias("_df"))
    ranked = sh.join(freq, "shingle")
    # Per text the windows span its own shingles only (at most one per word).
    size = F.count(F.lit(1)).over(Window.partitionBy("text_id"))
    pos = F.row_number().over(Window.partitionBy("text_id").orderBy("_df", "shingle"))
    ranked = ranked.withColumn("_size", size).withColumn("_pos", pos)
    prefix_len = F.col("_size") - F.ceil(F.col("_size") * F.lit(threshold)) + 1
    prefix = ranked.where(F.col("_pos") <= prefix_len).select("shingle", "text_id", "_size")
    a = prefix.select("shingle", F.col("text_id").alias("a"), F.col("_size").alias("sa"))
    b = prefix.select("shingle", F.col("text_id").alias("b"), F.col("_size").alias("sb"))
    cand = (a.join(b, "shingle").where(F.col("a") < F.col("b"))
            .where((F.col("sa") >= F.col("sb") * F.lit(threshold))
                   & (F.col("sb") >= F.col("sa") * F.lit(threshold)))
            .select("a", "b").distinct())
    sets = sh.groupBy("text_id").agg(F.collect_set("shingle").alias("_set"))
    with_a = cand.join(sets.select(F.col("text_id").alias("a"), F.col("_set").alias("set_a")), "a")
    both = with_a.join(sets.select(F.col("text_id").alias("b"), F.col("_set").alias("set_b")), "b")
    inter = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - inter
    return both.where(inter >= F.lit(threshold) * union).select(F.col("a").alias("src"),
                                                                F.col("b").alias("dst"))


def near_duplicate_comment_groups(gated: DataFrame, threshold: float = THRESHOLD,
                                  min_words: int = MIN_WORDS) -> DataFrame:
    """Texts in groups of two or more linked near-duplicates.

    Texts are numbered first, so shuffles and component rounds move longs, not
    texts of up to thousands of words.  Only linked texts are then compared for
    the least of each group.
    """
    texts = numbered(normalized_texts(gated, min_words))
    pairs = similar_pairs(texts, threshold)
    linked = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    comp = connected_components(linked.distinct(), pairs)
    members = saved(comp.withColumnRenamed("node", "text_id").join(texts, "text_id"))
    groups = members.groupBy("component").agg(
        F.min("comment_norm").alias("group_id"), F.count(F.lit(1)).alias("group_texts")).where("group_texts >= 2")
    return members.join(groups, "component").select("comment_norm", "group_id", "group_texts", "review_count")
