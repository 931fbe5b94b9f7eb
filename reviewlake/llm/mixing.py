"""Mixing sources to target weights, without sorting or shuffling the documents.

Every source gets a target number of words.  A source below its target is
repeated whole as often as it fits; the rest is covered by a subset picked by
hash.  The subset's hash threshold comes from histograms: words summed by
source and hash bucket show in which bucket the budget runs out, and only that
bucket's documents are summed again at a finer grain, until the threshold is
exact.  Thresholds are nested: a larger budget always keeps what a smaller one
took.  Choosing documents is then a filter against one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.numbering import number_rows
from reviewlake.session import checkpointed, saved

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
LEVELS, LEVEL_BITS = 4, 15


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size) rows.

    Sources in code-point order, null last, take ``weights`` in turn.  They
    share the total size by weight; no target exceeds ``max_repeats`` times
    its source's size, and what a capped source can't take is shared among the
    others by weight, until none is above its cap.
    """
    ranked = number_rows(sizes.withColumn("_none", F.col("source").isNull()), ["_none", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("row_no") % len(weights) + 1).cast("int"))
    ranked = checkpointed(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                        (F.col("source_size") * max_repeats).alias("cap")))
    level = -1.0
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, capped, free = 0.0, 0, ranked.agg(F.sum("weight")).first()[0]
    while free and share > level:
        level = share
        share = (total - capped) / free
        full = F.col("cap") <= F.lit(share) * F.col("weight")
        capped, free = ranked.agg(F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
    return ranked.select("source", "source_size",
                         F.least(F.col("cap").cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add whole repeats and the hash below which a document is taken once more.

    ``rows`` has source, size and hash (60 bits); at each level the budget left
    is looked up in a histogram of the one bucket that the level before found.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("repeats", whole.cast("long")).withColumns({
        "left": F.col("target") - F.col("repeats") * F.col("source_size"), "prefix": F.lit(0).cast("long")})
    plan = checkpointed(plan)
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        inside = rows.join(plan.select(F.col("source").alias("_source"), "prefix"),
                           F.col("source").eqNullSafe(F.col("_source"))
                           & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))).drop("_source")
        if level:
            rows = inside = checkpointed(inside.drop("prefix"))
        buckets = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        edge = (buckets.withColumn("before", before)
                .join(plan.select(F.col("source").alias("_source"), "left"),
                      F.col("source").eqNullSafe(F.col("_source")))
                .where(F.col("before") <= F.col("left"))
                .groupBy("_source").agg(F.max(F.struct("bucket", "before", "size")).alias("edge")))
        plan = checkpointed(plan.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "repeats",
            (F.col("left") - F.coalesce("edge.before", F.lit(0))).alias("left"),
            F.coalesce("edge.bucket", F.lit(0)).alias("prefix"), F.col("edge.size").alias("edge_size")))
    takes_edge = F.coalesce(F.col("left") * 2 > F.col("edge_size"), F.lit(False))
    return plan.select("source", "source_size", "target", "repeats",
                       (F.col("prefix") + takes_edge.cast("long")).alias("threshold"))


def mix(docs: DataFrame, weights: list[int], max_repeats: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every row of ``docs``.

    Uses doc_id, source and text; other columns are ignored.  ``copies`` is how
    often the mix contains the document and ``taken`` its words over all copies.

    - size is the number of words; a null or blank text has 0 and isn't taken.
    - A source's words taken differ from its target by half a document at most.
    - The choice depends only on doc_id, so reruns and other partitionings
      agree.  Rows that repeat a doc_id are taken or left together.
    - An empty table gives an empty result.
    """
    rows = checkpointed(_sized(docs, "doc_id"))
    return _with_copies(rows, _plan(rows, weights, max_repeats)).select(
        "doc_id", "size", "source_size", "target", "copies").withColumn("taken", F.col("copies") * F.col("size"))


def repeat_documents(docs: DataFrame, weights: list[int], max_repeats: int = 3) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` says, with the same columns.

    Each row finds its own number of copies from its source's plan, so rows
    that share a doc_id, or have none, don't multiply each other.
    """
    plan = _plan(checkpointed(_sized(docs)), weights, max_repeats)
    rows = _with_copies(_sized(docs, F.struct(*docs.columns).alias("row")), plan).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def _sized(docs: DataFrame, *columns: str | Column) -> DataFrame:
    return docs.select(*columns, "source", word_count("text").alias("size"),
                       F.shiftrightunsigned(F.xxhash64("doc_id"), 4).alias("hash"))


def _plan(rows: DataFrame, weights: list[int], max_repeats: int) -> DataFrame:
    """One row per source: its size and target, whole repeats and hash threshold."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(rows.where("size > 0").select("source", "size", "hash"),
                       source_targets(sizes, weights, max_repeats))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row's copies.  A written plan shows Spark its size, so the plan is what travels, not the rows."""
    plan = saved(plan.withColumnRenamed("source", "_source").coalesce(1))
    copies = F.when(F.col("size") > 0, F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("long"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.coalesce(copies, F.lit(0).cast("long")))
