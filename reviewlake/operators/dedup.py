"""Skip reviews that are already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _keys(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        F.col("platform").alias(f"{prefix}platform"), F.col("item_id").alias(f"{prefix}item_id"),
        F.trim(F.col("reviewer_name")).alias(f"{prefix}reviewer"),
        F.col("review_time").alias(f"{prefix}review_time"))


def loaded_keys(existing: DataFrame) -> DataFrame:
    """Distinct natural keys of loaded rows, reviewer trimmed.

    Staging can hold the same review many times (rows with a null reviewer
    were reloaded on every run); reducing to distinct keys first (a partial
    aggregation) keeps the anti-join's build side one row per review.
    """
    return _keys(existing, "_k_").distinct()


def dedup_against_existing(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Incoming rows whose natural key is not yet loaded.

    Keys compare null-safely (``<=>``), which Spark plans as a hash-keyed join,
    never a pairwise comparison.  Adaptive execution broadcasts the keys only
    after measuring them.  No target table counts as empty.
    """
    if existing is None:
        return incoming
    held = loaded_keys(existing)
    inc = incoming.withColumn("_i_reviewer", F.trim(F.col("reviewer_name")))
    cond = (inc["platform"].eqNullSafe(held["_k_platform"])
            & inc["item_id"].eqNullSafe(held["_k_item_id"])
            & inc["_i_reviewer"].eqNullSafe(held["_k_reviewer"])
            & inc["review_time"].eqNullSafe(held["_k_review_time"]))
    return inc.join(held, cond, "left_anti").drop("_i_reviewer")
