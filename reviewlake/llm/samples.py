"""Bounded samples of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes are compared on this many steps.
STEPS = 1 << 40


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every non-null label, or all where there are fewer.

    Rows are chosen by the hash of ``key``, so reruns agree.  The labels' shares
    are broadcast: one row per class that the model will tell apart.
    """
    rows = rows.where(F.col(label).isNotNull())
    shares = rows.groupBy(F.col(label).alias("_label")).agg(
        (F.lit(float(per_label)) / F.count(F.lit(1)) * STEPS).alias("_upto"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS))
    return rows.join(F.broadcast(shares), F.col(label) == F.col("_label")).where(drawn < F.col("_upto")).drop("_label", "_upto")
