"""Dense 0-based numbering of rows in a total order, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import checkpointed


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_no``: the 0-based position of each row in a total order.

    A window without partitions would send every row to one task.  Instead
    the rows are range-partitioned and sorted (``orderBy``), each row gets
    ``monotonically_increasing_id`` (partition index in the upper bits, local
    position below), and each partition's offset is the number of rows in
    earlier partitions.  The offsets table has one row per partition, which
    bounds the broadcast.  The sorted rows are checkpointed first so the ids
    are fixed across the two uses.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ordered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns({"_part": F.shiftright("_mid", 33),
                                   "_local": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    ordered = checkpointed(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn("row_no", F.col("_offset") + F.col("_local")).drop(
        "_mid", "_part", "_local", "_offset")
