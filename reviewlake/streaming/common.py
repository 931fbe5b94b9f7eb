"""Shared pieces of the streaming jobs.

Stateful work uses Spark's own state store: a streaming ``groupBy().agg()``
in ``update`` mode emits, per micro-batch, the new totals of every key it
touched.  ``write_epoch`` stores those rows under ``epoch=<batch id>`` with
overwrite, so a micro-batch replayed after a failure rewrites its own folder
instead of adding rows.  ``latest_per_key`` reads the sink back, keeping each
key's row from its latest epoch -- the current totals.

Progress (offsets and state) lives in the query's checkpoint folder, so a
restarted query resumes after the last committed file without repeating or
skipping one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.sources.lake import read_if_exists


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of files, as a stream of appended rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make it a pattern: a stream takes a single file only by pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def folder_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing under ``path`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def write_epoch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
    return write


def maintain(updates: DataFrame, path: str, checkpoint: str) -> None:
    """Write every update of a running aggregation under ``path``, as far as data is available.

    A first, empty epoch gives the state its columns before any row arrives.
    """
    spark = updates.sparkSession
    if read_if_exists(spark, path) is None:
        write_epoch(path)(spark.createDataFrame([], updates.schema), -1)
    run_available(updates.writeStream.outputMode("update").foreachBatch(write_epoch(path)), checkpoint)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from its latest epoch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    best = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in values])).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restart-safe)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
