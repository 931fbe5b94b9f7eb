"""Read the project's tables from a folder of Parquet files.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
files).  Known tables are read with their declared schema, so no footer is
sampled for inference and column types never drift between runs.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
