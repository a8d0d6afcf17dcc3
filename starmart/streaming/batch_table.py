"""Tables that a stream appends its micro-batches to, each batch exactly once.

The rows of a batch go to a folder of their own, which counts only once its row stands in the
small table of batches, written last, in one file. A load can stop at any point: a batch that
was not entered leaves rows that nobody reads, and one that was entered is not written again
when the stream replays it.

Other queries follow such a table by streaming its table of batches (:func:`follow`).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

#: ``rows`` is the folder that holds the rows of the batch.
_BATCHES = StructType().add("batch", LongType()).add("rows", StringType())


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def create(spark: SparkSession, path: str) -> None:
    """Declares the table, so that it can be followed before its first batch."""
    spark.createDataFrame([], _BATCHES).write.mode("ignore").parquet(f"{path}/batches")


def folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each batch that the table holds."""
    return {r["batch"]: r["rows"] for r in read_or_empty(spark, f"{path}/batches", _BATCHES).collect()}


def append(rows: DataFrame, batch_id: int, path: str) -> None:
    """Adds the rows of one micro-batch, unless the table holds that batch."""
    spark = rows.sparkSession
    if batch_id in folders(spark, path):
        return
    folder = f"rows-{batch_id}-{uuid.uuid4().hex[:10]}"
    rows.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(batch_id, folder)], _BATCHES).coalesce(1).write.mode("append").parquet(f"{path}/batches")


def read(spark: SparkSession, path: str, schema: StructType, only: list[str] | None = None) -> DataFrame:
    """The rows of all batches, or of those in the folders ``only``."""
    found = list(folders(spark, path).values()) if only is None else only
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in found])


def follow(spark: SparkSession, path: str, max_batches: int | None = None) -> DataFrame:
    """A stream of the batches added to the table; their ``rows`` are folders for :func:`read`."""
    reader = spark.readStream.schema(_BATCHES)
    if max_batches:
        reader = reader.option("maxFilesPerTrigger", max_batches)
    return reader.parquet(f"{path}/batches")
