"""Reading the eight raw order-entry feeds.

Each feed is read with its declared schema, never inferred, from a Parquet file or
folder named after the table, or from a catalog table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import size_shuffles
from ..specs import LOAD_LOG_SCHEMAS, SOURCE_SCHEMAS, SOURCES

#: Feeds with a row per order line, the largest ones; the number of their rows comes from file footers.
LINE_FEEDS = ("order_details", "line_loads")


def source_schema(name: str) -> StructType:
    return StructType.fromDDL((SOURCE_SCHEMAS | LOAD_LOG_SCHEMAS)[name])


def conform_source(df: DataFrame, name: str) -> DataFrame:
    """Projects a raw frame onto the declared source columns and types."""
    schema = source_schema(name)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads ``{source_dir}/{name}.parquet`` (a file or a folder of files).

    Reading order lines also sizes the session's shuffles for them.
    """
    rows = spark.read.schema(source_schema(name)).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if name in LINE_FEEDS:
        size_shuffles(spark, rows.count())
    return rows


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All eight feeds of a folder, keyed by table name. Reading is lazy."""
    return {name: read_source(spark, source_dir, name) for name in SOURCES}


def read_load_logs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The two logs of when headers and lines were loaded, keyed by table name."""
    return {name: read_source(spark, source_dir, name) for name in LOAD_LOG_SCHEMAS}


def scan_source(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Every row and column of the catalog table ``db.name``."""
    return spark.table(f"{db}.{name}")
