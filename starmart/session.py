"""Session helpers: recommended settings and the shared work folder.

Loads materialise batches, write staging snapshots and keep streaming progress in a
folder that every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session without one gets a fresh temporary
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured sizes, splits
# skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, shuffle_partitions: int | None = None):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A local session without one gets a fresh temporary folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on shared storage for the loads"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder (created by the first write)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class StoredCopy:
    """Rows written once to the shared folder and read back.

    Everything that reads ``rows`` sees the same rows, and what it took to make them runs
    once. ``remove`` deletes the copy when nothing needs it any more.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self._path = scratch_path(self._spark, purpose)
        df.write.mode("error").parquet(self._path)
        self.rows = self._spark.read.parquet(self._path)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


#: Input rows for one shuffle partition, about, and what one task then reads at most, in bytes.
PARTITION_ROWS, PARTITION_BYTES = 250_000, 16 << 20


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Lets the session's adaptive queries shuffle ``rows`` input rows in parts that fit a task's memory.

    With a fixed number of partitions, tasks grow with the input until their sorts and hash
    tables spill. The number given here is where adaptive execution starts from, and it joins
    small partitions again, so later queries over less data lose nothing. It is never lowered,
    and a size that the session sets itself is kept.
    """
    count, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    needed = rows // PARTITION_ROWS
    if needed > int(spark.conf.get(count, None) or shuffle_partitions(spark)):
        spark.conf.set(count, str(needed))
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, str(PARTITION_BYTES))


def planned_partitions(spark: SparkSession) -> int:
    """Partitions that adaptive queries start from, for steps whose tasks must not be joined again."""
    sized = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return max(int(sized or 0), shuffle_partitions(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
