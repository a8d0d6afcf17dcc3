"""Session settings that the jobs adapt to their input."""

from __future__ import annotations

from starmart.session import size_shuffles

COUNT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_shuffles_grow_with_the_input(spark):
    """More rows get more partitions, not larger ones; small inputs change nothing."""
    session = spark.newSession()
    size_shuffles(session, 1_000)
    assert session.conf.get(COUNT, None) is None
    size_shuffles(session, 500_000_000)
    assert session.conf.get(COUNT) == "2000"
    size_shuffles(session, 5_000_000)
    assert session.conf.get(COUNT) == "2000"


def test_own_partition_size_is_kept(spark):
    session = spark.newSession()
    session.conf.set(SIZE, "8m")
    size_shuffles(session, 500_000_000)
    assert session.conf.get(SIZE) == "8m"
