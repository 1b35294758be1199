"""Partition layout helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Shuffle partitions for each partition that a scan has: whole rows take several times their stored size there.
SHUFFLED_PER_SCANNED = 8


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least ``partitions`` tasks (default: the
    cluster's parallelism) before heavy per-row work, when the input arrives
    in fewer (one large file, one row group). Large inputs already split into
    many partitions pass through without a shuffle."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def fan_out(df: DataFrame) -> DataFrame:
    """Deal rows over all tasks before costly work on each. Unlike :func:`spread` this always
    shuffles: it is for small rows behind a join or aggregate, which adaptive execution
    packs into few partitions by their size alone."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


@contextmanager
def sized_shuffles(df: DataFrame) -> Iterator[None]:
    """Shuffles of whole rows of ``df`` that are started inside get more partitions the larger
    ``df`` is, so that none of them outgrows a task; never fewer than the session sets."""
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), SHUFFLED_PER_SCANNED * df.rdd.getNumPartitions())))
    try:
        yield
    finally:
        conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back, so
    later jobs reuse it and a lost executor does not recompute its lineage."""
    return df.checkpoint(eager=True)


def running_before(
    df: DataFrame,
    group: str,
    order: list[str],
    block,
    value,
    how: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` over the rows of
    the same ``group`` that come earlier in ``order`` (NULL when none do).

    ``block`` is a column that never decreases along ``order`` (for example
    the first order column divided by a block size). The total is computed in
    two levels so no task holds a whole group: totals per block, a running
    total over the group's earlier blocks (one row per block), and a running
    total inside each block.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    agg = {"sum": F.sum, "max": F.max}[how]
    blocked = df.withColumn("_block", block).withColumn("_v", value)
    per_block = blocked.groupBy(group, "_block").agg(agg("_v").alias("_block_total"))
    earlier_blocks = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(group, "_block", agg("_block_total").over(earlier_blocks).alias("_before_block"))
    earlier_rows = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in_block", agg("_v").over(earlier_rows)).join(offsets, [group, "_block"])
    if how == "sum":
        both_missing = F.col("_before_block").isNull() & F.col("_in_block").isNull()
        combined = F.when(~both_missing, F.coalesce(F.col("_before_block"), F.lit(0)) + F.coalesce(F.col("_in_block"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_before_block"), F.col("_in_block"))
    return within.withColumn(name, combined).drop("_block", "_v", "_block_total", "_before_block", "_in_block")
