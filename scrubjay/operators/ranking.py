"""Top-n, n-th value and rank queries, plus ordered running totals.

Top-n and distinct top-n run as TakeOrderedAndProject: every task keeps its
own n best rows and only those reach the final merge, so nothing bigger than
n rows is ever gathered.  Running totals over an ordering (ROC curves, rank
sums) use a range-partitioned scan with per-partition offsets instead of a
window with no PARTITION BY, which Spark would run on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.session import cut_lineage


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (give a total order for repeatable output)."""
    return df.orderBy(*order).limit(n)


def nth_row(df: DataFrame, n: int, order: Sequence[Column],
            reverse: Sequence[Column]) -> DataFrame:
    """The row in position ``n`` of ``order`` (or the last one when fewer exist).

    ``reverse`` must be the exact reverse of ``order``.
    """
    return df.orderBy(*order).limit(n).orderBy(*reverse).limit(1)


def top_distinct(df: DataFrame, col: str, n: int, lowest: bool = False) -> DataFrame:
    """The ``n`` largest (or smallest) distinct values of ``col``; null is a value
    that sorts below every other.  Output is ordered descending, null last."""
    d = df.select(col).distinct()
    first = F.col(col).asc_nulls_first() if lowest else F.col(col).desc_nulls_last()
    return d.orderBy(first).limit(n).orderBy(F.col(col).desc_nulls_last())


def nth_distinct(df: DataFrame, col: str, n: int, alias: str | None = None) -> DataFrame:
    """One row: the n-th largest distinct non-null value (the smallest when fewer
    than n exist, null when none)."""
    top = (df.select(col).filter(F.col(col).isNotNull()).distinct()
           .orderBy(F.col(col).desc()).limit(n))
    return top.agg(F.min(col).alias(alias or col))


def rows_at_distinct_rank(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose ``col`` has dense rank ``n`` among distinct non-null values,
    largest first; empty when fewer than ``n`` distinct values exist.

    The n-th value comes from a distinct top-n (bounded by n rows) and is
    broadcast back as a single row.
    """
    top = (df.select(col).filter(F.col(col).isNotNull()).distinct()
           .orderBy(F.col(col).desc()).limit(n))
    nth = (top.agg(F.min(col).alias("__v"), F.count(F.lit(1)).alias("__c"))
           .filter(F.col("__c") == n).select("__v"))
    return df.join(F.broadcast(nth), df[col] == nth["__v"], "left_semi")


def max_below_max(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the largest value strictly below the maximum (null if none)."""
    top = df.select(F.max(col)).scalar()
    return df.filter(F.col(col) < top).agg(F.max(col).alias(alias or col))


def running_totals(df: DataFrame, groups: Sequence[str], order: str,
                   sums: Sequence[str], descending: bool = False,
                   num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<s>`` = sum of ``s`` over rows of the same group at or before each
    row in ``order`` (inclusive running totals).  ``order`` must be unique
    within a group (aggregate ties first).

    Plan: range-partition by (groups, order), number the partitions, take
    running totals within each (partition, group) and add the totals of all
    earlier partitions of that group.  The range-partitioned rows are
    checkpointed to the shared checkpoint folder, which also cuts lineage.  Work stays spread over all partitions
    however few groups there are; only a (partitions x groups) table of
    partition totals is combined.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ocol = F.col(order).desc() if descending else F.col(order).asc()
    part = "__part"
    # Checkpointed so both uses below see the same partition numbers: the range
    # bounds come from sampling, and two separately planned range shuffles may
    # draw different bounds.
    ranged = cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in groups], ocol)
                         .withColumn(part, F.spark_partition_id()))
    local = Window.partitionBy(part, *groups).orderBy(ocol).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(s).over(local).alias(f"__loc_{s}") for s in sums])
    totals = ranged.groupBy(part, *groups).agg(*[F.sum(s).alias(f"__tot_{s}") for s in sums])
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(part, *groups, *[
        F.coalesce(F.sum(f"__tot_{s}").over(before), F.lit(0)).alias(f"__off_{s}")
        for s in sums])
    joined = with_local.join(offsets, [part, *groups], "inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__loc_{s}") + F.col(f"__off_{s}")).alias(f"{prefix}{s}") for s in sums])
