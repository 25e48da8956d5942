"""Parquet tables kept in hash buckets of a key, so a merge rewrites only the
buckets it touches (dynamic partition overwrite) instead of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket_of(col: str, buckets: int) -> Column:
    """Stable bucket number of a key (null keys go to bucket 0)."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)), F.lit(0)).cast("int")


def stage(df: DataFrame, staging: str) -> None:
    """Write ``df`` whole to ``staging`` (replacing it), cutting its dependence on
    the table it was read from before that table is overwritten."""
    df.write.mode("overwrite").parquet(staging)


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Overwrite exactly the buckets present in ``staging`` at ``path``.

    Both this and :func:`stage` replace their targets, so repeating the pair
    after a failure gives the same table.
    """
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (spark.read.parquet(staging).write.mode("overwrite").partitionBy(BUCKET)
         .parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_buckets(df: DataFrame, path: str, staging: str) -> None:
    """Overwrite exactly the buckets present in ``df`` at ``path`` (``df`` may
    read ``path`` itself: it is staged first)."""
    stage(df, staging)
    publish(df.sparkSession, staging, path)
