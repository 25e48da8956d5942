"""Pairs of rows that share a very common value: complete, and spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from scrubjay.operators import relational


def tasks_with_rows(pairs):
    return pairs.select(F.spark_partition_id()).distinct().count()


def test_partners_of_a_common_salary(spark):
    n = 1200
    workers = spark.range(n).select(F.col("id").alias("worker_id"), F.floor(F.col("id") / n).alias("salary")).coalesce(1)
    pairs = relational.pairs_with_equal(workers, "salary", "worker_id", ["worker_id", "salary"])
    found = pairs.groupBy("worker_id").agg(F.count("*"), F.sum("partner_id")).collect()
    assert {tuple(r) for r in found} == {(i, n - 1, n * (n - 1) // 2 - i) for i in range(n)}
    assert tasks_with_rows(pairs) > 1
