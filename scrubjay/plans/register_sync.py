"""Keeping a copy of the staff register: full copies, change lists and upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scrubjay.operators.merge import row_changes, upsert
from scrubjay.session import run_folder
from scrubjay.sources import buckets as bk
from scrubjay.sources import sinks
from scrubjay.sources.tables import read_table

WORKER_COLUMNS = ["worker_id", "first_name", "last_name", "salary", "joining_date", "department"]
REGISTER_BUCKETS = 16


def clone_worker_table(spark: SparkSession, base_dir: str,
                       name: str = "worker_copy") -> DataFrame:
    """Copy worker to the named table ``name`` (same schema, same rows) and return
    the copy; a re-run replaces the copy instead of appending to it."""
    path = os.path.join(run_folder(spark, "tables"), name)
    return sinks.save_named_table(read_table(spark, base_dir, "worker"), name, path)


def worker_clone_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per worker_id how worker (new) and worker_clone (old) differ."""
    return row_changes(read_table(spark, base_dir, "worker"),
                       read_table(spark, base_dir, "worker_clone"), "worker_id",
                       WORKER_COLUMNS[1:])


WORKER_CLONE_CHANGES_SQL = """
SELECT coalesce(n.worker_id, o.worker_id) AS worker_id,
       CASE WHEN o.worker_id IS NULL THEN 'insert' WHEN n.worker_id IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       CASE WHEN n.worker_id IS NULL OR o.worker_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE
         list_concat(
           CASE WHEN n.first_name IS DISTINCT FROM o.first_name THEN ['first_name'] ELSE [] END,
           CASE WHEN n.last_name IS DISTINCT FROM o.last_name THEN ['last_name'] ELSE [] END,
           CASE WHEN n.salary IS DISTINCT FROM o.salary THEN ['salary'] ELSE [] END,
           CASE WHEN n.joining_date IS DISTINCT FROM o.joining_date THEN ['joining_date'] ELSE [] END,
           CASE WHEN n.department IS DISTINCT FROM o.department THEN ['department'] ELSE [] END)
       END AS changed_columns
FROM worker n FULL OUTER JOIN worker_clone o ON n.worker_id = o.worker_id
WHERE n.worker_id IS NULL OR o.worker_id IS NULL
   OR n.first_name IS DISTINCT FROM o.first_name OR n.last_name IS DISTINCT FROM o.last_name
   OR n.salary IS DISTINCT FROM o.salary OR n.joining_date IS DISTINCT FROM o.joining_date
   OR n.department IS DISTINCT FROM o.department
"""


def refresh_copy(spark: SparkSession, target: str, source: DataFrame,
                 buckets: int = REGISTER_BUCKETS) -> DataFrame:
    """Upsert ``source`` rows into the bucketed copy at ``target`` by worker_id:
    changed ids updated, new ids inserted, ids only in the copy kept.  Only
    buckets holding source ids are rewritten; re-running gives the same table."""
    new = source.select(*WORKER_COLUMNS).withColumn(bk.BUCKET, bk.bucket_of("worker_id", buckets))
    current = spark.read.parquet(target)
    touched = new.select(bk.BUCKET).distinct()
    merged = upsert(current.join(touched, bk.BUCKET, "left_semi"), new, "worker_id")
    bk.replace_buckets(merged, target, target.rstrip("/") + "_staging")
    return spark.read.parquet(target).select(*WORKER_COLUMNS)


def start_copy(df: DataFrame, target: str, buckets: int = REGISTER_BUCKETS) -> str:
    """Write ``df`` as a bucketed copy at ``target`` (replacing it whole)."""
    (df.select(*WORKER_COLUMNS).withColumn(bk.BUCKET, bk.bucket_of("worker_id", buckets))
     .write.mode("overwrite").partitionBy(bk.BUCKET).parquet(target))
    return target


CLONE_WORKER_TABLE_SQL = "SELECT * FROM worker"
