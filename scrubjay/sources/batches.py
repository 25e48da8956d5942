"""Batches of rows as they arrive, in one Parquet table partitioned by batch.

A result that depends on all batches is derived from the whole table when it is needed, so
the order of batches and repeated deliveries can't change it.  A batch counts once it is
listed in the log; one that was cut short is written again whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: The partition column; rises in the order in which batches were first added.
NUMBER = "batch_number"


def applied(spark: SparkSession, root: str) -> dict[str, int]:
    """The number of every batch that was added, by name."""
    try:
        log = spark.read.schema(f"name string, {NUMBER} long").parquet(f"{root}/log")
    except AnalysisException:  # nothing has been added yet
        return {}
    return {r["name"]: r[NUMBER] for r in log.collect()}


def add(batch: DataFrame, root: str, name: str) -> None:
    """Add ``batch``, or replace the batch of that name."""
    spark = batch.sparkSession
    known = applied(spark, root)
    number = known.get(name, max(known.values(), default=0) + 1)
    batch.write.mode("overwrite").parquet(f"{root}/rows/{NUMBER}={number}")
    if name not in known:
        record(spark, root, name, number)


def record(spark: SparkSession, root: str, name: str, number: int) -> None:
    spark.createDataFrame([(name, number)], f"name string, {NUMBER} long").coalesce(1).write.mode("append").parquet(f"{root}/log")


def rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, with the batch's number."""
    schema = T.StructType([*schema, T.StructField(NUMBER, T.LongType())])
    folders = [f"{root}/rows/{NUMBER}={n}" for n in sorted(applied(spark, root).values())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*folders)
