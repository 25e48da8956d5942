"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def is_one_file(spark: SparkSession, source: str, schema: T.StructType) -> bool:
    """Whether ``source`` names a Parquet file and not a folder, in any store that Spark can read."""
    files = spark.read.schema(schema).parquet(source).inputFiles()
    place = source.split(":", 1)[-1].lstrip("./")
    return len(files) == 1 and unquote(files[0]).endswith(f"/{place}")


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet exports under the folder ``source`` with a fixed
    schema.  ``source`` may also name one file; its folder is then watched
    for files of that name only."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_one_file(spark, source, schema):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_to_end(writer) -> None:
    """Start a stream with the available-now trigger and wait until it has
    processed everything present at start (then it stops by itself)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
