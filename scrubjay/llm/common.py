"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.session import work_root


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's checkpoint folder: later uses read the files,
    so a lost executor costs a re-read and not the whole chain of steps."""
    work_root(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def id_remainder(key: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a fixed split of rows into folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def spare_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column in ``taken`` has that name."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for tasks that make many Python objects of each row."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lowered(text: Column) -> Column:
    """``text`` with its letters A-Z in lower case and all others as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def numbered(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """``df`` with ``place``, gapless from 0 in each group in the given order, and ``rows``, the group's size.

    With groups, ``turn`` is the group's own place among all ``turns`` groups, null first.  Rows
    are dealt to tasks by ranges of groups and order, so one large group is spread over many.
    Rows that tie get different places.
    """
    ranged = settled(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                     .withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    names = {g: f"_{g}" for g in groups}
    # Spots: what a task holds of a group.  There are about as many as tasks and groups together.
    spots = ranged.groupBy(F.col("_part").alias("_spot"), *[F.col(g).alias(n) for g, n in names.items()]).agg(
        F.min("_at").alias("_low"), F.count("*").alias("_n"))
    parts = spots.groupBy("_spot").agg(F.min("_low").alias("_base"), F.sum("_n").alias("_n"))
    parts = parts.select("_spot", "_base", (F.sum("_n").over(Window.orderBy("_spot")) - F.col("_n")).alias("_before"))
    spots = spots.join(F.broadcast(parts), "_spot").withColumn("_start", F.col("_before") + F.col("_low") - F.col("_base"))
    sizes = spots.groupBy(*[F.col(n).alias(f"_{n}") for n in names.values()]).agg(
        F.min("_start").alias("_first"), F.sum("_n").alias("rows"))
    if groups:
        kept = sizes.withColumnsRenamed({"_first": "_group_first", "rows": "_group_rows"})
        sizes = numbered(kept, [], [F.col(f"_{n}") for n in names.values()]).withColumnsRenamed(
            {"place": "turn", "rows": "turns", "_group_first": "_first", "_group_rows": "rows"})
    spots = spots.join(sizes, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names.values()] or F.lit(True))
    same = [F.col("_part") == F.col("_spot"), *[F.col(g).eqNullSafe(F.col(n)) for g, n in names.items()]]
    return ranged.join(spots, same).withColumn("place", F.col("_start") - F.col("_first") + F.col("_at") - F.col("_low")).select(
        *df.columns, "place", "rows", *(["turn", "turns"] if groups else []))
