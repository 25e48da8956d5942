"""Balanced shards by sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours.  A
sample in which a record's chance grows with its size gives quantile boundaries:
ranges of that order which hold about equally many bytes.  A text that fills several
quantiles by itself has a range of its own, which is subdivided by record.  The exact
size of every range then decides the shard that it goes to, so sampling affects
only how fine the ranges are, and a shard's size misses the mean by about a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, settled, text_or_empty

RANGES_PER_SHARD = 48
DRAWS_PER_RANGE = 12
ROWS_PER_RANGE = 1_000_000


def _range_of(key: Column, boundaries: list[int]) -> Column:
    """How many of the ascending boundaries are at most ``key``, by binary search."""
    steps = [1 << i for i in range(len(boundaries).bit_length())][::-1]
    bounds = F.array(*[F.lit(b) for b in boundaries]).cast("array<long>")
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda low, step: F.when((low + step <= len(boundaries))
                                 & (F.get(bounds, low + step - 1) <= key), low + step).otherwise(low))


def shard(records: DataFrame, size: Column, group: Column, row_id: Column, shards: int,
          seed: int = 7) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1, sizes near equal) and ``slot``
    (gapless from 0 in each shard).

    ``group`` is a value that keeps records together where it can: its records share a
    shard unless they outweigh a range.  ``row_id`` splits heavier groups.  ``size`` is a
    positive number.  Repeated rows and null ids are placed like others.  Existing
    columns named shard or slot are replaced.
    """
    keyed = settled(records.drop("shard", "slot")
                    .withColumns({"_size": size, "_key": F.xxhash64(group),
                                  "_draw": F.xxhash64(row_id, group, F.lit(seed))}))
    total, rows = keyed.agg(F.sum("_size"), F.count("*")).first()
    if not rows:
        return records.drop("shard", "slot").withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = max(shards * RANGES_PER_SHARD, -(-rows // ROWS_PER_RANGE))
    share = total / ranges

    # A record is drawn once for every whole draw weight that its size holds, and by chance for the rest.
    unit = share / DRAWS_PER_RANGE
    chance = (F.col("_draw").bitwiseAND(F.lit((1 << 30) - 1)) / (1 << 30))
    drawn = (keyed.withColumn("_times", F.floor(F.col("_size") / unit + chance))
             .filter("_times > 0").groupBy("_key").agg(F.sum("_times").alias("times"))
             .orderBy("_key").collect())
    boundaries, seen = [], 0
    for key, times in drawn:
        before, seen = seen // DRAWS_PER_RANGE, seen + times
        if seen // DRAWS_PER_RANGE > before:
            boundaries.append(key)
        if times >= 2 * DRAWS_PER_RANGE:
            boundaries.append(min(key + 1, (1 << 63) - 1))
    boundaries = sorted(set(boundaries)) or [0]

    placed = keyed.withColumn("_range", _range_of(F.col("_key"), boundaries))
    bytes_in = placed.groupBy("_range").agg(F.sum("_size").alias("_bytes"))
    parts = bytes_in.select("_range", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / (2 * share))).alias("_parts"))
    overfull = {r: n for r, n in parts.filter("_parts > 1").collect()}
    if overfull:
        of_range = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])
        part = F.pmod(F.shiftright("_draw", 30), F.coalesce(of_range[F.col("_range")], F.lit(1)))
    else:
        part = F.lit(0).cast("long")
    placed = placed.withColumn("_part", part)

    # One row for each part of a range: as many as the parameters say, not as the records.
    order = Window.orderBy("_range", "_part")
    cells = placed.groupBy("_range", "_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    middle = F.sum("_bytes").over(order) - F.col("_bytes") / 2
    cells = cells.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int"))
    cells = cells.withColumn("_before", F.sum("_rows").over(Window.partitionBy("shard").orderBy("_range", "_part"))
                             - F.col("_rows")).select("_range", "_part", "shard", "_before")
    within = Window.partitionBy("_range", "_part").orderBy("_key", "_draw")
    return (placed.withColumn("_place", F.row_number().over(within))
            .join(cells, ["_range", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_size", "_key", "_draw", "_range", "_part", "_place", "_before"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, for writing a corpus as equally large files.

    A document weighs its UTF-8 bytes plus 16 for its header; null texts have no bytes."""
    raw = text_or_empty().cast("binary")
    docs = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text_or_empty()) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.xxhash64(text_or_empty()).alias("text_hash"))
    return shard(docs, F.col("size"), F.col("text_hash"), F.col("doc_id"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
