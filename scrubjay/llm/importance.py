"""Sampling of the documents that are most like a target, by importance weights.

Texts are bags of n-grams hashed to buckets.  A bucket that is more frequent in the target
than in the corpus raises the weight of a document, another one lowers it.  Documents are
then drawn without replacement, likelier the higher their weight: each weight gets Gumbel
noise, and the highest sums are taken.

N-grams are found by a scan in which matches may overlap.  Separators are single spaces by
then, so a match is the n-gram's text and its bytes are hashed in place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import numbered, read_documents, settled, text_or_empty

#: Bytes that are no part of a lower-cased word; all non-ASCII characters are.
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
LONGEST = 1
ROWS_AT_ONCE = 500


@cache
def ngram_pattern(n: int) -> regex.Pattern:
    """Runs of ``n`` whole words between single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def ngram_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each of its n-grams."""
    words = SEPARATORS.sub(b" ", text.lower())
    found = [np.fromiter((crc32(words[m.start():m.end()]) for m in ngram_pattern(n).finditer(words, overlapped=True)), np.int64)
             for n in range(1, longest + 1)]
    return len(found[0]), (np.concatenate(found) % buckets).astype(np.uint32)


def features(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and buckets (packed 32-bit integers) of every row; a null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = [ngram_buckets(t.as_py(), longest, buckets) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([n for n, _ in made], pa.int64()),
                     pa.array([b.tobytes() for _, b in made], pa.binary())], ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``rows`` each bucket holds.  Every task sends one number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus, smoothed by one."""
    s, t, size = sum(corpus), sum(target), len(corpus)
    return [math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(corpus, target)]


def weighted(rows: DataFrame, gain: list[int]) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the gains of a row's features."""
    table = np.array(gain, np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.frombuffer(b.as_py(), np.uint32) for b in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(p) for p in packed], pa.int64()),
                 pa.array([int(table[p].sum()) for p in packed], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable, drawn by a hash of the seed and the row's key."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
              longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text).

    ``percent`` hundredths of the documents with at least ``least_words`` words are drawn: those
    with the highest scores, ties to the smaller doc_id, are ranked from 1.  All others have no
    rank.  Texts that are null or have no words weigh 0.  Rows of one doc_id are weighed and
    drawn each for itself.  Without a target text, features that are rare in ``docs`` count more.
    """
    rows = settled(features(docs, longest, buckets))
    liked = features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(rows, buckets), bucket_counts(liked, buckets))
    scored = weighted(rows, gain).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    long = F.col("n_words") >= least_words
    wanted = rows.filter(long).count() * percent // 100
    order = [F.desc(long), F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features")]
    placed, drawn = numbered(scored, [], order), F.col("place") < wanted
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    target = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return resampled(read_documents(spark, base_dir), target)
