"""Shards: balance, gapless slots, equal texts together, odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scrubjay.llm.sharding import document_shards, shard


def placed(df, shards):
    return [tuple(r) for r in shard(df, F.length("text") + 1, F.col("text"), F.col("id"), shards)
            .select("id", "text", "shard", "slot").collect()]


def test_sizes_slots_and_groups(spark):
    rows = [(i, "x" * (i % 90) + str(i // 3)) for i in range(6000)] + [(i, "copy " * 9) for i in range(6000, 9000)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = placed(df, 10)
    assert Counter((i, t) for i, t, *_ in got) == Counter(rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for _, text, s, slot in got:
        sizes[s] += len(text) + 1
        slots[s].append(slot)
        homes[text].add(s)
    mean = sum(sizes.values()) / 10
    assert sorted(sizes) == list(range(10))
    assert max(abs(x - mean) for x in sizes.values()) < 0.08 * mean
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(where) == 1 for text, where in homes.items() if not text.startswith("copy"))


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "long" * 50_000), (None, None)]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("shard", F.lit("old")).fillna("", ["text"])
    got = placed(df, 3)
    assert len(got) == 5 and {s for *_, s, _ in got} <= {0, 1, 2}
    assert placed(df.limit(0), 3) == []


def test_documents(spark, odd_dir):
    got = document_shards(spark, odd_dir).toPandas()
    assert len(got) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert set(got["shard"]) == set(range(40))
