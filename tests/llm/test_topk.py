"""Top-k search against brute force."""

from __future__ import annotations

import numpy as np

from scrubjay.llm import topk


def brute(queries, vectors, k):
    out = set()
    for q, a in queries:
        scores = sorted(((-int(np.dot(a, b)), v) for v, b in vectors if v != q))[:k]
        out |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(scores)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(2)
    vectors = [(i, draw.integers(-90, 90, 12).tolist()) for i in range(1000)]
    vectors += [(i, [7] * 12) for i in range(1000, 1400)] + [(2000, [0] * 12), (-5, [9999] * 12)]
    rows = spark.createDataFrame(vectors + [(None, [1] * 12), (3000, None)], "vec_id long, values array<long>")
    queries = [v for v in vectors if v[0] % 25 == 0]
    got = topk.top_k(rows.filter("vec_id % 25 = 0"), rows, 10).collect()
    assert {tuple(r) for r in got} == brute(queries, vectors, 10) and len(got) == 10 * len(queries)


def test_few_rows_and_unusable_vectors(spark):
    rows = [(0, [0.5, -0.0001]), (1, [1.0, None]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0, float("inf")]), (5, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", topk.whole_numbers("embedding").alias("values"))
    assert [tuple(r) for r in topk.top_k(df.filter("vec_id = 0"), df, 10).collect()] == [(0, 1, 5, 512 * 1024 - 1024)]
    assert topk.top_k(df.limit(0), df, 10).count() == 0
