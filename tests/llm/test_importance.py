"""Importance resampling against a plain Python version."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from scrubjay.llm import importance


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def grams(text, longest):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def brute(docs, target, longest, percent=10, least=20, buckets=10_000):
    place = lambda g: crc32(g.encode()) % buckets
    s, t = (Counter(place(g) for _, x in rows for g in grams(x, longest)) for rows in (docs, target))
    a, b = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc, text in docs:
        found = grams(text, longest)
        weight = sum(math.floor(1000 * math.log((t[place(g)] + 1) * a / ((s[place(g)] + 1) * b))) for g in found)
        u = (int(sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    long = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= least]
    for i, row in enumerate(sorted(long, key=lambda r: (-r[3], r[0]))[:percent * len(long) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    docs = [(i, " ".join(f"W{(i * j) % 97}é-x{j % 5}" for j in range(i % 60))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "--- !!"), (1003, "ein Wort " * 30_000), (1004, "ÀB aB\x00Ab c")]
    docs += [(2000 + i, "same text again " * 8) for i in range(200)]
    target = [(0, "w1é x1 same text"), (1, None), (2, "W5é again")]
    got = importance.resampled(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(target, "doc_id long, text string"), longest=longest)
    assert sorted(map(tuple, got.collect())) == brute(docs, target, longest)


def test_draws_documents_like_the_target(spark):
    docs = [(i, ("sun moon star " if i % 10 == 0 else "cow pig hen ") * 10) for i in range(1000)]
    got = importance.resampled(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([("moon and star",)], "text string"))
    assert {r.doc_id for r in got.filter("rank is not null").collect()} == {i for i, _ in docs if i % 10 == 0}


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(empty, empty).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (None, None), (1, "b " * 30), (1, "b " * 30)], "doc_id long, text string")
    assert importance.resampled(rows, empty, percent=50).filter("rank is not null").count() == 1
