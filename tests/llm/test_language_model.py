"""Language model: base scores by hand, normalised probabilities, held-out gain."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubjay.llm import language_model as lm


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def test_scores(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in words(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lm.document_scores(spark, sf001).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        row, found = got[i], words(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(found), n)
        assert row.n_known == sum(w in counts for w in found)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found))
    kept = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in kept) > sum(r.base_score for r in kept)


def test_probabilities_add_up(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j % 900}" for j in range(20))) for i in range(400)], "doc_id long, text string")
    model = lm.train(docs)
    after = [10 ** model.classes.log10(np.array([1, 2, c]))[2] for c in range(lm.CLASSES)]
    assert sum(after) == pytest.approx(1, abs=1e-4)
    counts = {bytes(r.word): r.n for r in model.counts.collect()}
    assert len(counts) == model.words and sum(counts.values()) == sum(model.count) == model.tokens
    for kind in set(model.kind[:-1]):
        assert sum(10 ** model.share[model.kind[:-1] == kind]) == pytest.approx(1)


def test_rarer_words_count_by_their_place(spark):
    # Made-up texts: a hundred rarer words follow "one", a hundred others follow "two".
    docs = spark.range(4000).selectExpr("id as doc_id", """concat_ws(' ', transform(sequence(1, 12), i -> if(hash(id, i) % 2 = 0,
        concat('one x', abs(hash(id, i, 1)) % 100), concat('two y', abs(hash(id, i, 2)) % 100))),
        transform(sequence(1, 120), i -> concat('w', abs(hash(id, i, 3)) % 195)))""")
    docs = docs.toDF("doc_id", "text")
    model = lm.train(docs)
    pair = spark.createDataFrame([(1, "one x1 two y2"), (2, "one y2 two x1")], "doc_id long, text string")
    right, wrong = (r.score for r in lm.scored(pair, model).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_learns_word_order_from_all_documents(spark):
    # The documents in which south follows north have high hashes, so a sample by hash lacks them.
    high = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1 << 30)) > (1 << 29)
    ordered = spark.range(2000).filter(high).limit(300).select(F.col("id").alias("doc_id"), F.lit("north south " * 20).alias("text"))
    others = spark.range(2000, 12000).selectExpr(
        "id as doc_id", "concat_ws(' ', transform(sequence(1, 9), i -> concat('w', abs(hash(id, i)) % 50))) as text")
    model = lm.train(ordered.union(others))
    north, south = model.kind[[model.place[b"north"], model.place[b"south"]]]
    after = lambda c: 10 ** model.classes.log10(np.array([south, north, c]))[2]
    assert after(south) > 0.5 and after(south) > 5 * after(north)  # each is 5 % of all words


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "A a"), (2, "a" * 100_000)], "doc_id long, text string")
    got = lm.scored(docs, lm.train(docs)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 2, 3] and all(r.score < 0 for r in got)
    empty = docs.limit(0)
    assert lm.scored(empty, lm.train(empty)).count() == 0
