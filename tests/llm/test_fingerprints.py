"""Fingerprints: equality, updates, likeness, and the order of documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from scrubjay.llm import fingerprints as fp


@pytest.fixture(scope="module")
def prints(spark):
    words = [f"w{i}" for i in range(400)]
    line = lambda a, b: " ".join(words[a:b])
    texts = {1: "\n".join([line(0, 50), line(50, 120), line(120, 200)]),
             2: "\n".join([line(120, 200), line(0, 50), line(50, 120)]),
             3: "\n".join([line(0, 50), line(50, 120)]), 4: line(120, 200),
             5: line(200, 400), 6: "", 7: None, 8: "one", 9: "a x b\nc y d", 10: "a x d\nc y b"}
    df = spark.createDataFrame(list(texts.items()), "id int, text string")
    return fp.fingerprints(df, ["id"], "text").cache()


def pair(prints, a, b):
    one, two = (prints.filter(F.col("id") == i).select(F.col("fingerprint").alias(n)) for i, n in ((a, "a"), (b, "b")))
    return one.crossJoin(two)


def test_order_and_updates(prints):
    value = {i: f for i, f in prints.collect()}
    assert len(value) == 10
    assert value[1] == value[2] and value[6] == value[7]
    assert len({tuple(f) for f in value.values()}) == 8
    added = pair(prints, 3, 4).select(fp.combined(F.col("a"), F.col("b"))).first()[0]
    removed = pair(prints, 1, 4).select(fp.combined(F.col("a"), F.col("b"), -1)).first()[0]
    assert added == value[1] and removed == value[3]


def test_likeness(prints):
    near = lambda a, b: pair(prints, a, b).select(fp.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near(1, 2) == 1.0 and near(6, 6) == 1.0
    assert 0.5 < near(1, 3) < 1
    assert near(1, 5) < 0.3 and near(8, 5) < 0.3


def test_documents_follow_each_other(spark, tmp_path):
    rows = [(i * 700, f"text {i} " * (i % 5), 1) for i in range(40)] + [(None, None, 2), (700, "again é😀", 3), (700, "again é😀", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, place int").write.parquet(str(tmp_path / "documents.parquet"))
    got = fp.document_fingerprints(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows) and got[["near_edited", "near_next"]].stack().between(0, 1).all()
    text = dict((i, t) for i, t, _ in rows)
    for i in range(3, 40):
        own, after = text[i * 700], text[(i - 1) * 700]
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        row = got[got.doc_id == i * 700].iloc[0]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(own)


def test_sums_of_many_paragraphs_stay_in_range(spark):
    df = spark.range(40).selectExpr("id", "array_join(transform(sequence(1, 3000), x -> concat('line ', x * id)), '\n') as text")
    assert fp.fingerprints(df, ["id"], "text").select("fingerprint").distinct().count() == 40


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert fp.document_fingerprints(spark, str(tmp_path)).count() == 0
