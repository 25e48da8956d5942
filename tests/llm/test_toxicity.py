"""Toxicity: accuracy on held-out documents.  The short made-up texts only stand in for abuse."""

from __future__ import annotations

import random

from scrubjay.llm import toxicity


def texts(n, seed):
    draw = random.Random(seed)
    calm = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        lines = [" ".join(draw.choices(calm, k=8)) for _ in range(draw.randrange(1, 9))]
        place = draw.randrange(len(lines)) if i % 4 == 0 else None
        if place is not None:
            lines[place] += " " + draw.choice(["badword", "slurword"])
        rows.append((i, ". ".join(lines), int(place is not None), place))
    return rows


def test_finds_toxic_documents_and_their_sentences(spark):
    labelled = spark.createDataFrame([r[:3] for r in texts(800, 1)] + [(None, None, 0), (1, "", None)],
                                     "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    held = texts(400, 2)
    docs = spark.createDataFrame([r[:2] for r in held] + [(None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.scored(docs, model).collect()}
    right = [(got[i].toxicity >= 0.3) == bool(label) for i, _, label, _ in held]
    assert sum(right) >= 0.98 * len(held)
    placed = [got[i].offending == [place] for i, _, label, place in held if label]
    assert sum(placed) >= 0.95 * len(placed)
    assert got[None].toxicity < 0.1


def test_rare_toxic_words_beside_many_common_ones(spark):
    draw = random.Random(3)
    topics = ["".join(draw.choices("abcdefghijklmnop", k=9)) for _ in range(700)]
    rows = []
    for i in range(4000):
        rare = i < 20
        toxic = rare or i % 4 == 0
        lines = [w for w in topics if draw.random() < (0.4 if toxic and not rare else 0.2)]
        rows.append((i, " ".join(lines) + (". zqslur" if rare else ". badword" if toxic else ""), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled, fitted=1000)
    assert model.score("so zqslur it is")[0] >= toxicity.THRESHOLD
    assert model.score("so it is")[0] < 0.1


def test_documents_and_missing_labels(spark, sf001, odd_dir):
    rows = toxicity.document_toxicity(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    held = rows[rows.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.toxic).mean() > 0.93
    assert toxicity.document_toxicity(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.scored(empty, toxicity.train(empty, empty)).count() == 0
