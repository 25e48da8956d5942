"""The corpus pipeline from end to end, and its stages on odd rows.  The credential is made up."""

from __future__ import annotations

import re

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity int, node int, domain int"


def test_stages_keep_odd_rows_and_extra_columns(spark, sf001):
    text = "plain words that stand for a normal document of some length"
    rows = [(1, text, "en", "a", 59, 5, 5, 5), (1, text, "en", "a", 59, 5, 5, 5), (2, text, None, None, None, 5, 5, 5),
            (3, None, None, None, None, None, None, None), (None, "no id here", "en", "a", 10, 5, 5, 5),
            (4, "my password=hunter2hunter2 is out", "de", "b", 33, 5, 5, 5)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert pipeline.without_toxic(spark, docs, sf001).count() == 6
    single = pipeline.without_copies(spark, docs, sf001)
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "3", "4", "None"]
    clean = pipeline.without_secrets(spark, docs, sf001).filter("doc_id = 4").first()
    assert clean.text == "my [removed] is out" and clean.n_chars == len(clean.text)
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_copies_leave_with_one_shuffle_of_the_texts(spark, sf001, capsys):
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        pipeline.without_copies(spark, pipeline.read_documents(spark, sf001), sf001).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*\btext#", capsys.readouterr().out)) == 1


def test_whole_pipeline(spark, sf001):
    got = pipeline.run(spark, sf001)
    assert got.count() > 500 and got.filter("n_tokens is null").count() == 0
