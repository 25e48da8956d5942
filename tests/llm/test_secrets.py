"""Secret scans against Python's regular expressions.  All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from scrubjay.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def texts():
    draw = random.Random(3)
    pieces = ["password=", "Secret: ", "api_key=\"", "apikey = '", "token=abc", "token:abcdef", "AKIA", "ABCDEFGH12345678",
              "deadbeef" * 3, "deadbeef" * 2, " ", "é😀", "\n", "secret=token=x:longvalue", "words and more", ",", "hunter2hunter2"]
    return ["", None, "secret=token:abcdef", "password=" + "x" * 9000,
            *["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(300)]]


def test_patterns_spans_and_redaction(spark, tmp_path):
    rows = list(enumerate(texts())) + [(None, "password=abcdefg")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    for row in got:
        spans = expected(text[row.doc_id] or "")
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert secrets.scanned(spark.createDataFrame([], "doc_id long, text string, secrets int")).count() == 0


def test_models_tell_random_strings_apart(spark):
    draw = random.Random(1)
    signs = secrets.ALPHABET
    noise = ["".join(draw.choice(signs) for _ in range(24)) for _ in range(2000)]
    parts = ["user", "account", "service", "request", "handler", "factory", "internal", "configuration"]
    names = ["_".join(draw.sample(parts, 3)) for _ in range(2000)]
    samples = spark.createDataFrame([(x, 1) for x in noise[:1900]] + [(x, 0) for x in names[:1900]] + [(None, 0)],
                                    "value string, random int")
    model = secrets.train(samples)
    held = spark.createDataFrame([(x, 1) for x in noise[1900:]] + [(x, 0) for x in names[1900:]], "value string, random int")
    wrong = held.filter((secrets.log_ratio(F.col("value"), model) > 0).cast("int") != F.col("random")).count()
    assert wrong <= 4


def test_redaction(spark):
    df = secrets.scanned(spark.createDataFrame([("a password=abcdefabcdefabcdefabcdefabcdef b",), ("plain é",), (None,)], "text string"))
    got = [r[0] for r in df.select(secrets.redacted(F.col("text"), F.col("secrets"))).collect()]
    assert got == ["a [removed] b", "plain é", None]
