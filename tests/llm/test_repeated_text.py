"""Repeated passages against brute force over all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from scrubjay.llm import repeated_text as rt

N = rt.LENGTH


def brute(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + N] for t in raw for i in range(len(t) - N + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - N + 1):
            if seen[t[i:i + N]] > 1:
                gone[i:i + N] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def corpus():
    draw = random.Random(8)
    line = lambda n: "".join(draw.choice("abcdé \0") for _ in range(n))
    shared = [line(n) for n in (199, 200, 201, 260, 400, 900)]
    texts = [None, "", line(150), "a" * 1000, "ab" * 700, "x" + "ab" * 100, line(5000),
             "-" * 300, "+--" * 90, (line(90) + "|") * 4, (line(140) + "|") * 3]
    for _ in range(120):
        texts.append("".join(draw.choice([line(draw.randrange(80)), draw.choice(shared), draw.choice(shared)[:draw.randrange(900)],
                                          draw.choice(shared)[draw.randrange(200):]]) for _ in range(draw.randrange(6))))
    return texts + texts[14:24]


def test_equals_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, key1 int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rt.without_repeats(docs).collect()}
    for i, want in enumerate(brute(texts)):
        assert got[i] == want, i
    assert rt.without_repeats(docs.limit(0)).count() == 0


def test_suffix_order():
    draw = np.random.default_rng(1)
    for letters, n in ((2, 3000), (4, 3000), (200, 500), (1, 300)):
        data = np.append(draw.integers(1, letters + 1, n), 0).astype(np.uint8)
        raw = data.tobytes()
        order = rt.suffix_order(data).tolist()
        assert sorted(order) == list(range(len(raw)))
        heads = [raw[i:i + N] for i in order]
        assert heads == sorted(heads)
