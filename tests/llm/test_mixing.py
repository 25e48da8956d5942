"""Budgets against a recursive version, and the choice of documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scrubjay.llm import mixing


def shares(budget, children, epochs):
    """children: (tokens, weight or subtree); what each leaf gets, by repeated sharing out."""
    room = [epochs * t for t, _, _ in children]
    got, left = [0.0] * len(children), min(budget, sum(room))
    open_ = set(range(len(children)))
    while open_ and left > 1e-9:
        weight = sum(children[i][1] for i in open_)
        full = {i for i in open_ if room[i] - got[i] <= left * children[i][1] / weight + 1e-9}
        if not full:
            for i in open_:
                got[i] += left * children[i][1] / weight
            break
        for i in full:
            left -= room[i] - got[i]
            got[i] = room[i]
        open_ -= full
    out = {}
    for (_, _, below), amount in zip(children, got):
        out |= shares(amount, below, epochs) if isinstance(below, list) else {below: amount}
    return out


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 10, 5.0), ("a", "y", 100, 1.0), ("b", "x", 50, 1.0), ("b", "y", 1000, 1.0), ("c", "z", 1, 9.0)]
    df = spark.createDataFrame(leaves, "top string, leaf string, tokens long, weight double")
    for budget in (5, 60, 300, 900, 5000):
        tree = [(sum(t for p, _, t, _ in leaves if p == top), sum(w for p, _, _, w in leaves if p == top),
                 [(t, w, (p, leaf)) for p, leaf, t, w in leaves if p == top]) for top in "abc"]
        want = shares(budget, tree, 2)
        got = {(r.top, r.leaf): r.budget for r in mixing.budgets(df, ["top", "leaf"], budget, 2).collect()}
        assert got == pytest.approx(want), budget


def test_choice_follows_budgets(spark):
    rows = [(i, "big" if i % 10 else "small", None if i % 3 else "de", 10) for i in range(5000)]
    docs = spark.createDataFrame(rows, "id long, source string, lang string, epoch int")
    levels = {"source": F.col("source"), "lang": F.col("lang")}
    runs = [mixing.mixed(docs, levels, F.col("id"), F.lit(10), seed=s).select("id", "source", "lang", "epoch").collect()
            for s in (1, 1, 2)]
    assert sorted(runs[0]) == sorted(runs[1]) != sorted(runs[2])
    epochs = defaultdict(Counter)
    for row in runs[0]:
        epochs[row.source, row.lang][row.epoch] += 1
    assert abs(len(runs[0]) - 5000) < 25
    have = Counter((s, lang or "") for _, s, lang, _ in rows)
    for leaf, counts in epochs.items():
        assert all(n == have[leaf] for e, n in counts.items() if e < max(counts))
    assert max(epochs["small", "de"]) >= 1 and max(epochs["big", ""]) == 0


def test_odd_tables(spark, odd_dir):
    assert mixing.document_mix(spark, odd_dir).count() > 500
    docs = spark.createDataFrame([], "id long, source string")
    assert mixing.mixed(docs, {"source": F.col("source")}, F.col("id"), F.lit(1)).count() == 0
