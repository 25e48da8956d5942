"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from scrubjay.llm.near_duplicates import near_duplicates


def brute(rows, width):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    home = list(range(len(rows)))

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (a and b and 100 * len(a & b) >= 80 * len(a | b)) or rows[i][0] == rows[j][0]:
                home[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(doc, least.get(top(i), doc))
    return {(doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows)}


def corpus():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(60):
        base = draw.choices(words, k=draw.choice([1, 2, 3, 6, 12, 60, 150]))
        for _ in range(draw.choice([1, 2, 3, 9])):
            text = [draw.choice(words) if draw.random() < draw.choice([0, 0.02, 0.08]) else w for w in base]
            rows.append(" ".join(text).upper() if draw.random() < 0.1 else "\n ".join(text))
    base = draw.choices(words, k=120)  # a group whose pairs lie on both sides of the limit
    rows += [" ".join(draw.choice(words) if draw.random() < 0.06 else w for w in base) for _ in range(150)]
    draw.shuffle(rows)
    return list(enumerate(rows + ["", None, "É é", "é é", "copy copy", "copy copy copy"] + ["same text here"] * 40))


@pytest.mark.parametrize("width", [2, 5])
def test_equals_brute_force(spark, width):
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert {tuple(r)[:3] for r in got} == brute(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "x y z"), (2, "a b c"), (3, "x y z"), (None, "a b c"), (None, None)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = [tuple(r) for r in near_duplicates(df).collect()]
    assert len(got) == 7 and set(got) == {(1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (None, 1, None, True), (None, 0, None, True)}
    assert near_duplicates(df.limit(0)).count() == 0
