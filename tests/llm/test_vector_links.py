"""Linked vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from scrubjay.llm import vector_links


def brute(rows, limit=0.9):
    """[(id, links, component, kept)] of rows (id, vector) that all take part."""
    x = np.array([v for _, v in rows], float)
    x = x / np.abs(x).max(1)[:, None]
    near = x @ x.T / np.sqrt((x ** 2).sum(1)[:, None] * (x ** 2).sum(1)) >= limit
    home = np.array([i for i, _ in rows])
    while True:
        least = np.where(near | np.eye(len(x), dtype=bool), home, 1 << 60).min(1)
        if (least == home).all():
            break
        home = least
    return [(i, int(n.sum() - 1), int(h), i == h) for (i, _), n, h in zip(rows, near, home)]


def clusters(draw, n, size, spread, width=16):
    heads = draw.normal(size=(n, width))
    return np.concatenate([h + spread * draw.normal(size=(size, width)) for h in heads])


@pytest.mark.parametrize("kind", ["float", "double"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 300)
    draw = np.random.default_rng(4)
    parts = [clusters(draw, 700, 1, 0), clusters(draw, 8, 50, 0.25), clusters(draw, 2, 200, 0.4), clusters(draw, 1, 500, 0.05)]
    x = np.concatenate([*parts, np.repeat(parts[1][:2], 60, 0), parts[0][:30] * 7]).astype(np.float32)
    ids = draw.permutation(len(x) * 3)[:len(x)].tolist()
    rows = list(zip(ids, x.astype(float).tolist()))
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    assert sorted(map(tuple, vector_links.linked(df).collect())) == sorted(brute(rows))


def test_trees_hold_what_they_promise():
    draw = np.random.default_rng(5)
    x = np.concatenate([clusters(draw, 300, 1, 0, 5), clusters(draw, 3, 300, 0.1, 5)])
    tree = vector_links.CoverTree(np.arange(len(x)), np.ones(len(x), int), x).built()
    assert sorted(tree.ids) == list(range(len(x)))
    for (start, end, first, last), radius in zip(tree.nodes, tree.radius):
        assert vector_links.distances(tree.points[start:start + 1], tree.points[start:end]).max() <= radius + 1e-7
        below = tree.nodes[first:last]
        assert not len(below) or (below[0, 0], below[-1, 1]) == (start, end)
        assert (tree.radius[first:last] <= radius / 2 + 1e-7).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [1e-300, 0.0]), (4, [0.0, -0.0]), (5, None), (6, []), (7, [nan, 1.0]),
            (8, [1.0, None]), (9, [inf, 0.0]), (0, [-1.0, 0.0]), (11, [5.0]), (12, [0.0, 1.0]), (12, [0.0, 2.0]), (None, [0.0, 3.0]),
            (None, [-1.0, -1.0]), (None, None)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, n_links int")
    got = vector_links.linked(df).collect()
    linked = {1: (3, 1), 2: (3, 1), 3: (3, 1), 11: (3, 1), 12: (2, 12)}
    for r in got:
        if r.vec_id is not None:
            assert (r.n_links, r.component_id) == linked.get(r.vec_id, (0, r.vec_id)) and r.kept == (r.vec_id == r.component_id)
    assert sorted((r.n_links, r.component_id or 0, r.kept) for r in got if r.vec_id is None) == [
        (0, 0, True), (0, 0, True), (2, 12, False)]
    assert vector_links.linked(df.limit(0)).count() == 0
    assert vector_links.linked(df.filter("vec_id = 5")).first().kept
