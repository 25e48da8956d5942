"""Manifest and proofs against a tree that is built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scrubjay.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """Root of ``nodes`` and, for each of them, the digests beside its way up, from the bottom."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            ways[i] += [x for j, x in enumerate(nodes[run:run + 8], run) if j != place]
            at[i] = place // 8
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def expected(rows):
    """{id: (leaf, root, digest of the proof)} of rows (id, group, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], record(*r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([record(*r) for r in groups[g]]) for g in names]
    root, above = climb([t[0] for t in trees])
    return [(r[0], record(*r), root, h(*way, *top)) for g, tree, top in zip(names, trees, above)
            for r, way in zip(groups[g], tree[1])]


def proved(spark, rows, chosen="true"):
    df = spark.createDataFrame(rows, "id long, group string, text string")
    leaves = df.withColumn("digest", manifest.record_digest(*[F.col(c) for c in df.columns]))
    placed = manifest.with_paths(leaves, "group", [F.col("id"), F.col("digest")])
    records, root = manifest.build(placed)
    return records, root, manifest.prove(records, root, placed.filter(chosen))


SIZES = {"none": {}, "one": {"a": 1}, "one group": {"b": 9}, "edges": {None: 1, "": 8, "a": 65, "B": 64, "é": 2, "z": 513},
         "many groups": {f"g{i}": i % 3 + 1 for i in range(70)}}


@pytest.mark.parametrize("name", SIZES)
def test_equals_tree_in_python(spark, name):
    rows = [(i * 3, g, None if i % 7 == 0 else f"text {i % 50}") for g, n in SIZES[name].items() for i in range(n)]
    rows = rows + [rows[-1]] * 2 if len(rows) > 20 else rows
    _, root, proofs = proved(spark, rows)
    got = proofs.select("id", "digest", manifest.folded(F.col("digest"), F.col("proof")).alias("root"),
                        manifest.proof_digest(F.col("proof")).alias("proof"), "found").collect()
    assert all(r.digest == r.found and r.root == root for r in got)
    assert sorted(tuple(r)[:4] for r in got) == (sorted(expected(rows)) if rows else [])


def test_some_leaves_and_changed_text(spark):
    rows = [(i, "ab"[i % 2], f"Text {i}") for i in range(300)]
    records, root, some = proved(spark, rows, "id in (3, 5, 298)")
    assert {r.id for r in some.collect()} == {3, 5, 298}
    other = manifest.record_digest(F.col("id"), F.col("group"), F.lower("text"))
    assert some.filter(manifest.folded(other, F.col("proof")) == root).count() == 0
    others = manifest.prove(records, root, spark.createDataFrame([("9999",), ("0",), ("07777",)], "path string"))
    assert others.filter(manifest.folded(F.col("found"), F.col("proof")) == root).toPandas().path.tolist() == ["0"]
