"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Each shingle is hashed to one of
``REGISTERS`` registers, which keeps the smallest hash that it gets, compressed to its
number of leading zeros and the bits that follow them.  Equal bands of registers make
two documents candidates.  The share of equal registers, corrected for chance collisions,
estimates their similarity; candidates that can reach the limit are compared by their
full sets.

Documents with equal sets are one node.  In every band, nodes are first compared with the
smallest one that shares it, which links most copies.  Where a band still holds nodes that
aren't connected, all its unconnected pairs are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scrubjay.llm.common import read_documents, settled, text_or_empty
from scrubjay.llm.components import components

BANDS, BAND_ROWS = 32, 5
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: Probability that different minima give equal registers, for sets of about equal size.
COLLISION = 0.17 / (1 << MANTISSA_BITS)
#: A pair is compared in full if its estimate is at most so many standard errors too low.
STANDARD_ERRORS = 5
#: Shingles (each node counts as 512 more) of one block of a band.
BLOCK_SHINGLES = 1 << 20
ROWS_AT_ONCE = 500
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a UTF-8 text.

    Letters A-Z are lower-cased.  A text with fewer words is one shingle; without words
    there is none."""
    words = np.array([xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(words):
        return words
    n = max(len(words) - width + 1, 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for i in range(min(width, len(words))):
        total = mixed(total * ODD + words[i:i + n])
    return np.unique(total)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed registers of non-empty sets, one row each.

    An empty register copies a filled one, tried in an order that is the same for
    all sets, so similar sets copy the same."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    cell = doc * REGISTERS + (shingles >> np.uint64(40)).astype(np.int64) % REGISTERS
    least = np.full(len(sets) * REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(least, cell, mixed(shingles) >> np.uint64(1))
    filled = np.zeros(len(least), bool)
    filled[cell] = True
    # The exponent and first mantissa bits of a double are the leading zeros and the bits after them.
    bits = (least + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    value = (bits & np.uint64(0xFFFF)).astype(np.uint16).reshape(len(sets), REGISTERS)
    filled = filled.reshape(value.shape)
    row, column = np.nonzero(~filled)
    turn = np.uint64(0)
    while len(row):
        turn += np.uint64(1)
        source = (mixed(column.astype(np.uint64) + turn * ODD) % np.uint64(REGISTERS)).astype(np.int64)
        found = filled[row, source]
        value[row[found], column[found]] = value[row[found], source[found]]
        row, column = row[~found], column[~found]
    return value


def estimate(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those equal by chance."""
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def _margin(percent: int) -> float:
    limit = percent / 100
    return limit - STANDARD_ERRORS * (limit * (1 - limit) / REGISTERS) ** 0.5 - 0.01


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint64) for x in column]


def signatures(docs: DataFrame, width: int, full: bool) -> DataFrame:
    """doc_id, n_shingles, two hashes of the set, and its bands or (``full``) the set and its registers."""
    kind = "shingles binary, registers binary" if full else "bands array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
                some = [i for i, s in enumerate(sets) if len(s)]
                made: list = [None] * len(sets)
                values = registers([sets[i] for i in some]) if some else np.empty((0, REGISTERS), np.uint16)
                if full:
                    for i, row in zip(some, values):
                        made[i] = row.tobytes()
                    rest = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(made, pa.binary())]
                else:
                    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS))
                    for i in range(BAND_ROWS):
                        total = mixed(total * ODD + values[:, i::BAND_ROWS].astype(np.uint64))
                    for i, row in zip(some, total.astype(np.int64)):
                        made[i] = row
                    rest = [pa.array(made, pa.list_(pa.int64()))]
                keys = [np.array([mixed(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)
                        for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, keys), *rest],
                    ["doc_id", "n_shingles", "key1", "key2", *[part.split()[0] for part in kind.split(", ")]])

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(sign, f"doc_id long, n_shingles long, key1 long, key2 long, {kind}")


def _star_links(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets are alike."""
    least = _margin(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("registers_a", "registers_b"))
            near = np.flatnonzero(estimate((one == two).sum(1)) >= least)
            near = pa.array(near)
            some = pa.RecordBatch.from_arrays([c.take(near) for c in batch.columns], batch.schema.names)
            same = [_alike(a, b, percent) for a, b in zip(_sets(some.column("shingles_a")), _sets(some.column("shingles_b")))]
            yield some.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    # Both sides rename all columns, so that Spark deals the sets out once and reads them twice.
    a, b = (members.select(F.col("node").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("shingles").alias(f"shingles_{x}"))
            for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long")


def _rest_links(shared: DataFrame, known: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a band but no component yet.

    A pair is compared in the first band that it shares, and only as long as its
    task hasn't connected it by other links."""
    least = _margin(percent)
    placed = shared.join(known, "node", "left").select(
        "at", "band", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("at", "band").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    placed = placed.join(apart.filter("n > 2 and x < y").select("at", "band"), ["at", "band"])
    # Sets are large: they join last, when each row has its block.
    sizes = members.groupBy("node").agg(F.sum(F.octet_length("shingles") / 8 + 512).alias("size"))
    weights = placed.join(sizes, "node").groupBy("at", "band").agg(F.sum("size").alias("weight"))
    parts = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    placed = placed.join(weights.select("at", "band", parts.alias("parts")), ["at", "band"])
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).join(members, "node")

    def block(rows: pd.DataFrame, at: int, crossed: bool) -> Iterator[tuple[int, int]]:
        values = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, REGISTERS)
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        home, own = pd.factorize(rows["component"])[0], rows["own"].to_numpy()
        nodes = rows["node"].to_numpy()
        for i in range(len(nodes) - 1):
            rest = np.flatnonzero((home[i + 1:] != home[i]) & ((own[i + 1:] != own[i]) | (not crossed))) + i + 1
            equal = values[rest] == values[i]
            first = equal.reshape(-1, BANDS, BAND_ROWS).all(2).argmax(1) == at
            for j in rest[first & (estimate(equal.sum(1)) >= least)]:
                if home[i] != home[j] and _alike(sets[i], sets[j], percent):
                    home[home == home[j]] = home[i]
                    yield int(nodes[i]), int(nodes[j])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = ["at", "band", "low", "high"]
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            last = (held[key] == held[key].iloc[-1]).all(axis=1)
            yield links(held[~last], key)
            held = held[last]
        if held is not None:
            yield links(held, key)

    def links(rows: pd.DataFrame, key: list[str]) -> pd.DataFrame:
        found = [x for (at, _, low, high), group in rows.groupby(key, sort=False) for x in block(group, at, low != high)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    key = ["at", "band", "low", "high"]
    return blocks.repartition(*key).sortWithinPartitions(*key).select(
        *key, "own", "node", "component", "registers", "shingles").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths; a component's id is its smallest doc_id, and the document
    of that id is kept.  Documents without words are linked with nothing.  Rows of one
    doc_id are one document with several texts.  Rows without a doc_id stay apart: their
    component is null and they are kept.
    """
    signed = settled(signatures(docs, width, full=False))
    rows = signed.filter("n_shingles > 0 and doc_id is not null")
    nodes = rows.groupBy("key1", "key2").agg(F.min("doc_id").alias("node"))
    told = settled(rows.select("doc_id", "key1", "key2").join(nodes, ["key1", "key2"]).select("doc_id", "node").distinct())
    several = told.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b")
    several = told.join(several.select("doc_id", "a"), "doc_id").select("a", F.col("node").alias("b"))

    # One row for each band of each node; bands of a single node find nothing.
    heads = rows.join(nodes.withColumnRenamed("node", "doc_id"), ["key1", "key2", "doc_id"])
    bands = heads.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("at", "band"))
    firsts = bands.groupBy("at", "band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = settled(bands.join(firsts.filter("first < last").drop("last"), ["at", "band"]))
    wanted = shared.select("node").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    members = settled(signatures(texts, width, full=True).filter("n_shingles > 0")
                      .select(F.col("doc_id").alias("node"), "registers", "shingles"))

    pairs = shared.filter("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = settled(_star_links(pairs, members, percent).union(several))
    known = components(links)
    rest = _rest_links(shared.select("at", "band", "node"), known, members, percent)
    known = components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))
    found = told.groupBy("doc_id").agg(F.min("node").alias("node")).join(known, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, base_dir: str, width: int = 2) -> DataFrame:
    """The group of near copies that each document belongs to, and which one to keep."""
    return near_duplicates(read_documents(spark, base_dir), width)
