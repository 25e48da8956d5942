"""Removes long passages that occur more than once in a corpus, by suffix arrays.

Every string of ``LENGTH`` bytes has an anchor: of the ``GRAM``-byte strings inside it, the
one with the smallest hash.  Equal strings have equal anchors, so neighbouring strings with
one anchor travel together as a run, and only runs of one anchor need be compared.

* The only run of an anchor holds repeated strings only if the anchor stands at several places in
  it, as in periodic text; otherwise it holds nothing that is repeated.
* If several runs of an anchor are all equal, all their strings are repeated.
* The others meet in tasks, which sort their suffixes in two stages: those smaller than the
  suffix after them are sorted directly, the rest follow from a scan of the buckets.
  Neighbours in that order with ``LENGTH`` bytes in common are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, settled, text_or_empty

LENGTH = 200
GRAM = 96
#: Starts in one run at most.
LONGEST_RUN = 256
#: Bytes whose hashes are computed, and whose suffixes are sorted, at once.
BYTES_AT_ONCE = 1 << 20
#: Runs of one anchor that meet in a task; more are split, and every two parts meet.
RUNS_PER_PART = 4096
#: Size in bits of the maps by which tasks skip anchors without repeats (some pass by chance).
MAP_BITS = 1 << 26
BASE = 0x9E3779B97F4A7C15
OF_BYTE = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on, put together from halves of 1, 2, ... 64 bytes."""
    hashes, n = {1: OF_BYTE[data]}, 1
    while n < 64:
        h = hashes[n]
        hashes[2 * n] = h[:-n] * _power(n) + h[n:]
        n *= 2
    long, short = hashes[64], hashes[GRAM - 64]
    h = long[:len(data) - GRAM + 1] * _power(GRAM - 64) + short[64:64 + len(data) - GRAM + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """anchor, content hash, start and number of starts of each run in texts laid end to end, and
    whether some of its strings may be equal."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    hashes = _gram_hashes(data)
    least, width, window = hashes, 1, LENGTH - GRAM + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[window - width:window - width + n])
    inside = np.ones(n, bool)
    for end in ends:
        inside[max(end - LENGTH + 1, 0):end] = False
    new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, n))
    start, size = start[inside[start]], size[inside[start]]
    pieces = -(-size // LONGEST_RUN)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + place * LONGEST_RUN
    size = np.minimum(np.repeat(size, pieces) - place * LONGEST_RUN, LONGEST_RUN)
    # The grams at every GRAM-th place and the last one cover the run's bytes.
    last = start + size + LENGTH - 1 - GRAM
    content = hashes[last] + size.astype(np.uint64)
    for offset in range(0, LONGEST_RUN + LENGTH, GRAM):
        content = content * np.uint64(BASE) + hashes[np.minimum(start + offset, last)]
    # A string that begins with the anchor is the last of its run, unless the anchor comes again.
    begun = np.append(0, np.cumsum(hashes[:n] == least))
    return least[start].astype(np.int64), content.astype(np.int64), start, size, begun[start + size - 1] > begun[start]


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` (bytes, the last of them 0) in the order of at least the LENGTH bytes from there on."""
    n = len(data)
    padded = np.append(data, np.zeros(LENGTH + 8, np.uint8)).astype(np.uint64)
    word = padded[:-7]
    for i in range(1, 8):
        word = word << np.uint64(8) | padded[i:len(padded) - 7 + i]
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[following] > 0

    # Stage 1: sort by eight bytes, then by five more at a time (which leaves 24 bits of a key for
    # the group of ties), as long as strings are tied that differ within LENGTH bytes, which
    # three hashed grams tell.
    grams = _gram_hashes(np.append(data, np.zeros(LENGTH, np.uint8)))
    middle, last = (LENGTH - GRAM) // 2, LENGTH - GRAM
    whole = (grams[:n] * np.uint64(BASE) + grams[middle:middle + n]) * np.uint64(BASE) + grams[last:last + n]
    order = np.flatnonzero(smaller)
    order = order[np.argsort(word[order], kind="stable")]
    open_, key, own = np.arange(len(order)), word[order], np.zeros(len(order), np.int64)
    for depth in range(8, LENGTH + 5, 5):
        own = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))[:len(own)])
        string = whole[order[open_]]
        mixed = np.zeros(len(own) + 1, bool)
        mixed[own[1:][(own[1:] == own[:-1]) & (string[1:] != string[:-1])]] = True
        open_, own = open_[mixed[own]], own[mixed[own]]
        if depth >= LENGTH or not len(open_):
            break
        at = order[open_]
        key = own.astype(np.uint64) << np.uint64(40) | word[np.minimum(at + depth, len(word) - 1)] >> np.uint64(24)
        turn = np.argsort(key)
        order[open_], key = at[turn], key[turn]

    # Stage 2: a suffix larger than the one after it comes in its bucket when that one is met.
    firsts = np.searchsorted(data[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    done = []

    def induce(found: np.ndarray) -> None:
        done.append(found)
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        turn = np.argsort(first, kind="stable")
        before, first = before[turn], first[turn]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[data[part[0]]].append(part)

    for value in range(256):
        for found in waiting[value]:  # grows while it is read
            induce(found)
        if firsts[value] < firsts[value + 1]:
            induce(order[firsts[value]:firsts[value + 1]])
    return np.concatenate(done)


def repeated_starts(strings: list[bytes]) -> list[np.ndarray]:
    """For each string, the places from which LENGTH bytes also occur elsewhere in ``strings``.

    Equal strings are sorted once; all their places are repeated."""
    number: dict[bytes, int] = {}
    which = [number.setdefault(string, len(number)) for string in strings]
    several = np.bincount(which) > 1
    data = np.frombuffer(b"\0".join(number) + b"\0", np.uint8)
    sizes = np.array([len(s) for s in number])
    first = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(data) + 1, np.int8)
    np.add.at(whole, first, 1)
    np.add.at(whole, first + np.maximum(sizes - LENGTH + 1, 0), -1)
    order = suffix_order(data)
    order = order[np.cumsum(whole)[order] > 0]
    a, b = order[:-1], order[1:]
    for i in range(LENGTH):  # common prefixes of neighbours, as far as they matter
        same = data[a + i] == data[b + i]
        a, b = a[same], b[same]
    found = np.unique(np.append(a, b))
    parts = np.split(found, np.searchsorted(found, first[1:]))
    return [np.arange(max(sizes[i] - LENGTH + 1, 0)) if several[i] else parts[i] - first[i] for i in which]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes laid end to end, ends) of groups of rows."""
    held, size, first = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= BYTES_AT_ONCE or i + 1 == batch.num_rows:
            yield first, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(t) for t in held])
            held, size, first = [], 0, i + 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, ends in _texts(batch):
            anchor, content, _, _, inner = runs(data, ends)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(inner)], ["anchor", "content", "inner"])


def _bit_map(anchors: DataFrame) -> np.ndarray:
    """A map of fixed size with a bit set for each anchor."""
    bit = F.pmod("anchor", F.lit(MAP_BITS))
    longs = anchors.groupBy(F.floor(bit / 64).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(anchor, {MAP_BITS}) % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 64, np.int64)
    out[longs.column("at").to_numpy()] = longs.column("bits").to_numpy()
    return out


def _is_set(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    at = anchor % MAP_BITS
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def repeated_spans(texts: DataFrame) -> DataFrame:
    """key1, key2, start and end of byte ranges that are repeated; ``texts`` has the two keys
    and text (binary).  Ranges of one text may overlap."""
    found = texts.select("text").mapInArrow(_anchors, "anchor long, content long, inner boolean")
    counts = settled(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("x"), F.max("content").alias("y"),
                                                 F.max("inner").alias("inner"))
                     .filter("n > 1 or inner").select("anchor", "n", F.expr("n > 1 and x = y").alias("equal")))
    again, mixed = _bit_map(counts), _bit_map(counts.filter("not equal"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in ("key1", "key2")]
            for first, data, ends in _texts(batch):
                anchor, _, start, size, _ = runs(data, ends)
                some = _is_set(again, anchor)
                anchor, start, size = anchor[some], start[some], size[some]
                row = np.searchsorted(ends, start, "right")
                text = data.tobytes()
                strings = [text[a:a + n + LENGTH - 1] if m else None
                           for a, n, m in zip(start.tolist(), size.tolist(), _is_set(mixed, anchor).tolist())]
                begin = start - np.append(0, ends)[row]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (anchor, keys[0][first + row], keys[1][first + row], begin, size)), pa.array(strings, pa.binary())],
                    ["anchor", "key1", "key2", "start", "size", "string"])

    met = texts.mapInArrow(read, "anchor long, key1 long, key2 long, start long, size long, string binary").join(counts, "anchor")
    met = settled(met)
    equal = met.filter("equal").select("key1", "key2", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("end"))

    parts = F.ceil(F.col("n") / RUNS_PER_PART).cast("int")
    split = met.filter("not equal").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("key1", "key2", "start"), F.col("parts")).cast("int")
    split = split.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = ["anchor", "low", "high"]
    split = split.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).select(
        *key, "parts", "key1", "key2", "start", "string")
    return equal.union(split.repartition(*key).sortWithinPartitions(*key).mapInPandas(
        _compare, "key1 long, key2 long, start long, end long"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts the suffixes of whole groups: of many small ones at once, of a split anchor's
    parts by themselves, as a run may stand in several of those."""
    key, held = ["anchor", "low", "high"], None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        if held["string"].str.len().sum() < BYTES_AT_ONCE:
            continue
        last = (held[key] == held[key].iloc[-1]).all(axis=1)
        yield from _compared(held[~last], key)
        held = held[last]
    if held is not None:
        yield from _compared(held, key)


def _compared(rows: pd.DataFrame, key: list[str]) -> Iterator[pd.DataFrame]:
    for _, group in [(0, rows[rows["parts"] == 1]), *rows[rows["parts"] > 1].groupby(key)]:
        if len(group):
            starts = repeated_starts(group["string"].tolist())
            spans = []
            for places, a, b, begin in zip(starts, group["key1"], group["key2"], group["start"]):
                cuts = np.flatnonzero(np.diff(places) > LENGTH) + 1 if len(places) else []
                spans += [(a, b, begin + p[0], begin + p[-1] + LENGTH) for p in np.split(places, cuts) if len(p)]
            yield pd.DataFrame(spans, columns=["key1", "key2", "start", "end"], dtype="int64")


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed ranges) and kept (the remaining UTF-8
    bytes) of every row of ``docs`` (doc_id, text).

    Removes each byte that a string of LENGTH bytes covers which also starts anywhere else in
    ``docs``, in the same text included; all copies go.  Null texts count as empty and
    repeated rows as copies of each other.
    """
    text = text_or_empty()
    texts = docs.select("doc_id", F.xxhash64(text, F.lit(1)).alias("key1"), F.xxhash64(text, F.lit(2)).alias("key2"),
                        text.cast("binary").alias("text"))
    spans = repeated_spans(texts.select("key1", "key2", "text")).distinct().groupBy("key1", "key2").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                text, at, removed, ranges, kept = text.as_py(), 0, 0, 0, []
                for span in found.as_py() or ():
                    if span["start"] > at or not ranges:
                        ranges += 1
                        kept.append(text[at:span["start"]])
                        at = span["start"]
                    removed += max(span["end"] - at, 0)
                    at = max(at, span["end"])
                rows.append((len(text), removed, ranges, b"".join(kept) + text[at:]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["key1", "key2"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated text, with a digest of what stays."""
    return without_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
