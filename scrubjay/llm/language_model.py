"""Log-probabilities of texts under a log-bilinear language model.

The most frequent words are classes of their own.  Each less frequent one joins the words that
follow the same frequent word unusually often, so that its place in a text counts too.  The
rarest share one class.  Within a class, a word is as likely as it is frequent, and unseen
words together are as likely as words that occurred once.  The next class depends on the two
before it: each of them adds its
vector to a prediction, whose product with a class's vector, plus a bias, is the
class's score.  Training runs over the counts of three classes in a row in all documents.  It
tells real next classes from noise (noise-contrastive estimation), so probabilities needn't
add up during it.  For scoring, the sums over all classes are
computed once for every pair of preceding classes, by products of matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import id_remainder, read_documents, settled, small_batches, text_or_empty

END, OTHER = 0, 1
#: Frequent words with a class of their own, and all classes: for each of the former, the end and the
#: rarest words there is one more class, of the words that follow it.  The counts of three classes
#: in a row go to the driver, so CLASSES ** 3 bounds its memory: 8.5 million counts.
OWN = 100
CLASSES, WIDTH = 2 * (OWN + 2), 24
#: Words whose counts every task holds; counts of the others are joined.
FREQUENT = 50_000
#: Noise classes for each real one; pairs of preceding classes in a step, and steps.
NOISE, BATCH, STEPS = 256, 1024, 1500


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end, which is written as an empty word."""
    return [*text.lower().split(), b""]


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column("text"):
                found.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    rows = docs.select(text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def preceding(classes: np.ndarray) -> np.ndarray:
    """The two classes before each token, as one number; a text begins after an end."""
    before = np.concatenate([[END, END], classes])
    return before[:-2] * CLASSES + before[1:-1]


def class_counts(docs: DataFrame, class_of: dict[bytes, int]) -> DataFrame:
    """key and n: how often each class follows two others in all texts, as one number below CLASSES ** 3."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int32)]
            for text in batch.column("text"):
                words = tokens(text.as_py())
                classes = np.fromiter(map(class_of.get, words, repeat(OTHER)), np.int32, len(words))
                found.append((preceding(classes) * CLASSES + classes).astype(np.int32))
            keys = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first]), pa.array(np.diff(first, append=len(keys)), pa.int64())], ["key", "n"])

    rows = docs.select(text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


class LogBilinear:
    """Vectors of the classes, by their place before the next word, and as the next word."""

    def __init__(self, frequency: np.ndarray, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.noise = frequency / frequency.sum()
        self.parts = {name: draw.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for name in ("second", "first", "next")}
        self.parts["bias"] = np.log(self.noise).astype(np.float32)

    def fit(self, key: np.ndarray, n: np.ndarray, seed: int = 4) -> None:
        """Fits the vectors to all keys of ``class_counts``.

        Each step draws pairs of preceding classes as often as they occur, and looks at all that
        follows them.  Every class serves as noise, with the number of times it would be drawn."""
        draw, every, p = np.random.default_rng(seed), np.arange(CLASSES), self.parts
        follow = np.zeros((CLASSES ** 2, CLASSES), np.float32)
        follow.reshape(-1)[key] = n
        total = follow.sum(1, dtype=float)
        follow /= np.maximum(total, 1)[:, None]
        ends, noise = np.cumsum(total), (NOISE * self.noise).astype(np.float32)
        mean = {k: np.zeros_like(v) for k, v in p.items()}
        square = {k: np.zeros_like(v) for k, v in p.items()}
        for step in range(1, STEPS + 1):
            at = np.searchsorted(ends, draw.random(BATCH) * ends[-1], side="right")
            one, two = at // CLASSES, at % CLASSES
            guess = p["second"][one] + p["first"][two]
            real = 1 / (1 + np.exp(np.log(noise) - guess @ p["next"].T - p["bias"]))
            up = (follow[at] * (1 - real) - noise * real) / BATCH
            change = up @ p["next"]
            slope = {"second": (every[:, None] == one).astype(np.float32) @ change,
                     "first": (every[:, None] == two).astype(np.float32) @ change, "next": up.T @ guess, "bias": up.sum(0)}
            rate = 0.02 * (1 - step / (STEPS + 1))
            for k, g in slope.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g ** 2 - square[k])
                p[k] += rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)

    def normalise(self) -> None:
        """Logarithm of the sum over all classes for every pair of preceding classes."""
        p = self.parts
        self.sums = np.empty(CLASSES ** 2, np.float32)
        for one in range(CLASSES):
            scores = (p["second"][one] + p["first"]) @ p["next"].T + p["bias"]
            top = scores.max(1)
            self.sums[one * CLASSES:(one + 1) * CLASSES] = top + np.log(np.exp(scores - top[:, None]).sum(1))

    def log10(self, classes: np.ndarray) -> np.ndarray:
        """Log-probability of each class after those before it."""
        context, p = preceding(classes), self.parts
        guess = p["second"][context // CLASSES] + p["first"][context % CLASSES]
        return (np.einsum("ij,ij->i", guess, p["next"][classes]) + p["bias"][classes] - self.sums[context]) / np.log(10)


@dataclass
class Model:
    place: dict[bytes, int]  #: frequent words by falling count, the end first
    count: np.ndarray
    kind: np.ndarray  #: the class of each of them, and at last that of all other words
    share: np.ndarray  #: log10 of each one's share of its class
    counts: DataFrame
    tokens: int
    words: int
    others: int  #: training tokens of words that aren't among the frequent ones
    unseen: float  #: probability of an unseen word within their class
    classes: LogBilinear


def _places(words: list[bytes], place: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))


def followed(docs: DataFrame, place: dict[bytes, int], own: np.ndarray) -> DataFrame:
    """at and before: which class of ``own`` comes before each frequent word more often than one would
    expect.  ``own`` has the class of every frequent word, OTHER for those that need one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column("text"):
                at = _places(tokens(text.as_py()), place)
                before = np.append(END, own[at[:-1]])
                wanted = (at >= 0) & (own[at] == OTHER)
                found.append(at[wanted] * CLASSES + before[wanted])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["key", "n"])

    rows = docs.select(text_or_empty().cast("binary").alias("text"))
    pairs = rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).select(
        F.floor(F.col("key") / CLASSES).alias("at"), (F.col("key") % CLASSES).alias("before"), "n")
    usual = pairs.groupBy("before").agg(F.sum("n").alias("all"))  # one row for each class
    return pairs.join(F.broadcast(usual), "before").groupBy("at").agg(
        F.max_by("before", F.struct(F.col("n") / F.pow("all", F.lit(0.75)), -F.col("before"))).alias("before"))


def train(docs: DataFrame) -> Model:
    """A model of all texts of ``docs`` (doc_id, text); null texts count as empty."""
    counts = settled(word_counts(docs))
    n, v, once, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1)),
        F.coalesce(F.sum(F.when(F.octet_length("word") == 0, F.col("n"))), F.lit(0))).first()
    frequent = counts.filter(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    place = {b"": 0, **{bytes(r.word): i + 1 for i, r in enumerate(frequent)}}
    count = np.array([ends, *[r.n for r in frequent]], float)
    others, once = n - int(count.sum()), once - int((count == 1).sum())

    kind = np.append(np.where(np.arange(len(count)) <= OWN, np.arange(len(count)) + 1, OTHER), OTHER)
    kind[0] = END
    for at, before in followed(docs, place, kind).collect():
        kind[at] = OWN + 2 + before
    frequency = np.ones(CLASSES) + np.bincount(kind, np.append(count, others), CLASSES)
    total = np.bincount(kind[:-1], count, CLASSES)
    share = np.log10(np.maximum(count, 1) / np.maximum(total[kind[:-1]], 1))

    follow = class_counts(docs, dict(zip(place, kind.tolist()))).toArrow().sort_by("key")
    model = LogBilinear(frequency)
    if len(follow):
        model.fit(follow.column("key").to_numpy(), follow.column("n").to_numpy())
    model.normalise()
    return Model(place, count, kind, share, counts, n, v, others, (once + 1) / (others + 2), model)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (add-one unigram) and score (the model's), both the
    log10 probability of the whole text, for every row of ``docs`` (doc_id, text).

    Null texts count as empty, which is an end alone.  Repeated rows stay.
    """
    place, count, kind, share, classes = model.place, model.count, model.kind, model.share, model.classes
    names = ["row", "word", "n", "doc_id", "n_tokens", "n_known", "log_more", "log_share", "log_class", "n_other"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = np.log10(count + 1)
        for batch in small_batches(batches):
            facts, rare = [], []
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                words = tokens(text)
                at = _places(words, place)
                kinds, known = kind[at], at[at >= 0]
                # The text's own figures travel as a word that can't occur.
                facts.append((row, b" %d" % row, 0, doc_id, len(words), int((count[known] > 0).sum()), float(more[known].sum()),
                              float(share[known].sum()), float(classes.log10(kinds).sum()), int((at < 0).sum())))
                rare += [(row, w, n) for w, n in Counter(words[i] for i in np.flatnonzero(at < 0)).items()]
            columns = [*zip(*facts)] or [()] * len(names)
            extra = [*zip(*rare)] or [()] * 3
            kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 4, *[pa.float64()] * 3, pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(a, k), pa.array(extra[i], k) if i < 3 else pa.nulls(len(rare), k)])
                 for i, (a, k) in enumerate(zip(columns, kinds))], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       text_or_empty().cast("binary").alias("text"))
    found = rows.mapInArrow(read, "row long, word binary, n long, doc_id long, n_tokens long, n_known long, "
                                  "log_more double, log_share double, log_class double, n_other long")
    counts = model.counts.select("word", F.col("n").alias("c"))
    each = lambda value: F.sum(F.when(F.col("c").isNotNull(), F.col("n") * value).otherwise(0))
    total = found.join(counts, "word", "left").groupBy("row").agg(
        *[F.max(c).alias(c) for c in names[3:]], each(F.lit(1)).alias("known"), each(F.log10(F.col("c") + 1)).alias("more"),
        each(F.log10("c")).alias("plain"), F.sum(F.when(F.col("c").isNull(), F.col("n")).otherwise(0)).alias("new"))
    seen = F.col("n_other") - F.col("new")
    level = np.log10([1 - model.unseen, max(model.others, 1), model.unseen, model.tokens + model.words + 1])
    return total.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
        (F.col("log_more") + F.col("more") - F.col("n_tokens") * float(level[3])).alias("base_score"),
        (F.col("log_class") + F.col("log_share") + F.col("plain") + seen * float(level[0] - level[1])
         + F.col("new") * float(level[2])).alias("score"))


def held_out() -> Column:
    return id_remainder("doc_id", 7) == 2


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of those that aren't held out."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    model = train(docs.filter(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                      F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
