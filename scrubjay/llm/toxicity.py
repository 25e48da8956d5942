"""Toxicity by multiple-instance learning.

Labels are known for whole documents, yet a few sentences make a document toxic.  Every
sentence gets a probability from a logistic model of its words and word beginnings (which
join the inflected forms of a word), and the document's is
that at least one sentence is toxic (noisy-or).  The model is trained through that
formula, so it also learns which sentences offend.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import id_remainder, read_documents, text_or_empty

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD_CHARACTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count beside whole words.
BEGINNINGS = (5, 6, 7)
#: Labelled documents that the weights are fitted to, and those beside them for each word that is rare there.
FITTED_DOCUMENTS = 20_000
FITTED_PER_WORD = 50
LEAST_DOCUMENTS = 3
#: A word tells if it at least doubles or halves the odds of a toxic label, beyond doubt: its toxic documents
#: lie so many standard deviations outside what these odds give.  So common words of little effect stay out at any size.
LEAST_ODDS, LEAST_SURPRISE = 2.0, 4.0
THRESHOLD = 0.3


def forms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]]


class Model:
    """Weights of words and beginnings (which end in ``*``); ``bias`` is the log-odds of a
    sentence without any of them."""

    def __init__(self, words: list[str]):
        self.place = {word: i for i, word in enumerate(words)}
        self.heads = {word.rstrip("*")[:BEGINNINGS[0]] for word in words}
        self.weight, self.bias = np.zeros(len(words)), -7.0

    def sentences(self, text: str) -> tuple[int, list[tuple[int, list[int]]]]:
        """How many sentences there are, and the known words of each that has some."""
        place, heads, short, known = self.place, self.heads, BEGINNINGS[0], []
        parts = SENTENCE_END.split(text.lower())
        for i, part in enumerate(parts):
            met = [w for w in WORD_CHARACTERS.findall(part) if w[:short] in heads]
            if words := {place[x] for w in met for x in forms(w) if x in place}:
                known.append((i, sorted(words)))
        return len(parts), known

    def fit(self, texts: pa.ListArray, toxic: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> None:
        """Gradient ascent (Adam) on the documents' log-likelihood.

        ``texts`` has the known words of each sentence of each document.  A sentence without
        known words counts as harmless, so only the others matter.
        Beyond FITTED_DOCUMENTS the penalty stays as it is, so that it doesn't outweigh rare words."""
        penalty *= min(1.0, FITTED_DOCUMENTS / max(len(texts), 1))
        bags = texts.flatten()
        doc, bag = (np.repeat(np.arange(len(x), dtype=np.int32), pc.list_value_length(x).to_numpy()) for x in (texts, bags))
        word = bags.flatten().to_numpy()
        base = 1 / (1 + np.exp(-self.bias))
        mean, square = np.zeros(len(self.weight)), np.zeros(len(self.weight))
        for t in range(1, rounds + 1):
            p = 1 / (1 + np.exp(-(self.bias + np.bincount(bag, self.weight[word], len(bags)))))
            harmless = np.log1p(-base) + np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts))
            positive = -np.expm1(harmless)
            # d log L / d logit of a sentence: p * (1 - positive) / positive if toxic, else -p.
            slope = p * np.where(toxic[doc] == 1, (1 - positive[doc]) / positive[doc], -1.0)
            gradient = np.bincount(word, slope[bag], len(self.weight)) / len(texts) - penalty * self.weight
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            self.weight += 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)

    def score(self, text: str) -> tuple[float, list[int]]:
        """The document's probability, and the sentences that are likelier toxic than not."""
        harmless, worst = np.log1p(-1 / (1 + np.exp(-self.bias))), []
        for i, words in self.sentences(text)[1]:
            logit = self.bias + sum(self.weight[words])
            harmless -= np.logaddexp(0, logit)
            if logit > 0:
                worst.append(i)
        return float(-np.expm1(harmless)), worst


def train(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", row_id: str = "doc_id",
          fitted: int = FITTED_DOCUMENTS) -> Model:
    """A model from texts and their labels of 0 or 1; rows with a null id or label are left out.

    All labelled rows count for choosing the words, and every one that tells is in the model.  The weights are fitted to about ``fitted`` documents, chosen
    by a hash of their id, and to more of those with words that are rare: about FITTED_PER_WORD
    for each word, or all it has.  Without labels of both kinds, every text scores near 0.
    """
    docs = docs.select(F.col(row_id).alias("id"), text_or_empty(text).alias("text"))
    # Always a merge join: the table of labels grows with the documents.
    labels = labels.filter(F.col(toxic).isin(0, 1)).select(
        F.col(row_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).hint("merge")
    n, n_toxic = docs.select("id").join(labels, "id").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return Model([])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)[^\W\d_]+"), F.lit(0)))
    begun = [F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in BEGINNINGS]
    # Only a document's distinct words travel to its label, as one text.
    rows_words = docs.select("id", F.array_join(words, " ").alias("words")).join(labels, "id").select(
        "toxic", F.split("words", " ").alias("words"))
    counts = (rows_words.select("toxic", F.explode(F.array_distinct(F.concat("words", *begun))).alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).filter((F.col("n") >= LEAST_DOCUMENTS) & (F.col("word") != "")))
    odds = n_toxic / (n - n_toxic)
    low, high = (x / (1 + x) for x in (odds / LEAST_ODDS, odds * LEAST_ODDS))
    above, below = ((F.col("t") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p)) for p in (high, low))
    chosen = counts.filter((above >= LEAST_SURPRISE) | (below <= -LEAST_SURPRISE)).select("word", "n").toArrow().sort_by("word")
    model = Model(chosen.column("word").to_pylist())
    share = min(1.0, 0.97 * fitted / n)
    shares = np.maximum(share, FITTED_PER_WORD / np.maximum(chosen.column("n").to_numpy(), 1)).tolist()

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            # One text at a time: all of a batch take several times its memory as Python strings.
            for id_, text, draw in zip(*(batch.column(c) for c in ("id", "text", "draw"))):
                id_, draw = id_.as_py(), draw.as_py()
                known = [words for _, words in model.sentences(text.as_py())[1]]
                if draw < max((shares[i] for words in known for i in words), default=share):
                    kept.append((id_, known))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in kept], batch.column("id").type), pa.array(
                [k[1] for k in kept], pa.list_(pa.list_(pa.int32())))], ["id", "bags"])

    drawn = docs.withColumn("draw", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / (1 << 30))
    kept = drawn.mapInArrow(bags, f"id {docs.schema['id'].dataType.simpleString()}, bags array<array<int>>")
    sample = kept.join(labels, "id").select("toxic", "bags").toArrow()
    model.fit(sample.column("bags").combine_chunks(), sample.column("toxic").to_numpy())
    return model


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``offending``: places of the toxic sentences,
    counted from 0.  Null and empty texts get the score of a harmless sentence.  Columns
    that already have these names are replaced."""

    @F.arrow_udf("struct<score:double,sentences:array<int>>")
    def judge(texts: pa.Array) -> pa.Array:
        done = [model.score(t.as_py() or "") for t in texts]
        return pa.array([{"score": s, "sentences": w} for s, w in done],
                        pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.int32()))]))

    return docs.withColumn("_judged", judge(F.col(text))).withColumns(
        {"toxicity": F.col("_judged.score"), "offending": F.col("_judged.sentences")}).drop("_judged")


def held_out() -> Column:
    """Documents whose labels are never learned, so that the scores can be judged on them."""
    return id_remainder("doc_id", 4) == 2


def document_model(docs: DataFrame, base_dir: str) -> Model:
    """The model learned from the labels of ``docs`` that aren't held out."""
    labels = docs.sparkSession.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return train(docs.filter(~held_out()), labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the number of offending sentences."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return scored(docs, document_model(docs, base_dir)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), F.size("offending").alias("n_offending"))
