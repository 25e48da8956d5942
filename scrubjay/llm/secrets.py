"""Finds credentials in texts by their form and by how random they look.

Three patterns find assigned values, access key ids and long hexadecimal strings.
Other long strings are judged by two Markov models of characters: one of random
strings and one of ordinary identifiers and words.  A string is reported if the
logarithm of its likelihood ratio is at least ``LEAST_RATIO``.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, text_or_empty

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
#: Whole runs of at least 24: shorter runs are no finds, and no find starts inside a run.
HEXADECIMAL = r"[0-9a-f]{24,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_RATIO = 12.0
#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
SIZE = len(ALPHABET) + 1
FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, with code-point positions: the text between
    the matches and the matches themselves, laid end to end, give the places."""
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.struct(F.lit(0).alias("at"), F.lit([]).cast(FOUND).alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["between"])
        end = start + F.length(pair["hit"])
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(hits)), hits,
                       lambda a, b: F.struct(a.alias("between"), b.alias("hit")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, nothing, step)["found"]).otherwise(F.lit([]).cast(FOUND))


def by_form(text: Column) -> Column:
    """Finds of the three patterns, as an array of start, kind, end and value."""
    assigned = F.filter(_matches(text, ASSIGNED, 0), lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 2)) >= 6)
    access = F.filter(_matches(text, ACCESS_KEY, 1), lambda x: F.length(x["value"]) >= 20)
    return F.concat(assigned, access, _matches(text, HEXADECIMAL, 2))


def _apart(one: Column, others: Column) -> Column:
    return ~F.exists(others, lambda other: (other["start"] < one["end"]) & (one["start"] < other["end"]))


def labelled_strings(docs: DataFrame, found: str = "_form", long: str = "_long") -> DataFrame:
    """Training samples from texts: what the patterns found is random (the value only),
    every other long string is ordinary."""
    random = F.transform(found, lambda x: F.struct(
        F.when(x["kind"] == 0, F.regexp_extract(x["value"], ASSIGNED, 2)).otherwise(x["value"]).alias("value"),
        F.lit(1).alias("random")))
    ordinary = F.transform(F.filter(long, lambda x: _apart(x, F.col(found))),
                           lambda x: F.struct(x["value"].alias("value"), F.lit(0).alias("random")))
    return docs.select(F.inline(F.concat(random, ordinary)))


def _codes(value: Column) -> Column:
    """Place of each character in the alphabet, from 1; 0 for all others."""
    return F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of neighbouring characters.

    ``samples`` has value (string) and random (0 or 1); null values are left out.  With no
    samples of a kind, its model takes all characters as equally likely.
    """
    codes = samples.filter("value is not null").select("random", _codes(F.col("value")).alias("codes"))
    pairs = codes.select("random", F.explode(F.zip_with(
        F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes")),
        lambda a, b: a * SIZE + b)).alias("pair"))
    counts = [[1.0] * SIZE ** 2 for _ in range(2)]
    for random, pair, n in pairs.filter("pair is not null").groupBy("random", "pair").count().collect():
        counts[random][pair] += n
    rows = [[sum(c[i:i + SIZE]) for i in range(0, SIZE ** 2, SIZE)] for c in counts]
    return [math.log(counts[1][i] / rows[1][i // SIZE]) - math.log(counts[0][i] / rows[0][i // SIZE])
            for i in range(SIZE ** 2)]


def log_ratio(value: Column, model: list[float]) -> Column:
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda so_far, code: F.struct(code.alias("last"), (so_far["sum"] + F.when(
        so_far["last"] < 0, 0.0).otherwise(F.get(table, so_far["last"] * SIZE + code))).alias("sum"))
    return F.aggregate(_codes(value), start, step)["sum"]


def scanned(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end, value) in order of start and
    kind, positions in code points, end exclusive.

    Trains the character models on the strings of ``docs`` itself.  Null texts count as
    empty.  Every row stays; a column that is already named secrets is replaced.
    """
    parts = {"_form": by_form(text_or_empty(text)), "_long": _matches(text_or_empty(text), LONG_STRING, 3)}
    model = train(labelled_strings(docs.select(text).withColumns(parts)))
    random = F.filter("_long", lambda x: _apart(x, F.col("_form")) & (log_ratio(x["value"], model) >= LEAST_RATIO))
    return docs.withColumns(parts).withColumn("secrets", F.array_sort(F.concat("_form", random))).drop(*parts)


def redacted(text: Column, secrets: Column, mark: str = "[removed]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans by one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, x: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, x["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], x["end"]).alias("at"), F.when(
            (x["start"] >= so_far["at"]), F.concat(so_far["out"], gap, F.lit(mark))).otherwise(so_far["out"]).alias("out"))

    done = F.aggregate(secrets, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by pattern, a digest of the patterns'
    finds, and all spans, those judged random included."""
    formal = F.filter("secrets", lambda x: x["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return scanned(read_documents(spark, base_dir).select("doc_id", "text")).select(
        "doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:3])],
        F.sha2(_listed(formal).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
