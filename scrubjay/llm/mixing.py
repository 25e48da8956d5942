"""Mixes documents to target weights over a tree of domain, language and source.

Every node passes its token budget on to its children by weight.  A child can take
no more than ``max_epochs`` times its tokens; what it can't take goes to its siblings,
and only a family that is short as a whole leaves budget to its parent's siblings.
A leaf then repeats its documents for whole epochs and adds the beginning of one
more epoch, in an order that a seed and the epoch's number decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, settled, text_or_empty

LEVELS = ["domain", "language", "origin"]
BYTES_PER_TOKEN = 4
#: Children weigh their tokens to this power by default, which lifts small ones.
EVENNESS = 0.7
#: A leaf with more rows in the tree than this is joined by a shuffle instead of a broadcast.
LEAVES_SENT = 50_000
DIGITS, DIGIT_BITS = 3, 8


def budgets(leaves: DataFrame, levels: list[str], budget: float, max_epochs: float,
            evenness: float = EVENNESS) -> DataFrame:
    """``leaves`` (levels, tokens and, if wanted, weight) with ``budget``: the tokens to take.

    The weights of a node's leaves add up to its own; only ratios between siblings matter.
    Without a weight column, each node weighs its tokens to the power ``evenness``.
    """
    given = "weight" in leaves.columns
    room = F.sum("tokens") * max_epochs
    above = leaves.agg(F.least(F.lit(float(budget)), room).alias("budget"))
    for depth in range(1, len(levels) + 1):
        parents, node = levels[:depth - 1], levels[:depth]
        weight = F.sum("weight") if given else F.pow(F.sum("tokens"), F.lit(evenness))
        nodes = leaves.groupBy(*node).agg(room.alias("room"), weight.alias("share"))
        nodes = nodes.filter("room > 0").join(above, parents) if parents else nodes.filter("room > 0").crossJoin(above)
        family = Window.partitionBy(*(parents or [F.lit(0)]))
        fullest = family.orderBy(F.col("room") / F.col("share"), node[-1])
        spent = F.sum("room").over(fullest) - F.col("room")
        weights = F.sum("share").over(family) - F.sum("share").over(fullest) + F.col("share")
        # Siblings that are full come first; the rest get one amount for each unit of weight.
        nodes = nodes.withColumn("rate", (F.col("budget") - spent) / weights)
        above = nodes.withColumn("rate", F.max("rate").over(family)).select(
            *node, F.least("room", F.col("share") * F.col("rate")).alias("budget"))
    return leaves.join(above, levels)


def mixed(docs: DataFrame, levels: dict[str, Column], row_id: Column, tokens: Column,
          budget: float | None = None, max_epochs: float = 4, weights: DataFrame | None = None,
          seed: int = 11) -> DataFrame:
    """``docs`` once for each time it is chosen, with the ``levels`` and ``epoch`` (from 0).

    ``budget`` is in tokens; by default as many as ``docs`` has.  ``weights`` has the
    levels and weight; sources that it lacks are left out.  Null level values count as
    "", rows without tokens go with their leaf's order, and rows with equal ids and texts
    are chosen together.  Columns of ``docs`` named like a level or epoch are replaced.
    """
    names = list(levels)
    marked = docs.withColumns(
        {**{name: F.coalesce(value.cast("string"), F.lit("")) for name, value in levels.items()},
         "_id": F.xxhash64(row_id), "_tokens": tokens.cast("long")}).drop("epoch")
    slim = settled(marked.select(*names, "_id", "_tokens"))
    leaves = slim.groupBy(*names).agg(F.sum("_tokens").alias("tokens"))
    total = slim.agg(F.sum("_tokens")).first()[0] or 0
    if weights is not None:
        leaves = leaves.join(weights.select(*names, "weight").filter("weight > 0"), names)
    leaves = budgets(leaves, names, total if budget is None else budget, max_epochs).withColumns(
        {"epochs": F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"), "cut": F.lit(0).cast("long")})
    leaves = settled(leaves.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")))
    small = leaves.count() <= LEAVES_SENT
    near = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    # Find how far the last epoch's order goes, one digit of the hash at a time.
    span = 1 << DIGITS * DIGIT_BITS
    order = F.pmod(F.xxhash64("_id", F.lit(seed), "epochs"), F.lit(span))
    for digit in reversed(range(DIGITS)):
        unit = 1 << digit * DIGIT_BITS
        step = F.floor((order - F.col("cut")) / unit)
        counts = (slim.join(near(leaves.select(*names, "epochs", "cut")), names).withColumn("step", step)
                  .filter(F.col("step").between(0, (1 << DIGIT_BITS) - 1))
                  .groupBy(*names, "step").agg(F.sum("_tokens").alias("n")))
        upto = F.sum("n").over(Window.partitionBy(*names).orderBy("step"))
        fits = (counts.withColumn("upto", upto).join(near(leaves.select(*names, "rest")), names)
                .filter("upto <= rest").groupBy(*names).agg(F.max("step").alias("step"), F.max("upto").alias("used")))
        leaves = settled(leaves.join(fits, names, "left").withColumns(
            {"cut": F.col("cut") + F.coalesce(F.col("step") + 1, F.lit(0)) * unit,
             "rest": F.col("rest") - F.coalesce("used", F.lit(0))}).drop("step", "used"))
    times = F.col("epochs") + (order < F.col("cut")).cast("int")
    return (marked.join(near(leaves.select(*names, "epochs", "cut")), names)
            .withColumn("_times", times).filter("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .drop("_id", "_tokens", "epochs", "cut", "_times"))


def document_tree() -> dict[str, Column]:
    """Domain by length (note, article, book), language and source of a document."""
    size = F.octet_length(text_or_empty())
    domain = F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book")
    return dict(zip(LEVELS, [domain, F.col("lang"), F.col("source")]))


def document_tokens_estimate() -> Column:
    return F.ceil(F.octet_length(text_or_empty()) / BYTES_PER_TOKEN)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix over all documents: a row for each time that a document is used.

    Small languages and sources are repeated up to four times, large ones cut, and the mix
    has as many tokens as the corpus."""
    docs = read_documents(spark, base_dir)
    chosen = mixed(docs.select("doc_id", "text", "lang", "source"), document_tree(), F.col("doc_id"),
                   document_tokens_estimate())
    return chosen.select("doc_id", *LEVELS, document_tokens_estimate().alias("n_tokens"), "epoch")
