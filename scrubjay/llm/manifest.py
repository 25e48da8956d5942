"""A Merkle manifest of a dataset, and proofs that single records belong to it.

Every record is a leaf.  Runs of neighbouring nodes are hashed to one node of the level
above, until one root is left, which stands for the whole dataset.  The tree is stored as
content-addressed records: a digest leads to the digests of its children.

A node's path from the root is a text of digits, one for each child to take.  Requests for
leaves descend along their digits.  All requests below a node share its way, so each level
is one join, no node is a hot key, and a level's work is that of its distinct nodes.  The
children that a request doesn't take are its proof: hashed with the leaf from the bottom up,
they must give the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.common import numbered, settled

#: Children of a node; paths have one digit for each level, so at most 10.
FAN_OUT = 8


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a record's values as text, each with its length; null differs from every text."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*sized))


def _digits(place: Column, rows: Column) -> Column:
    """The path below the top of a tree of ``rows`` leaves: empty if there is only one."""
    octal = lambda x: F.conv(x.cast("string"), 10, FAN_OUT)
    return F.when(rows == 1, "").otherwise(F.lpad(octal(place), F.length(octal(rows - 1)), "0"))


def with_paths(leaves: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``leaves`` with ``path`` and ``depth``, the number of its digits that lie inside the group.

    Each group has a tree of its own, in the given order of its leaves; the groups' roots, in
    order of their names (null first), are the leaves of the tree above them.
    """
    below = _digits(F.col("place"), F.col("rows"))
    return numbered(leaves, [group], order).select(
        *leaves.columns, F.concat(_digits(F.col("turn"), F.col("turns")), below).alias("path"), F.length(below).alias("depth"))


def build(leaves: DataFrame) -> tuple[DataFrame, str | None]:
    """The manifest of ``leaves`` (path, digest) and its root's digest, null without leaves.

    The manifest has one row for each distinct inner node of a level: level (the root's is 0),
    digest, children.
    """
    depths = sorted(r[0] for r in leaves.select(F.length("path")).distinct().collect())
    records, nodes = [], None
    for level in range(max(depths, default=0), 0, -1):
        if level in depths:
            own = leaves.filter(F.length("path") == level).select("path", "digest")
            nodes = own if nodes is None else nodes.union(own)
        runs = nodes.groupBy(F.substring("path", 1, level - 1).alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct("path", "digest"))).alias("run"))
        runs = settled(runs.select(F.col("parent").alias("path"), F.col("run.digest").alias("children"),
                                   digest(F.array_join("run.digest", "")).alias("digest")))
        nodes = runs.select("path", "digest")
        records.append(runs.select(F.lit(level - 1).alias("level"), "digest", "children").distinct())
    if not records:
        empty = leaves.select(F.lit(0).alias("level"), "digest", F.array("digest").alias("children")).limit(0)
        return empty, next((r[0] for r in leaves.select("digest").take(1)), None)
    return reduce(DataFrame.union, records), nodes.first()["digest"]


def prove(manifest: DataFrame, root: str | None, requests: DataFrame) -> DataFrame:
    """``requests`` (with a path) with ``found``, the digest of the node there, and ``proof``.

    A proof has one step for each level, from the node up: the digests ``before`` and ``after``
    the own one in its run, joined.  A path may end at an inner node, such as a group's root.
    Paths that lead nowhere are left out.
    """
    name = F.struct(*requests.columns)
    asked = settled(requests.withColumn("_ask", name).groupBy(
        F.expr("left(path, length(path) - 1)").alias("at")).agg(F.collect_list("_ask").alias("asks")))
    open_ = settled(asked.select(F.explode(F.sequence(F.lit(0), F.length("at"))).alias("n"), "at")
                    .select(F.expr("left(at, n)").alias("at")).distinct())
    step = F.struct(
        F.array_join(F.slice("children", 1, F.col("turn")), "").alias("before"),
        F.array_join(F.slice("children", F.col("turn") + 2, FAN_OUT), "").alias("after"))
    depth = open_.agg(F.max(F.length("at"))).first()[0]
    spark, answers = requests.sparkSession, []
    whole = requests.filter("path = ''").withColumns(
        {"found": F.lit(root), "proof": F.array().cast("array<struct<before:string,after:string>>")})
    front = spark.range(1).select(F.lit("").alias("at"), F.lit(root).alias("digest"),
                                  F.array().cast("array<struct<before:string,after:string>>").alias("trail"))
    for level in range(0 if depth is None else depth + 1):
        opened = settled(front.join(manifest.filter(F.col("level") == level).drop("level"), "digest"))
        turn = F.substring(F.col("ask.path"), level + 1, 1).cast("int")
        answers.append(opened.join(asked, "at").withColumn("ask", F.explode("asks")).withColumn("turn", turn)
                       .filter((F.length("ask.path") == level + 1) & (F.col("turn") < F.size("children")))
                       .select("ask.*", F.get("children", F.col("turn")).alias("found"),
                               F.reverse(F.concat("trail", F.array(step))).alias("proof")))
        front = (opened.select("at", "children", "trail", F.posexplode("children").alias("turn", "digest"))
                 .select(F.concat("at", F.col("turn").cast("string")).alias("at"), "digest",
                         F.concat("trail", F.array(step)).alias("trail"))
                 .join(open_, "at", "left_semi"))
    return reduce(DataFrame.union, answers, whole)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests of a proof."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
