"""Classifier evaluation as distributed aggregates: ROC points, AUC, accuracy
by cut-off, confusion tables and calibration.

Rows are first reduced to one row per (group, distinct score) with positive
and negative counts; the running totals along the score order then come from
:func:`scrubjay.operators.ranking.running_totals`, which spreads the ordered
scan over range partitions instead of one task per model.  Label 1 is the
positive class; rows lacking a score or a label are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.operators.ranking import running_totals

INF = float("inf")


def labelled(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())


def score_counts(df: DataFrame, group: str, score: str = "score",
                 label: str = "label") -> DataFrame:
    """(group, score, pos, neg): labelled rows per distinct score (repeats count)."""
    return (labelled(df, score, label).groupBy(group, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def class_totals(counts: DataFrame, group: str) -> DataFrame:
    return counts.groupBy(group).agg(F.sum("pos").cast("long").alias("P"),
                                     F.sum("neg").cast("long").alias("N"))


def auc(df: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """(group, auc, positives, negatives): the share of (positive, negative) pairs
    ordered correctly, ties counting one half; null when a class is absent.

    Computed as sum over distinct scores of pos * (negatives below + neg/2),
    with the negatives below from an ascending running total.
    """
    counts = score_counts(df, group, score, label)
    cum = running_totals(counts, [group], "score", ["neg"], descending=False)
    part = cum.select(group, "pos", "neg",
                      (F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0))
                      .alias("w"))
    agg = part.groupBy(group).agg(F.sum("w").alias("w"), F.sum("pos").cast("long").alias("P"),
                                  F.sum("neg").cast("long").alias("N"))
    return agg.select(
        group,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("w") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
        F.col("P").alias("positives"), F.col("N").alias("negatives"))


def roc_points(df: DataFrame, group: str, score: str = "score",
               label: str = "label") -> DataFrame:
    """(group, cut, tp, fp, tpr, fpr, accuracy) at +Infinity and every distinct
    score: a row is called positive when its score >= cut."""
    counts = score_counts(df, group, score, label)
    totals = class_totals(counts, group)
    cum = running_totals(counts, [group], "score", ["pos", "neg"], descending=True)
    at_scores = cum.select(group, F.col("score").alias("cut"),
                           F.col("cum_pos").cast("long").alias("tp"),
                           F.col("cum_neg").cast("long").alias("fp"))
    at_inf = totals.select(group, F.lit(INF).alias("cut"), F.lit(0).cast("long").alias("tp"),
                           F.lit(0).cast("long").alias("fp"))
    pts = at_scores.unionByName(at_inf).join(totals, group)
    return pts.select(
        group, "cut", "tp", "fp",
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide((F.col("tp") + F.col("N") - F.col("fp")).cast("double"),
                     F.col("P") + F.col("N")).alias("accuracy"))


def best_cutoff(points: DataFrame, group: str) -> DataFrame:
    """Per group: the cut of highest accuracy (ties to the largest cut) with its
    accuracy, tpr and fpr, and the largest tpr over all cuts."""
    pick = F.max_by(F.struct("cut", "accuracy", "tpr", "fpr"),
                    F.struct(F.col("accuracy"), F.col("cut")))
    return (points.groupBy(group).agg(pick.alias("b"), F.max("tpr").alias("max_tpr"))
            .select(group, "b.cut", "b.accuracy", "b.tpr", "b.fpr", "max_tpr"))


def points_under_fpr(points: DataFrame, group: str, cap: float = 0.19, n: int = 6) -> DataFrame:
    """Per group: the ``n`` ROC points with fpr < cap and highest tpr (ties to the
    larger cut), ranked 1..n.  ``row_number() <= n`` is planned as a group
    limit applied before the shuffle, so each task ships at most n rows per group."""
    w = Window.partitionBy(group).orderBy(F.col("tpr").desc(), F.col("cut").desc())
    return (points.filter(F.col("fpr") < cap)
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(group, "cut", "tpr", "fpr", "rank"))


def confusion(df: DataFrame, group: str, threshold: float, score: str = "score",
              label: str = "label") -> DataFrame:
    """(group, label, predicted, rows) with all four cells per group, predicted =
    score > threshold.  Counted as four conditional counts per group and then
    unpivoted, so empty cells are present without joining a cell grid."""
    lab = labelled(df, score, label)
    pred = F.col(score) > threshold
    pos = F.col(label) == 1
    cells = lab.groupBy(group).agg(
        F.count_if(~pos & ~pred).alias("c00"), F.count_if(~pos & pred).alias("c01"),
        F.count_if(pos & ~pred).alias("c10"), F.count_if(pos & pred).alias("c11"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(lv).alias("label"), F.lit(pv).alias("predicted"),
                 F.col(f"c{lv}{pv}").alias("rows")) for lv in (0, 1) for pv in (0, 1)]))
    return cells.select(group, stacked.alias("c")).select(group, "c.label", "c.predicted",
                                                          "c.rows")


def calibration(df: DataFrame, group: str, bins: int = 10, score: str = "score",
                label: str = "label") -> DataFrame:
    """Observed positive rate against mean score in equal-width score bins of
    [0, 1]; a score of exactly 1 goes to the top bin, scores outside are left out."""
    lab = labelled(df, score, label).filter((F.col(score) >= 0) & (F.col(score) <= 1))
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return (lab.groupBy(group, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
                 F.avg((F.col(label) == 1).cast("double")).alias("observed_rate")))


def approx_auc(df: DataFrame, group: str, points: int = 1000, accuracy: int = 5000,
               score: str = "score", label: str = "label") -> DataFrame:
    """AUC from a bounded summary: ``points`` evenly spaced quantiles of the positive
    and as many of the negative scores stand for all of them.

    Both come from sketches built in one pass, so each task sends one row per group
    and no other row moves.  Each class's quantiles are off by at most
    1/(2*points) + 1/accuracy of its rows, the AUC by at most twice that (0.0014),
    however the scores are spread.  Null when a class is absent."""
    positive = F.col(label) == 1
    at = [(i + 0.5) / points for i in range(points)]
    sketches = labelled(df, score, label).groupBy(group).agg(
        F.count_if(positive).alias("P"), F.count_if(~positive).alias("N"),
        *[F.percentile_approx(F.when(side, F.col(score)), at, accuracy).alias(name)
          for name, side in (("pos", positive), ("neg", ~positive))])
    found = sketches.select(group, "P", "N", F.explode(F.array(
        F.struct(F.lit(1).alias("pos"), F.col("pos").alias("scores")),
        F.struct(F.lit(0).alias("pos"), F.col("neg").alias("scores")))).alias("side"))
    rows = found.select(group, "P", "N", "side.pos", F.explode("side.scores").alias("score"))
    places = rows.groupBy(group, "P", "N", "score").agg(
        F.sum("pos").alias("pos"), F.sum(1 - F.col("pos")).alias("neg"))
    below = F.sum("neg").over(Window.partitionBy(group).orderBy("score")) - F.col("neg") / 2
    return places.withColumn("below", below).groupBy(group, "P", "N").agg(
        F.sum(F.col("pos") * F.col("below")).alias("w")).select(
        group, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("w") / points ** 2).alias("auc"),
        F.col("P").alias("positives"), F.col("N").alias("negatives"))
