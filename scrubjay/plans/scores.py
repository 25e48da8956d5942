"""Evaluation of fitted models from their stored scores (``model_scores``).

Every query works per model over rows that have both a score and a label;
repeated rows count each time and label 1 is the positive class.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scrubjay.operators import metrics, profile
from scrubjay.operators.ranking import running_totals
from scrubjay.sources.tables import read_table

DEFAULT_THRESHOLD = 0.119


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC per model with its class counts."""
    return metrics.auc(_scores(spark, base_dir), "model")


_COUNTS_SQL = """
WITH l AS (SELECT model, score, label FROM model_scores
           WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM l GROUP BY model, score),
t AS (SELECT model, CAST(sum(pos) AS BIGINT) AS P, CAST(sum(neg) AS BIGINT) AS N
      FROM c GROUP BY model)
"""

MODEL_AUC_SQL = _COUNTS_SQL + """
, r AS (SELECT model, score, pos, neg,
               coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 AS below FROM c)
SELECT t.model,
       CASE WHEN t.P = 0 OR t.N = 0 THEN NULL
            ELSE CAST(sum(r.pos * (r.below + r.neg / 2.0)) AS DOUBLE) / (t.P * t.N) END AS auc,
       t.P AS positives, t.N AS negatives
FROM r JOIN t ON r.model = t.model GROUP BY t.model, t.P, t.N
"""

_ROC_SQL = _COUNTS_SQL + """
, pts AS (
  SELECT model, score AS cut,
         CAST(sum(pos) OVER (PARTITION BY model ORDER BY score DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tp,
         CAST(sum(neg) OVER (PARTITION BY model ORDER BY score DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fp
  FROM c
  UNION ALL SELECT model, CAST('Infinity' AS DOUBLE), 0, 0 FROM t
), roc AS (
  SELECT p.model, p.cut, p.tp, p.fp,
         CASE WHEN t.P = 0 THEN NULL ELSE p.tp / t.P END AS tpr,
         CASE WHEN t.N = 0 THEN NULL ELSE p.fp / t.N END AS fpr,
         CASE WHEN t.P + t.N = 0 THEN NULL ELSE (p.tp + t.N - p.fp) / (t.P + t.N) END AS accuracy
  FROM pts p JOIN t ON p.model = t.model
)
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points per model at +Infinity and every distinct score."""
    return metrics.roc_points(_scores(spark, base_dir), "model").select(
        "model", "cut", "tp", "fp", "tpr", "fpr")


ROC_CURVE_SQL = _ROC_SQL + "SELECT model, cut, tp, fp, tpr, fpr FROM roc"


def accuracy_by_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per model at every cut."""
    return metrics.roc_points(_scores(spark, base_dir), "model").select(
        "model", "cut", "accuracy")


ACCURACY_BY_CUTOFF_SQL = _ROC_SQL + "SELECT model, cut, accuracy FROM roc"


def best_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut of maximum accuracy per model (ties to the largest cut)."""
    return metrics.best_cutoff(metrics.roc_points(_scores(spark, base_dir), "model"), "model")


BEST_CUTOFF_SQL = _ROC_SQL + """
SELECT model, arg_max(cut, (accuracy, cut)) AS cut, max(accuracy) AS accuracy,
       arg_max(tpr, (accuracy, cut)) AS tpr, arg_max(fpr, (accuracy, cut)) AS fpr,
       max(tpr) AS max_tpr
FROM roc GROUP BY model
"""


def roc_under_fpr(spark: SparkSession, base_dir: str, cap: float = 0.19, n: int = 6) -> DataFrame:
    """Per model the ``n`` best-tpr ROC points with fpr below ``cap``."""
    return metrics.points_under_fpr(metrics.roc_points(_scores(spark, base_dir), "model"),
                                    "model", cap, n)


ROC_UNDER_FPR_SQL = _ROC_SQL + """
SELECT model, cut, tpr, fpr, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY tpr DESC, cut DESC) AS rk
  FROM roc WHERE fpr < 0.19
) WHERE rk <= 6
"""


def confusion_matrix(spark: SparkSession, base_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Observed against predicted class counts per model, all four cells."""
    return metrics.confusion(_scores(spark, base_dir), "model", threshold)


CONFUSION_MATRIX_SQL = """
WITH l AS (SELECT model, label, CASE WHEN score > 0.119 THEN 1 ELSE 0 END AS predicted
           FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL),
cells AS (SELECT m.model, lv.label, pv.predicted
          FROM (SELECT DISTINCT model FROM l) m,
               (VALUES (0), (1)) lv(label), (VALUES (0), (1)) pv(predicted))
SELECT c.model, CAST(c.label AS INTEGER) AS label, CAST(c.predicted AS INTEGER) AS predicted,
       count(l.model) AS rows
FROM cells c LEFT JOIN l ON l.model = c.model AND (l.label = 1) = (c.label = 1)
                        AND l.predicted = c.predicted
GROUP BY c.model, c.label, c.predicted
"""


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed rate against mean score in ten equal-width score bins."""
    return metrics.calibration(_scores(spark, base_dir), "model", 10)


SCORE_CALIBRATION_SQL = """
SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM model_scores
WHERE score IS NOT NULL AND label IS NOT NULL AND score >= 0 AND score <= 1
GROUP BY 1, 2
"""


def model_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, exact quartiles, mean, max and null count of each model's scores."""
    return profile.grouped_summary(
        _scores(spark, base_dir), "model", "score",
        ("min_score", "q1", "median", "mean_score", "q3", "max_score", "null_scores"))


MODEL_SCORE_SUMMARY_SQL = """
SELECT model, min(score) AS min_score, quantile_cont(score, 0.25) AS q1,
       quantile_cont(score, 0.5) AS median, avg(score) AS mean_score,
       quantile_cont(score, 0.75) AS q3, max(score) AS max_score,
       count(*) - count(score) AS null_scores
FROM model_scores GROUP BY model
"""


def approx_model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per model from quantiles of each class's scores, within 0.0014 of the exact value."""
    return metrics.approx_auc(_scores(spark, base_dir), "model")


def shared_rows(scores: DataFrame) -> DataFrame:
    """Rows of persons scored and labelled by every model present in the table."""
    models = scores.select(F.count_distinct("model")).scalar()
    lab = metrics.labelled(scores)
    persons = (lab.groupBy("row_id").agg(F.count_distinct("model").alias("m"))
               .filter(F.col("m") == models).select("row_id"))
    return lab.join(persons, "row_id", "left_semi")


def model_comparison(spark: SparkSession, base_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """AUC and accuracy at ``threshold`` of each model over the shared persons."""
    shared = shared_rows(_scores(spark, base_dir))
    acc = shared.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(((F.col("score") > threshold).cast("int") == F.col("label")).cast("double"))
        .alias("accuracy"))
    return (acc.join(metrics.auc(shared, "model").select("model", "auc"), "model")
            .select("model", "rows", "auc", "accuracy"))


MODEL_COMPARISON_SQL = """
WITH l AS (SELECT * FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL),
persons AS (SELECT row_id FROM l GROUP BY row_id
            HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM model_scores)),
s AS (SELECT l.* FROM l JOIN persons USING (row_id)),
c AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY model, score),
r AS (SELECT model, score, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c),
a AS (SELECT model, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                         ELSE CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE)
                              / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
      FROM r GROUP BY model)
SELECT s.model, count(*) AS rows, a.auc,
       avg(CASE WHEN (CASE WHEN s.score > 0.119 THEN 1 ELSE 0 END) = s.label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM s JOIN a ON s.model = a.model GROUP BY s.model, a.auc
"""


def _both_scored(rows: DataFrame) -> DataFrame:
    """pair, label, score_a and score_b of everyone whom two models scored, for each two models."""
    each = metrics.labelled(rows).groupBy("model", "row_id").agg(
        F.min_by(F.struct("score", "label"), "score_id").alias("s"))
    a, b = (each.select("row_id", F.col("model").alias(f"model_{x}"), F.col("s.score").alias(f"score_{x}"),
                        F.col("s.label").alias(f"label_{x}")) for x in "ab")
    return a.join(b, "row_id").filter("model_a < model_b").select(
        F.struct("model_a", "model_b").alias("pair"), "row_id", F.col("label_a").alias("label"), "score_a", "score_b")


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def model_auc_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether two models' AUCs on the same people differ by more than chance (DeLong's test).

    A person's placement under a model is the share of the other class that the model puts
    on the right side; its mean is the AUC, and its spread between people gives the error."""
    people = _both_scored(read_table(spark, base_dir, "model_scores"))
    for x in "ab":
        counts = metrics.score_counts(people, "pair", f"score_{x}")
        places = running_totals(counts, ["pair"], "score", ["pos", "neg"])
        totals = metrics.class_totals(counts, "pair").withColumnRenamed("pair", "of")
        share = F.struct(  # of negatives below, and of positives above; equal scores count half
            F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.col("N")).alias("below"),
            F.try_divide(F.col("P") - F.col("cum_pos") + F.col("pos") / 2, F.col("P")).alias("above"))
        places = places.join(totals, F.col("pair") == F.col("of")).select(
            F.col("pair").alias("of"), F.col("score").alias("at"), share.alias(f"place_{x}"))
        people = people.join(places, (F.col("pair") == F.col("of")) & (F.col(f"score_{x}") == F.col("at"))).drop("of", "at")
    positive = F.col("label") == 1
    gap = lambda side: F.col(f"place_a.{side}") - F.col(f"place_b.{side}")
    sums = people.groupBy("pair").agg(
        F.count("*").alias("people"), F.count_if(positive).alias("P"), F.count_if(~positive).alias("N"),
        *[F.avg(F.when(positive, F.col(f"place_{x}.below"))).alias(f"auc_{x}") for x in "ab"],
        F.var_samp(F.when(positive, gap("below"))).alias("vp"), F.var_samp(F.when(~positive, gap("above"))).alias("vn"))
    error = F.when((F.col("P") > 1) & (F.col("N") > 1), F.sqrt(F.col("vp") / F.col("P") + F.col("vn") / F.col("N")))
    z = F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("std_error"))
    return sums.withColumn("std_error", error).withColumn("z_value", z).select(
        "pair.*", "people", "auc_a", "auc_b", "std_error", "z_value", _two_sided("z_value").alias("p_value"))


def model_group_performance(spark: SparkSession, base_dir: str, threshold: float = 0.119) -> DataFrame:
    """AUC, sensitivity and specificity of each model among women, men and each race group;
    people are called positive above ``threshold``."""
    person = read_table(spark, base_dir, "kidney_screen").select(
        "row_id", F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                                      for c in ("female", "racegrp")])).alias("a"))
    rows = metrics.labelled(read_table(spark, base_dir, "model_scores")).join(person, "row_id").select(
        F.struct("model", "a.attribute", "a.value").alias("part"), "score", "label")
    positive, called = F.col("label") == 1, F.col("score") > threshold
    rates = rows.groupBy(F.col("part").alias("of")).agg(
        F.count("*").alias("people"), F.count_if(positive).alias("positives"),
        F.avg(F.when(positive, called.cast("int"))).alias("sensitivity"),
        F.avg(F.when(~positive, (~called).cast("int"))).alias("specificity"))
    return metrics.auc(rows, "part").select("part", "auc").join(rates, F.col("part") == F.col("of")).select(
        "part.*", "people", "positives", "auc", "sensitivity", "specificity")


MODEL_GROUP_PERFORMANCE_SQL = """
WITH people AS (
  SELECT row_id, 'female' AS attribute, CAST(female AS VARCHAR) AS value FROM kidney_screen
  UNION ALL SELECT row_id, 'racegrp', racegrp FROM kidney_screen
), rows AS (
  SELECT model, attribute, value, score, (label = 1)::INTEGER AS positive
  FROM model_scores JOIN people USING (row_id) WHERE score IS NOT NULL AND label IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER part + (count(*) OVER (PARTITION BY model, attribute, value, score) - 1) / 2.0 AS place
  FROM rows WINDOW part AS (PARTITION BY model, attribute, value ORDER BY score)
)
SELECT model, attribute, value, count(*) AS people, CAST(sum(positive) AS BIGINT) AS positives,
       CASE WHEN sum(positive) BETWEEN 1 AND count(*) - 1
            THEN (sum(positive * place) - sum(positive) * (sum(positive) + 1) / 2.0)
                 / (sum(positive) * (count(*) - sum(positive))) END AS auc,
       avg((score > 0.119)::INTEGER) FILTER (WHERE positive = 1) AS sensitivity,
       avg((score <= 0.119)::INTEGER) FILTER (WHERE positive = 0) AS specificity
FROM ranked GROUP BY model, attribute, value
"""
