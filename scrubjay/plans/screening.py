"""Queries over the kidney-disease screening survey (``kidney_screen``).

Preparation (profiles, missing patterns, derived features, indicators, the
labelled/unlabelled split) and the logistic risk model: a full fit with
standard errors, backward elimination by AIC, cross-validated AUC and
scoring with given coefficients.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.functions.numeric import body_mass_index, hash_pick, inverse_logit
from scrubjay.operators import features, logistic, metrics, profile
from scrubjay.session import run_folder, spread
from scrubjay.sources import sinks
from scrubjay.sources.tables import KIDNEY_MEASURES, KIDNEY_SCREEN, read_table, table_path

# Measures imputed by predictive mean matching, in the order they are visited.
IMPUTED_MEASURES = ["age", "weight", "height", "waist", "sbp", "dbp", "hdl", "ldl"]
# Features of the logistic model, in model order.
MODEL_FEATURES = [
    "age", "female", "educ", "unmarried", "income", "insured", "weight", "height", "waist",
    "sbp", "dbp", "hdl", "ldl", "dyslipidemia", "pvd", "activity", "poor_vision", "smoker",
    "hypertension", "fam_hypertension", "diabetes", "fam_diabetes", "stroke", "cvd",
    "fam_cvd", "chf", "anemia",
]
CUT = 0.119


def _screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kidney_screen")


def ckd_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, exact quartiles, mean, max and null count of each measure."""
    return profile.numeric_summary(_screen(spark, base_dir), KIDNEY_MEASURES)


CKD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min_value, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"max({c}) AS max_value, count(*) - count({c}) AS nulls FROM kidney_screen"
    for c in KIDNEY_MEASURES)


def ckd_missing_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present/absent patterns over the eight imputed measures, with counts."""
    return profile.missing_pattern(_screen(spark, base_dir), IMPUTED_MEASURES)


CKD_MISSING_PATTERN_SQL = """
SELECT pattern, count(*) AS rows,
       CAST(length(pattern) - length(replace(pattern, '0', '')) AS INTEGER) AS missing
FROM (SELECT """ + " || ".join(
    f"CASE WHEN {c} IS NULL THEN '0' ELSE '1' END" for c in IMPUTED_MEASURES) + """ AS pattern
      FROM kidney_screen)
GROUP BY pattern
"""


def ckd_missing_pattern_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with the number of nulls in each imputed measure and in all of them together."""
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in IMPUTED_MEASURES]
    return _screen(spark, base_dir).agg(*nulls).withColumn("total", sum(F.col(c) for c in IMPUTED_MEASURES))


CKD_MISSING_PATTERN_TOTALS_SQL = ("SELECT " + ", ".join(f"count(*) - count({c}) AS {c}" for c in IMPUTED_MEASURES)
                                  + ", " + " + ".join(f"count(*) - count({c})" for c in IMPUTED_MEASURES)
                                  + " AS total FROM kidney_screen")


def ckd_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """People lacking at least one of the measures to impute (age aside)."""
    return features.incomplete_rows(_screen(spark, base_dir), IMPUTED_MEASURES[1:])


CKD_INCOMPLETE_ROWS_SQL = """
SELECT row_id, missing_count FROM (
  SELECT row_id, CAST(""" + " + ".join(
    f"({c} IS NULL)::INTEGER" for c in IMPUTED_MEASURES[1:]) + """ AS INTEGER) AS missing_count
  FROM kidney_screen
) WHERE missing_count > 0
"""


def ckd_label_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person tagged 'train' (label known) or 'score' (label missing)."""
    return features.label_split(_screen(spark, base_dir), "ckd")


CKD_LABEL_SPLIT_SQL = """
SELECT row_id, CASE WHEN ckd IS NOT NULL THEN 'train' ELSE 'score' END AS part FROM kidney_screen
"""


def ckd_derive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """bmi, obese and total_chol recomputed from their source measures."""
    return features.derive_risk_features(_screen(spark, base_dir)).select(
        "row_id", "bmi", "obese", "total_chol")


CKD_DERIVE_FEATURES_SQL = """
SELECT row_id, bmi, CAST(CASE WHEN bmi IS NULL THEN NULL WHEN bmi > 29 THEN 1 ELSE 0 END AS INTEGER) AS obese,
       ldl + hdl AS total_chol
FROM (SELECT row_id, ldl, hdl,
             CASE WHEN height = 0 THEN NULL ELSE weight / ((height / 100.0) * (height / 100.0)) END AS bmi
      FROM kidney_screen)
"""


def ckd_stored_value_conflicts(spark: SparkSession, base_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Stored bmi, obese and total_chol values that contradict the person's own measures:
    one row per person and column; the numbers may differ by ``tolerance``, the flag not at all."""
    s = _screen(spark, base_dir)
    columns = {"bmi": tolerance, "obese": 0.0, "total_chol": tolerance}
    kept = s.withColumns({f"stored_{c}": F.col(c).cast("double") for c in columns})
    each = [F.struct(F.lit(c).alias("column_name"), F.col(f"stored_{c}").alias("stored"),
                     F.col(c).cast("double").alias("recomputed"), F.lit(most).alias("most"))
            for c, most in columns.items()]
    return (features.derive_risk_features(kept).select("row_id", F.inline(F.array(*each)))
            .filter(F.abs(F.col("stored") - F.col("recomputed")) > F.col("most")).drop("most"))


CKD_STORED_VALUE_CONFLICTS_SQL = f"""
WITH again AS ({CKD_DERIVE_FEATURES_SQL}), pairs AS (
  SELECT row_id, 'bmi' AS column_name, s.bmi AS stored, a.bmi AS recomputed, 0.01 AS most
  FROM kidney_screen s JOIN again a USING (row_id)
  UNION ALL SELECT row_id, 'obese', s.obese, a.obese, 0 FROM kidney_screen s JOIN again a USING (row_id)
  UNION ALL SELECT row_id, 'total_chol', s.total_chol, a.total_chol, 0.01 FROM kidney_screen s JOIN again a USING (row_id)
)
SELECT row_id, column_name, stored, recomputed FROM pairs WHERE abs(stored - recomputed) > most
"""


def ckd_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators for every race group and every care source but the first."""
    s = _screen(spark, base_dir)
    return s.select("row_id", *features.indicator_columns(s, ["racegrp"], ["care_source"]))


CKD_DESIGN_MATRIX_SQL = """
SELECT row_id,
""" + ",\n".join(
    f"  CAST(CASE WHEN {v} IS NULL THEN NULL WHEN {v} = '{lv}' THEN 1 ELSE 0 END AS INTEGER) AS {v}_{lv}"
    for v, lv in [("racegrp", "black"), ("racegrp", "hispa"), ("racegrp", "other"),
                  ("racegrp", "white"), ("care_source", "DrHMO"), ("care_source", "clinic"),
                  ("care_source", "noplace"), ("care_source", "other")]) + """
FROM kidney_screen
"""


# ------------------------------------------------------------ logistic model

def _coef_frame(spark: SparkSession, table) -> DataFrame:
    schema = T.StructType([T.StructField("term", T.StringType())] + [
        T.StructField(c, T.DoubleType()) for c in table.columns[1:]])
    rows = [tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v
                  for v in r) for r in table.itertuples(index=False, name=None)]
    return spark.createDataFrame(rows, schema)


def fit_full_model(df: DataFrame, label: str = "ckd",
                   feats: list[str] = MODEL_FEATURES) -> tuple[logistic.Fit, list[str]]:
    """Full logistic fit on rows with the label and all features present;
    exactly collinear features are left out (null estimate)."""
    data = logistic.packed(spread(logistic.design(df, label, feats))).persist(StorageLevel.MEMORY_AND_DISK)
    terms = [logistic.INTERCEPT] + list(feats)
    alias = logistic.aliased_columns(data, len(terms))
    fit = logistic.fit_many(data, (~alias)[None, :])[0]
    data.unpersist()
    return fit, terms


def ckd_logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression of ckd on all features with
    standard errors, z and p values and the model AIC."""
    fit, terms = fit_full_model(_screen(spark, base_dir))
    return _coef_frame(spark, logistic.coefficient_table(fit, terms))


def eliminate(df: DataFrame, label: str = "ckd",
              feats: list[str] = MODEL_FEATURES) -> tuple[logistic.Fit, list[str], list[str]]:
    """Backward elimination by AIC from the full model; returns the final fit,
    the term list and the dropped terms."""
    data = logistic.packed(spread(logistic.design(df, label, feats))).persist(StorageLevel.MEMORY_AND_DISK)
    terms = [logistic.INTERCEPT] + list(feats)
    alias = logistic.aliased_columns(data, len(terms))
    fit, dropped = logistic.backward_eliminate(data, terms, start=~alias)
    data.unpersist()
    return fit, terms, dropped


def ckd_backward_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of the model left by backward elimination, with the final AIC."""
    fit, terms, _ = eliminate(_screen(spark, base_dir))
    table = logistic.coefficient_table(fit, terms)
    table = table[[bool(a) for a in fit.active]]
    return _coef_frame(spark, table[["term", "estimate", "std_error", "p_value", "aic"]])


def score_with(df: DataFrame, coefficients: dict[str, float], scale: str = "probability",
               rows: str = "unlabelled", label: str = "ckd") -> DataFrame:
    """row_id, eta and score (probability or log-odds) for the selected rows with
    every needed feature present."""
    eta, needed = logistic.linear_predictor(df, coefficients)
    keep = F.lit(True)
    for f in needed:
        keep = keep & F.col(f).isNotNull()
    if rows == "unlabelled":
        keep = keep & F.col(label).isNull()
    elif rows == "labelled":
        keep = keep & F.col(label).isNotNull()
    elif rows != "all":
        raise ValueError("rows must be 'unlabelled', 'labelled' or 'all'")
    out = df.filter(keep).select("row_id", eta.alias("eta"))
    score = F.col("eta") if scale == "link" else inverse_logit("eta")
    return out.select("row_id", "eta", score.alias("score"))


def fitted_coefficients(df: DataFrame) -> dict[str, float]:
    """Coefficients of the full model fitted on the labelled rows."""
    fit, terms = fit_full_model(df)
    return {t: float(b) for t, b, a in zip(terms, fit.beta, fit.active) if a}


def ckd_logistic_scores(spark: SparkSession, base_dir: str,
                        coefficients: dict[str, float] | None = None,
                        scale: str = "probability", rows: str = "unlabelled") -> DataFrame:
    """Scores from given coefficients (by default those of the full model fitted
    on the same table)."""
    s = _screen(spark, base_dir)
    coefs = coefficients if coefficients is not None else fitted_coefficients(s)
    return score_with(s, coefs, scale, rows)


def cv_auc(df: DataFrame, label: str = "ckd", feats: list[str] = MODEL_FEATURES,
           folds: int = 10, repeats: int = 3, seed: int = 500) -> DataFrame:
    """Repeated k-fold cross-validated AUC of the logistic model.

    Folds come from a hash of (row_id, repeat, seed), so they do not depend on
    partitioning.  All folds x repeats models are fitted together, one pass
    per Newton step; every labelled row is then scored by the model that did
    not see it.  Output: one row per repeat with its pooled held-out AUC, plus
    a row with repeat = null holding the mean over repeats.
    """
    spark = df.sparkSession
    base = df.select("row_id", *[hash_pick(folds, "row_id", F.lit(r), seed=seed).alias(f"fold{r}")
                                 for r in range(repeats)], label, *feats)
    data = logistic.design(base, label, feats,
                           extra=["row_id"] + [f"fold{r}" for r in range(repeats)])
    data = spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    terms = [logistic.INTERCEPT] + list(feats)
    p = len(terms)
    rows = []
    for r in range(repeats):
        fits = logistic.fit_many(data, np.ones((folds, p), dtype=bool), fold_col=f"fold{r}",
                                 folds=np.arange(folds))
        for f, fit in enumerate(fits):
            rows.append((r, f, [float(b) for b in fit.beta]))
    coefs = spark.createDataFrame(rows, "repeat int, fold long, beta array<double>")
    held = (data.select("row_id", "y", "x", F.posexplode(F.array(*[
        F.col(f"fold{r}") for r in range(repeats)])).alias("repeat", "fold"))
        .join(coefs, ["repeat", "fold"]))
    eta = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    scored = held.select("repeat", inverse_logit(eta).alias("score"),
                         F.col("y").cast("int").alias("label"))
    per = metrics.auc(scored, "repeat").select("repeat", "auc", "positives", "negatives")
    data.unpersist()
    mean = per.agg(F.lit(None).cast("int").alias("repeat"), F.avg("auc").alias("auc"),
                   F.first("positives").alias("positives"), F.first("negatives").alias("negatives"))
    return per.unionByName(mean)


def ckd_cv_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold cross-validated AUC of the full logistic model, repeated three times."""
    return cv_auc(_screen(spark, base_dir))


# ------------------------------------------------------------ imputation

def ckd_nearest_mean_impute(spark: SparkSession, base_dir: str, target: str = "ldl",
                            predictors: tuple[str, ...] = ("age", "hdl")) -> DataFrame:
    """Fill ``target`` from the complete row with the nearest regression prediction."""
    from scrubjay.operators.impute import nearest_mean_fill
    return nearest_mean_fill(_screen(spark, base_dir), target, list(predictors))


def ckd_pmm_impute(spark: SparkSession, base_dir: str, m: int = 5, maxit: int = 25,
                   seed: int = 500, keep: int = 5) -> DataFrame:
    """The eight body measures imputed by chained predictive mean matching
    (chain ``keep`` of ``m``, ``maxit`` sweeps): row_id and the measures."""
    from scrubjay.operators.impute import pmm_impute
    s = _screen(spark, base_dir).select("row_id", *IMPUTED_MEASURES)
    return pmm_impute(s, IMPUTED_MEASURES, m=m, maxit=maxit, seed=seed, keep=keep)


def ckd_knn_fill_category(spark: SparkSession, base_dir: str, target: str = "diabetes",
                          k: int = 5, predictors: tuple[str, ...] = tuple(IMPUTED_MEASURES),
                          ) -> DataFrame:
    """Fill a 0/1 or level indicator by majority vote of its k nearest people."""
    from scrubjay.operators.neighbours import knn_fill
    return knn_fill(_screen(spark, base_dir), target, list(predictors), k)


def ckd_knn_k_selection(spark: SparkSession, base_dir: str, target: str = "diabetes",
                        predictors: tuple[str, ...] = tuple(IMPUTED_MEASURES)) -> DataFrame:
    """Accuracy of k = 5, 7, ..., 23 by ten-fold cross-validation repeated three times."""
    from scrubjay.operators.neighbours import choose_k
    return choose_k(_screen(spark, base_dir), target, list(predictors))


# ------------------------------------------------------------ cleaning and risk factors

RISK_FACTORS = ["female", "obese", "educ", "unmarried", "income", "insured", "dyslipidemia", "pvd", "poor_vision",
                "smoker", "hypertension", "fam_hypertension", "diabetes", "fam_diabetes", "stroke", "cvd", "fam_cvd",
                "chf", "anemia"]


def ckd_risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratio of kidney disease with its 95 % interval for each yes/no factor, from the people
    for whom both are known.  One pass counts all factors."""
    cells = {"with_ckd": (1, 1), "with_healthy": (1, 0), "without_ckd": (0, 1), "without_healthy": (0, 0)}
    counts = _screen(spark, base_dir).agg(*[
        F.struct(*[F.count_if((F.col(f) == has) & (F.col("ckd") == ill)).alias(name) for name, (has, ill) in cells.items()])
        .alias(f) for f in RISK_FACTORS])
    each = counts.select(F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("n")) for f in RISK_FACTORS]))
                         .alias("x")).select("x.factor", "x.n.*")
    a, b, c, d = (F.col(name).cast("double") for name in cells)
    odds = F.when(F.least(*cells) > 0, a * d / (b * c))
    width = 1.96 * F.sqrt(sum(F.try_divide(F.lit(1.0), n) for n in (a, b, c, d)))
    return each.withColumn("odds_ratio", odds).select(
        "*", F.exp(F.log("odds_ratio") - width).alias("ci_low"), F.exp(F.log("odds_ratio") + width).alias("ci_high"))


CKD_RISK_FACTORS_SQL = "WITH counts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, count(*) FILTER ({f} = 1 AND ckd = 1) AS with_ckd, count(*) FILTER ({f} = 1 AND ckd = 0) "
    f"AS with_healthy, count(*) FILTER ({f} = 0 AND ckd = 1) AS without_ckd, "
    f"count(*) FILTER ({f} = 0 AND ckd = 0) AS without_healthy FROM kidney_screen" for f in RISK_FACTORS) + """
), ratios AS (
  SELECT *, CASE WHEN least(with_ckd, with_healthy, without_ckd, without_healthy) > 0 THEN
    with_ckd * without_healthy / (with_healthy * without_ckd) END AS odds_ratio FROM counts
)
SELECT *, CASE WHEN odds_ratio > 0 THEN exp(ln(odds_ratio) - 1.96 * sqrt(
           1 / with_ckd + 1 / with_healthy + 1 / without_ckd + 1 / without_healthy)) END AS ci_low,
       CASE WHEN odds_ratio > 0 THEN exp(ln(odds_ratio) + 1.96 * sqrt(
           1 / with_ckd + 1 / with_healthy + 1 / without_ckd + 1 / without_healthy)) END AS ci_high
FROM ratios
"""

POUNDS_PER_KG = 2.2046


def clean_survey(survey: DataFrame) -> DataFrame:
    """One row per person, with ``screenings``, the number of equal rows.

    Heights below 3 are in metres and become centimetres.  A weight that gives 2.15 to 2.25
    times the stored bmi is in pounds and becomes kilograms.  bmi, obese and total_chol are then
    recomputed; all other values pass as they are."""
    facts = [c for c in survey.columns if c != "row_id"]
    people = survey.groupBy(*facts).agg(F.min("row_id").alias("row_id"), F.count("*").alias("screenings"))
    metres = (F.col("height") > 0) & (F.col("height") < 3)
    sized = people.withColumn("height", F.when(metres, F.col("height") * 100).otherwise(F.col("height")))
    excess = F.try_divide(body_mass_index("weight", "height"), F.col("bmi"))
    weighed = sized.withColumn("weight", F.when(excess.between(2.15, 2.25), F.col("weight") / POUNDS_PER_KG)
                               .otherwise(F.col("weight")))
    return features.derive_risk_features(weighed).select(*survey.columns, "screenings")


def run_survey_job(spark: SparkSession, source: str, target: str) -> str:
    """Clean the survey at ``source`` and write it to ``target``, replacing earlier output whole."""
    return sinks.write_parquet(clean_survey(spark.read.schema(KIDNEY_SCREEN).parquet(source)), target)


def clean_screening_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned screening survey (written, then read)."""
    return spark.read.parquet(run_survey_job(
        spark, table_path(base_dir, "kidney_screen"), run_folder(spark, "screening_survey")))


_FACTS = [c for c in KIDNEY_SCREEN.names if c != "row_id"]
CLEAN_SCREENING_SURVEY_SQL = f"""
WITH people AS (SELECT {", ".join(_FACTS)}, min(row_id) AS row_id, count(*) AS screenings
                FROM kidney_screen GROUP BY {", ".join(_FACTS)}
), sized AS (SELECT * REPLACE (CASE WHEN height > 0 AND height < 3 THEN height * 100 ELSE height END AS height) FROM people
), weighed AS (
  SELECT * REPLACE (CASE WHEN height <> 0 AND bmi <> 0 AND weight / ((height / 100) * (height / 100)) / bmi BETWEEN 2.15 AND 2.25
                         THEN weight / 2.2046 ELSE weight END AS weight) FROM sized
), derived AS (
  SELECT * REPLACE (CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END AS bmi,
                    ldl + hdl AS total_chol) FROM weighed
)
SELECT {", ".join("CAST((bmi > 29) AS INTEGER) AS obese" if c == "obese" else c for c in KIDNEY_SCREEN.names)}, screenings
FROM derived
"""
