"""Screening preparation against DuckDB; logistic fits against a numpy Newton fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from scrubjay.plans import screening
from tests.oracle import assert_same_rows, duckdb_result

CASES = ["ckd_profile", "ckd_missing_pattern_totals", "ckd_stored_value_conflicts",
         "ckd_missing_pattern", "ckd_incomplete_rows", "ckd_label_split",
         "ckd_derive_features", "ckd_design_matrix", "ckd_risk_factors", "clean_screening_survey"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(screening, name)(spark, base)
    want = duckdb_result(base, getattr(screening, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def _numpy_fit(x: np.ndarray, y: np.ndarray):
    b = np.zeros(x.shape[1])
    for _ in range(60):
        mu = 1.0 / (1.0 + np.exp(-x @ b))
        h = x.T @ (x * (mu * (1 - mu))[:, None])
        b = b + np.linalg.solve(h, x.T @ (y - mu))
    mu = 1.0 / (1.0 + np.exp(-x @ b))
    dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    h = x.T @ (x * (mu * (1 - mu))[:, None])
    return b, np.sqrt(np.diag(np.linalg.inv(h))), dev


def test_full_fit_matches_numpy(spark, sf001):
    got = screening.ckd_logistic_fit(spark, sf001).toPandas()
    pdf = pd.read_parquet(f"{sf001}/kidney_screen.parquet").dropna(
        subset=["ckd"] + screening.MODEL_FEATURES)
    x = np.column_stack([np.ones(len(pdf))] +
                        [pdf[f].astype(float) for f in screening.MODEL_FEATURES])
    b, se, dev = _numpy_fit(x, pdf["ckd"].to_numpy(float))
    assert list(got["term"]) == ["(Intercept)"] + screening.MODEL_FEATURES
    assert np.allclose(got["estimate"], b, rtol=1e-7, atol=1e-9)
    assert np.allclose(got["std_error"], se, rtol=1e-6)
    assert np.allclose(got["aic"], dev + 2 * len(b), rtol=1e-9)


def test_cross_validated_auc_matches_numpy(spark, sf001):
    got = {r.repeat: r for r in screening.ckd_cv_auc(spark, sf001).collect()}
    folds = [screening.hash_pick(10, "row_id", F.lit(r), seed=500).alias(f"fold{r}") for r in range(3)]
    columns = ["ckd", *screening.MODEL_FEATURES]
    pdf = spark.read.parquet(f"{sf001}/kidney_screen.parquet").select(*columns, *folds).toPandas().dropna(subset=columns)
    x = np.column_stack([np.ones(len(pdf)), pdf[screening.MODEL_FEATURES].to_numpy(float)])
    y, areas = pdf["ckd"].to_numpy(float), []
    for r in range(3):
        fold, score = pdf[f"fold{r}"].to_numpy(), np.empty(len(pdf))
        for f in range(10):
            score[fold == f] = x[fold == f] @ _numpy_fit(x[fold != f], y[fold != f])[0]
        sick, well = score[y == 1][:, None], score[y == 0]
        areas.append(((sick > well) + 0.5 * (sick == well)).mean())
        assert got[r].auc == pytest.approx(areas[-1], abs=1e-6)
        assert (got[r].positives, got[r].negatives) == ((y == 1).sum(), (y == 0).sum())
    assert len(got) == 4 and got[None].auc == pytest.approx(np.mean(areas), abs=1e-6)


def test_scores_never_nan(spark):
    df = spark.createDataFrame([(1, 800.0, None), (2, -800.0, None), (3, None, None),
                                (4, 0.0, 1)], "row_id long, x double, ckd int")
    out = {r["row_id"]: r["score"] for r in screening.score_with(
        df, {"(Intercept)": 0.0, "x": 1.0}).collect()}
    assert out == {1: 1.0, 2: 0.0}


def test_survey_cleaning_on_made_up_people(spark):
    made = [(5, 1.7, 70.0, 24.2), (3, 1.7, 70.0, 24.2), (7, 170.0, 154.322, 24.2), (8, 170.0, 154.322, None), (9, None, 154.0, 24.2), (10, 0.0, 70.0, 24.0)]
    df = spark.createDataFrame(made, "row_id long, height double, weight double, bmi double").withColumns(
        {"obese": F.lit(1), "ldl": F.lit(100.0), "hdl": F.lit(None).cast("double"), "total_chol": F.lit(9.0)})
    got = {r.row_id: r for r in screening.clean_survey(df).collect()}
    assert sorted(got) == [3, 7, 8, 9, 10] and [got[i].screenings for i in (3, 7)] == [2, 1]
    assert got[3].height == 170 and got[7].weight == pytest.approx(70, abs=0.01) and got[8].weight == 154.322
    assert got[7].bmi == pytest.approx(24.22, abs=0.01) and got[7].obese == 0 and got[8].obese == 1
    assert got[9].bmi is None and got[9].obese is None and got[10].bmi is None and got[3].total_chol is None
