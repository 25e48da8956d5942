"""Model-evaluation queries against DuckDB, the MLlib evaluator and made-up rows."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest

from scrubjay.operators import metrics
from scrubjay.plans import scores
from tests.oracle import assert_same_rows, duckdb_result

CASES = ["model_auc", "roc_curve", "accuracy_by_cutoff", "best_cutoff", "roc_under_fpr",
         "confusion_matrix", "score_calibration", "model_score_summary", "model_comparison",
         "model_group_performance"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(scores, name)(spark, base)
    want = duckdb_result(base, getattr(scores, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_auc_agrees_with_evaluator(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    df = scores._scores(spark, sf001)
    ours = {r["model"]: r["auc"] for r in metrics.auc(df, "model").collect()}
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="lab",
                                       metricName="areaUnderROC", numBins=0)
    for m, a in ours.items():
        sub = metrics.labelled(df).filter(F.col("model") == m).select(
            "score", F.col("label").cast("double").alias("lab"))
        assert abs(ev.evaluate(sub) - a) < 1e-9


def test_approx_auc_close(spark, sf001):
    exact = {r["model"]: r for r in scores.model_auc(spark, sf001).collect()}
    for r in scores.approx_model_auc(spark, sf001).collect():
        assert abs(r["auc"] - exact[r["model"]]["auc"]) <= 0.005
        assert r["positives"] == exact[r["model"]]["positives"]
        assert r["negatives"] == exact[r["model"]]["negatives"]


def test_approx_auc_of_odd_scores(spark):
    """Outliers, ties, few rows, and one class alone."""
    draw = np.random.default_rng(1)
    spread = [("outlier", float(s), int(draw.random() < s)) for s in draw.random(5000)] + [("outlier", 1e12, 0)]
    skewed = [("skewed", float(s), int(i % 7 == 0)) for i, s in enumerate(np.exp(30 * draw.normal(size=5000)))]
    tied = [("tied", round(s, 1), label) for _, s, label in spread[:-1]]
    few = [("few", 0.9, 1), ("few", 0.5, 1), ("few", 0.5, 0), ("few", 0.7, 0), ("one", 0.3, 1), ("none", None, 1)]
    df = spark.createDataFrame(spread + skewed + tied + few, "model string, score double, label int").repartition(7)
    got, want = ({r.model: r for r in f(df, "model").collect()} for f in (metrics.approx_auc, metrics.auc))
    assert got.keys() == want.keys() == {"outlier", "skewed", "tied", "few", "one"}
    assert got["one"].auc is None and want["one"].auc is None
    for model in got.keys() - {"one"}:
        assert abs(got[model].auc - want[model].auc) <= 0.0014
    assert all(got[m][2:] == want[m][2:] for m in got)


def test_auc_edge_rows(spark):
    rows = ([("tied", 0.5, 1), ("tied", 0.5, 0), ("tied", 0.5, 0)] +
            [("sep", 0.9, 1), ("sep", 0.8, 1), ("sep", 0.1, 0)] +
            [("one", 0.3, 1), ("one", 0.4, 1), ("one", None, 0), ("one", 0.2, None)])
    df = spark.createDataFrame(rows, "model string, score double, label int")
    got = {r["model"]: r["auc"] for r in metrics.auc(df, "model").collect()}
    assert got == {"tied": 0.5, "sep": 1.0, "one": None}
    pts = metrics.roc_points(df, "model").filter("model = 'sep'").orderBy("cut").collect()
    assert [(p["cut"], p["tp"], p["fp"]) for p in pts] == [
        (0.1, 2, 1), (0.8, 2, 0), (0.9, 1, 0), (float("inf"), 0, 0)]
    cells = metrics.confusion(df, "model", 0.5).filter("model = 'one'").collect()
    assert len(cells) == 4 and sum(c["rows"] for c in cells) == 2


def delong(rows):
    """{(model, model): (people, auc, auc, error)} of rows (score_id, model, row_id, score, label)."""
    known = {}
    for _, model, person, score, label in sorted(r for r in rows if r[3] is not None and r[4] is not None):
        known.setdefault(model, {}).setdefault(person, (score, label))
    out = {}
    for a, b in itertools.combinations(sorted(known), 2):
        shared = sorted(known[a].keys() & known[b].keys())
        if not shared:
            continue
        ill = np.array([known[a][p][1] == 1 for p in shared])
        places = []
        for model in (a, b):
            s = np.array([known[model][p][0] for p in shared])
            right = np.sign(s[ill][:, None] - s[~ill]) / 2 + 0.5
            places.append((right.mean(1), right.mean(0)) if ill.any() and (~ill).any() else (np.full(ill.sum(), np.nan), np.full((~ill).sum(), np.nan)))
        gaps = [x - y for x, y in zip(*places)]
        error = sum(g.var(ddof=1) / len(g) for g in gaps) ** 0.5 if min(map(len, gaps)) > 1 else None
        auc = [p[0].mean() if ill.any() and (~ill).any() else None for p in places]
        out[a, b] = (len(shared), *auc, error)
    return out


def assert_differences(got, want):
    assert {(r.model_a, r.model_b) for r in got} == set(want)
    for r in got:
        people, a, b, error = want[r.model_a, r.model_b]
        z = (a - b) / error if error else None
        p = math.erfc(abs(z) / math.sqrt(2)) if error else None
        for found, expected in zip((r.people, r.auc_a, r.auc_b, r.std_error, r.z_value, r.p_value), (people, a, b, error, z, p)):
            assert found == (None if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-12))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_auc_difference(spark, data_root, folder):
    rows = scores._scores(spark, f"{data_root}/{folder}").toPandas()
    rows = rows.astype(object).where(rows.notna(), None)
    assert_differences(scores.model_auc_difference(spark, f"{data_root}/{folder}").collect(),
                       delong(rows.itertuples(index=False, name=None)))


def test_auc_difference_of_few_or_equal_scores(spark):
    made = [("a", i, i % 5 / 5, i % 2) for i in range(10)] + [("b", i, i % 5 / 10, i % 2) for i in range(10)]
    made += [("c", 1, 0.5, 1), ("c", 2, 0.5, 0), ("d", 3, 0.1, 1), ("a", 3, 0.9, 0), ("e", 99, 0.1, 1), ("e", 3, None, 1)]
    rows = [(i, *r) for i, r in enumerate(made)]
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, "score_id long, model string, row_id long, score double, label int").write.parquet(
        f"{folder}/model_scores.parquet")
    assert_differences(scores.model_auc_difference(spark, folder).collect(), delong(rows))
