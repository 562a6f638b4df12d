import math

import numpy as np
from pyspark.sql import functions as F

from filingframe.operators.sampling import random_per_entity, sample_fraction, sample_n
from filingframe.operators.scale import standardize
from filingframe.plans import datasets, evaluate, explore


def test_longest_mission_threshold(spark):
    flags = ", ".join(f"{c} int" for c in datasets.FLAG_COLUMNS)
    zeros = (0,) * len(datasets.FLAG_COLUMNS)
    rows = [("a", 2015, "x" * 39, *zeros), ("b", 2015, "y" * 40, *zeros), ("b", 2016, "z" * 40, *zeros), ("b", 2014, "short", *zeros)]
    df = spark.createDataFrame(rows, f"ein string, tax_year int, mission string, {flags}")
    out = [(r.ein, r.tax_year) for r in datasets.longest_text_per_entity(df).collect()]
    assert out == [("b", 2015)]


def test_oversample_and_weights_example(spark):
    rows = [(f"n{i}", "m", 0) for i in range(8)] + [("p0", "m", 1), ("p1", "m", 1)]
    df = spark.createDataFrame(rows, "ein string, mission string, label int")
    out = datasets.oversample(df).collect()
    assert len(out) == 16 and sum(r.label for r in out) == 8
    extras = [r for r in out if r.copy > 0]
    assert len(extras) == 6 and all(r.ein in ("p0", "p1") for r in extras)
    for ein in ("p0", "p1"):
        copies = sorted(r.copy for r in extras if r.ein == ein)
        assert copies == list(range(1, len(copies) + 1))
    w = datasets.weights(df).first()
    assert (w.neg, w.pos, w.weight_0, w.weight_1) == (8, 2, 1.25, 5.0) and math.isclose(w.bias, -1.386294, rel_tol=1e-6)
    balanced = spark.createDataFrame([("a", "m", 1), ("b", "m", 0)], "ein string, mission string, label int")
    assert datasets.oversample(balanced).count() == 2


def test_split_sizes_are_exact(spark):
    for n in (1, 5, 10, 37, 1000):
        df = spark.range(n).select(F.col("id").cast("string").alias("ein"))
        counts = {r.split: r["count"] for r in datasets.assign_split(df, 0.2, 0.1).groupBy("split").count().collect()}
        test = math.ceil(0.2 * n)
        rest = n - test
        val = rest - math.floor(0.9 * rest)
        assert counts.get("test", 0) == test and counts.get("validation", 0) == val
        assert counts.get("train", 0) == rest - val


def test_regression_rows_keep_headcount_range(spark):
    raw = [6, 7, 1095, 1096]
    df = spark.createDataFrame([(str(i), 2015, float(np.log1p(h)), "n", 1, 1) for i, h in enumerate(raw)],
                               "ein string, tax_year int, n_employees double, organization_name string, index_year int, index_pos long")
    kept = sorted(round(math.expm1(r.n_employees)) for r in datasets.regression_rows(df).collect())
    assert kept == [7, 1095]


def test_sampling(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    n = sample_fraction(df, 0.1, ["k"]).count()
    assert abs(n - 2000) <= 5 * math.sqrt(20000 * 0.1 * 0.9) + 1
    s = sample_n(df, 777, ["k"])
    assert s.count() == 777 and s.distinct().count() == 777
    assert sample_n(df.limit(10), 50, ["k"]).count() == 10
    a = sorted(r.k for r in sample_n(df, 100, ["k"]).collect())
    b = sorted(r.k for r in sample_n(df.repartition(13), 100, ["k"]).collect())
    assert a == b
    groups = spark.createDataFrame([("a", 2015), ("a", 2016), ("b", 2015)], "ein string, tax_year int")
    assert sorted(r.ein for r in random_per_entity(groups).collect()) == ["a", "b"]


def test_auc_and_roc_examples(spark):
    s = spark.createDataFrame([("r", "test", 0, 0.2), ("r", "test", 0, 0.6), ("r", "test", 1, 0.5), ("r", "test", 1, 0.9)],
                              "run_id string, split string, actual int, pred double")
    assert evaluate.auc(s).first().auc == 0.75
    pts = sorted(((r.fpr, r.tpr) for r in evaluate.roc_points(s).collect()))
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    straight = spark.createDataFrame([("r", "test", int(i < 5), 1 - i / 10) for i in range(10)],
                                     "run_id string, split string, actual int, pred double")
    pts = sorted((r.fpr, r.tpr) for r in evaluate.roc_points(straight).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.2), (0.0, 1.0), (1.0, 1.0)]


def test_disagreement_example(spark):
    history = spark.createDataFrame([("e", y, f) for y, f in ((2015, 1), (2016, 1), (2017, 1), (2018, 0))], "ein string, tax_year int, is_school int")
    scores = spark.createDataFrame([("r", "e", 2018, 0), ("r", "x", 2018, 1)], "run_id string, ein string, tax_year int, actual int")
    out = {r.ein: r for r in evaluate.disagreement(scores, history).collect()}
    assert out["e"].disagreement == 0.75 and out["e"].label_seen
    assert out["x"].n_filings == 0 and out["x"].disagreement is None and not out["x"].label_seen


def test_regression_summary_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(3, 1, 200)
    p = a + rng.normal(0, 0.3, 200)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, p)], "actual double, predicted double")
    r = evaluate.regression_summary(df).first()
    assert math.isclose(r.r2, 1 - np.sum((a - p) ** 2) / np.sum((a - a.mean()) ** 2), rel_tol=1e-9)
    assert math.isclose(r.mse, np.mean((a - p) ** 2), rel_tol=1e-9)
    assert math.isclose(r.mape, 100 * np.mean(np.abs(a - p) / np.abs(a)), rel_tol=1e-9)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    rows = standardize(df, ["x", "c"]).collect()
    assert [r.x for r in rows] == [-1.0, 1.0] and [r.c for r in rows] == [0.0, 0.0]


def test_top_pay_skips_the_highest(spark, small_dir):
    rows = explore.top_pay_after_outlier(spark, small_dir).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.highest_comp >= b.highest_comp for a, b in zip(rows, rows[1:]))
