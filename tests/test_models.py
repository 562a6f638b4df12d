import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from filingframe.plans import datasets, evaluate, models


def test_linear_regression_normal_equations(spark, mid_dir):
    rows = models.headcount_rows(spark, mid_dir)
    features = models.feature_columns(spark, mid_dir)
    assert len(features) == 73
    _, pred = models.linear_predictions(rows, features)
    pdf = pred.join(rows.select("ein", *features), "ein").where(F.col("split") == "train").toPandas()
    resid = (pdf.actual - pdf.predicted).to_numpy()
    x = pdf[features].to_numpy(float)
    assert abs(resid.sum()) <= 1e-6 * np.linalg.norm(resid) * np.sqrt(len(resid))
    for j in range(x.shape[1]):
        assert abs(resid @ x[:, j]) <= 1e-6 * np.linalg.norm(resid) * max(np.linalg.norm(x[:, j]), 1e-300)
    n = rows.count()
    assert pred.where(F.col("split") == "test").count() == int(np.ceil(0.2 * n))


def test_classifier_recovers_school_signal_and_reloads(spark, mid_dir):
    run = models.train_classifier(spark, mid_dir)
    scores = run.scores
    test = scores.where(F.col("split") == "test").select(F.lit("r").alias("run_id"), "split", "actual", "pred")
    assert evaluate.auc(test).first().auc >= 0.8
    assert scores.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    again = models.score(PipelineModel.load(run.model_path), run.rows).select("ein", F.col("pred").alias("p2"))
    joined = scores.join(again, "ein")
    assert joined.where(F.abs(F.col("pred") - F.col("p2")) > 1e-12).count() == 0
    dup = scores.groupBy("mission").agg(F.countDistinct("pred").alias("k")).where(F.col("k") > 1).count()
    assert dup == 0


def test_audit_and_regression_jobs(spark, mid_dir):
    audit = {r.split: r for r in models.mission_model_audit(spark, mid_dir).collect()}
    n = datasets.longest_mission_per_org(spark, mid_dir).count()
    assert sum(r.n for r in audit.values()) == n
    assert all(r.tp + r.fp + r.tn + r.fn == r.n for r in audit.values())
    assert audit["test"].auc >= 0.8
    job = {r.model: r for r in models.headcount_regression_job(spark, mid_dir).collect()}
    assert set(job) == {"linear", "numeric", "text", "both"}
    assert len({r.n for r in job.values()}) == 1
    assert all(job[m].r2 >= 0.5 for m in ("linear", "numeric", "both"))
