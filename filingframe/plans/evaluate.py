"""Evaluation of classifier and regressor outputs, and the audit of training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.operators import clean
from filingframe.operators.ranking import running_totals
from filingframe.plans.panel import panel
from filingframe.plans.sql import clean_panel_cte
from filingframe.sources import tables

THRESHOLD = 0.5
CLIP = 1e-7
EPSILON = 2.220446049250313e-16
TOP_ERRORS = 10
AMBIGUOUS = 20


def confusion(scores: DataFrame, group_cols=("run_id", "split"), label: str = "actual", score: str = "pred") -> DataFrame:
    """Confusion counts, accuracy, precision, recall and log loss per group."""
    a, p = F.col(label), F.col(score)
    pos = p > THRESHOLD
    q = F.least(F.lit(1 - CLIP), F.greatest(F.lit(CLIP), p.cast("double")))
    loss = -(a * F.log(q) + (1 - a) * F.log(1 - q))
    out = scores.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 1) & pos).alias("tp"), F.count_if((a == 0) & pos).alias("fp"),
        F.count_if((a == 0) & ~pos).alias("tn"), F.count_if((a == 1) & ~pos).alias("fn"),
        F.avg(loss).alias("log_loss"))
    ratio = lambda num, den: F.when(den > 0, num / den)
    return out.select(*group_cols, "n", "tp", "fp", "tn", "fn",
                      ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                      ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), "log_loss")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of stored classifier scores per run and split."""
    return confusion(tables.mission_scores(spark, data_dir))


CLASSIFICATION_METRICS_SQL = """
WITH s AS (SELECT *, greatest(1e-7, least(1 - 1e-7, pred)) AS q FROM mission_scores),
c AS (SELECT run_id, split, count(*) AS n,
        count(*) FILTER (WHERE actual = 1 AND pred > 0.5) AS tp, count(*) FILTER (WHERE actual = 0 AND pred > 0.5) AS fp,
        count(*) FILTER (WHERE actual = 0 AND pred <= 0.5) AS tn, count(*) FILTER (WHERE actual = 1 AND pred <= 0.5) AS fn,
        avg(-(actual * ln(q) + (1 - actual) * ln(1 - q))) AS log_loss
      FROM s GROUP BY run_id, split)
SELECT run_id, split, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall, log_loss
FROM c
"""


def _score_counts(scores: DataFrame, group_cols, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, ranked from the highest score down."""
    counts = scores.groupBy(*group_cols, F.col(score).alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return running_totals(counts, "t", ["pos", "neg"], list(group_cols))


def auc(scores: DataFrame, group_cols=("run_id", "split"), label: str = "actual", score: str = "pred") -> DataFrame:
    """Exact area under the ROC curve: the share of positive-negative pairs ordered correctly,
    ties counting one half; null when a class is absent."""
    ranked = _score_counts(scores, group_cols, label, score)
    # negatives strictly below a score = all negatives - negatives at or above it
    below = F.col("total_neg") - F.col("cum_neg")
    area = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("__area"),
        F.first("total_pos").alias("__p"), F.first("total_neg").alias("__n"))
    value = F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__area") / (F.col("__p") * F.col("__n")))
    return area.select(*group_cols, value.cast("double").alias("auc"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of stored scores per run and split."""
    return auc(tables.mission_scores(spark, data_dir))


ROC_AUC_SQL = """
WITH pairs AS (
  SELECT p.run_id, p.split, avg(CASE WHEN p.pred > n.pred THEN 1.0 WHEN p.pred = n.pred THEN 0.5 ELSE 0.0 END) AS auc
  FROM mission_scores p JOIN mission_scores n ON p.run_id = n.run_id AND p.split = n.split AND p.actual = 1 AND n.actual = 0
  GROUP BY p.run_id, p.split)
SELECT g.run_id, g.split, pairs.auc FROM (SELECT DISTINCT run_id, split FROM mission_scores) g
LEFT JOIN pairs ON g.run_id = pairs.run_id AND g.split = pairs.split
"""


def roc_points(scores: DataFrame, group_cols=("run_id",), label: str = "actual", score: str = "pred") -> DataFrame:
    """ROC points per group, thinned where the curve runs straight with equal steps.

    Each distinct score is a point; a point (not the first or last) is dropped when its steps
    from the previous point equal the steps to the next one. The next point is found with an
    equi-join on rank, not a window over the whole group. The origin is prepended.
    """
    ranked = _score_counts(scores, group_cols, label, score).where((F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    nxt = ranked.select(*group_cols, (F.col("rank") - 1).alias("rank"),
                        F.col("pos").alias("__next_pos"), F.col("neg").alias("__next_neg"))
    joined = ranked.join(nxt, [*group_cols, "rank"], "left")
    straight = (F.col("neg") == F.col("__next_neg")) & (F.col("pos") == F.col("__next_pos"))
    keep = (F.col("rank") == 0) | F.col("__next_pos").isNull() | ~straight
    points = joined.where(keep).select(*group_cols, F.col("t").cast("double").alias("threshold"),
                                       (F.col("cum_neg") / F.col("total_neg")).alias("fpr"),
                                       (F.col("cum_pos") / F.col("total_pos")).alias("tpr"))
    origin = (ranked.where(F.col("rank") == 0)
              .select(*group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(points)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of stored test-split scores per run."""
    scores = tables.mission_scores(spark, data_dir).where(F.col("split") == "test")
    return roc_points(scores)


ROC_CURVE_SQL = """
WITH s AS (SELECT * FROM mission_scores WHERE split = 'test'),
tot AS (SELECT run_id, count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual = 0) AS N FROM s GROUP BY run_id),
c AS (SELECT run_id, pred AS t, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg FROM s GROUP BY run_id, pred),
r AS (SELECT c.*, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             lead(pos) OVER (PARTITION BY run_id ORDER BY t DESC) AS npos, lead(neg) OVER (PARTITION BY run_id ORDER BY t DESC) AS nneg,
             row_number() OVER (PARTITION BY run_id ORDER BY t DESC) AS rn
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.run_id, r.t AS threshold, r.fp::DOUBLE / tot.N AS fpr, r.tp::DOUBLE / tot.P AS tpr
FROM r JOIN tot USING (run_id)
WHERE tot.P > 0 AND tot.N > 0 AND (rn = 1 OR npos IS NULL OR NOT (pos = npos AND neg = nneg))
UNION ALL
SELECT run_id, NULL, 0.0, 0.0 FROM tot WHERE P > 0 AND N > 0
"""


def disagreement(scores: DataFrame, panel_df: DataFrame, flag: str = "is_school") -> DataFrame:
    """Per scored row: the organization's cleaned filings, how many agree with the label, and
    the share that disagree. The per-organization counts are one row per EIN."""
    history = panel_df.groupBy("ein").agg(F.count(F.lit(1)).alias("n_filings"),
                                          F.count_if(F.col(flag) == 1).alias("__ones"))
    joined = scores.join(history, "ein", "left")
    n = F.coalesce(F.col("n_filings"), F.lit(0)).cast("bigint")
    agreeing = F.when(F.col("actual") == 1, F.coalesce("__ones", F.lit(0))).otherwise(n - F.coalesce("__ones", F.lit(0)))
    return (joined.withColumn("n_filings", n).withColumn("agreeing", agreeing.cast("bigint"))
            .withColumn("disagreement", F.when(F.col("n_filings") > 0, 1 - F.col("agreeing") / F.col("n_filings")))
            .withColumn("label_seen", F.col("agreeing") > 0).drop("__ones"))


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each scored organization's own filings disagree with its label."""
    out = disagreement(tables.mission_scores(spark, data_dir), panel(spark, data_dir))
    return out.select("run_id", "ein", "tax_year", "actual", "n_filings", "agreeing", "disagreement", "label_seen")


_HISTORY_SQL = clean_panel_cte(["is_school"]) + """
, h AS (SELECT ein, count(*) AS n, count(*) FILTER (WHERE is_school = 1) AS ones FROM panel GROUP BY ein),
d AS (SELECT s.*, coalesce(h.n, 0)::BIGINT AS n_filings,
             (CASE WHEN s.actual = 1 THEN coalesce(h.ones, 0) ELSE coalesce(h.n, 0) - coalesce(h.ones, 0) END)::BIGINT AS agreeing
      FROM mission_scores s LEFT JOIN h ON s.ein = h.ein)
"""
LABEL_DISAGREEMENT_SQL = _HISTORY_SQL + """
SELECT run_id, ein, tax_year, actual, n_filings, agreeing,
       CASE WHEN n_filings > 0 THEN 1 - agreeing::DOUBLE / n_filings END AS disagreement, agreeing > 0 AS label_seen
FROM d
"""


def top_errors(scores: DataFrame, k: int = TOP_ERRORS) -> DataFrame:
    """Per run, the k highest-scored negatives and the k lowest-scored positives."""
    kind = F.when(F.col("actual") == 0, F.lit("false_positive")).when(F.col("actual") == 1, F.lit("false_negative"))
    keyed = scores.withColumn("kind", kind).where(F.col("kind").isNotNull())
    order = F.when(F.col("actual") == 0, -F.col("pred")).otherwise(F.col("pred"))
    w = Window.partitionBy("run_id", "kind").orderBy(order, F.col("ein"))
    return keyed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _histories(spark: SparkSession, data_dir: str, chosen: DataFrame) -> DataFrame:
    """The clean panel of the organizations in ``chosen`` only; cleaning never mixes organizations."""
    return clean.clean_panel(tables.filings(spark, data_dir).join(chosen.select("ein"), "ein", "left_semi"))


def top_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the test rows the classifier got most wrong in each direction."""
    test = tables.mission_scores(spark, data_dir).where(F.col("split") == "test")
    top = top_errors(test)
    out = disagreement(top, _histories(spark, data_dir, top))
    return out.select("kind", "run_id", "rank", "ein", "tax_year", "pred", "actual", "mission", "disagreement")


TOP_MISCLASSIFIED_SQL = clean_panel_cte(["is_school"]) + """
, h AS (SELECT ein, count(*) AS n, count(*) FILTER (WHERE is_school = 1) AS ones FROM panel GROUP BY ein),
t AS (SELECT *, CASE WHEN actual = 0 THEN 'false_positive' ELSE 'false_negative' END AS kind,
             row_number() OVER (PARTITION BY run_id, actual ORDER BY CASE WHEN actual = 0 THEN -pred ELSE pred END, ein) AS rk
      FROM mission_scores WHERE split = 'test' AND actual IN (0, 1))
SELECT kind, run_id, rk::INTEGER AS rank, t.ein, tax_year, pred, actual, mission,
       CASE WHEN coalesce(h.n, 0) > 0 THEN 1 - (CASE WHEN actual = 1 THEN h.ones ELSE h.n - h.ones END)::DOUBLE / h.n END AS disagreement
FROM t LEFT JOIN h ON t.ein = h.ein WHERE rk <= 10
"""


def ambiguous(scores: DataFrame, k: int = AMBIGUOUS) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.abs(F.col("pred") - THRESHOLD), F.col("ein"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def most_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the test rows scored closest to one half."""
    test = tables.mission_scores(spark, data_dir).where(F.col("split") == "test")
    closest = ambiguous(test)
    out = disagreement(closest, _histories(spark, data_dir, closest))
    return out.select("run_id", "rank", "ein", "tax_year", "pred", "actual", "mission", "disagreement")


MOST_AMBIGUOUS_SQL = clean_panel_cte(["is_school"]) + """
, h AS (SELECT ein, count(*) AS n, count(*) FILTER (WHERE is_school = 1) AS ones FROM panel GROUP BY ein),
t AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(pred - 0.5), ein) AS rk
      FROM mission_scores WHERE split = 'test')
SELECT run_id, rk::INTEGER AS rank, t.ein, tax_year, pred, actual, mission,
       CASE WHEN coalesce(h.n, 0) > 0 THEN 1 - (CASE WHEN actual = 1 THEN h.ones ELSE h.n - h.ones END)::DOUBLE / h.n END AS disagreement
FROM t LEFT JOIN h ON t.ein = h.ein WHERE rk <= 20
"""


def regression_summary(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, R squared, MSE, MAE and MAPE (percent) of predictions, in one aggregate."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("__sse"),
                   F.var_pop(a).alias("__var"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.avg(F.abs(err) / F.greatest(F.abs(a), F.lit(EPSILON))).alias("__mape"))
    r2 = F.when(F.col("__var") > 0, 1 - F.col("__sse") / (F.col("__var") * F.col("n")))
    return agg.select(F.col("n").cast("bigint"), r2.alias("r2"), "mse", "mae", (F.col("__mape") * 100).alias("mape"))
