"""Reports that point out filings worth a second look: implausible pays, doubtful flags, broken filing histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.catalog import OFFICER_COLUMNS
from filingframe.functions.numeric import row_max
from filingframe.functions.hashing import uniform
from filingframe.functions.text import tokenize
from filingframe.operators.ranking import rank_by_uniform
from filingframe.operators.sampling import DEFAULT_SEED
from filingframe.plans import datasets
from filingframe.plans.panel import CATEGORY_FLAGS, CATEGORY_SQL, category_expr, panel
from filingframe.plans.sql import clean_panel_cte
from filingframe.session import run_folder, stage

GROUP = ["tax_year", "category"]
SKETCH_SIZE = 4_000  # ranks are then off by about a thousandth
EXACT_BELOW = 1_000
FENCE = 3.0
ROUNDING = 1e-9
FOLDS = 3
TERMS = 1 << 14


def pay_sketches(pays: DataFrame) -> DataFrame:
    """A quantile sketch of the log pays of each group; sketches of several tables can be merged."""
    return pays.groupBy(*GROUP).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("log_pay", SKETCH_SIZE).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def pay_limits(pays: DataFrame, sketches: DataFrame) -> DataFrame:
    """The highest plausible pay of each group: three quartile distances above the third quartile, on log scale.

    Large groups take their quartiles from the sketch. Small ones are read again and sorted,
    which takes at most ``EXACT_BELOW`` values each.
    """
    large = sketches.where(F.col("n") >= EXACT_BELOW).select(
        *GROUP, *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(c) for q, c in ((0.25, "q1"), (0.75, "q3"))])
    few = sketches.where(F.col("n") < EXACT_BELOW).select(*GROUP)
    small = pays.join(few, GROUP, "left_semi").groupBy(*GROUP).agg(
        F.percentile("log_pay", F.lit(0.25)).alias("q1"), F.percentile("log_pay", F.lit(0.75)).alias("q3"))
    return large.unionByName(small).select(*GROUP, F.exp(F.col("q3") + FENCE * (F.col("q3") - F.col("q1"))).alias("limit"))


def implausible_pays(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Filings whose highest officer pay is far above those of their category and tax year.

    The sketches are written to ``sketches`` in ``folder``, so that later years can be merged into them.
    """
    folder = folder or run_folder(spark, "implausible_pays")
    pays = panel(spark, data_dir).select("ein", "tax_year", category_expr().alias("category"),
                                         row_max(*OFFICER_COLUMNS).alias("highest_comp")).where("highest_comp > 0")
    pays = stage(pays.withColumn("log_pay", F.log("highest_comp")), f"{folder}/pays")
    limits = pay_limits(pays, stage(pay_sketches(pays), f"{folder}/sketches"))  # one row for each year and category
    return (pays.join(F.broadcast(limits), GROUP).where(F.col("highest_comp") > F.col("limit") * (1 + ROUNDING))
            .select("ein", "tax_year", "category", "highest_comp", "limit"))


IMPLAUSIBLE_PAYS_SQL = clean_panel_cte([*CATEGORY_FLAGS, *OFFICER_COLUMNS]) + f"""
, pays AS (SELECT ein, tax_year, {CATEGORY_SQL} AS category, greatest({", ".join(OFFICER_COLUMNS)}) AS highest_comp FROM panel),
limits AS (SELECT tax_year, category, quantile_cont(ln(highest_comp), 0.25) AS q1, quantile_cont(ln(highest_comp), 0.75) AS q3
           FROM pays WHERE highest_comp > 0 GROUP BY ALL)
SELECT ein, tax_year, category, highest_comp, exp(q3 + {FENCE} * (q3 - q1)) AS "limit"
FROM pays JOIN limits USING (tax_year, category) WHERE highest_comp > exp(q3 + {FENCE} * (q3 - q1)) * (1 + {ROUNDING})
"""


def filing_periods(panel_df: DataFrame) -> DataFrame:
    """Each organization's unbroken runs of tax years, with the years missing before the next run.

    A clean panel has one row for each organization and tax year, so groups stay small.
    """
    years = Window.partitionBy("ein").orderBy("tax_year")
    run = F.col("tax_year") - F.row_number().over(years)
    runs = panel_df.select("ein", "tax_year", run.alias("run")).groupBy("ein", "run").agg(
        F.min("tax_year").alias("first_year"), F.max("tax_year").alias("last_year"), F.count("*").alias("filings"))
    following = F.lead("first_year").over(Window.partitionBy("ein").orderBy("first_year"))
    return runs.select("ein", "first_year", "last_year", "filings", (following - F.col("last_year") - 1).alias("gap"))


def unbroken_filing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each organization filed without a gap."""
    return filing_periods(panel(spark, data_dir))


UNBROKEN_FILING_PERIODS_SQL = clean_panel_cte(["mission"]) + """
, runs AS (SELECT ein, tax_year, tax_year - row_number() OVER (PARTITION BY ein ORDER BY tax_year) AS run FROM panel),
periods AS (SELECT ein, min(tax_year) AS first_year, max(tax_year) AS last_year, count(*)::BIGINT AS filings FROM runs GROUP BY ein, run)
SELECT *, lead(first_year) OVER (PARTITION BY ein ORDER BY first_year) - last_year - 1 AS gap FROM periods
"""


def cross_predictions(rows: DataFrame, flag: str, folds: int = FOLDS) -> DataFrame:
    """The probability of ``flag`` for each row, from a model fitted on the other folds.

    ``rows`` has ``ein``, ``fold``, ``terms`` and the flag. Classes are weighted to balance. Where the other
    folds have one class only, its share is the prediction.
    """
    out = []
    for fold in range(folds):
        train, rest = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        negatives, positives = datasets.label_counts(train, flag)
        if not negatives or not positives:
            out.append(rest.select("ein", F.lit(float(positives > 0)).alias("pred")))
            continue
        weight = F.when(F.col(flag) == 1, negatives / positives).otherwise(1.0)
        model = LogisticRegression(featuresCol="terms", labelCol=flag, weightCol="weight", regParam=0.03, maxIter=30)
        scored = model.fit(train.withColumn("weight", weight)).transform(rest)
        out.append(scored.select("ein", vector_to_array("probability")[1].alias("pred")))
    first, *others = out
    for other in others:
        first = first.unionByName(other)
    return first


def flag_error_report(spark: SparkSession, data_dir: str, flags: Sequence[str] = ("is_school", "is_hospital"),
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Flags that the organization's mission speaks against, most doubtful first.

    Each organization is judged by a model that has not seen it. Terms are hashed, so nothing about
    them is fitted either.
    """
    folder = run_folder(spark, "flag_error_report")
    filings = stage(panel(spark, data_dir).select("ein", "tax_year", "mission", *datasets.FLAG_COLUMNS), f"{folder}/panel")
    fold = F.floor(uniform(seed, "ein") * FOLDS).cast("int")
    rows = datasets.longest_text_per_entity(filings).withColumn("fold", fold).withColumn("words", tokenize(F.col("mission")))
    rows = stage(HashingTF(numFeatures=TERMS, binary=True, inputCol="words", outputCol="terms").transform(rows).drop("words"),
                 f"{folder}/rows")
    parts = []
    for flag in flags:
        history = filings.groupBy("ein").agg(F.avg(F.col(flag)).alias("ones"))
        judged = rows.join(cross_predictions(rows, flag), "ein").join(history, "ein")
        actual = F.col(flag).cast("int")
        parts.append(judged.select(
            F.lit(flag).alias("flag"), "ein", "tax_year", "mission", actual.alias("actual"), "pred",
            F.when(actual == 1, 1 - F.col("ones")).otherwise(F.col("ones")).alias("disagreement")))
    every, *others = parts
    for other in others:
        every = every.unionByName(other)
    every = stage(every.withColumn("agreement", 1 - F.abs(F.col("actual") - F.col("pred"))), f"{folder}/judged")
    ranked = rank_by_uniform(every, "agreement", ["ein"], partition_cols=["flag"])
    return ranked.select("flag", (F.col("rank") + 1).alias("rank"), "ein", "tax_year", "mission", "actual", "pred", "disagreement")
