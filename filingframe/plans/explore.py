"""Exploration reports: the tables behind the histograms, rankings and scatter plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.catalog import OFFICER_COLUMNS
from filingframe.functions.hashing import uniform_sql
from filingframe.functions.numeric import log_count, row_max
from filingframe.operators.histogram import histogram, uniform_edges
from filingframe.operators.sampling import DEFAULT_SEED, random_per_entity, sample_fraction, sample_n
from filingframe.plans.panel import CATEGORY_FLAGS, CATEGORY_SQL, category_expr, panel
from filingframe.plans.sql import clean_panel_cte, histogram_sql

BOARD_EDGES = (-0.5, 1.0, 41)
PAY_EDGES = (20000.0, 5000.0, 35)
FOUNDED_EDGES = (1849.5, 1.0, 169)
LOG_PAY_EDGES = (10.0, 0.2, 49)
SEGMENT_PAY_EDGES = (1.0, 10000.0, 99)
SEGMENTS = ("school", "hospital")


def board_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline report: cleaned filings per voting board size 0..40."""
    return histogram(panel(spark, data_dir), "n_board", uniform_edges(*BOARD_EDGES))


BOARD_SIZE_HISTOGRAM_SQL = histogram_sql("SELECT n_board::DOUBLE AS v FROM panel", *BOARD_EDGES,
                                         extra_cte=clean_panel_cte(["n_board"]))


def pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest officer pay per cleaned filing, 20,000 to 195,000 by 5,000."""
    return histogram(panel(spark, data_dir), row_max(*OFFICER_COLUMNS), uniform_edges(*PAY_EDGES))


_HIGHEST = "greatest(officer_0, officer_1, officer_2, officer_3, officer_4)"
PAY_HISTOGRAM_SQL = histogram_sql(f"SELECT {_HIGHEST}::DOUBLE AS v FROM panel", *PAY_EDGES,
                                  extra_cte=clean_panel_cte(list(OFFICER_COLUMNS)))


def founded_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations by the median founding year over their cleaned filings."""
    medians = panel(spark, data_dir).groupBy("ein").agg(F.median("founded_year").alias("v"))
    return histogram(medians, "v", uniform_edges(*FOUNDED_EDGES))


FOUNDED_YEAR_HISTOGRAM_SQL = histogram_sql(
    "SELECT median(founded_year::DOUBLE) AS v FROM panel GROUP BY ein", *FOUNDED_EDGES,
    extra_cte=clean_panel_cte(["founded_year"]))


def log_pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """log2 of positive highest officer pay, 10 to 19.8 by 0.2."""
    pay = row_max(*OFFICER_COLUMNS)
    positive = panel(spark, data_dir).select(pay.alias("pay")).where(F.col("pay") > 0)
    return histogram(positive, F.log2(F.col("pay")), uniform_edges(*LOG_PAY_EDGES))


LOG_PAY_HISTOGRAM_SQL = histogram_sql(
    f"SELECT log2({_HIGHEST}::DOUBLE) AS v FROM panel WHERE {_HIGHEST} > 0", *LOG_PAY_EDGES,
    extra_cte=clean_panel_cte(list(OFFICER_COLUMNS)))


def segment_pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest officer pay histograms for schools and for hospitals (a row may be in both)."""
    rows = panel(spark, data_dir).select(row_max(*OFFICER_COLUMNS).alias("pay"), "is_school", "is_hospital")
    seg = rows.select("pay", F.explode(F.array(
        F.when(F.col("is_school") == 1, F.lit("school")),
        F.when(F.col("is_hospital") == 1, F.lit("hospital")))).alias("segment")).where(F.col("segment").isNotNull())
    return histogram(seg, "pay", uniform_edges(*SEGMENT_PAY_EDGES), group_col="segment", groups=SEGMENTS)


SEGMENT_PAY_HISTOGRAM_SQL = clean_panel_cte([*OFFICER_COLUMNS, "is_school", "is_hospital"]) + f"""
, edges AS (SELECT s.segment, k AS bin, 1.0::DOUBLE + 10000.0::DOUBLE * k AS lo, 1.0::DOUBLE + 10000.0::DOUBLE * (k + 1) AS hi
            FROM range(0, 99) t(k), (VALUES ('school'), ('hospital')) s(segment)),
vals AS (SELECT 'school' AS segment, {_HIGHEST}::DOUBLE AS v FROM panel WHERE is_school = 1
         UNION ALL SELECT 'hospital', {_HIGHEST}::DOUBLE FROM panel WHERE is_hospital = 1)
SELECT e.segment, e.bin::INTEGER AS bin, e.lo, e.hi,
  (SELECT count(*) FROM vals WHERE vals.segment = e.segment AND v >= e.lo AND (v < e.hi OR (e.bin = 98 AND v <= e.hi)))::BIGINT AS count
FROM edges e
"""


def top_pay_after_outlier(spark: SparkSession, data_dir: str, k: int = 30, skip: int = 1) -> DataFrame:
    """The k highest officer pays after skipping the single highest, a known data error.

    A top-(k + skip) report: each partition keeps its own best rows before one small merge.
    """
    rows = panel(spark, data_dir).select("ein", "tax_year", row_max(*OFFICER_COLUMNS).alias("highest_comp"))
    top = rows.orderBy(F.desc("highest_comp"), "ein", "tax_year").limit(k + skip)
    w = Window.orderBy(F.desc("highest_comp"), "ein", "tax_year")
    ranked = top.withColumn("rank", (F.row_number().over(w) - skip).cast("int"))
    return ranked.where(F.col("rank") >= 1).select("rank", "ein", "tax_year", "highest_comp")


TOP_PAY_AFTER_OUTLIER_SQL = clean_panel_cte(list(OFFICER_COLUMNS)) + f"""
, r AS (SELECT ein, tax_year, {_HIGHEST} AS highest_comp,
               row_number() OVER (ORDER BY {_HIGHEST} DESC, ein, tax_year) AS rn FROM panel)
SELECT (rn - 1)::INTEGER AS rank, ein, tax_year, highest_comp FROM r WHERE rn BETWEEN 2 AND 31
"""


def scatter_sample(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random sample of cleaned filings with highest officer pay and total revenue."""
    kept = sample_fraction(panel(spark, data_dir), fraction, ["ein", "tax_year"], seed)
    return kept.select("ein", "tax_year", row_max(*OFFICER_COLUMNS).alias("highest_comp"), "total_revenue")


_ROW_KEY_SQL = "concat_ws('|', coalesce(ein, ''), coalesce(tax_year::VARCHAR, ''))"
SCATTER_SAMPLE_SQL = clean_panel_cte([*OFFICER_COLUMNS, "total_revenue"]) + f"""
SELECT ein, tax_year, {_HIGHEST} AS highest_comp, total_revenue FROM panel
WHERE {uniform_sql(DEFAULT_SEED, _ROW_KEY_SQL)} < 0.1
"""


def category_scatter_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """A 1% sample of cleaned filings with assets, program expense, category and log headcount."""
    kept = sample_fraction(panel(spark, data_dir), fraction, ["ein", "tax_year"], seed)
    return kept.select("ein", "tax_year", "total_assets", "program_expense", category_expr().alias("category"),
                       log_count(F.col("n_employees")).alias("log_employees"))


CATEGORY_SCATTER_SAMPLE_SQL = clean_panel_cte(["total_assets", "program_expense", "n_employees", *CATEGORY_FLAGS]) + f"""
SELECT ein, tax_year, total_assets, program_expense, {CATEGORY_SQL} AS category,
       CASE WHEN n_employees >= 0 THEN ln(n_employees + 1) END AS log_employees
FROM panel WHERE {uniform_sql(DEFAULT_SEED, _ROW_KEY_SQL)} < 0.01
"""


def entity_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One cleaned filing per organization, chosen uniformly at random."""
    return random_per_entity(panel(spark, data_dir), "ein", ("tax_year",), seed)


def sample_missions(spark: SparkSession, data_dir: str, n: int = 30000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, organizations) missions, one random filing per organization."""
    rows = entity_rows(spark, data_dir, seed).select("ein", "tax_year", "mission")
    return sample_n(rows, n, ["ein"], seed + 1)


def entity_rows_cte(columns: list[str]) -> str:
    """SQL CTEs ``panel`` and ``entity`` (one random cleaned filing per EIN), as ``entity_rows``."""
    u = uniform_sql(DEFAULT_SEED, _ROW_KEY_SQL)
    return clean_panel_cte(columns) + f"""
, entity AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY {u}, tax_year) AS rn FROM panel) WHERE rn = 1)"""


SAMPLE_MISSIONS_SQL = entity_rows_cte(["mission"]) + f"""
SELECT ein, tax_year, mission FROM (
  SELECT *, row_number() OVER (ORDER BY {uniform_sql(DEFAULT_SEED + 1, "coalesce(ein, '')")}, ein) AS k FROM entity)
WHERE k <= 30000
"""


def pay_endowment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest officer pay against a positive current endowment."""
    return (panel(spark, data_dir).where(F.col("current_endowment") > 0)
            .select("ein", "tax_year", row_max(*OFFICER_COLUMNS).alias("highest_comp"), "current_endowment"))


PAY_ENDOWMENT_PAIRS_SQL = clean_panel_cte([*OFFICER_COLUMNS, "current_endowment"]) + f"""
SELECT ein, tax_year, {_HIGHEST} AS highest_comp, current_endowment FROM panel WHERE current_endowment > 0
"""
