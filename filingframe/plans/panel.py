"""Reports and features over the stored filing table and its clean panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.catalog import Catalog, OFFICER_COLUMNS
from filingframe.functions.numeric import clipped_ratio, log_count, row_max, signed_log as signed_log_expr
from filingframe.operators import clean
from filingframe.plans.sql import clean_panel_cte
from filingframe.sources import tables

MULTI_FLAGS = ("is_school", "is_hospital", "is_lobbying", "is_grants_organizations", "is_grants_individuals")
FOUNDED_MIN, FOUNDED_MAX, FOUNDED_DEFAULT = 1600, 2030, 2000.0


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_dataframe(tables.field_catalog(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the stored filings (unsorted)."""
    return clean.clean_panel(tables.filings(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel, one row per (ein, tax_year), ordered by tax year for output."""
    return clean.clean_panel(tables.filings(spark, data_dir), sort=True)


def audit_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-placeholder rows, and how many of them lack a name ('0' or null)."""
    return clean.audit_unnamed(tables.filings(spark, data_dir))


AUDIT_UNNAMED_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE organization_name = '0')::BIGINT AS unnamed,
       count(*) FILTER (WHERE organization_name IS NULL)::BIGINT AS null_named
FROM filings WHERE ein <> '0'
"""


def duplicate_filings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations and tax years with more than one stored filing."""
    return clean.duplicate_filings(tables.filings(spark, data_dir))


DUPLICATE_FILINGS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ein, tax_year, index_year, index_pos, total_revenue FROM filings WHERE ein <> '0')
SELECT ein, tax_year, count(*)::BIGINT AS filings, min(index_year) AS first_index_year,
       max(index_year) AS last_index_year, count(DISTINCT total_revenue)::BIGINT AS revenues
FROM d GROUP BY ein, tax_year HAVING count(*) > 1
"""


def placeholder_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored rows per index year that stand for documents not found."""
    return clean.placeholder_rate(tables.filings(spark, data_dir))


PLACEHOLDER_RATE_BY_YEAR_SQL = """
SELECT index_year, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ein = '0')::BIGINT AS placeholders,
       (count(*) FILTER (WHERE ein = '0'))::DOUBLE / count(*) AS share
FROM filings GROUP BY index_year
"""


# The integer amounts and counts of the form's catalog (its 'numeric' role), in catalog order.
# The jobs read them from the catalog table; this list only states the reference SQL below.
NUMERIC_COLUMNS = (
    "n_board", "n_employees", "n_volunteers",
    "contributions_revenue", "program_revenue", "investment_revenue", "other_revenue", "total_revenue",
    "federated_campaigns_revenue", "fundraising_revenue", "grants_revenue", "other_contribution_revenue",
    "grant_expense", "member_expense", "salaries_expense", "prof_fundraising_expense",
    "total_fundraising_expense", "other_expense", "total_expense", "program_expense",
    "officer_salaries_expense", "nonofficer_salaries_expense", "benefits_expense", "legal_expense",
    "accounting_expense", "travel_expense", "advertising_expense", "office_expense", "it_expense",
    "occupancy_expense", "insurance_expense", "depreciation_expense", "profit",
    "total_assets", "noninterest_cash_assets", "savings_cash_assets", "pledges_assets", "receivable_assets",
    "land_assets", "depreciated_land_assets", "investment_assets", "other_assets",
    "total_liabilities", "payment_liabilities", "mortgage_liabilities", "net_assets",
    "current_endowment", "minus1_endowment", "minus2_endowment", "minus3_endowment", "minus4_endowment",
)
# Revenue, expense, asset and liability fields are shares of their category's total; the
# totals themselves, profit and net assets form the 'total' category.
_CATEGORY_TOTALS = {"_revenue": "total_revenue", "_expense": "total_expense",
                    "_assets": "total_assets", "_liabilities": "total_liabilities"}
_TOTAL_CATEGORY = ("total_revenue", "total_expense", "total_assets", "total_liabilities", "net_assets", "profit")
RATIO_COLUMNS = tuple((c, t) for c in NUMERIC_COLUMNS if c not in _TOTAL_CATEGORY
                      for suffix, t in _CATEGORY_TOTALS.items() if c.endswith(suffix))


def select_role(filings: DataFrame, cat: Catalog, role: str = "numeric") -> DataFrame:
    return filings.select(*cat.role_keys(role))


def select_by_role(spark: SparkSession, data_dir: str, role: str = "numeric") -> DataFrame:
    """The filing table projected onto one catalog role; the scan reads only those columns."""
    return select_role(tables.filings(spark, data_dir), catalog(spark, data_dir), role)


SELECT_BY_ROLE_SQL = f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM filings"


def _mean_mode(counts: Column) -> Column:
    """Mean of the most frequent years in structs of ``n`` and ``y``, or the default without any."""
    top = F.array_max(F.transform(counts, lambda s: s["n"]))
    modes = F.filter(counts, lambda s: s["n"] == top)
    total = F.aggregate(modes, F.lit(0.0), lambda acc, s: acc + s["y"].cast("double"))
    return F.when(F.size(counts) == 0, F.lit(FOUNDED_DEFAULT)).otherwise(total / F.size(modes))


def consensus_year(panel_df: DataFrame, col: str = "founded_year") -> DataFrame:
    """Per EIN, the mean of all tied most frequent valid years (default 2000), and its scaling.

    Years are counted per (ein, year) with a map-side combine; the per-EIN step then holds at
    most one entry per distinct valid year (431 possible), so no group grows with the data.
    """
    y = F.col(col)
    valid = F.when(y.between(FOUNDED_MIN, FOUNDED_MAX), y)
    counts = panel_df.select("ein", valid.alias("y")).groupBy("ein", "y").agg(F.count(F.lit(1)).alias("n"))
    per_ein = counts.groupBy("ein").agg(
        F.coalesce(F.sum(F.when(F.col("y").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.collect_list(F.when(F.col("y").isNotNull(), F.struct("n", "y"))).alias("years"))
    return (per_ein.select("ein", "n_valid", _mean_mode(F.col("years")).alias("consensus"))
            .withColumn("scaled", (F.col("consensus") - F.lit(FOUNDED_DEFAULT)) / F.lit(100.0)))


def consensus_founded_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """A consensus founding year per organization from its cleaned filings."""
    return consensus_year(panel(spark, data_dir))


CONSENSUS_FOUNDED_YEAR_SQL = clean_panel_cte(["founded_year"]) + """
, v AS (SELECT ein, CASE WHEN founded_year BETWEEN 1600 AND 2030 THEN founded_year END AS y FROM panel),
c AS (SELECT ein, y, count(*) AS n FROM v WHERE y IS NOT NULL GROUP BY ein, y),
m AS (SELECT ein, max(n) AS top FROM c GROUP BY ein),
modes AS (SELECT c.ein, avg(c.y::DOUBLE) AS consensus FROM c JOIN m ON c.ein = m.ein AND c.n = m.top GROUP BY c.ein),
e AS (SELECT ein, count(y)::BIGINT AS n_valid FROM v GROUP BY ein)
SELECT e.ein, e.n_valid, coalesce(modes.consensus, 2000.0) AS consensus,
       (coalesce(modes.consensus, 2000.0) - 2000.0) / 100.0 AS scaled
FROM e LEFT JOIN modes ON e.ein = modes.ein
"""


def with_consensus_year(panel_df: DataFrame, col: str = "founded_year") -> DataFrame:
    """Replace ``col`` on every row by its organization's scaled consensus year.

    The panel has one row per organization and tax year, so the years gathered by the window
    are few, and the panel is computed once.
    """
    valid = F.when(F.col(col).between(FOUNDED_MIN, FOUNDED_MAX), F.col(col))
    rows = panel_df.withColumn("__years", F.collect_list(valid).over(Window.partitionBy("ein")))
    counts = F.transform(F.array_distinct("__years"), lambda y: F.struct(
        F.size(F.filter("__years", lambda x: x == y)).alias("n"), y.alias("y")))
    scaled = (_mean_mode(counts) - F.lit(FOUNDED_DEFAULT)) / F.lit(100.0)
    return rows.select(*[scaled.alias(c) if c == col else F.col(c) for c in panel_df.columns])


def ratios(panel_df: DataFrame, cat: Catalog) -> DataFrame:
    return panel_df.select("ein", "tax_year", *[clipped_ratio(F.col(k), F.col(t)).alias(f"{k}_ratio")
                                                for k, t in cat.ratio_pairs()])


def category_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue, expense, asset and liability field as a clipped share of its total."""
    return ratios(panel(spark, data_dir), catalog(spark, data_dir))


def clipped_sql(n: str, d: str) -> str:
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN 0.0 WHEN {d} = 0 THEN sign({n})::DOUBLE "
            f"ELSE greatest(-1.0, least(1.0, {n}::DOUBLE / {d}::DOUBLE)) END")


CATEGORY_RATIOS_SQL = clean_panel_cte(list(NUMERIC_COLUMNS)) + "\nSELECT ein, tax_year, " + ",\n  ".join(
    f"{clipped_sql(n, d)} AS {n}_ratio" for n, d in RATIO_COLUMNS) + "\nFROM panel"

BASELINE_PAIRS = ([(f"minus{i}_endowment", "current_endowment") for i in range(1, 5)]
                  + [(f"officer_{i}", "officer_0") for i in range(1, 5)])


def baseline_ratio_columns() -> list:
    return [clipped_ratio(F.col(n), F.col(d)).alias(f"{n}_ratio") for n, d in BASELINE_PAIRS]


def baseline_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier endowments over the current one and lower officer pays over the highest."""
    return panel(spark, data_dir).select("ein", "tax_year", *baseline_ratio_columns())


BASELINE_RATIOS_SQL = clean_panel_cte(
    ["current_endowment", *[f"minus{i}_endowment" for i in range(1, 5)], *OFFICER_COLUMNS]) + """
SELECT ein, tax_year, """ + ",\n  ".join(
    f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN 0.0 WHEN {d} = 0 THEN sign({n})::DOUBLE "
    f"ELSE greatest(-1.0, least(1.0, {n}::DOUBLE / {d}::DOUBLE)) END AS {n}_ratio"
    for n, d in BASELINE_PAIRS) + "\nFROM panel"


def signed_logs(panel_df: DataFrame, cat: Catalog) -> DataFrame:
    return panel_df.select("ein", "tax_year", *[signed_log_expr(F.col(k)).alias(k) for k in cat.numeric_keys()])


def signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """sign(x) * ln(|x| + 1) of every integer amount and count of the clean panel."""
    return signed_logs(panel(spark, data_dir), catalog(spark, data_dir))


SIGNED_LOG_SQL = clean_panel_cte(list(NUMERIC_COLUMNS)) + "\nSELECT ein, tax_year, " + ",\n  ".join(
    f"sign({c})::DOUBLE * ln(abs({c}::DOUBLE) + 1) AS {c}" for c in NUMERIC_COLUMNS) + "\nFROM panel"


def highest_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest officer pay of each cleaned filing."""
    return panel(spark, data_dir).select("ein", "tax_year", row_max(*OFFICER_COLUMNS).alias("highest_comp"))


HIGHEST_COMP_SQL = clean_panel_cte(list(OFFICER_COLUMNS)) + """
SELECT ein, tax_year, greatest(officer_0, officer_1, officer_2, officer_3, officer_4) AS highest_comp FROM panel
"""


def log_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(n_employees + 1) of each cleaned filing."""
    return panel(spark, data_dir).select("ein", "tax_year", log_count(F.col("n_employees")).alias("log_employees"))


LOG_EMPLOYEES_SQL = clean_panel_cte(["n_employees"]) + """
SELECT ein, tax_year, CASE WHEN n_employees >= 0 THEN ln(n_employees + 1) END AS log_employees FROM panel
"""


def category_expr():
    """Activity category from the flags: the last matching rule wins, then the override."""
    multi = sum(F.coalesce(F.col(c), F.lit(0)) for c in MULTI_FLAGS)
    grants = (F.col("is_grants_organizations") == 1) | (F.col("is_grants_individuals") == 1)
    return (F.when(multi > 1, "multicategory")
            .when(F.col("is_new_program") == 1, "new_program")
            .when(grants, "grants")
            .when(F.col("is_lobbying") == 1, "lobbying")
            .when(F.col("is_hospital") == 1, "hospital")
            .when(F.col("is_school") == 1, "school")
            .otherwise("uncategorized"))


CATEGORY_SQL = """CASE
  WHEN is_school + is_hospital + is_lobbying + is_grants_organizations + is_grants_individuals > 1 THEN 'multicategory'
  WHEN is_new_program = 1 THEN 'new_program'
  WHEN is_grants_organizations = 1 OR is_grants_individuals = 1 THEN 'grants'
  WHEN is_lobbying = 1 THEN 'lobbying'
  WHEN is_hospital = 1 THEN 'hospital'
  WHEN is_school = 1 THEN 'school'
  ELSE 'uncategorized' END"""
CATEGORY_FLAGS = ["is_school", "is_hospital", "is_lobbying", "is_grants_organizations",
                  "is_grants_individuals", "is_new_program"]


def categorize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity category per cleaned filing."""
    return panel(spark, data_dir).select("ein", "tax_year", category_expr().alias("category"))


CATEGORIZE_FLAGS_SQL = clean_panel_cte(CATEGORY_FLAGS) + f"""
SELECT ein, tax_year, {CATEGORY_SQL} AS category FROM panel
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned filings per activity category, most frequent first."""
    return (panel(spark, data_dir).select(category_expr().alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("category")))


CATEGORY_COUNTS_SQL = clean_panel_cte(CATEGORY_FLAGS) + f"""
SELECT {CATEGORY_SQL} AS category, count(*)::BIGINT AS count FROM panel GROUP BY 1 ORDER BY count DESC, category
"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned filings flagged as schools, as hospitals, and as both."""
    school, hospital = F.col("is_school") == 1, F.col("is_hospital") == 1
    return panel(spark, data_dir).agg(F.count_if(school).alias("schools"),
                                      F.count_if(hospital).alias("hospitals"),
                                      F.count_if(school & hospital).alias("both"))


SEGMENT_COUNTS_SQL = clean_panel_cte(["is_school", "is_hospital"]) + """
SELECT count(*) FILTER (WHERE is_school = 1)::BIGINT AS schools,
       count(*) FILTER (WHERE is_hospital = 1)::BIGINT AS hospitals,
       count(*) FILTER (WHERE is_school = 1 AND is_hospital = 1)::BIGINT AS both
FROM panel
"""
