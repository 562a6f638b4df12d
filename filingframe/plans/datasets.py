"""Training sets built from the clean panel: per-organization rows, splits, class balance,
oversampling and weights, and the scaled table behind the headcount regression."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.functions.hashing import uniform, uniform_sql
from filingframe.functions.numeric import clipped_ratio, signed_log
from filingframe.operators.ranking import rank_by_uniform
from filingframe.operators.sampling import DEFAULT_SEED, random_per_entity
from filingframe.catalog import FIELD_ORDER, OFFICER_COLUMNS
from filingframe.plans.panel import CONSENSUS_FOUNDED_YEAR_SQL, NUMERIC_COLUMNS, catalog, panel, with_consensus_year
from filingframe.plans.sql import clean_panel_cte
from filingframe.session import run_folder, stage

FLAG_COLUMNS = ("is_new_program", "is_change_program", "is_political", "is_lobbying", "is_endowment",
                "is_independent_audit", "is_school", "is_foreign", "is_gaming", "is_hospital",
                "is_grants_organizations", "is_grants_individuals", "is_terminated", "is_liquidated")
MIN_MISSION = 40
TEST_SHARE = 0.2
CLASSIFIER_VALIDATION = 0.1
REGRESSION_VALIDATION = 0.2
HEADCOUNT_RANGE = (2.0, 7.0)


def longest_text_per_entity(panel_df: DataFrame, min_length: int = MIN_MISSION) -> DataFrame:
    """Per EIN, the row with the longest mission (earliest tax year on a tie), if long enough.

    ``row_number() == 1`` lets Spark keep one row per EIN in each partition before the
    shuffle, so a busy organization does not arrive in one piece.
    """
    length = F.length("mission")
    w = Window.partitionBy("ein").orderBy(F.desc(length), F.asc("tax_year"))
    best = panel_df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return best.where(length >= min_length).select("ein", "tax_year", "mission", *FLAG_COLUMNS)


def longest_mission_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization, the cleaned filing with the longest mission of at least 40 characters."""
    return longest_text_per_entity(panel(spark, data_dir))


LONGEST_MISSION_PER_ORG_SQL = clean_panel_cte(["mission", *FLAG_COLUMNS]) + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY length(mission) DESC, tax_year) AS rn FROM panel)
SELECT ein, tax_year, mission, {", ".join(FLAG_COLUMNS)} FROM r WHERE rn = 1 AND length(mission) >= {MIN_MISSION}
"""


def balance(rows: DataFrame, flag: str = "is_school") -> DataFrame:
    """Negative and positive counts of a 0/1 flag and their percentages to two decimals."""
    counts = rows.agg(F.count_if(F.col(flag) == 0).alias("negatives"), F.count_if(F.col(flag) == 1).alias("positives"))
    total = F.col("negatives") + F.col("positives")
    pct = lambda c: F.when(total > 0, F.round(F.lit(100.0) * F.col(c) / total, 2))
    return counts.select("negatives", "positives", pct("negatives").alias("negatives_pct"),
                         pct("positives").alias("positives_pct"))


def class_balance(spark: SparkSession, data_dir: str, flag: str = "is_school") -> DataFrame:
    """Class percentages of a flag among the per-organization training rows."""
    return balance(longest_mission_per_org(spark, data_dir), flag)


_LONGEST_CTE = LONGEST_MISSION_PER_ORG_SQL.replace(
    f"SELECT ein, tax_year, mission, {', '.join(FLAG_COLUMNS)} FROM r",
    f", longest AS (SELECT ein, tax_year, mission, {', '.join(FLAG_COLUMNS)} FROM r", 1) + ")"
CLASS_BALANCE_SQL = _LONGEST_CTE + """
, c AS (SELECT count(*) FILTER (WHERE is_school = 0) AS neg, count(*) FILTER (WHERE is_school = 1) AS pos FROM longest)
SELECT neg::BIGINT AS negatives, pos::BIGINT AS positives, round(100.0 * neg / (neg + pos), 2) AS negatives_pct,
       round(100.0 * pos / (neg + pos), 2) AS positives_pct FROM c
"""


def assign_split(rows: DataFrame, test: float = TEST_SHARE, validation: float = CLASSIFIER_VALIDATION,
                 key: str = "ein", seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: exactly ceil(test * N) rows 'test', then exactly M - floor((1 - v) * M) of
    the remaining M rows 'validation', the rest 'train', all chosen uniformly at random."""
    ranked = rank_by_uniform(rows.withColumn("__u", uniform(seed, key)), "__u", [key],
                             rank_col="__rank", total_col="__n")
    n_test = F.ceil(F.lit(float(test)) * F.col("__n"))
    rest = F.col("__n") - n_test
    n_val = rest - F.floor(F.lit(1.0 - float(validation)) * rest)
    split = (F.when(F.col("__rank") < n_test, F.lit("test"))
             .when(F.col("__rank") < n_test + n_val, F.lit("validation")).otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("__u", "__rank", "__n")


def train_test_split(spark: SparkSession, data_dir: str, test: float = TEST_SHARE,
                     validation: float = CLASSIFIER_VALIDATION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random test, validation and training parts of exact sizes over per-organization rows."""
    return assign_split(longest_mission_per_org(spark, data_dir), test, validation, "ein", seed).select("ein", "split")


TRAIN_TEST_SPLIT_SQL = _LONGEST_CTE + f"""
, ranked AS (SELECT ein, row_number() OVER (ORDER BY {uniform_sql(DEFAULT_SEED, "coalesce(ein, '')")}, ein) - 1 AS k,
               count(*) OVER () AS n FROM longest),
t AS (SELECT ein, k, ceil(0.2 * n) AS n_test, n - ceil(0.2 * n) AS rest FROM ranked)
SELECT ein, CASE WHEN k < n_test THEN 'test' WHEN k < n_test + (rest - floor(0.9 * rest)) THEN 'validation'
                 ELSE 'train' END AS split FROM t
"""


def label_counts(rows: DataFrame, label: str = "label") -> tuple[int, int]:
    """(negatives, positives): a two-number aggregate brought to the driver."""
    r = rows.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return int(r["neg"]), int(r["pos"])


def oversample(train: DataFrame, label: str = "label", key: str = "ein", seed: int = DEFAULT_SEED) -> DataFrame:
    """Every training row with copy 0, plus negatives - positives extra positive rows drawn
    uniformly with replacement (copy 1, 2, ... per key). No rows are added when positives are
    not fewer; an empty class is an error.

    Draw k picks the positive ranked floor(u(k) * positives); ranks come from a bucketed
    rank, and the draws meet the positives in an equi-join. Copies of one positive are
    numbered by a window over its own draws, (negatives - positives) / positives on average.
    """
    neg, pos = label_counts(train, label)
    if neg == 0 or pos == 0:
        raise ValueError(f"cannot balance classes: {neg} negatives and {pos} positives")
    base = train.withColumn("copy", F.lit(0))
    extra = neg - pos
    if extra <= 0:
        return base
    spark = train.sparkSession
    positives = train.where(F.col(label) == 1)
    ranked = rank_by_uniform(positives.withColumn("__u", uniform(seed, key)), "__u", [key], rank_col="__pick").drop("__u")
    draws = spark.range(extra).select(F.col("id").alias("__draw"),
                                      F.floor(uniform(seed + 1, "id") * F.lit(pos)).cast("bigint").alias("__pick"))
    extras = draws.join(ranked, "__pick")
    w = Window.partitionBy(key).orderBy("__draw")
    extras = extras.withColumn("copy", F.row_number().over(w).cast("int")).drop("__pick", "__draw")
    return base.unionByName(extras)


def oversample_positives(spark: SparkSession, data_dir: str, flag: str = "is_school", seed: int = DEFAULT_SEED) -> DataFrame:
    """Training rows balanced by random copies of positive rows."""
    rows = assign_split(longest_mission_per_org(spark, data_dir), seed=seed)
    train = rows.where(F.col("split") == "train").select("ein", "mission", F.col(flag).alias("label"))
    train = stage(train, f"{run_folder(spark, 'oversample_positives')}/train")  # read for the counts, the rows and the ranks
    return oversample(train, "label", "ein", seed).select("ein", "mission", "label", F.col("copy").cast("int"))


OVERSAMPLE_POSITIVES_SQL = TRAIN_TEST_SPLIT_SQL.replace("SELECT ein, CASE WHEN k < n_test", ", splits AS (SELECT ein, CASE WHEN k < n_test", 1).rstrip() + f""")
, train AS (SELECT l.ein, l.mission, l.is_school AS label FROM longest l JOIN splits s ON s.ein = l.ein WHERE s.split = 'train'),
cnt AS (SELECT count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos FROM train),
pos_ranked AS (SELECT ein, mission, label,
                      row_number() OVER (ORDER BY {uniform_sql(DEFAULT_SEED, "coalesce(ein, '')")}, ein) - 1 AS pick
               FROM train WHERE label = 1),
draws AS (SELECT d AS draw, floor({uniform_sql(DEFAULT_SEED + 1, "d::VARCHAR")} * cnt.pos)::BIGINT AS pick
          FROM cnt, range(0, greatest(cnt.neg - cnt.pos, 0)) t(d)),
extras AS (SELECT p.ein, p.mission, p.label, row_number() OVER (PARTITION BY p.ein ORDER BY d.draw)::INTEGER AS copy
           FROM draws d JOIN pos_ranked p ON p.pick = d.pick)
SELECT ein, mission, label, 0 AS copy FROM train
UNION ALL SELECT ein, mission, label, copy FROM extras
"""


def weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Class weights total/neg and total/pos, and the initial bias ln(pos/neg)."""
    c = rows.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos"))
    total = F.col("neg") + F.col("pos")
    both = (F.col("neg") > 0) & (F.col("pos") > 0)
    return c.select("neg", "pos",
                    F.when(both, total / F.col("neg")).alias("weight_0"),
                    F.when(both, total / F.col("pos")).alias("weight_1"),
                    F.when(both, F.log(F.col("pos") / F.col("neg"))).alias("bias"))


def class_weights(spark: SparkSession, data_dir: str, flag: str = "is_school") -> DataFrame:
    """Class weights and initial bias of a flag over the per-organization rows."""
    return weights(longest_mission_per_org(spark, data_dir).select(F.col(flag).alias("label")))


CLASS_WEIGHTS_SQL = _LONGEST_CTE + """
, c AS (SELECT count(*) FILTER (WHERE is_school = 0) AS neg, count(*) FILTER (WHERE is_school = 1) AS pos FROM longest)
SELECT neg::BIGINT AS neg, pos::BIGINT AS pos,
       CASE WHEN neg > 0 AND pos > 0 THEN (neg + pos)::DOUBLE / neg END AS weight_0,
       CASE WHEN neg > 0 AND pos > 0 THEN (neg + pos)::DOUBLE / pos END AS weight_1,
       CASE WHEN neg > 0 AND pos > 0 THEN ln(pos::DOUBLE / neg) END AS bias FROM c
"""


def scaled(panel_df: DataFrame, cat: Catalog, ratios: bool = False) -> DataFrame:
    """The scaled table: consensus founding year scaled around 2000, and the signed log of
    every integer amount and count. Flags, floats and officer pay are left as they are.

    With ``ratios``, every field that is a share of its category's total becomes that clipped
    share, taken before the logs."""
    with_year = with_consensus_year(panel_df, "founded_year")
    if ratios:
        shares = {k: clipped_ratio(F.col(k), F.col(total)) for k, total in cat.ratio_pairs()}
        logs = {k: signed_log(F.col(k)) for k in cat.numeric_keys() if k not in shares}
        return with_year.withColumns(shares | logs)
    logs = {k: signed_log(F.col(k)) for k in cat.numeric_keys()}
    return with_year.withColumns(logs)


def scale_panel(spark: SparkSession, data_dir: str, ratios: bool = False) -> DataFrame:
    """Clean panel with a scaled consensus founding year and signed-log amounts (or shares)."""
    return scaled(panel(spark, data_dir), catalog(spark, data_dir), ratios)


_PANEL_COLUMNS = [k for k in FIELD_ORDER if k not in ("ein", "tax_year", "officer_pay")] + list(OFFICER_COLUMNS)
_SCALED_SELECT = ", ".join(
    "ein" if c == "ein" else "tax_year" if c == "tax_year" else
    "coalesce(cy.scaled, 0.0) AS founded_year" if c == "founded_year" else
    f"sign({c})::DOUBLE * ln(abs({c}::DOUBLE) + 1) AS {c}" if c in NUMERIC_COLUMNS else c
    for c in [k for k in FIELD_ORDER if k != "officer_pay"] + list(OFFICER_COLUMNS) + ["index_year", "index_pos"])
SCALE_PANEL_SQL = clean_panel_cte([*_PANEL_COLUMNS, "index_year", "index_pos"]).replace(
    "arg_max(index_year, ord) FILTER (WHERE index_year IS NOT NULL) AS index_year",
    "arg_max(index_year, ord) AS index_year").replace(
    "arg_max(index_pos, ord) FILTER (WHERE index_pos IS NOT NULL) AS index_pos",
    "arg_max(index_pos, ord) AS index_pos") + f"""
, cy AS (WITH {CONSENSUS_FOUNDED_YEAR_SQL.split(clean_panel_cte(["founded_year"]), 1)[1].lstrip().removeprefix(",")})
SELECT {_SCALED_SELECT}
FROM panel LEFT JOIN cy USING (ein)
"""


def regression_rows(scaled_df: DataFrame, lo: float = HEADCOUNT_RANGE[0], hi: float = HEADCOUNT_RANGE[1],
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows with log-scaled headcount in [lo, hi] (7 to 1,095 people), one random filing per
    organization, without the tax year, name and load position."""
    kept = scaled_df.where(F.col("n_employees").between(lo, hi))
    one = random_per_entity(kept, "ein", ("tax_year",), seed)
    return one.drop("tax_year", "organization_name", "index_year", "index_pos")


def regression_dataset(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-organization rows for the headcount regression."""
    return regression_rows(scale_panel(spark, data_dir), seed=seed)
