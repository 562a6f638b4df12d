"""How organizations grow from one year to the next, and forecasts of it from how they spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.catalog import OFFICER_COLUMNS, Catalog
from filingframe.functions.hashing import uniform
from filingframe.functions.numeric import clipped_ratio, signed_log
from filingframe.operators.sampling import DEFAULT_SEED
from filingframe.plans import datasets, evaluate
from filingframe.plans.panel import (BASELINE_PAIRS, NUMERIC_COLUMNS, RATIO_COLUMNS, catalog, clipped_sql, panel,
                                     with_consensus_year)
from filingframe.plans.sql import clean_panel_cte
from filingframe.session import run_folder, stage

# What is forecast, and the column that holds it.
MEASURES = {"net_assets": "net_assets", "total_revenue": "total_revenue", "n_employees": "n_employees",
            "program_expense": "program_expense"}
TREES, DEPTH = 30, 7


def yearly_growth(panel_df: DataFrame, cat: Catalog) -> DataFrame:
    """Each clean filing with its scaled values, budget ratios and growth over the next tax year.

    Growth is the change of a measure's signed log, and null where the organization has no
    filing for exactly the next year. An organization has one row for each tax year, so both
    windows by organization are short and share one shuffle. They carry a few arrays, which is
    much faster than a column for each amount.
    """
    parts, totals = zip(*cat.ratio_pairs(), *BASELINE_PAIRS)
    packed = panel_df.select(
        "ein", "tax_year", "founded_year", *MEASURES.values(),
        F.transform(_doubles(cat.numeric_keys()), signed_log).alias("logs"),
        F.zip_with(_doubles(parts), _doubles(totals), clipped_ratio).alias("ratios"),
        F.array(*cat.flag_keys()).alias("flags"), F.array(*cat.keys_of("float")).alias("percents"),
        F.array(*OFFICER_COLUMNS).alias("officers"))
    following = F.lead(F.struct("tax_year", *MEASURES.values())).over(Window.partitionBy("ein").orderBy("tax_year"))
    rows = with_consensus_year(packed, "founded_year").withColumn("following", following)
    adjacent = F.col("following.tax_year").cast("bigint") == F.col("tax_year").cast("bigint") + 1
    growth = [F.when(adjacent, signed_log(F.col(f"following.{column}")) - signed_log(F.col(column))).alias(f"{name}_growth")
              for name, column in MEASURES.items()]
    return rows.select("ein", "tax_year", *growth, "founded_year", "logs", "ratios", "flags", "percents", "officers")


def _doubles(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def growth_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean filing's scaled values and ratios with its growth over the following year."""
    return yearly_growth(panel(spark, data_dir), catalog(spark, data_dir))


def _log_sql(column: str) -> str:
    return f"sign({column})::DOUBLE * ln(abs({column}::DOUBLE) + 1)"


# The growth columns and arrays of amounts; the join looks the next year up by itself.
GROWTH_SQL = clean_panel_cte([*NUMERIC_COLUMNS, *OFFICER_COLUMNS]) + f"""
, logs AS (SELECT ein, tax_year, {", ".join(f"{_log_sql(c)} AS {c}" for c in MEASURES.values())} FROM panel)
SELECT p.ein, p.tax_year, {", ".join(f"b.{c} - a.{c} AS {name}_growth" for name, c in MEASURES.items())},
       [{", ".join(_log_sql(f"p.{c}") for c in NUMERIC_COLUMNS)}] AS logs,
       [{", ".join(clipped_sql(f"p.{n}", f"p.{d}") for n, d in [*RATIO_COLUMNS, *BASELINE_PAIRS])}] AS ratios
FROM panel p JOIN logs a ON a.ein = p.ein AND a.tax_year = p.tax_year
LEFT JOIN logs b ON b.ein = p.ein AND b.tax_year = p.tax_year + 1
"""


def split_organizations(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``part``: 'test' for all rows of a fifth of the organizations with known growth, or 'train'.

    The test organizations are the first ones in a random order, so the last of them tells
    the part of every row, and no row has to move. Organizations without known growth get a part too.
    """
    known = F.coalesce(*[F.col(f"{name}_growth") for name in MEASURES]).isNotNull()
    parts = datasets.assign_split(rows.where(known).select("ein").distinct(), datasets.TEST_SHARE, 0.0, "ein", seed)
    place = F.struct(uniform(seed, "ein").alias("u"), F.col("ein").alias("ein"))
    last = parts.where("split = 'test'").agg(F.max(place)).first()[0]
    if last is None:
        return rows.withColumn("part", F.lit("train"))
    tested = place <= F.struct(F.lit(last.u).alias("u"), F.lit(last.ein).alias("ein"))
    return rows.withColumn("part", F.when(tested, "test").otherwise("train"))


def with_features(rows: DataFrame) -> DataFrame:
    """Adds one vector of everything known about the filing's own year."""
    pays = F.transform("officers", signed_log)
    doubles = [F.col(c).cast("array<double>") for c in ("logs", "ratios", "flags", "percents")]
    return rows.withColumn("features", array_to_vector(F.concat(F.array("founded_year"), *doubles, pays)))


def growth_forecast_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, folder: str | None = None) -> DataFrame:
    """Forecasts each organization's growth over the coming year, for every measure.

    A forest of regression trees is fitted for each measure on the training organizations. ``folder`` gets the
    models as ``models/<measure>``, the forecasts and the test metrics of each measure.
    """
    folder = folder or run_folder(spark, "growth_forecast")
    known = with_features(growth_dataset(spark, data_dir))
    rows = stage(known.select("ein", "tax_year", *[f"{name}_growth" for name in MEASURES], "features"), f"{folder}/rows")
    rows = split_organizations(rows, seed)
    for name in MEASURES:
        learner = RandomForestRegressor(featuresCol="features", labelCol=f"{name}_growth", predictionCol=f"{name}_predicted",
                               numTrees=TREES, maxDepth=DEPTH, seed=seed)
        model = learner.fit(rows.where((F.col("part") == "train") & F.col(f"{name}_growth").isNotNull()))
        model.write().save(f"{folder}/models/{name}")
        rows = model.transform(rows)
    forecasts = rows.select("ein", "tax_year", "part", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"{name}_growth").alias("actual"),
                 F.col(f"{name}_predicted").alias("predicted")) for name in MEASURES])))
    split = F.when(F.col("actual").isNull(), "forecast").otherwise(F.col("part"))
    forecasts = stage(forecasts.select("measure", "ein", "tax_year", split.alias("split"), "actual", "predicted"),
                      f"{folder}/forecasts")
    for name in MEASURES:
        tested = forecasts.where((F.col("measure") == name) & (F.col("split") == "test"))
        evaluate.regression_summary(tested).write.parquet(f"{folder}/metrics/measure={name}")
    return forecasts
