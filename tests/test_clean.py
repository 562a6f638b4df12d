from pyspark.sql import functions as F

from filingframe.operators import clean
from filingframe.operators.histogram import histogram, uniform_edges
from filingframe.plans.panel import consensus_year


def test_latest_non_null_value_per_key(spark):
    df = spark.createDataFrame(
        [("1", 2015, "x", 5, 2016, 1), ("1", 2015, None, 0, 2016, 2), ("2", 2015, "y", 3, 2017, 9), ("2", None, "z", 1, 2017, 10)],
        "ein string, tax_year int, organization_name string, n_board long, index_year int, index_pos long")
    out = {(r.ein, r.tax_year): r for r in clean.latest_per_key(df).collect()}
    assert set(out) == {("1", 2015), ("2", 2015)}
    assert out[("1", 2015)].organization_name == "x" and out[("1", 2015)].n_board == 0
    assert out[("1", 2015)].index_pos == 2


def test_clean_panel_drops_placeholders_and_fills_text(spark):
    df = spark.createDataFrame(
        [("0", 2015, None, 1, 1), ("5", 2015, None, 2011, 3), ("5", 2016, "m", 2011, 4)],
        "ein string, tax_year int, mission string, index_year int, index_pos long")
    rows = clean.clean_panel(df, sort=True).collect()
    assert [(r.ein, r.tax_year, r.mission) for r in rows] == [("5", 2015, ""), ("5", 2016, "m")]


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (None,)], "v double")
    rows = histogram(df, "v", [0.0, 1.0, 2.0]).orderBy("bin").collect()
    assert [(r.bin, r["count"]) for r in rows] == [(0, 1), (1, 2)]
    edges = uniform_edges(10.0, 0.2, 49)
    vals = spark.createDataFrame([(e,) for e in edges] + [(9.99,), (19.81,)], "v double")
    rows = histogram(vals, "v", edges).orderBy("bin").collect()
    assert len(rows) == 49 and sum(r["count"] for r in rows) == 50 and rows[-1]["count"] == 2


def test_consensus_year_ties_and_default(spark):
    df = spark.createDataFrame([("a", y) for y in (1990, 1990, 2000, 2000, 0)] + [("b", 0), ("b", 2031)],
                               "ein string, founded_year long")
    out = {r.ein: r for r in consensus_year(df).collect()}
    assert out["a"].consensus == 1995.0 and abs(out["a"].scaled + 0.05) < 1e-12 and out["a"].n_valid == 4
    assert out["b"].consensus == 2000.0 and out["b"].scaled == 0.0 and out["b"].n_valid == 0


def test_duplicate_report_counts_copies_once(spark):
    df = spark.createDataFrame(
        [("1", 2015, 2016, 1, 10), ("1", 2015, 2016, 1, 10), ("1", 2015, 2017, 5, 20), ("2", 2015, 2016, 2, 1), ("0", 2015, 2016, 3, 0), ("0", 2015, 2016, 4, 0)],
        "ein string, tax_year int, index_year int, index_pos long, total_revenue long")
    rows = clean.duplicate_filings(df).collect()
    assert [(r.ein, r.filings, r.first_index_year, r.last_index_year, r.revenues) for r in rows] == [("1", 2, 2016, 2017, 2)]


def test_panel_is_independent_of_partitioning(spark, small_dir):
    from filingframe.sources import tables
    f = tables.filings(spark, small_dir)
    a = sorted(clean.clean_panel(f).collect(), key=repr)
    b = sorted(clean.clean_panel(f.repartition(7)).collect(), key=repr)
    assert a == b and len(a) > 0
