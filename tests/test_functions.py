import math

from pyspark.sql import functions as F

from filingframe.functions.hashing import uniform
from filingframe.functions.numeric import clipped_ratio, log_count, row_max, signed_log
from filingframe.functions.text import tokenize
from filingframe.plans.panel import category_expr


def test_clipped_ratio_edges(spark):
    df = spark.createDataFrame([(5, 0), (-5, 0), (0, 0), (1, 2), (9, 3), (-9, 3), (None, 3), (4, None)], "n long, d long")
    got = [r[0] for r in df.select(clipped_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.0, -1.0, 0.0, 0.5, 1.0, -1.0, 0.0, 0.0]


def test_signed_log(spark):
    df = spark.createDataFrame([(-9,), (0,), (9,), (-9223372036854775808,)], "x long")
    got = [r[0] for r in df.select(signed_log(F.col("x"))).collect()]
    assert math.isclose(got[0], -2.302585, rel_tol=1e-6) and got[1] == 0 and math.isclose(got[2], 2.302585, rel_tol=1e-6)
    assert got[3] < -43


def test_row_max_and_log_count(spark):
    df = spark.createDataFrame([(0, 0, 0), (3, 9, 1), (-1, -2, -3)], "a long, b long, c long")
    assert [r[0] for r in df.select(row_max("a", "b", "c")).collect()] == [0, 9, -1]
    got = [r[0] for r in df.select(log_count(F.col("a"))).collect()]
    assert got[0] == 0.0 and math.isclose(got[1], math.log(4)) and got[2] is None


def test_tokenize(spark):
    # made-up mission texts
    df = spark.createDataFrame([("Non-profit, for YOUTH!",), ("",), (None,), ("École — “quoted” a\tb\nc",)], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got[0] == ["nonprofit", "for", "youth"]
    assert got[1] == [] and got[2] == []
    assert got[3] == ["École", "—", "“quoted”", "a", "b", "c"]


def test_uniform_hash_matches_known_value(spark):
    df = spark.createDataFrame([(7,)], "k long")
    got = df.select(uniform(42, "k")).first()[0]
    assert got == 378345120718761312 / 16 ** 15


def test_categorize(spark):
    cols = ["is_school", "is_hospital", "is_lobbying", "is_grants_organizations", "is_grants_individuals", "is_new_program"]
    rows = [(1, 0, 0, 0, 0, 1), (0, 0, 0, 1, 1, 0), (0, 0, 0, 0, 0, 0), (0, 1, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    got = [r[0] for r in df.select(category_expr()).collect()]
    assert got == ["new_program", "multicategory", "uncategorized", "hospital", "grants"]


def test_catalog_order_does_not_depend_on_row_order(spark, small_dir):
    from filingframe.catalog import Catalog
    from filingframe.sources import tables
    cat = tables.field_catalog(spark, small_dir)
    shuffled = cat.orderBy(F.md5(F.col("key")))
    a = Catalog.from_dataframe(cat)
    b = Catalog.from_dataframe(shuffled)
    assert a == b
    assert a.numeric_keys()[:3] == ["n_board", "n_employees", "n_volunteers"] and len(a.numeric_keys()) == 51
    assert len(a.flag_keys()) == 14 and len(a.ratio_pairs()) == 37
