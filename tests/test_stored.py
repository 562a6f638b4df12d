"""Jobs on the stored table, and inputs that earlier versions lost or misread."""

import math

import pytest
from pyspark.sql import functions as F

from filingframe.operators import ranking
from filingframe.plans import evaluate, models, stored
from filingframe.sources import index, sinks


def rows(df):
    return sorted(map(repr, df.collect()))


def test_years_together_are_the_table(spark, small_dir):
    everything = stored.load_years(spark, small_dir)
    years = [r.index_year for r in everything.select("index_year").distinct().collect()]
    parts = [r for y in years for r in rows(stored.load_years(spark, small_dir, [y, y]))]
    assert sorted(parts) == rows(everything)
    with pytest.raises(ValueError):
        stored.load_years(spark, small_dir, [years[0], 2020])


def test_export_and_compaction_keep_every_row(spark, odd_dir):
    want = rows(stored.load_years(spark, odd_dir))
    assert rows(stored.write_table(spark, odd_dir)) == want
    compact = stored.compact_year(spark, odd_dir, files=3).cache()
    assert rows(compact.drop("file")) == want
    files = compact.groupBy("index_year", "file").agg(F.min("index_pos").alias("a"), F.max("index_pos").alias("b")).collect()
    for x in files:
        assert all(x.b <= y.a for y in files if x.index_year == y.index_year and x.file < y.file)


def test_csv_keeps_awkward_text(spark, tmp_path):
    texts = [None, "", " a ", 'say "x", \\n', "two\nlines", "null", "None", "\\N", "\r\nend", "é\\", "'"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    sinks.write_table(df, str(tmp_path / "csv"), partition_by=(), fmt="csv")
    back = sinks.read_table(spark, str(tmp_path / "csv"), "csv", df.schema)
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_panel_of_a_year_ignores_other_years(spark, small_dir):
    both = stored.index_year_panel(spark, small_dir, [2014, 2015])
    assert rows(both.where("index_year = 2015")) == rows(stored.index_year_panel(spark, small_dir, [2015]))
    assert both.count() == both.select("index_year", "ein", "tax_year").distinct().count()


def test_standardized_training_rows(spark, small_dir):
    got = models.standardize(spark, small_dir).where("split = 'train'").select(F.posexplode("features").alias("i", "z"))
    for r in got.groupBy("i").agg(F.avg("z").alias("m"), F.var_pop("z").alias("v")).collect():
        assert abs(r.m) < 1e-6 and (abs(r.v - 1) < 1e-6 or r.v == 0)


def test_index_pieces_are_never_lost(spark):
    # made-up index pieces: one after a line break, one cut off
    schema = "file_name string, index_year int, first_pos bigint, body string"
    good = spark.createDataFrame([("a", 2015, 0, '\n [{"EIN": "1"}, {"EIN": "2"}]')], schema)
    assert [r.ein for r in index.scan_index(good).collect()] == ["1", "2"]
    with pytest.raises(Exception, match="unreadable index piece b"):
        index.scan_index(spark.createDataFrame([("b", 2015, 0, '[{"EIN": "1"}, {"EI')], schema)).collect()


def test_close_scores_keep_their_order(spark):
    data = [("r", "test", 1, 1e-17), ("r", "test", 0, 2e-17), ("s", "test", 1, 2e-17), ("s", "test", 0, 1e-17)]
    got = evaluate.auc(spark.createDataFrame(data, "run_id string, split string, actual int, pred double"))
    assert {r.run_id: r.auc for r in got.collect()} == {"r": 0.0, "s": 1.0}


def test_running_totals_over_crowded_values(spark):
    values = [math.exp(-i / 20) for i in range(1000)]
    df = spark.createDataFrame([("k", v, 1) for v in values], "k string, t double, n int")
    got = ranking.running_totals(df, "t", ["n"], ["k"], n_buckets=16).orderBy("rank").collect()
    assert [r.t for r in got] == sorted(values, reverse=True)
    assert [r.cum_n for r in got] == list(range(1, 1001))


def test_vocabulary_reads_whole_missions(spark):
    text = " ".join(["common"] * 100 + ["late"])
    counts = models._word_counts(spark.createDataFrame([(text,)], "mission string"), 10, "out")
    assert counts.vocabulary == ["common", "late"]
