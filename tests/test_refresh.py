"""Keeping a filing table up to date, from landed tables and from landed files."""

from pyspark.sql import functions as F

from filingframe.plans import growth, ingest, panel, refresh
from filingframe.sources import landed, tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_adds_new_filings_once(spark, small_dir, tmp_path):
    table, first, second = (str(tmp_path / n) for n in ("table", "first", "second"))
    got = refresh.refresh_panel(spark, small_dir, table, first)
    once, stored = rows(got), spark.read.parquet(table).count()
    new = ingest.ingest_new_filings(spark, small_dir)
    assert stored == tables.filings(spark, small_dir).count() + new.count()
    keys = got.select("ein", "tax_year")
    assert panel.panel(spark, small_dir).select("ein", "tax_year").exceptAll(keys).count() == 0
    assert rows(refresh.refresh_panel(spark, small_dir, table, second)) == once
    assert spark.read.parquet(table).count() == stored
    assert rows(spark.read.parquet(f"{first}/rejected")) == rows(ingest.quarantine_bad_documents(spark, small_dir))
    assert rows(spark.read.parquet(f"{first}/periods")) == rows(ingest.verify_period(spark, small_dir).where("not ok"))


def land(folder, files):
    for name, content in files:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def test_landed_files_in_any_order(spark, small_dir, tmp_path):
    pieces = [(f"index_{r.index_year}_{r.first_pos}.json", r.body) for r in tables.index_chunks(spark, small_dir).collect()]
    docs = [(r.url.removeprefix(landed.SCHEME), r.xml) for r in tables.filing_docs(spark, small_dir).collect()]
    cat, index, xml = panel.catalog(spark, small_dir), tmp_path / "index", tmp_path / "documents"
    land(index / "a", pieces[::2])
    land(xml, docs[::3])
    first = refresh.load_landed_files(spark, str(index), str(xml), cat, str(tmp_path / "1"))
    land(index / "b", pieces)  # every other piece lands again
    land(xml, docs)
    second = refresh.load_landed_files(spark, str(index), str(xml), cat, str(tmp_path / "2"), str(tmp_path / "1"))
    at_once = refresh.load_landed_files(spark, str(index), str(xml), cat, str(tmp_path / "3"))
    assert first.where("status = 'missing'").count() > second.join(first, ["index_year", "index_pos"]).where(second.status == "missing").count()
    assert rows(second.select(at_once.columns)) == rows(at_once)
    assert second.count() == ingest.index_form_filter(spark, small_dir).count()
    new = ingest.ingest_new_filings(spark, small_dir)
    same = at_once.join(new.select("index_year", "index_pos"), ["index_year", "index_pos"], "left_semi")
    assert rows(same.select(new.columns)) == rows(new)


def test_growth_needs_the_very_next_year(spark, small_dir):
    base = tables.filings(spark, small_dir).where("ein <> '0'").limit(1).drop("tax_year", "total_revenue", "net_assets")
    # made-up amounts: 2010 and 2011 follow each other, 2013 comes after a gap
    amounts = spark.createDataFrame([(2010, 9, -9), (2011, 99, 9), (2013, 5, 5)], "tax_year int, total_revenue bigint, net_assets bigint")
    filings = base.join(amounts).select(tables.filings(spark, small_dir).columns)
    got = growth.yearly_growth(filings, panel.catalog(spark, small_dir)).orderBy("tax_year").collect()
    assert [r.total_revenue_growth and round(r.total_revenue_growth, 6) for r in got] == [2.302585, None, None]
    assert [r.net_assets_growth and round(r.net_assets_growth, 6) for r in got] == [4.60517, None, None]


def test_growth_split_leaves_rows_where_they_are(spark):
    # made-up growth: organizations 0 to 10 have some, 11 to 16 none
    rows = spark.range(170).selectExpr("cast(id % 17 as string) AS ein", *[
        f"IF(id % 17 < 11, 0.5D, null) AS {name}_growth" for name in growth.MEASURES])
    split = growth.split_organizations(rows)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    parts = {(r.ein, r.part) for r in split.where("net_assets_growth is not null").collect()}
    assert len(parts) == 11 and sum(part == "test" for _, part in parts) == 3
    assert {r.part for r in growth.split_organizations(rows.where("net_assets_growth is null")).collect()} == {"train"}


def test_growth_forecasts(spark, mid_dir, tmp_path):
    got = growth.growth_forecast_job(spark, mid_dir, folder=str(tmp_path / "run")).cache()
    assert got.where("predicted is null").count() == 0
    known = got.where("split <> 'forecast'")
    assert known.where("actual is null").count() == 0
    parts = known.groupBy("ein").agg(F.count_distinct("split").alias("n"), F.first("split").alias("split")).collect()
    assert all(p.n == 1 for p in parts)
    assert sum(p.split == "test" for p in parts) == -(-len(parts) // 5)
    assert spark.read.parquet(str(tmp_path / "run" / "metrics")).count() == len(growth.MEASURES)
