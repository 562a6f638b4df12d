"""A panel that is updated by buckets equals one that is built anew."""

import os

from pyspark.sql import functions as F

from filingframe.operators import clean
from filingframe.plans import refresh
from filingframe.sources import panel_store, tables


def rows(df):
    return sorted(map(repr, df.collect()))


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_updates_rewrite_only_touched_buckets(spark, small_dir, tmp_path):
    store, filings = str(tmp_path / "store"), tables.filings(spark, small_dir)
    late = F.pmod(F.xxhash64("ein"), F.lit(40)) == 0  # some organizations file again, also for earlier years
    first = filings.where(~late | (F.col("index_year") % 2 == 0))
    panel_store.update(first, store, 16)
    assert rows(panel_store.read_panel(spark, store)) == rows(clean.clean_panel(first).select(panel_store.read_panel(spark, store).columns))
    before = files(store)
    touched = panel_store.update(filings, store, 16)
    after = files(store)
    assert 0 < len(touched) < 16 and before.items() <= after.items()
    got = panel_store.read_panel(spark, store)
    assert rows(got) == rows(clean.clean_panel(filings).select(got.columns))
    assert panel_store.update(filings, store, 16) == []
    assert rows(panel_store.read_panel(spark, store)) == rows(got)


def test_maintained_panel_equals_a_refresh(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    want = rows(refresh.refresh_panel(spark, small_dir))
    assert rows(refresh.maintain_panel(spark, small_dir, store)) == want
    assert rows(refresh.maintain_panel(spark, small_dir, store)) == want


def test_updates_write_only_new_filings(spark, small_dir, tmp_path):
    store, filings = str(tmp_path / "store"), clean.drop_placeholders(tables.filings(spark, small_dir)).dropDuplicates(["index_year", "index_pos"])
    panel_store.update(filings.where("index_year % 2 = 0"), store, 4)
    panel_store.update(filings, store, 4)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{store}/filings").count() == filings.count()
