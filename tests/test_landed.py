"""Reading documents as they landed in a folder."""

from filingframe.sources import landed

RECORDS = "index_year int, index_pos bigint, ein string, url string"


def test_records_find_their_landed_documents(spark, tmp_path):
    # URLs and contents are made up for the test
    files = {"a.org/2020/1.xml": "<one/>", "a.org/2020/2%203.xml": "<é/>", "a.org/2020/unneeded.xml": "<no/>"}
    for name, content in files.items():
        path = tmp_path / "documents" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    (tmp_path / "outside.xml").write_text("<outside/>")
    urls = ["https://a.org/2020/1.xml", "https://a.org/2020/2%203.xml", "https://a.org/2020/1.xml", "https://a.org/2020/4.xml",
            "https://../outside.xml", None]
    records = spark.createDataFrame([(2020, i, "1", url) for i, url in enumerate(urls)], RECORDS)
    got = landed.attach_documents(records, str(tmp_path / "documents")).orderBy("index_pos").collect()
    assert [r.url for r in got] == urls
    assert [r.xml for r in got] == ["<one/>", "<é/>", "<one/>", None, None, None]
    assert [r.found for r in got] == [True, True, True, False, False, False]


def test_other_stores_give_the_same_documents(spark, tmp_path):
    (tmp_path / "a.org").mkdir()
    (tmp_path / "a.org" / "1.xml").write_text("<one/>")  # made up, as are the URLs
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.landed.link./in", f"file://{tmp_path}")
    urls = ["https://a.org/1.xml", "https://a.org/2.xml", None]
    records = spark.createDataFrame([(2020, i, "1", url) for i, url in enumerate(urls)], RECORDS)
    mounted, other = (sorted(map(repr, landed.attach_documents(records, folder).select("index_pos", "url", "xml", "found").collect()))
                      for folder in (str(tmp_path), "viewfs://landed/in"))
    assert mounted == other
