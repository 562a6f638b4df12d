"""Rows that used to be lost: text after stray quotes, rows without an id, texts that share an id. All are made up."""

import corpus_pipeline
from filingframe.llm import fingerprints, main_text


def test_stray_quotes_cost_no_text(spark):
    long = "The council met on Monday and spoke for two hours about the price of bread."
    pages = [f"<article><p class=\"x\"\">{long}<p>{long} \"Yes\", it said.</article>", f"<article><p class=it's>{long}<p>{long} It's late.</article>",
             f"<article><p title='a > b'>{long}</article>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    got = [r.text for r in main_text.extract_main_text(df).orderBy("page_id").collect()]
    assert got == [f"{long}\n\n{long} \"Yes\", it said.", f"{long}\n\n{long} It's late.", long]


def test_rows_without_an_id_have_a_fingerprint(spark):
    rows = [(1, "one two three four five six"), (None, "one two three four five six"), (None, None), (2, "ash elm")]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    by_id = {r.doc_id: r for r in got if r.doc_id}
    alone = [r for r in got if r.doc_id is None]
    assert len(got) == 4 and {r.fingerprint for r in alone} == {by_id[1].fingerprint, ""}
    assert all(r.edited is None and r.near_next is None and r.edited_fingerprint is None for r in alone)


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in ("oak", "elm"))
    rows = [(1, one, "k"), (2, one, "k"), (2, two, "k"), (-5, two, "k"), (1 << 50, one, "k")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), k) for i, t, k in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.key) for r in kept.collect()) == [(1, one, "k"), (2, two, "k")]
