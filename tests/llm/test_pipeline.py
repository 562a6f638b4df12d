"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = corpus_pipeline.read(spark, odd_dir, "documents")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns, name
    assert 0 < corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir).count() < total


def test_pipeline_gives_tokens(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "source", "token_ids", "token_starts"]
    assert tokens.count() > 0 and tokens.where("size(token_ids) = 0").count() == 0


def test_repeated_rows_stay_once(spark):
    # texts made up for the test
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("oak", "elm", "ash"))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, three), (1, one), (2, two), (3, "")]
