from pyspark.sql import functions as F

from filingframe.operators import vocabulary as voc
from filingframe.plans import text


def _vocab(spark):
    return spark.createDataFrame([(0, "", 0), (1, "[UNK]", 0), (2, "a", 5), (3, "b", 4)], "token_id int, token string, freq long")


def test_encode_and_decode_example(spark):
    rows = spark.createDataFrame([("e1", 2015, ["a", "z", "b"]), ("e2", 2015, [])], "ein string, tax_year int, tokens array<string>")
    enc = {r.ein: r.ids for r in voc.encode(rows, "tokens", _vocab(spark), 5, ["ein", "tax_year"]).collect()}
    assert enc == {"e1": [2, 1, 3, 0, 0], "e2": [0, 0, 0, 0, 0]}
    long = spark.createDataFrame([("e3", 2015, ["a"] * 7)], "ein string, tax_year int, tokens array<string>")
    assert voc.encode(long, "tokens", _vocab(spark), 5, ["ein", "tax_year"]).first().ids == [2] * 5
    ids = spark.createDataFrame([("e1", 2015, [2, 1, 3, 0, 0]), ("e2", 2015, [0, 0])], "ein string, tax_year int, ids array<int>")
    dec = {r.ein: r.text for r in voc.decode(ids, "ids", _vocab(spark), ["ein", "tax_year"]).collect()}
    assert dec == {"e1": "a [UNK] b", "e2": ""}


def test_transitions_and_next_token_example(spark):
    df = spark.createDataFrame([([2, 3, 0],), ([2, 1, 0],)], "ids array<int>")
    trans = {(r.src, r.dst): (r.n, r.p) for r in voc.transitions(df, "ids").collect()}
    assert trans == {(2, 3): (1, 0.5), (2, 1): (1, 0.5), (3, 0): (1, 1.0), (1, 0): (1, 1.0)}
    nxt = [(r.src, r.dst, r.p, r.cum_p) for r in voc.next_token_table(voc.transitions(df, "ids")).collect()]
    assert nxt == [(2, 3, 1.0, 1.0)]


def test_vocabulary_laws(spark, small_dir):
    v = text.mission_vocabulary(spark, small_dir, size=300).orderBy("token_id").collect()
    assert [r.token_id for r in v] == list(range(len(v)))
    assert (v[0].token, v[1].token) == ("", "[UNK]")
    words = v[2:]
    assert len({r.token for r in v}) == len(v)
    for a, b in zip(words, words[1:]):
        assert a.freq > b.freq or (a.freq == b.freq and a.token < b.token)


def test_word_shares_counts_first_fifty_tokens_once(spark):
    # made-up missions: the word appears only as token 51, twice, or not at all
    rows = spark.createDataFrame([
        ("a", 2015, " ".join(["x"] * 50 + ["youth"])), ("b", 2015, "youth youth"), ("c", 2015, "none"), ("d", 2016, "Youth!")],
        "ein string, tax_year int, mission string")
    out = {(r.word, r.tax_year): r for r in text.word_shares(rows, ["youth"], [2015, 2016, 2017]).collect()}
    assert (out[("youth", 2015)].rows, out[("youth", 2015)].with_word) == (3, 1)
    assert out[("youth", 2016)].share == 1.0 and out[("youth", 2017)].share is None


def test_transition_and_batch_laws(spark, small_dir):
    trans = text.transition_probabilities(spark, small_dir)
    sums = trans.groupBy("src").agg(F.sum("p").alias("s"), F.min("n").alias("m")).collect()
    assert all(abs(r.s - 1) < 1e-9 and r.m > 0 for r in sums)
    nxt = text.next_token_table(spark, small_dir).groupBy("src").agg(F.max("cum_p").alias("c")).collect()
    assert all(abs(r.c - 1) < 1e-12 for r in nxt)
    pairs = text.shifted_pairs(spark, small_dir)
    n = pairs.count()
    batches = text.training_batches(spark, small_dir)
    assert batches.count() == 64 * (n // 64)
    assert batches.select("ein").distinct().count() == batches.count()
    if n >= 64:
        per = batches.groupBy("batch_id").agg(F.count("*").alias("c"), F.countDistinct("pos").alias("d")).collect()
        assert all(r.c == 64 and r.d == 64 for r in per)
    assert all(r.target_ids[:-1] == r.input_ids[1:] for r in pairs.collect())


def test_term_weights_laws(spark, small_dir):
    rows = text.term_weights(spark, small_dir).collect()
    assert rows[0].weight == 1.0
    assert all(a.weight >= b.weight for a, b in zip(rows, rows[1:]))
    assert not {r.word for r in rows} & {"the", "and", "of", "to"}


def test_popularity_change_agrees_with_word_shares(spark, mid_dir):
    from filingframe.plans.panel import panel
    rows = text.popularity_change(spark, mid_dir).collect()
    assert 0 < len(rows) <= 190
    keys = [(r.change is None, r.change if r.change is not None else 0.0, r.token) for r in rows]
    assert keys == sorted(keys)
    pick = rows[:3] + rows[-3:]
    shares = {(r.word, r.tax_year): r.share for r in
              text.word_shares(panel(spark, mid_dir), [r.token for r in pick], [2010, 2018]).collect()}
    for r in pick:
        assert r.p2010 == shares[(r.token, 2010)] and r.p2018 == shares[(r.token, 2018)]
        if r.p2010 and r.p2018 is not None:
            assert abs(r.change - (r.p2018 - r.p2010) / r.p2010) < 1e-12
        else:
            assert r.change is None
