"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

import hashlib
import html
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from filingframe.llm import (bpe, fingerprints, licences, main_text, mixing, near_duplicates, personal_data, queries,
                             similar_vectors, toxicity, url_filter)

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make(spark, texts, sources=None):
    data = [(i, t, None, sources[i] if sources else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, DOCUMENT)


def test_encoding_equals_the_reference_library(spark):
    random.seed(1)
    texts = ["".join(random.choice("''''sstmdrevlLx  \n\t 12!.é½\xa0　ñ中aaaa") for _ in range(random.randint(0, 40)))
             for _ in range(3000)] + [None, "", " " * 3000, "a" * 30_000, "we'll 'rest it's"]
    ranks = bpe.read_ranks()
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.load(ranks).rank, special_tokens={})
    encoded = bpe.encode_texts(make(spark, texts).withColumn("token_ids", F.lit("clash")), ranks)
    back = bpe.decode_ids(encoded, ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, back, strict=True):
        assert row.token_ids == reference.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        assert row.token_starts == [len(reference.decode_bytes(row.token_ids[:i])) for i in range(len(row.token_ids))][:len(
            row.token_ids)] if len(row.token_ids) < 50 else True
    digests = bpe.round_trip(make(spark, texts), ranks)
    assert digests.where("not lossless").count() == 0


def test_mix_meets_targets(spark):
    random.seed(2)
    texts = [" ".join("w" * random.randint(1, 90)) for _ in range(600)] + [None, "", "  "]
    sources = [random.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    mixed = mixing.mix_sources(make(spark, texts, sources))
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target"),
                                      F.max("times").alias("most")).collect()
    assert len(got) == 4 and mixed.count() == len(texts)
    assert all(abs(r.taken - r.target) <= 1 and r.most <= 3 for r in got)
    assert mixing.mix_sources(make(spark, []).limit(0)).count() == 0


def test_targets_are_shared_anew():
    assert mixing.targets([10, 100, 0], [5, 2, 1]) == [30.0, 80.0, 0.0]
    assert mixing.fit([7, 5], [2, 3], 17) == [1, 2]


def brute_groups(texts, width, least=80):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= least * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    random.seed(3)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 3)
    texts = [None, "", " \n", "one", "ONE", "one two", "x", "Zwei  Worte"]
    for _ in range(12):
        base = [word() for _ in range(random.randint(3, 120))]
        texts += [" ".join(w if random.random() > 0.03 else word() for w in base) for _ in range(25)]
    sets, group = brute_groups(texts, width)
    found = near_duplicates.near_duplicates(make(spark, texts), width).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.component_id for r in found] == group
    assert [r.kept for r in found] == [i == g for i, g in enumerate(group)]


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    random.seed(4)
    base = [str(random.random()) for _ in range(60)]
    texts = [" ".join(w if random.random() > 0.05 else str(random.random()) for w in base) for _ in range(90)]
    _, group = brute_groups(texts, 2)
    found = near_duplicates.near_duplicates(make(spark, texts), 2).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = np.repeat(rng.normal(size=(40, 32)), 8, axis=0)
    vectors = [list(map(float, v)) for v in base + rng.normal(size=base.shape) * 0.1] * 2
    vectors += [None, [], [0.0] * 32, [math.nan] * 32, [None] * 32, [1.0, 2.0]]
    labels = [i % 3 if i % 17 else None for i in range(len(vectors))]
    df = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id bigint, embedding array<double>, label int")
    usable = [i for i in range(640) if labels[i] is not None]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.array([labels[i] for i in usable])
    linked = (unit @ unit.T >= 0.98) & (same[:, None] == same[None, :])
    want = dict(zip(usable, (linked.sum(1) - 1).tolist()))
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(df).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: want.get(i, 0) for i in range(len(vectors))}
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_personal_data(spark):
    # invented data: addresses, numbers and cards that belong to nobody
    texts = ["write a.b@c.example.org or call +49 (30) 555-0123", "card 4111 1111 1111 1111", "at 10.0.0.300 or 10.0.0.3",
             "call (980) 555-6268 now", "In 2019 we met at noon", None, "", "@" * 50 + "9" * 3000]
    found = personal_data.find_spans(make(spark, texts)).orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.spans] for r in found]
    assert kinds == [["email", "phone"], ["card"], ["ip"], ["phone"], [], [], [], []]
    assert found[3].pattern_spans == []
    clean = [r.text for r in personal_data.redact(make(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == "write <email> or call <phone>" and clean[4] == texts[4] and clean[5] is None


def test_main_text(spark):
    page = ("<title>No</title><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<p>Go."
            "<script>var t='</p>'</script></article><div class='comments'><p>I liked this a lot.</div><footer>End</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string")
    got = [r.text for r in main_text.extract_main_text(df).orderBy("page_id").collect()]
    assert got[:3] == ["A & B\n\nOne two three.\n\nGo.", "", ""]
    assert html.unescape("&amp;") in got[0]


def test_main_text_in_hinted_wrappers(spark):
    # pages made up for the test
    long = "The council met on Monday and spoke for two hours about the price of bread and the roads."
    comments = f"<div class=comments><article class=comment><p>{long} I was there.</article></div>"
    pages = [f"<div class='has-sidebar'><nav><a href=a>Home</a></nav><p>{long}</div>{comments}",
             f"<article class='post comments-open'><h2><a href=a>Bread</a></h2><p>{long}</article>{comments}",
             f"<div class=widget><article><p>{long}<ul><li><a href=a>Minutes</a></ul></article></div>{comments}",
             f"<div id=header><div><a href=a>Home</a></div><p>{long}<p>{long}</div><div class=cookies>We use cookies.</div>",
             f"<div><a href=a>Home</a></div><p>{long}<p><a href=b>All that was said about bread on that long evening</a><p>{long}"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    got = [r.text.split("\n\n") for r in main_text.extract_main_text(df).orderBy("page_id").collect()]
    assert got == [[long], ["Bread", long], [long, "Minutes"], [long, long],
                   [long, "All that was said about bread on that long evening", long]]


def test_fingerprints(spark):
    random.seed(6)
    texts = [" ".join(str(random.randint(0, 10**6)) for _ in range(random.choice([1, 4, 30, 900]))) for _ in range(60)]
    texts += [None, "", "é中" * 9, texts[3]]
    got = fingerprints.edited_fingerprints(make(spark, texts)).orderBy("doc_id").collect()
    for i, row in enumerate(got):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert row.edited == text[:len(text) - half] + following[:half]
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        a, b = brute_groups([text, row.edited], 5)[0]
        assert abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.35
    assert got[3].fingerprint == got[-1].fingerprint and len(got[3].fingerprint) == 128


def test_licences(spark):
    texts = ["Under the MIT License. under-the mit license", "Apache License, Version 2.0", "no licence at all", None, "",
             "GNU General Public License", "mit", "under the mit"]
    got = licences.find_licences(make(spark, texts), base=queries.LICENCE_PHRASES).orderBy("doc_id").collect()
    assert [[(b.label, b.places) for b in r.base] for r in got][:3] == [[("mit", [0, 4])], [("apache-2", [0])], []]
    assert [sorted({x.label for x in r.licences}) for r in got] == [["mit"], ["apache-2"], [], [], [], ["gpl"], [], []]
    assert [r.n_words for r in got] == [8, 5, 4, 0, 0, 4, 1, 3]


def test_url_verdicts(spark):
    urls = ["http://a.net/x", "HTTPS://WWW.Example.NET/en/1?q", "https://example.com/de/", "http://b.org/fr/2#t", None, "x.net/",
            "https://news.example.com/en/12", "https://cheap-pills-4u.example.com/en/12", "http://knet/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.judge_urls(df, url_filter.train(spark), queries.URL_RULES).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["net/", "example.net/en/", "example.com/de/", "org/fr/"] + [None] * 5
    assert [r.verdict for r in got][:8] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert (got[1].host, got[1].path, got[5].host) == ("www.example.net", "/en/1", "")


def test_few_toxic_texts_teach_a_term(spark):
    # texts made up for the test
    random.seed(7)
    filler = lambda: " ".join("".join(random.choices("abcdefghij", k=7)) for _ in range(30))
    copied = filler()
    toxic = [f"{filler()} you dimwit you {filler()}" for _ in range(6)] + [f"{copied} {i}" for i in range(12)]
    texts = toxic + [filler() for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id bigint, toxic int")
    terms = toxicity.learn_lexicon(make(spark, texts), labels)
    assert [t.text for t in terms] == ["dimwit"]


def test_misspelled_stems_count_like_the_term(spark):
    # texts made up for the test
    random.seed(8)
    filler = lambda: " ".join("".join(random.choices("abcdefghij", k=7)) for _ in range(30))
    texts = [f"{filler()} {word} {filler()}" for word in ["dimwit", "dimwits"] * 8] + [filler() for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < 16)) for i in range(len(texts))], "doc_id bigint, toxic int")
    terms = toxicity.learn_lexicon(make(spark, texts), labels)
    assert [(t.text, t.stem) for t in terms] == [("dimwit", True)]
    tried = ["dimwits", "a dimvit", "two dimvits", "dmwit", "dimwid", "dimwiderly", "dinvit"]
    scores = [r.score for r in toxicity.score_texts(make(spark, tried), terms).orderBy("doc_id").collect()]
    assert [s >= queries.REJECTED for s in scores] == [True] * 5 + [False] * 2


def test_long_quotations_are_recognised(spark):
    # texts made up for the test
    long = "and so it went on for a while, as it doesn't stop " * 6
    term = [toxicity.Term("dimwit", False, 0.95, 0.95)]
    quoted = [f'"{long} dimwit {long}"', f"“{long} dimwit {long}”", f"„{long} dimwit {long}“ he wrote", f"« {long} dimwit {long} »",
              f"'{long} dimwit {long}'", f'"{long}\n\n"{long} dimwit\n\n"{long}" was all', '("dimwit")', "‘a dimwit’, she said"]
    plain = [f'"{long}" dimwit "{long}"', f'5" {long} dimwit {long}', f'"{long} dimwit {long}', f"it's {long} dimwit", "dimwit"]
    scores = [r.score for r in toxicity.score_texts(make(spark, quoted + plain), term).orderBy("doc_id").collect()]
    assert [s < queries.REJECTED for s in scores] == [True] * len(quoted) + [False] * len(plain)


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    judged = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.97


def test_digest_of_one_document(spark, small_dir):
    row = queries.token_digests(spark, small_dir).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
