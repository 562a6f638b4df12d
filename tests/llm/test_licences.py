"""Licence phrases and reworded notices; apart from the customary notices, the texts are made up."""

import random
import re

from filingframe.llm import licences, queries

MIT, BSD = (next(t.phrase for t in licences.NOTICES if t.label == label) for label in ("mit", "bsd"))


def scan(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return licences.find_licences(df).orderBy("doc_id").collect()


def test_reworded_notices_are_found(spark):
    random.seed(51)
    filler = lambda n: " ".join(random.choice(["file", "code", "the", "of", "software", "copy", "rights", "copies"]) for _ in range(n))
    reworded = (MIT.replace("any person obtaining", "anyone who obtains").replace("associated documentation files", "its manuals")
                .replace("merge publish", "merge or publish"))
    texts = [f"{filler(300)} {MIT} {filler(90)}", f"{filler(40)} {reworded}", " ".join(reversed(MIT.split())), filler(5000),
             MIT.replace("permission is hereby granted", "permission is not granted"), f"{BSD}\n\n{filler(100)}\n\n{BSD}",
             " ".join(random.sample(MIT.split() * 9, len(MIT.split()) * 9)), " ".join(BSD.split()[6:]), None, ""]
    got = scan(spark, texts + [filler(50) for _ in range(50)])
    finds = [{x.label: x for x in r.licences} for r in got]
    assert [sorted(f) for f in finds[:10]] == [["mit"], ["mit"], [], [], [], ["bsd"], [], [], [], []]
    assert finds[0]["mit"].places == [300] and finds[0]["mit"].likeness > 0.999
    assert licences.LEAST_LIKENESS <= finds[1]["mit"].likeness < 0.95 and abs(finds[1]["mit"].places[0] - 40) <= licences.SLACK
    assert finds[5]["bsd"].places == [0, len(BSD.split()) + 100]
    assert not any(finds[10:])


def test_columns_with_the_names_of_inner_ones_stay(spark):
    df = spark.createDataFrame([("under the MIT License", "a", "b", 3)], "text string, words string, row string, n_words int")
    got = licences.find_licences(df).first()
    assert (got.words, got.row, got.n_words) == ("a", "b", 4)
    assert licences.find_licences(df.limit(0)).count() == 0


def test_every_column_equals_a_plain_search(spark, odd_dir):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = queries.licence_statements(spark, odd_dir).collect()
    assert len(got) == len(texts) and any(r.n_base for r in got)
    for row in got:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and (row.score > 0) == bool(row.labels)
