"""Removal of repeated passages against a count of all strings; the texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from filingframe.llm import repeated_passages

LENGTH = repeated_passages.LENGTH


def brute(texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + LENGTH] for r in raw for i in range(len(r) - LENGTH + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - LENGTH + 1):
            if counts[r[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((kept, int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def made_up(seed):
    random.seed(seed)
    text = lambda n: "".join(random.choice("abcdefg é中.") for _ in range(n))
    passages = [text(n) for n in (398, 399, 400, 401, 430, 900, 2500)]
    texts = [text(random.randint(0, 900)) + random.choice(passages) + text(random.randint(0, 500)) for _ in range(60)]
    base = text(3000)
    near = [base[:i] + "#" + base[i + 1:] for i in range(100, 3000, 350)]
    return texts + near + [base, base, None, None, "", "a" * 399, "b" * 400, "c" * 401, "d" * 3000, "ab" * 900, passages[2], passages[2][:-1]]


@pytest.mark.parametrize("shard", [1 << 12, repeated_passages.SHARD])
def test_removal_equals_a_count_of_all_strings(spark, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    monkeypatch.setattr(repeated_passages, "RANGE", 1 << 14)
    texts = made_up(21)
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, uses int, key string")
    got = {r.doc_id: (bytes(r.kept), len(r.removed), r.uses, r.key) for r in repeated_passages.remove_repeats(df).collect()}
    want = brute(texts)
    wrong = [i for i in range(len(texts)) if got[i] != (*want[i], i, "x")]
    assert wrong == [] and len(got) == len(texts)
    assert repeated_passages.remove_repeats(df.limit(0)).count() == 0


def test_suffix_order_and_common_prefixes():
    random.seed(22)
    data = np.frombuffer(("".join(random.choices("ab", k=700)) * 2 + "abab" * 90).encode(), np.uint8)
    order = repeated_passages.suffix_order(data)
    text = data.tobytes()
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = repeated_passages.common_prefixes(data, order, 50)
    for k in range(1, len(order)):
        a, b = text[order[k]:], text[order[k - 1]:]
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(n, 50)
