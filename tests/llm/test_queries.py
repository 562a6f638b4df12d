"""Every column of the corpus jobs against a plain reading of the tables."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from filingframe.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def groups(count, links):
    """The smallest member that each can reach."""
    group = list(range(count))
    for i, j in links:
        low, high = sorted((group[i], group[j]))
        if low != high:
            group = [low if g == high else g for g in group]
    return group


def test_source_mix(spark, odd_dir):
    docs = {r.doc_id: (r.source, len(re.findall(WORD, r.text or ""))) for r in rows(spark, odd_dir, "documents")}
    held = {}
    for source, size in docs.values():
        held[source] = held.get(source, 0) + size
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:  # sources whose part exceeds three times their size give up the excess
        left, total = sum(held.values()) - sum(target.values()), sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > 3 * held[s]}
        target |= {s: 3 * held[s] if above else left * weight[s] / total for s in above or free}
        free = free - above if above else set()
    got = queries.source_mix(spark, odd_dir).collect()
    taken = dict.fromkeys(order, 0)
    assert {r.doc_id: (r.source, r.size) for r in got} == docs and len(got) == len(docs)
    for row in got:
        taken[row.source] += row.taken
        assert row.source_size == held[row.source] and abs(row.target - target[row.source]) < 1e-6
        assert row.taken <= 3 * row.size and (not row.size or row.taken % row.size == 0)
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_spans(spark, odd_dir):
    allowed = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
               "card": lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d), "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15}
    texts = {r.doc_id: r.text or "" for r in rows(spark, odd_dir, "documents")}
    got = queries.personal_data_spans(spark, odd_dir).collect()
    assert len(got) == len(texts)
    for row in got:
        base = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, texts[row.doc_id]) if allowed[kind](m[0])]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(b[0] == kind for b in base) for kind in PATTERNS]
        spans = [":".join(map(str, b)) for b in base]
        assert row.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(row.spans.split(","))


def test_document_fingerprints(spark, odd_dir):
    texts = [(r.doc_id, r.text or "") for r in sorted(rows(spark, odd_dir, "documents"), key=lambda r: r.doc_id)]
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, odd_dir).collect()}
    same = {}
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        row, half = got.pop(doc_id), len(text) // 2
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(text[:len(text) - half] + following[:half]))
        assert same.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1 if text == following else 0 <= row.near_next <= 1)
    assert not got


def test_near_duplicate_documents(spark, odd_dir):
    found = sorted(rows(spark, odd_dir, "documents"), key=lambda r: r.doc_id)
    sets = []
    for row in found:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b)]
    want = [(r.doc_id, len(s), found[g].doc_id, i == g) for i, (r, s, g) in enumerate(zip(found, sets, groups(len(sets), links)))]
    got = queries.near_duplicate_documents(spark, odd_dir).select("doc_id", "n_shingles", "component_id", "kept")
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == want


def test_similar_embeddings(spark, odd_dir):
    found = sorted(rows(spark, odd_dir, "embeddings"), key=lambda r: r.vec_id)
    usable = [i for i, r in enumerate(found) if r.label is not None and r.embedding and None not in r.embedding
              and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    unit = {i: np.array(found[i].embedding, float) / np.linalg.norm(np.array(found[i].embedding, float)) for i in usable}
    links = [(i, j) for i in usable for j in usable if j < i and found[i].label == found[j].label
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98]
    count = np.bincount(np.array(links, int).ravel(), minlength=len(found))
    want = [(r.vec_id, count[i], found[g].vec_id, i == g) for i, (r, g) in enumerate(zip(found, groups(len(found), links)))]
    got = queries.similar_embeddings(spark, odd_dir).select("vec_id", "n_links", "component_id", "kept")
    assert [tuple(r) for r in got.orderBy("vec_id").collect()] == want


def test_pages(spark, odd_dir):
    pages = {r.page_id: r for r in rows(spark, odd_dir, "pages")}
    texts = queries.page_texts(spark, odd_dir).collect()
    assert {r.page_id: r.url for r in texts} == {i: p.url for i, p in pages.items()} and len(texts) == len(pages)
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() for r in texts)
    verdicts = queries.url_verdicts(spark, odd_dir).collect()
    assert len(verdicts) == len(pages)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for row in verdicts:
        after = (pages[row.page_id].url or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ("allow", "block")
        assert rule is None or row.verdict == rules[rule]


def test_toxicity_columns(spark, odd_dir):
    got = queries.toxicity_scores(spark, odd_dir)
    assert got.where((F.col("predicted") == 1) != (F.col("score") >= 0.7)).count() == 0
    assert got.where("score is null or score < 0 or score > 1").count() == 0
    assert got.where("held_out").count() == got.where("crc32(cast(doc_id as string)) % 3 = 1").count() > 0
