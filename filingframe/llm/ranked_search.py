"""Ranked lexical search: the documents that score highest for each of a set of queries.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case.
A document's score is a sum over the query's terms of weight times saturated frequency, in whole
numbers, so that every plan gives the same ranking; see ``RANKED_DOCUMENTS_SQL``.

Documents are read once and reduced to the terms that some query has. Tasks then search them in
segments by MaxScore with pair bounds. A segment has, besides its posting lists, the intersection
of each pair of terms that a query puts side by side, with the highest impact that the two have in one
document. Since frequent terms rarely peak together, these joint maxima bound a query's score
more tightly than the sum of the single ones. Pairs whose joint bounds together stay below the
score needed bring no document into play; their lists are only looked up for documents found
through the others, and only as long as these can still get into the result.

Queries are taken in blocks of ``QUERIES``, so memory doesn't depend on how many there are. Null
texts have no terms. A query that no document shares a term with gives no rows; rows with the same
query id are one query. Repeated document rows are ranked each for itself; those without an id count in the
statistics but are not ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm import codepoints
from filingframe.llm.storage import checkpoint

QUERIES = 5_000
SEGMENT = 8_192
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RANKED_DOCUMENTS_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS total FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM counts, totals GROUP BY term, docs),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term
          FROM benchmark),
scores AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::BIGINT AS score
           FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY ALL),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
           FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


class Query(NamedTuple):
    key: int  # place in the block of queries
    pairs: list[tuple[int, int]]  # its terms two by two, frequent ones first; -1 fills up the last pair


class Statistics(NamedTuple):
    documents: int
    words: int
    weights: np.ndarray


def _terms(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({TERM})")))


def _hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of all texts, and where each text's terms begin."""
    _, points, starts = codepoints.join(texts)
    points = codepoints.lower_ascii(points)
    letter = (points >= 128) | ((points >= 48) & (points <= 57)) | ((points >= 97) & (points <= 122))
    first, end, at = codepoints.words(points, starts, ~letter)
    return codepoints.word_hashes(points, first, end), at


def _count_terms(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Each document's number of words, and how often it has which term of the vocabulary."""
    hashes, _ = _hashes([" ".join(vocabulary)])
    order = np.argsort(hashes)
    known = hashes[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in codepoints.slices(batch, "text"):
                found, at = _hashes(texts)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = np.flatnonzero(known[place] == found)
                owner = np.repeat(np.arange(len(texts)), np.diff(at))[hit]
                keys, counts = np.unique(owner * len(known) + order[place[hit]], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n": pa.array(np.diff(at), pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(keys % len(known), pa.int32())),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})

    return df.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Segment:
    """Posting lists of some documents, with the impact of each posting and joint maxima of pairs."""

    def __init__(self, batch: pa.Table, statistics: Statistics, pairs: set[tuple[int, int]]) -> None:
        self.ids = batch.column("doc_id").to_numpy()
        terms, counts = (batch.column(c).combine_chunks() for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(self.ids)), np.diff(terms.offsets.to_numpy()))
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * batch.column("n").to_numpy() * statistics.documents // max(1, statistics.words)
        impact = statistics.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[owner]))
        order = np.argsort(term, kind="stable")
        self.owner, self.impact = owner[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(statistics.weights) + 1))
        self.joint = {pair: self._joint_maximum(*pair) for pair in pairs}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the term, ascending, and its impact in each."""
        own = slice(self.starts[term], self.starts[term + 1]) if term >= 0 else slice(0, 0)
        return self.owner[own], self.impact[own]

    def _joint_maximum(self, a: int, b: int) -> int:
        """The most that two terms add to the score of one document."""
        (docs_a, impact_a), (docs_b, impact_b) = self.postings(a), self.postings(b)
        if len(docs_a) > len(docs_b):
            docs_a, impact_a, docs_b, impact_b = docs_b, impact_b, docs_a, impact_a
        if not len(docs_a):
            return int(impact_b.max(initial=0))
        place = np.minimum(np.searchsorted(docs_b, docs_a), len(docs_b) - 1)
        both = docs_b[place] == docs_a
        return max(int((impact_a + impact_b[place])[both].max(initial=0)), int(impact_a.max()), int(impact_b.max()))

    def search(self, pairs: list[tuple[int, int]], needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of at least ``needed``, and their scores."""
        pairs = sorted(pairs, key=self.joint.__getitem__)
        below = np.cumsum([0] + [self.joint[p] for p in pairs])  # the most that all pairs before one can add
        essential = int(np.searchsorted(below[1:], needed))
        scores = np.zeros(len(self.ids), np.int64)
        for term in (t for pair in pairs[essential:] for t in pair):
            docs, impact = self.postings(term)
            scores[docs] += impact
        found = np.flatnonzero(scores)
        for number in range(essential - 1, -1, -1):
            found = found[scores[found] + below[number + 1] >= needed]
            for term in pairs[number]:
                docs, impact = self.postings(term)
                if len(docs) and len(found):
                    place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores[found] += np.where(docs[place] == found, impact[place], 0)
        found = found[scores[found] >= max(1, needed)]
        return self.ids[found], scores[found]


def _best(indexed: DataFrame, queries: list[Query], statistics: Statistics, top: int) -> DataFrame:
    """The best documents of every task for each query."""
    pairs = {pair for query in queries for pair in query.pairs}

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SEGMENT:
                yield Segment(pa.Table.from_batches(held), statistics, pairs)
                held = []
        if sum(b.num_rows for b in held):
            yield Segment(pa.Table.from_batches(held), statistics, pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.key: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}
        for segment in segments(batches):
            for query in queries:
                ids, scores = best[query.key]
                more, points = segment.search(query.pairs, int(scores[-1]) if len(scores) == top else 0)
                ids, scores = np.concatenate((ids, more)), np.concatenate((scores, points))
                order = np.lexsort((ids, -scores))[:top]
                best[query.key] = ids[order], scores[order]
        for key, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_pydict({"query": pa.array([key] * len(ids), pa.int32()), "doc_id": ids, "score": scores})

    return indexed.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query int, doc_id bigint, score bigint")


def search(df: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``df`` for each row of ``queries``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``df`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    """
    asked = checkpoint(queries.select("item_id", F.explode(_terms("text")).alias("term")).distinct()
                       .groupBy("item_id").agg(F.array_sort(F.collect_list("term")).alias("terms")))
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(df, asked.where(block == number), top) for number in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search_block(df: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    items = asked.orderBy("item_id").collect()  # at most a few times QUERIES
    vocabulary = sorted({t for item in items for t in item.terms}) or ["0"]
    indexed = checkpoint(_count_terms(df.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), vocabulary))
    sums = indexed.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    uses = dict(indexed.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # one row for each query term
    weights = [math.floor(1000 * math.log((2 * sums.documents + 2) / (2 * uses.get(t, 0) + 1))) for t in range(len(vocabulary))]
    statistics = Statistics(sums.documents, sums.words, np.array(weights, np.int64))
    number = {t: i for i, t in enumerate(vocabulary)}

    def paired(terms: list[str]) -> list[tuple[int, int]]:
        known = sorted((number[t] for t in terms if number[t] in uses), key=lambda t: (-uses[t], t))
        return list(zip(known[::2], [*known[1::2], -1]))

    best = _best(indexed, [Query(i, paired(item.terms)) for i, item in enumerate(items)], statistics, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = df.sparkSession.createDataFrame(
        [(i, item.item_id) for i, item in enumerate(items)], f"query int, item_id {dict(asked.dtypes)['item_id']}")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
