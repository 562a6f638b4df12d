"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

``learn_lexicon`` finds the words and word stems that labelled toxic texts use and clean ones
do not. ``Matcher`` crosses a trie of these terms with a Levenshtein automaton of one edit and
turns the result into one transition table, which all words of a batch walk together.
``score_texts`` then weighs every match by the words around it, so that a quoted or reported
insult counts for less than one aimed at the reader.

A null or empty text has no match and scores 0. Rows are scored one by one, so ties, repeated
rows and extra columns change nothing; a column named like a result column is replaced.
Without toxic labels the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.llm import codepoints, storage
from filingframe.llm.near_duplicates import near_duplicates

LABELLED_ROWS = 6_000  # most labelled texts of each class that the lexicon is learned from
STEM_LETTERS, LONGEST_STEM = 4, 24
NOT_LETTERS = re.compile(r"[\W\d_]+")
FUZZY_LETTERS = 5  # shorter terms must match exactly
PURITY = 0.95
LEAST_TEXTS = 3  # toxic texts that must use a term
WINDOW = 90  # characters on either side of a match that are searched for reporting words and the reader
QUOTED, REPORTED, ADDRESSED = 0.35, 0.6, 1.15
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted?|word|term|insult|slur|sagte|schrieb|nannte"
                       r"|wort|dit|écrit|mot|appelé|dijo|escribió|palabra|llamó)\b", re.I)
READER = re.compile(r"\b(you|your|you're|du|dich|dein|tu|toi|vous|tú|eres|usted)\b", re.I)
QUOTE_MARK = re.compile("[\"“”„«»‘’‚']")
CLOSING = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "‚": "‘’", "'": "'"}


@dataclass(frozen=True)
class Term:
    """A word, or a stem that begins words, and how much it and its misspellings count."""

    text: str
    stem: bool
    weight: float
    fuzzy_weight: float


def _labelled(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Labelled texts, at most ``rows`` of each class, chosen by a hash of the id."""
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == side).select("doc_id", "toxic")
              .orderBy(order, "doc_id").limit(rows) for side in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))  # bounded by 2 * rows
    return documents.select("doc_id", "text").join(few, "doc_id").select("doc_id", "text", "toxic")


def _stems(text: str | None) -> dict[str, bool]:
    """Every stem of the text's words, and whether it is also a whole word of the text."""
    words = {w for w in NOT_LETTERS.split((text or "").lower()) if len(w) >= STEM_LETTERS}
    return {w[:n]: w[:n] in words for w in words for n in range(STEM_LETTERS, min(len(w), LONGEST_STEM) + 1)}


def _uses(texts: DataFrame) -> DataFrame:
    """The stems of each text, with the text's group of copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, group in zip(batch.column("text").to_pylist(), batch.column("copies").to_pylist()):
                stems = _stems(text)
                yield pa.RecordBatch.from_pydict({"stem": pa.array(stems.keys(), pa.string()),
                                                  "whole": pa.array(stems.values(), pa.bool_()),
                                                  "copies": pa.array([group] * len(stems), pa.int64())})

    return texts.select("text", "copies").mapInArrow(run, "stem string, whole boolean, copies bigint")


def _count(uses: DataFrame) -> DataFrame:
    """In how many groups of copies each stem occurs, and in how many as a whole word."""
    once = uses.groupBy("stem", "copies").agg(F.max("whole").alias("whole"))
    return once.groupBy("stem").agg(F.count("*").alias("n"), F.count_if("whole").alias("n_whole"))


def _surprise(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """The log-likelihood ratio of a stem's uses in both classes against equal rates."""
    part = lambda x: F.when(x > 0, x * F.log(x.cast("double"))).otherwise(0.0)
    n, used = F.lit(n_toxic + n_clean), toxic + clean
    return 2 * (part(toxic) + part(clean) + part(n_toxic - toxic) + part(n_clean - clean) + part(n)
                - part(used) - part(n - used) - part(F.lit(n_toxic)) - part(F.lit(n_clean)))


def learn_lexicon(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Term]:
    """Terms that toxic texts use significantly more often than clean ones, which hardly ever do.

    Copies and near copies of a text count once, so they turn none of its harmless words into
    terms. The significance asked for grows with the number of stems tried, so that about one
    term is expected by chance however many texts are labelled.
    """
    texts = storage.checkpoint(_labelled(documents, labels, rows))
    groups = near_duplicates(texts).select("doc_id", F.col("component_id").alias("copies")).distinct()
    texts = storage.checkpoint(texts.join(groups, "doc_id"))
    size = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count_distinct("copies").alias("n")).collect()}
    if not size.get(1):
        return []
    tried = storage.checkpoint(_count(_uses(texts.where("toxic = 1"))).where(F.col("n") >= LEAST_TEXTS))
    limit = NormalDist().inv_cdf(1 - 0.5 / max(tried.count(), 1)) ** 2
    enough = _surprise(F.col("n"), F.lit(0), size[1], size.get(0, 0)) >= limit  # even without clean uses
    toxic = F.broadcast(tried.where(enough))
    clean = _count(_uses(texts.where("toxic = 0")).join(toxic.select("stem"), "stem", "left_semi"))
    both = toxic.join(clean.select("stem", F.col("n").alias("clean")), "stem", "left").na.fill(0, ["clean"])
    found = both.where((F.col("n") >= PURITY * (F.col("n") + F.col("clean")))
                       & (_surprise(F.col("n"), F.col("clean"), size[1], size.get(0, 0)) >= limit))
    return _weigh_misspellings(texts, _choose({r.stem: (r.n, r.clean, r.n_whole) for r in found.collect()}))


def _choose(stems: dict[str, tuple[int, int, int]]) -> list[Term]:
    """The shortest pure stems, lengthened while nearly all their uses share the next letter."""
    terms = {}
    for stem in sorted(stems, key=len):
        if stem[:-1] in stems:
            continue
        while True:
            longer = [s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem)]
            best = max(longer, key=lambda s: stems[s][0], default=None)
            if not best or stems[best][0] < 0.9 * stems[stem][0]:
                break
            stem = best
        toxic, clean, whole = stems[stem]
        weight = toxic / (toxic + clean + 1)
        terms[stem] = Term(stem, whole < 0.9 * toxic, weight, weight)
    return [terms[s] for s in sorted(terms)]


def _weigh_misspellings(texts: DataFrame, terms: list[Term]) -> list[Term]:
    """Lowers the weight of a term's misspellings by the clean texts that only come near the term."""
    if not terms:
        return terms
    matcher = Matcher(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for part, texts in codepoints.slices(batch, "text"):
                for toxic, found in zip(part.column("toxic").to_pylist(), _matches(matcher, texts)):
                    if all(edits for _, edits, _, _ in found):
                        count.update({(term, toxic) for term, _, _, _ in found})
        yield pa.RecordBatch.from_pydict({"term": pa.array([t for t, _ in count], pa.int32()),
                                          "toxic": pa.array([t for _, t in count], pa.int32()),
                                          "n": pa.array(count.values(), pa.int64())})

    near = {(r.term, r.toxic): r.n for r in texts.mapInArrow(run, "term int, toxic int, n bigint")
            .groupBy("term", "toxic").agg(F.sum("n").alias("n")).collect()}
    share = lambda toxic, clean: (toxic + 2) / (toxic + clean + 2)
    return [replace(t, fuzzy_weight=t.weight * share(near.get((i, 1), 0), near.get((i, 0), 0))) for i, t in enumerate(terms)]


@lru_cache(1)
def _lower() -> np.ndarray:
    """Lower-case code points, and 0 for what is no part of a word."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x30, 0x30000):
        c = chr(i)
        if c.isalnum():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    for c in "@$*":
        table[ord(c)] = ord(c)
    return table


class Matcher:
    """The terms' trie crossed with the automaton of words at most one edit away."""

    def __init__(self, terms: list[Term]) -> None:
        letters = sorted({ord(c) for t in terms for c in t.text})
        self.letter = np.zeros(0x110000, np.int16)  # 0: a letter of no term
        self.letter[letters] = np.arange(1, len(letters) + 1)
        start = frozenset(self._skips({(i, 0, 0) for i in range(len(terms))}, terms))
        states, rows, todo = {frozenset(): 0, start: 1}, {0: [0] * (len(letters) + 1)}, [start]
        for items in todo:
            awaited = {terms[t].text[at] for t, at, _ in items if at < len(terms[t].text)}
            row = []
            for c in [None, *map(chr, letters)]:
                if c and c not in awaited:
                    row.append(row[0])
                    continue
                following = frozenset(self._skips(self._read(items, c, terms), terms))
                if following not in states:
                    states[following] = len(states)
                    todo.append(following)
                row.append(states[following])
            rows[states[items]] = row
        self.width = len(letters) + 1
        self.table = np.array([rows[i] for i in range(len(states))], np.int32).ravel()
        self.term = np.full(len(states), -1, np.int32)
        self.edits = np.zeros(len(states), np.int8)
        for items, i in states.items():
            ends = [(e, -len(terms[t].text), t) for t, at, e in items if at >= len(terms[t].text)]
            if ends:
                self.edits[i], _, self.term[i] = min(ends)

    @staticmethod
    def _fuzzy(term: Term) -> bool:
        return len(term.text) >= FUZZY_LETTERS

    def _read(self, items: frozenset, c: str | None, terms: list[Term]) -> set:
        """Places (term, letters read, edits) after one more letter."""
        out = set()
        for t, at, edits in items:
            term = terms[t]
            if at >= len(term.text):
                if term.stem and at == len(term.text):
                    out.add((t, at, edits))
                    continue
            elif term.text[at] == c:
                out.add((t, at + 1, edits))
            if edits == 0 and self._fuzzy(term):
                out.add((t, at, 1))
                if at < len(term.text):
                    out.add((t, self._after_edit(term, at), 1))
        return out

    @staticmethod
    def _after_edit(term: Term, at: int) -> int:
        """The place after a letter that is wrong or left out.

        A stem without its last letter begins too many other words, so the word must end there:
        the place lies beyond the stem, where no letter may follow.
        """
        return at + 1 + (term.stem and at + 1 == len(term.text))

    def _skips(self, items: set, terms: list[Term]) -> set:
        """Adds the places reached by leaving out one letter of the term."""
        return items | {(t, self._after_edit(terms[t], at), 1) for t, at, e in items
                        if e == 0 and at < len(terms[t].text) and self._fuzzy(terms[t])}

    def match(self, points: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of the term it matches, or -1, and the edits needed."""
        term, edits = np.full(len(first), -1, np.int32), np.zeros(len(first), np.int8)
        word, state, at = np.arange(len(first)), np.ones(len(first), np.int32), first.copy()
        alive = (at < end) & (len(self.term) > 1)  # without terms there is only the dead state
        word, state, at = word[alive], state[alive], at[alive]
        while len(word):
            state = self.table[state * self.width + self.letter[points[at]]]
            at = at + 1
            alive = state > 0
            word, state, at = word[alive], state[alive], at[alive]
            over = at == end[word]
            term[word[over]], edits[word[over]] = self.term[state[over]], self.edits[state[over]]
            word, state, at = word[~over], state[~over], at[~over]
        return term, edits


def quotations(text: str) -> list[tuple[int, int]]:
    """Where the text's quotations begin and end, however long they are.

    A mark that opens again before it is closed begins anew, except at the start of a paragraph,
    where it carries the quotation on. A mark that is never closed quotes nothing.
    """
    opened: dict[str, int] = {}
    found = []
    for m in QUOTE_MARK.finditer(text):
        mark, at = m[0], m.start()
        before, after = text[at - 1:at] if at else "", text[at + 1:at + 2]
        begins = (not before or before.isspace() or before in "([") and (mark in "«„“" or bool(after.strip()))
        ends = not (after.isalnum() or after == "_")
        closes = [o for o in opened if mark in CLOSING[o]]
        if closes and ends and not (begins and mark in "\"'"):
            last = max(closes, key=opened.__getitem__)
            found.append((opened.pop(last), at))
        elif begins and mark in CLOSING and not (mark in opened and before == "\n"):
            opened[mark] = at
    return found


def context_weight(text: str, start: int, end: int, quoted: list[tuple[int, int]]) -> float:
    """How much a match counts, judged by the quotations of the text and the words around it."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    weight = 1.0
    if any(first < start and end <= last for first, last in quoted):
        weight *= QUOTED
        if REPORTING.search(before) or REPORTING.search(after):
            weight *= REPORTED
    elif READER.search(before) or READER.search(after):
        weight *= ADDRESSED
    return weight


def _matches(matcher: Matcher, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
    """For each whole text its matches: term, edits, start and end."""
    _, points, starts = codepoints.join(texts)
    low = _lower()[points]
    first, end, _ = codepoints.words(points, starts, low == 0)
    term, edits = matcher.match(low, first, end)
    found = np.flatnonzero(term >= 0)
    owner = np.searchsorted(starts, first[found], side="right") - 1
    out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    for i, own in zip(found.tolist(), owner.tolist()):
        base = starts[own]
        out[own].append((int(term[i]), int(edits[i]), int(first[i] - base), int(end[i] - base)))
    return out


def score_texts(df: DataFrame, lexicon: list[Term], text: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1, and ``toxic_terms``, the number of matches in the whole text."""

    def score(content: str | None, found: list[tuple[int, int, int, int]]) -> float:
        clean, quoted = 1.0, quotations(content) if found else []
        for term, edits, start, end in found:
            weight = lexicon[term].fuzzy_weight if edits else lexicon[term].weight
            clean *= 1 - min(weight * context_weight(content, start, end, quoted), 0.999)
        return 1 - clean

    matcher = Matcher(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in codepoints.slices(batch, text):
                found = _matches(matcher, texts)
                scores = [score(content, own) for content, own in zip(texts, found)]
                kept = {n: part.column(n) for n in part.schema.names if n not in ("score", "toxic_terms")}
                yield pa.RecordBatch.from_pydict(kept | {"score": pa.array(scores, pa.float64()),
                                                         "toxic_terms": pa.array(map(len, found), pa.int64())})

    fields = [f for f in df.schema.fields if f.name not in ("score", "toxic_terms")]
    return df.mapInArrow(run, T.StructType(fields + [T.StructField("score", T.DoubleType()),
                                                     T.StructField("toxic_terms", T.LongType())]))
