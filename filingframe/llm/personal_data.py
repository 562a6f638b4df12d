"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers. A linear-chain conditional random field adds what is written in other ways, such as
national phone numbers or addresses spelled with "at" and "dot". It sees the shape of each
word and of its neighbours, is trained from the small labelled table below, and is decoded by
Viterbi for all chains of a batch at once. Between two plain words nothing can begin or
continue, so a chain spans only words next to a digit, an at sign or a cue word.

A null or empty text has no spans. Rows are judged one by one, so repeated rows, ties and
other columns change nothing; a column named like a result column is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from filingframe.llm import codepoints

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Labelled sentences, all made up for training: {kind:text} marks personal data.
LABELLED = """
Call {phone:(980) 555-6268} now
phone {phone:555-123-4567} or write
Tel. {phone:0171 555 0123} Herr Beispiel
my number is {phone:(212) 555 0147} thanks
reach me at {phone:415-555-0132} today
fax {phone:030 5550 1234} office
phone: {phone:020 7946 0958} for the desk
call {phone:1-800-555-0199} free
ring {phone:(030) 555-0188} after nine
tel {phone:06 55 50 12 34} merci
ring {phone:+1 (212) 555-0162} 471122339 or write
of the {phone:+1 (415) 555-0190} 462362261 list
write to {email:jane at example dot com} please
mail {email:john.doe at example dot org} soon
email {email:info [at] example [dot] net} for help
contact {email:sales (at) example (dot) com} today
or {email:anna_b@localhost} at home
mail {email:office@intranet} inside
send it to {email:max dot muster at example dot de} now
card {card:4000 1234 5678 9010} was charged
card: {card:4000123456789010} expires soon
visa {card:4000-1234-5678-9010} on file
paid with card {card:5500 1234 5678 9012} in may
host {ip:2001:db8::8a2e:370:7334} answered
ip {ip:fe80::1ff:fe23:4567:890a} is local
from ip {ip:2001:db8:0:1::1} at noon
on 12.05.2019 the board met
order 4711 was sent
order 20190512123456 was sent
version 2.0 of the license
section 3.1.4 says so
about 1,250,000 people and 17 dogs
the price is $12.50 or 9.99 each
in 1998 and 2004 they met at 10
at 10:30 and at 12:45 we eat
see pages 12-15 and 18-20
token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6" of
password=9f8e7d6c5b4a stays here
id 550e8400-e29b-41d4-a716-446655440000 is unique
look at the dot on the map
we met at home and at work
a dot and a dash at sea
number 4668799872880523 in the list
the code 1234567890 is old
score 3-2 and 10-4 at half time
isbn 978-3-16-148410-0 was printed
room 101 on floor 3
from 2019-05-12 to 2020-01-31
call it a day at last
the card is on the table
an ip and a host are things
phone home at once
mail came at noon
it was 20 degrees at 5 in the morning
he looked at them. At once they left
was seen at last near the sea
meet us at dawn, at noon or at night
ratio 16:9 or 4:3 fits
chapter 7 , verse 12
|  12 | 15 | 18 | 21 |
1. one 2. two 3. three
he said @ 5 we go
follow @someone on the site
50 % of 200 is 100
""".strip().split("\n")
MARK = re.compile(r"\{(\w+):(.*?)\}(?=[\s.,;!?]|$)")
CUES = ("at", "dot", "phone", "tel", "call", "fax", "ring", "number", "card", "visa", "mail", "email",
        "ip", "host")
SHAPES = 8 * 3 * 2 * 4 * 2 * 2 * 2
EDGE = SHAPES + len(CUES)
FEATURES = EDGE + 1
TAGS = len(KINDS) + 1  # 0: no personal data
SPELLED = re.compile(r"\bat\b.+\bdot\b", re.I)


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str | None) -> list[Span]:
    """What the fixed patterns find, leftmost first and without overlaps within a kind."""
    text, out = text or "", []
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append(("email", start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    out += [("ip", *m.span()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def _letter_codes(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Words of up to 12 letters as numbers; other characters count nothing."""
    return letters.astype(np.int64) << (5 * np.minimum(place, 12))


@lru_cache(1)
def _cues() -> tuple[np.ndarray, np.ndarray]:
    codes = {}
    for i, cue in enumerate(CUES):
        for shift in (0, 1):  # as in "at" and "[at]"
            letters = np.array([ord(c) - 96 for c in cue])
            codes[int(_letter_codes(letters, np.arange(len(cue)) + shift).sum())] = i
    known = np.array(sorted(codes))
    return known, np.array([codes[c] for c in known.tolist()])


def _shapes(points: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the shape of each word, and whether it can stand next to personal data."""
    low = codepoints.lower_ascii(points)
    spans = np.stack((first, end), 1).ravel()
    if len(spans) and spans[-1] == len(points):
        spans = spans[:-1]

    def count(found: np.ndarray) -> np.ndarray:
        return np.add.reduceat(found, spans, dtype=np.int64)[::2]

    digit, letter = (points >= 48) & (points <= 57), (low >= 97) & (low <= 122)
    digits, letters = count(digit), count(letter)
    at, dots = count(points == 64) > 0, count(points == 46)
    dashes = count((points == 45) | (points == 40) | (points == 41)) > 0
    colons = count(points == 58) > 1
    shape = np.searchsorted([1, 2, 3, 4, 5, 7, 12], digits, side="right")
    for value, size in ((np.searchsorted([1, 4], letters, side="right"), 3), (at, 2), (np.minimum(dots, 3), 4),
                        (dashes, 2), (points[first] == 43, 2), (colons, 2)):
        shape = shape * size + value
    short = np.flatnonzero((end - first <= 8) & (digits == 0) & (letters > 1))
    cue = np.zeros(len(first), bool)
    if len(short):
        sizes = (end - first)[short]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        here = np.repeat(first[short], sizes) + place
        codes = np.add.reduceat(_letter_codes(np.where(letter[here], low[here] - 96, 0), place),
                                np.cumsum(sizes) - sizes)
        known, number = _cues()
        spot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = known[spot] == codes
        shape[short[hit]], cue[short[hit]] = SHAPES + number[spot[hit]], True
    return shape, (digits > 0) | at | colons | cue


def _scores(weights: np.ndarray, shape: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The score of each tag for each word, from its own shape and its neighbours'."""
    before, after = np.full(len(shape), EDGE), np.full(len(shape), EDGE)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    before[opens] = EDGE
    after[opens[opens > 0] - 1] = EDGE
    return weights[0][shape] + weights[1][before] + weights[2][after]


@lru_cache(1)
def train(steps: int = 300, rate: float = 0.3, decay: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Weights of shapes and of tag pairs that make the labelled sentences most likely."""
    texts, tags = [], []
    for line in LABELLED:
        text, spans, last = "", [], 0
        for m in MARK.finditer(line):
            text += line[last:m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text, last = text + m[2], m.end()
        texts.append(text + line[last:])
        tags.append([next((KINDS.index(k) + 1 for k, a, b in spans if a <= w.start() < b), 0)
                     for w in re.finditer(r"\S+", texts[-1])])
    _, points, starts = codepoints.join(texts)
    first, end, at = codepoints.words(points, starts, codepoints.white(points))
    shape, _ = _shapes(points, first, end)
    rows, length = len(texts), max(map(len, tags))
    grid = np.full((3, rows, length), EDGE)
    gold, real = np.zeros((rows, length), int), np.zeros((rows, length), bool)
    for i, line in enumerate(tags):
        own, n = shape[at[i]:at[i + 1]], len(line)
        grid[0, i, :n], grid[1, i, 1:n], grid[2, i, : n - 1] = own, own[:-1], own[1:]
        gold[i, :n], real[i, :n] = line, True
    weights, pairs = np.zeros((3, FEATURES, TAGS)), np.zeros((TAGS, TAGS))
    past = [np.full_like(weights, 1e-6), np.full_like(pairs, 1e-6)]
    right = np.eye(TAGS)[gold] * real[..., None]
    follows = np.einsum("ita,itb->ab", right[:, :-1], right[:, 1:])
    for _ in range(steps):
        score = sum(weights[k][grid[k]] for k in range(3))
        ahead, back = np.zeros((length, rows, TAGS)), np.zeros((length, rows, TAGS))
        ahead[0] = score[:, 0]
        for t in range(1, length):
            following = np.logaddexp.reduce(ahead[t - 1][:, :, None] + pairs, axis=1) + score[:, t]
            ahead[t] = np.where(real[:, t, None], following, ahead[t - 1])
        for t in range(length - 2, -1, -1):
            following = np.logaddexp.reduce(pairs + (score[:, t + 1] + back[t + 1])[:, None, :], axis=2)
            back[t] = np.where(real[:, t + 1, None], following, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        share = np.exp((ahead + back).transpose(1, 0, 2) - total[:, None, None]) * real[..., None]
        both = np.exp(ahead[:-1, :, :, None] + pairs + (score[:, 1:].transpose(1, 0, 2) + back[1:])[:, :, None, :]
                      - total[None, :, None, None]) * real[:, 1:].T[:, :, None, None]
        slopes = [np.zeros_like(weights), follows - both.sum((0, 1)) - decay * pairs]
        for k in range(3):
            np.add.at(slopes[0][k], grid[k], right - share)
        slopes[0] -= decay * weights
        for value, slope, old in zip((weights, pairs), slopes, past):
            old += slope * slope
            value += rate * slope / np.sqrt(old)
    return weights, pairs


def _decode(scores: np.ndarray, pairs: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The best tags of all chains, word by word; chains that have ended drop out."""
    tags = np.zeros(len(scores), np.int8)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    if not len(start):
        return tags
    best, came = scores[start].copy(), []
    for t in range(1, int(size[0])):
        n = np.searchsorted(-size, -t)  # chains longer than t
        options = best[:n, :, None] + pairs
        came.append(options.argmax(1))
        best[:n] = options.max(1) + scores[start[:n] + t]
    tag = best.argmax(1)
    for t in range(int(size[0]) - 1, 0, -1):
        n = len(came[t - 1])
        tags[start[:n] + t] = tag[:n]
        tag[:n] = came[t - 1][np.arange(n), tag[:n]]
    tags[start] = tag
    return tags


def field_spans(texts: list[str | None], model: tuple[np.ndarray, np.ndarray]) -> list[list[Span]]:
    """What the random field finds in each text."""
    joined, points, starts = codepoints.join(texts)
    first, end, at = codepoints.words(points, starts, codepoints.white(points))
    out: list[list[Span]] = [[] for _ in texts]
    if not len(first):
        return out
    shape, near = _shapes(points, first, end)
    opens = np.unique(at[:-1][at[:-1] < len(first)])
    tied = near.copy()  # to the word before
    tied[1:] |= near[:-1]
    tied[opens] = False
    inside = tied | near
    inside[:-1] |= tied[1:]
    head = np.flatnonzero(inside & ~tied)
    words = np.flatnonzero(inside)
    size = np.diff(np.append(np.searchsorted(words, head), len(words)))
    tags = _decode(_scores(model[0], shape, opens), model[1], head, size)
    found = np.flatnonzero(tags)
    breaks = np.ones(len(found), bool)
    breaks[1:] = (np.diff(found) > 1) | (tags[found[1:]] != tags[found[:-1]]) | np.isin(found[1:], opens)
    heads = np.flatnonzero(breaks)
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(found)]):
        i, j = int(first[found[a]]), int(end[found[b - 1]])
        kind, raw = KINDS[tags[found[a]] - 1], joined[i:j]
        i += len(raw) - len(raw.lstrip("\"'.,;:<>|=!?"))
        j -= len(raw) - len(raw.rstrip("\"'.,;:<>|=!?"))
        if _plausible(kind, joined[i:j]):
            own = int(np.searchsorted(starts, i, side="right")) - 1
            out[own].append((kind, i - int(starts[own]), j - int(starts[own])))
    return out


def _plausible(kind: str, text: str) -> bool:
    digits = len(NOT_DIGIT.sub("", text))
    if kind == "email":
        return "@" in text.strip("@") or bool(SPELLED.search(text))
    return {"ip": text.count(":") > 2, "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``pattern_spans`` and ``spans``, which also holds what only the random field finds.

    A span is a kind with its first and end position, in code points. The field's spans never
    overlap those of the patterns.
    """
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    model = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in codepoints.slices(batch, text):
                known, spans = [], []
                for content, more in zip(texts, field_spans(texts, model)):
                    fixed = pattern_spans(content)
                    more = [s for s in more if all(s[2] <= f[1] or s[1] >= f[2] for f in fixed)]
                    known.append(_ordered(fixed))
                    spans.append(_ordered(fixed + more))
                kept = {n: part.column(n) for n in part.schema.names if n not in ("pattern_spans", "spans")}
                named = [[[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows] for rows in (known, spans)]
                yield pa.RecordBatch.from_pydict(kept | {"pattern_spans": pa.array(named[0], kind),
                                                         "spans": pa.array(named[1], kind)})

    fields = [f for f in df.schema.fields if f.name not in ("pattern_spans", "spans")]
    return df.mapInArrow(run, T.StructType(fields + [T.StructField("pattern_spans", span), T.StructField("spans", span)]))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces all personal data in a text by its kind in angle brackets; null stays null."""
    model = train()

    def clean(content: str | None, more: list[Span]) -> str | None:
        if not content:
            return content
        out, last = [], 0
        for kind, start, end in sorted(pattern_spans(content) + more, key=lambda s: (s[1], -s[2])):
            if start >= last:
                out += [content[last:start], f"<{kind}>"]
            last = max(last, end)
        return "".join([*out, content[last:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in codepoints.slices(batch, text):
                cleaned = [clean(t, more) for t, more in zip(texts, field_spans(texts, model))]
                yield part.set_column(part.schema.get_field_index(text), text, pa.array(cleaned, pa.string()))

    return df.mapInArrow(run, df.schema)
