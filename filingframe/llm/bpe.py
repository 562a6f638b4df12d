"""Byte-level byte-pair encoding and decoding of whole texts.

Texts are cut into pieces as the split pattern of the rank files prescribes: contractions,
runs of letters, of digits and of other marks, each with one space before it, and white
space. No regular expression runs. Every code point belongs to a class, every class is a
function from scanner state to scanner state, and because composing such functions is
associative, the state at every position comes from a blocked scan over the whole batch. Each
distinct piece is merged once and kept in a bounded cache.

A null text is encoded as an empty text: no ids, no bytes. Repeated rows stay repeated. Other
columns are kept; a column named like a result column is replaced by the result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filingframe.llm import codepoints

RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 150_000
UNMERGED = np.int64(1) << 40

# scanner states: what the last character left behind
(BEGIN, LETTERS, NUMBERS, MARKS, SPACE, WHITE, QUOTE, QUOTE_RV, QUOTE_L, DONE) = range(10)
# character classes; the letters that can end a contraction have classes of their own
(C_LETTER, C_STMD, C_RV, C_L, C_E, C_NUMBER, C_MARK, C_QUOTE, C_SPACE, C_WHITE) = range(10)
WHITE_SPACE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]


def _step(state: int, kind: int) -> int:
    if kind <= C_E:
        if state == QUOTE:
            return {C_STMD: DONE, C_RV: QUOTE_RV, C_L: QUOTE_L}.get(kind, LETTERS)
        if (state, kind) in ((QUOTE_RV, C_E), (QUOTE_L, C_L)):
            return DONE
        return LETTERS
    if kind == C_QUOTE:
        return MARKS if state in (MARKS, SPACE, QUOTE) else QUOTE
    return {C_NUMBER: NUMBERS, C_MARK: MARKS, C_SPACE: SPACE, C_WHITE: WHITE}[kind]


def _opens(state: int, kind: int) -> bool:
    """Whether a character of this class begins a piece after this state."""
    if kind <= C_E:
        joined = {LETTERS, QUOTE_RV, QUOTE_L, SPACE}
        return state not in joined and not (state == QUOTE and kind == C_STMD)
    if kind == C_NUMBER:
        return state not in (NUMBERS, SPACE)
    if kind in (C_MARK, C_QUOTE):
        return state not in (MARKS, SPACE, QUOTE)
    return state not in (SPACE, WHITE)


@lru_cache(1)
def _classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, C_MARK, np.uint8)
    names = [unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1)]
    kinds = np.array(names)
    table[kinds == "L"] = C_LETTER
    table[kinds == "N"] = C_NUMBER
    table[WHITE_SPACE] = C_WHITE
    for letters, kind in (("stmd", C_STMD), ("rv", C_RV), ("l", C_L), ("e", C_E), ("'", C_QUOTE),
                          (" ", C_SPACE)):
        table[[ord(x) for x in letters]] = kind
    return table


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of class functions, how they compose, and those of each class.

    The first rows are the classes' own functions, the next ones forget what came before:
    they stand for the first character of a text.
    """
    states, kinds = range(10), range(10)
    own = [tuple(_step(s, k) for s in states) for k in kinds]
    fresh = [tuple(_step(BEGIN, k) for _ in states) for k in kinds]
    number = {tuple(states): 0}
    for f in own + fresh:
        number.setdefault(f, len(number))
    todo = list(number)
    for f in todo:
        for g in own + fresh:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(number)
                todo.append(h)
    known = list(number)
    composed = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return (np.array(known, np.uint8), composed,
            np.array([[number[f] for f in own], [number[f] for f in fresh]], np.uint16))


def _states(kinds: np.ndarray, first: np.ndarray, width: int = 256) -> np.ndarray:
    """The scanner's state after every character."""
    functions, composed, by_class = _functions()
    steps = by_class[0][kinds]
    steps[first] = by_class[1][kinds[first]]
    rows = -(-len(steps) // width)
    grid = np.zeros(rows * width, np.uint16)
    grid[: len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    flat, size = composed.ravel(), len(functions)
    for i in range(1, width):
        grid[i] = flat[grid[i - 1].astype(np.int32) * size + grid[i]]
    carried, state = np.empty(rows, np.uint8), BEGIN
    table = functions.tolist()
    for i, f in enumerate(grid[-1].tolist()):
        carried[i] = state
        state = table[f][state]
    return functions[grid, carried[None, :]].T.ravel()[: len(steps)]


@lru_cache(1)
def _openings() -> np.ndarray:
    return np.array([[_opens(s, k) for k in range(10)] for s in range(10)])


def piece_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces begin in joined texts."""
    if not len(points):
        return np.zeros(0, np.int64)
    kinds = _classes()[points]
    first = np.unique(starts[:-1][starts[:-1] < len(points)])
    after = _states(kinds, first)
    before = np.empty_like(after)
    before[1:], before[first] = after[:-1], BEGIN
    opens = _openings()[before, kinds]
    white = kinds >= C_SPACE
    last = white[:-1] & ~white[1:]  # the last white space before a word leaves its run
    last[first[1:] - 1] = False
    opens[:-1] |= last
    ended = np.flatnonzero((after == DONE) & ((before == QUOTE_RV) | (before == QUOTE_L)))
    opens[ended - 1] = False
    return np.flatnonzero(opens)


class BytePairs:
    """The merges of one rank file (lines of a base64 token and its rank)."""

    def __init__(self, ranks: bytes) -> None:
        rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        tokens = [b""] * (max(rank.values()) + 1)
        for token, i in rank.items():
            tokens[i] = token
        self.rank, self.size = rank, len(tokens)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.lengths)))
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bytes = np.array([rank[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, i in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.cache: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as packed little-endian 32-bit numbers; all merge at once."""
        sizes = np.array([len(p) for p in pieces])
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done_ids, done_owner = [], []
        while len(ids):
            rank = np.full(len(ids), UNMERGED)
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fits = (self.pairs[at] == key) & (owner[:-1] == owner[1:])
            rank[:-1][fits] = self.merged[at[fits]]
            head = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, head), np.diff(np.append(head, len(ids))))
            ready = best == UNMERGED
            done_ids.append(ids[ready])
            done_owner.append(owner[ready])
            here = np.flatnonzero((rank == best) & ~ready)
            if not len(here):
                break
            # of overlapping pairs such as those in 'aaa', every second one is merged
            run = np.concatenate(([True], np.diff(here) > 1))
            place = np.arange(len(here))
            here = here[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            ids[here] = rank[here]
            keep = ~ready
            keep[here + 1] = False
            ids, owner = ids[keep], owner[keep]
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        joined, points, starts = codepoints.join(texts)
        first = piece_starts(points, starts)
        bounds = np.searchsorted(first, starts).tolist()
        at = [*first.tolist(), len(joined)]
        pieces = [joined[a:b] for a, b in zip(at, at[1:])]
        cache = self.cache
        if len(cache) > CACHED_PIECES:
            cache.clear()
        unknown = [p for p in set(pieces) if p not in cache]
        if unknown:
            merge, raw = [], [p.encode("utf-8", "surrogatepass") for p in unknown]
            for piece, data in zip(unknown, raw):
                whole = self.rank.get(data)
                if whole is None:
                    merge.append((piece, data))
                else:
                    cache[piece] = whole.to_bytes(4, "little")
            if merge:
                cache.update(zip([p for p, _ in merge], self.merge([d for _, d in merge])))
        codes = [cache[p] for p in pieces]
        return [b"".join(codes[a:b]) for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.offsets[ids] - (ends - sizes), sizes)
                         + np.arange(total)].tobytes()


_LOADED: dict[str, BytePairs] = {}


def load(ranks: bytes) -> BytePairs:
    """The merges of a rank file, built once in each Python process."""
    key = hashlib.sha256(ranks).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairs(ranks)
    return _LOADED[key]


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def _with(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(n) for n in batch.schema.names if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def _schema(df: DataFrame, added: list[T.StructField]) -> T.StructType:
    names = {f.name for f in added}
    return T.StructType([f for f in df.schema.fields if f.name not in names] + added)


def _share(spark: SparkSession, ranks: bytes) -> Broadcast:
    """A rank file holds one line per token, so its size is that of a vocabulary."""
    return spark.sparkContext.broadcast(ranks)


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` and ``token_starts``, the byte of the UTF-8 text where each id begins."""
    shared = _share(df.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(shared.value)
        for batch in batches:
            for part, texts in codepoints.slices(batch, text):
                codes = pairs.encode(texts)
                ids = np.frombuffer(b"".join(codes), "<i4")
                ends = np.cumsum([0] + [len(c) // 4 for c in codes])
                starts = np.cumsum(pairs.lengths[ids]) - pairs.lengths[ids]
                heads = np.append(starts, 0)[ends[:-1]] if len(ids) else np.zeros(len(codes), int)
                starts = starts - np.repeat(heads, np.diff(ends))
                offsets = pa.array(ends, pa.int32())
                yield _with(part, {
                    "token_ids": pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                    "token_starts": pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int64()))})
        pairs.cache.clear()

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
             T.StructField("token_starts", T.ArrayType(T.LongType()))]
    return df.mapInArrow(run, _schema(df, added))


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes of a column of ids; null ids give no bytes."""
    shared = _share(df.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(shared.value)
        for batch in batches:
            decoded = [pairs.decode(np.array(x or [], np.int64)) for x in batch.column(ids).to_pylist()]
            yield _with(batch, {"decoded": pa.array(decoded, pa.binary())})

    return df.mapInArrow(run, _schema(df, [T.StructField("decoded", T.BinaryType())]))


def round_trip(df: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Encodes each text, decodes its ids, and replaces the text by sizes and digests.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit numbers),
    ``decoded_sha256`` (of the decoded bytes) and ``lossless`` (they equal the text's bytes).
    The ids never leave the task, so nothing but the digests is moved.
    """
    shared = _share(df.sparkSession, ranks)
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
             T.StructField("decoded_sha256", T.StringType()), T.StructField("lossless", T.BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(shared.value)
        for batch in batches:
            for part, texts in codepoints.slices(batch, text):
                codes = pairs.encode(texts)
                back = [pairs.decode(np.frombuffer(c, "<u4")) for c in codes]
                same = [b == (t or "").encode("utf-8", "surrogatepass") for b, t in zip(back, texts)]
                yield _with(part, {
                    "n_tokens": pa.array([len(c) // 4 for c in codes], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(c).hexdigest() for c in codes]),
                    "decoded_sha256": pa.array([hashlib.sha256(b).hexdigest() for b in back]),
                    "lossless": pa.array(same)}).drop_columns([text])
        pairs.cache.clear()  # the worker lives on for other tasks

    schema = T.StructType([f for f in _schema(df, added) if f.name != text])
    return df.mapInArrow(run, schema)
