"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts at another place, in the
same text or another. Such strings are found in suffix arrays:

1. Every string of that length has an anchor, the 128 bytes in it with the smallest hash. Equal
   strings have equal anchors, so only strings whose anchor occurs twice can repeat. This leaves
   most text out without a loss.
2. The rest is sorted by anchor, so that similar texts stand together, and cut into shards. A
   shard's suffix array is refined by Larsson and Sadakane's doubling; Kasai's common prefixes of neighbours then tell which strings repeat in it.
3. A shard may not know all places of an anchor. It sends one fingerprint of each distinct
   string with such an anchor to a range of fingerprints, where the lists of all shards are merged by binary search.

Exact copies of a text are compared once. Fingerprints have 64 bits, and more by the range that they fall in.
Only fingerprints leave a shard, once for each distinct string, so a passage that very many texts
share is no heavier than others.

Texts are taken as UTF-8; what is left of a character after a cut stays. A null text is empty. Rows
with equal texts, also those with equal ids, get equal results. Other columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingframe.llm import codepoints
from filingframe.operators.joins import join_by_use
from filingframe.llm.storage import checkpoint

LENGTH = 400
GRAM = 128
SHARD = 1 << 20
RANGE = 1 << 21
LANES = 128
TOGETHER = 1_000  # texts with one least anchor that are sorted side by side; more are split
SPANS = "array<struct<start bigint, end bigint>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(7, np.uint8)))
    return np.ndarray(len(data), ">u8", padded.data, strides=(1,)).astype(np.uint64)


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), values.dtype)))


def _doubled(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Hashes of the strings of 8, 16, 32 and so on bytes from each position on, up to ``length``."""
    size, hashes = 8, {8: codepoints.mix(_words(data))}
    while size < length:
        hashes[2 * size] = codepoints.mix(hashes[size] * _ODD + _ahead(hashes[size], size))
        size *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by their first one."""
    rows = -(-len(values) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values)], forward[width - 1: width - 1 + len(values)])


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at each position, 0 if its text ends sooner, and the hash of each position."""
    grams = _doubled(data, GRAM)[GRAM] | np.uint64(1)
    least = _sliding_minimum(grams, LENGTH - GRAM + 1)
    ends = np.repeat(starts[1:], np.diff(starts))
    least[np.arange(len(data)) + LENGTH > ends] = 0
    return least, grams


def _anchor_places(least: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Positions whose hash is the anchor of some string over them."""
    width = LENGTH - GRAM + 1
    most = ~_sliding_minimum(~np.concatenate((np.zeros(width - 1, np.uint64), least)), width)[: len(least)]
    return np.flatnonzero(most == grams)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array: positions in the order of what follows them."""
    words = _words(data)
    order = np.argsort(words, kind="stable")
    ranks, size = np.empty(len(data), np.int64), 8
    new = np.ones(len(data), bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    heads = np.flatnonzero(new)
    ranks[order] = np.repeat(heads, np.diff(heads, append=len(data)))
    while True:
        # only groups of equal suffixes are sorted again, by the ranks of what follows them
        alone = new & np.append(new[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        some = order[at]
        after = np.where(some + size < len(data), ranks[np.minimum(some + size, len(data) - 1)] + 1, 0)
        keys = ranks[some] * (len(data) + 1) + after
        turn = np.argsort(keys, kind="stable")
        order[at], keys = some[turn], keys[turn]
        new[at[1:]] = new[at[1:]] | (keys[1:] != keys[:-1])
        heads = np.flatnonzero(new)
        ranks[order] = np.repeat(heads, np.diff(heads, append=len(data)))
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order`` the bytes that its suffix shares with the one before, up to ``limit``.

    By Kasai, a suffix shares at most one byte less with its neighbour than the suffix one
    byte longer. Many stretches of the text are followed at once, eight bytes at a time.
    """
    total, words = len(data), _words(data)
    before = np.full(total, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(total, np.int64)
    heads = np.arange(0, total, LANES)
    known = np.zeros(len(heads), np.int64)
    for step in range(min(LANES, total)):
        own = heads[heads + step < total] + step
        known = np.maximum(known[: len(own)] - 1, 0)
        other = before[own]
        known[other < 0] = 0
        live = np.flatnonzero((other >= 0) & (known < limit))
        while len(live):
            a, b = own[live] + known[live], other[live] + known[live]
            inside = np.maximum(a, b) < total
            live, a, b = live[inside], a[inside], b[inside]
            differ = words[a] ^ words[b]
            equal = np.where(differ == 0, 8, (64 - np.frexp(differ.astype(np.float64))[1]) // 8)
            equal = np.minimum(equal, total - np.maximum(a, b))
            known[live] += equal
            live = live[(equal == 8) & (known[live] < limit)]
        shared[own] = known
    return np.minimum(shared, limit)[order]


class Run(NamedTuple):
    """A stretch of one text whose strings may repeat."""

    text: int
    start: int
    data: np.ndarray
    anchors: np.ndarray  # of the string at each position; 0 if it can't repeat


def _stretches(text: bytes, repeated: np.ndarray) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Start, bytes and anchors of the parts of a text that its repeated anchors leave; each fits a shard."""
    for begin in range(0, len(text), SHARD):
        data = np.frombuffer(text[begin: begin + SHARD + LENGTH - 1], np.uint8)
        least, _ = anchors(data, np.array([0, len(data)]))
        at = np.flatnonzero(np.isin(least[:SHARD], repeated))
        if len(at):
            for some in np.split(at, np.flatnonzero(np.diff(at) > LENGTH) + 1):
                yield begin + int(some[0]), data[some[0]: some[-1] + LENGTH].tobytes(), np.unique(least[some])


def _spans(starts: np.ndarray) -> list[dict]:
    """The union of the strings that begin at ``starts``, which ascend."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    return [{"start": int(a), "end": int(b) + LENGTH} for a, b in zip(first, last)]


FOUND = f"key binary, spans {SPANS}, shard string, texts array<binary>, runs binary, part bigint, prints binary, places binary"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND_TYPE = pa.schema([("key", pa.binary()), ("spans", _SPAN_TYPE), ("shard", pa.string()), ("texts", pa.list_(pa.binary())),
                         ("runs", pa.binary()), ("part", pa.int64()), ("prints", pa.binary()), ("places", pa.binary())])


def _search_shard(runs: list[Run], keys: list[bytes], uses: dict[int, int], ranges: int) -> list[dict]:
    """Repeated strings of one shard, and the fingerprints that other shards have to see."""
    data = np.concatenate([r.data for r in runs])
    anchor = np.concatenate([r.anchors for r in runs])
    sizes = np.array([len(r.data) for r in runs])
    begins = np.cumsum(sizes) - sizes
    order = suffix_order(data)
    order_new = common_prefixes(data, order, LENGTH) < LENGTH
    string = np.cumsum(order_new) - 1  # the number of the distinct string at each place of the order
    real = anchor[order] != 0
    order, string = order[real], string[real]
    _, first, inverse, counts = np.unique(string, return_index=True, return_inverse=True, return_counts=True)
    table = np.array([(r.text, r.start, b) for r, b in zip(runs, begins)], np.int64)
    out = [{"key": keys[t], "spans": s} for t, s in _located(table, np.sort(order[counts[inverse] > 1]))]
    # strings whose anchor has places in other shards are fingerprinted
    places, single = order[first], counts == 1
    known, number = np.unique(anchor[places], return_inverse=True)
    here = dict(zip(*np.unique(_places_of(data, anchor, runs), return_counts=True)))
    shared = np.array([here.get(a, 0) < uses[int(a)] for a in known], bool)[number]
    places, single = places[shared], single[shared]
    if len(places):
        hashes = _doubled(data, 256)
        parts = [h[p] for h, p in ((hashes[256], places), (hashes[128], places + 256), (hashes[16], places + 384))]
        prints = codepoints.mix(codepoints.mix(parts[0] * _ODD + parts[1]) * _ODD + parts[2])
        part = codepoints.mix(codepoints.mix(parts[2] * _ODD + parts[0]) * _ODD + parts[1]) % np.uint64(ranges)
        shard = f"{keys[runs[0].text].hex()}:{runs[0].start}"
        turn = np.lexsort((prints, part))
        cuts = np.flatnonzero(np.diff(part[turn])) + 1
        for some in np.split(turn, cuts):
            out.append({"shard": shard, "part": int(part[some[0]]), "prints": prints[some].tobytes(),
                        "places": np.where(single[some], places[some], -1).astype(np.int32).tobytes()})
        used = sorted({r.text for r in runs})
        table[:, 0] = np.searchsorted(used, table[:, 0])
        out.append({"shard": shard, "texts": [keys[t] for t in used], "runs": table.tobytes()})
    return out


def _places_of(data: np.ndarray, anchor: np.ndarray, runs: list[Run]) -> np.ndarray:
    """The anchors of the shard, one for each place where they stand."""
    return np.concatenate([g[_anchor_places(r.anchors, g)] for r in runs for g in (_doubled(r.data, GRAM)[GRAM] | np.uint64(1),)])


def _located(table: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, list[dict]]]:
    """Spans by text for ascending places of a shard; ``table`` has text, start and place of each run."""
    run = np.searchsorted(table[:, 2], places, "right") - 1
    for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(run)) + 1):
        if len(some):
            text, start, begin = table[run[some[0]]]
            yield int(text), _spans(places[some] - begin + start)


def _anchored(texts: DataFrame) -> DataFrame:
    """Size and anchors of each text, with how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in codepoints.slices(batch, "text"):
                raw = [(t or "").encode() for t in content]
                starts = np.cumsum([0] + [len(r) for r in raw])
                data = np.frombuffer(b"".join(raw), np.uint8)
                places = np.zeros(0, np.int64)
                if len(data) >= LENGTH:
                    least, grams = anchors(data, starts)
                    places = _anchor_places(least, grams)
                owner = np.searchsorted(starts, places, "right") - 1
                found = [np.unique(x, return_counts=True) for x in np.split(
                    grams[places], np.searchsorted(owner, np.arange(1, len(raw))))] if len(places) else [((), ())] * len(raw)
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key"), "size": pa.array(np.diff(starts), pa.int64()),
                    "anchors": pa.array([np.asarray(a, np.uint64).view(np.int64) for a, _ in found], pa.list_(pa.int64())),
                    "counts": pa.array([n for _, n in found], pa.list_(pa.int64()))})

    return texts.mapInArrow(run, "key binary, size bigint, anchors array<bigint>, counts array<bigint>")


def _merged(lists: DataFrame) -> DataFrame:
    """Places of fingerprints that stand in the lists of several shards."""

    def merge(table: pa.Table) -> pa.Table:
        prints = [np.frombuffer(x, np.uint64) for x in table.column("prints").to_pylist()]
        every = np.sort(np.concatenate(prints), kind="stable")
        out = []
        for shard, own, places in zip(table.column("shard").to_pylist(), prints, table.column("places").to_pylist()):
            twice = np.searchsorted(every, own, "right") - np.searchsorted(every, own) > 1
            at = np.frombuffer(places, np.int32)
            at = at[twice & (at >= 0)]
            if len(at):
                out.append({"shard": shard, "places": at.tobytes()})
        return pa.Table.from_pylist(out, schema=pa.schema([("shard", pa.string()), ("places", pa.binary())]))

    return lists.groupBy("part").applyInArrow(merge, "shard string, places binary")


def _traced(merged: DataFrame, shards: DataFrame) -> DataFrame:
    """The texts and spans of places in shards."""
    grouped = merged.groupBy("shard").agg(F.collect_list("places").alias("lists"))  # at most SHARD places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.sort(np.concatenate([np.frombuffer(x, np.int32) for x in row["lists"]])).astype(np.int64)
                table = np.frombuffer(row["runs"], np.int64).reshape(-1, 3)
                found = [{"key": row["texts"][t], "spans": s} for t, s in _located(table, places)]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("key", pa.binary()), ("spans", _SPAN_TYPE)]))

    return grouped.join(shards, "shard").select("lists", "texts", "runs").mapInArrow(run, f"key binary, spans {SPANS}")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key``, ``spans`` to remove and ``uses`` for every distinct text that has any.

    ``texts`` has ``text`` and its digest ``key``.
    """
    sized = checkpoint(_anchored(texts).where(f"size >= {LENGTH}").groupBy("key").agg(
        F.first(F.struct("size", "anchors", "counts")).alias("own"), F.count("*").alias("uses")).select("key", "own.*", "uses"))
    sums = sized.agg(F.sum("uses"), F.sum(F.size("anchors"))).first()
    total, places = sums[0] or 0, sums[1] or 0
    placed = sized.select("key", F.explode(F.arrays_zip("anchors", "counts")).alias("at")).select("key", "at.*").withColumnRenamed(
        "anchors", "anchor")
    repeated = placed.groupBy("anchor").agg(F.sum("counts").alias("everywhere"), F.count("*").alias("uses")).where("everywhere > 1")
    repeated = checkpoint(repeated)
    chosen = checkpoint(join_by_use(placed, repeated, "anchor", places).groupBy("key").agg(
        F.collect_list(F.struct("anchor", "everywhere")).alias("repeated")).join(sized.select("key", "size", "uses"), "key"))
    amount = chosen.agg(F.sum("size")).first()[0] or 0
    ranges = math.ceil(amount / RANGE) or 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # one copy of a text is enough
        for batch in batches:
            for part, content in codepoints.slices(batch, "text"):
                out = []
                for key, text, known in zip(part.column("key").to_pylist(), content, part.column("repeated").to_pylist()):
                    if key not in seen:
                        seen.add(key)
                        everywhere = {a["anchor"]: a["everywhere"] for a in known}
                        for start, data, own in _stretches(text.encode(), np.array([*everywhere], np.int64).view(np.uint64)):
                            own = own.view(np.int64).tolist()
                            groups = -(-everywhere[min(own)] // TOGETHER)
                            out.append({"key": key, "start": start, "data": data, "least": min(own),
                                        "among": int.from_bytes(key[:4]) % groups, "anchors": own,
                                        "everywhere": [everywhere[a] for a in own]})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("key", pa.binary()), ("start", pa.int64()), ("data", pa.binary()), ("least", pa.int64()), ("among", pa.int64()),
                    ("anchors", pa.list_(pa.int64())), ("everywhere", pa.list_(pa.int64()))]))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        runs: list[Run] = []
        uses: dict[int, int] = {}
        size, before = 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                key, start, data, known, everywhere = (batch.column(c)[row].as_py() for c in (
                    "key", "start", "data", "anchors", "everywhere"))
                if (key, start) == before:
                    continue
                before = key, start
                own, raw = np.array(known, np.int64).view(np.uint64), np.frombuffer(data, np.uint8)
                least, _ = anchors(raw, np.array([0, len(raw)]))
                least[~np.isin(least, own)] = 0
                uses |= zip(own.tolist(), everywhere)
                keys.append(key)
                runs.append(Run(len(keys) - 1, start, raw, least))
                size += len(raw)
                if size >= SHARD:
                    yield pa.RecordBatch.from_pylist(_search_shard(runs, keys, uses, ranges), schema=_FOUND_TYPE)
                    keys, runs, uses, size = [], [], {}, 0
        if runs:
            yield pa.RecordBatch.from_pylist(_search_shard(runs, keys, uses, ranges), schema=_FOUND_TYPE)

    some = join_by_use(texts, chosen.select("key", "repeated", "uses"), "key", total).mapInArrow(
        stretches, "key binary, start bigint, data binary, least bigint, among bigint, anchors array<bigint>, everywhere array<bigint>")
    alike = some.repartition("least", "among").sortWithinPartitions("least", "key", "start")
    found = checkpoint(alike.drop("least", "among").mapInArrow(shards, FOUND))
    merged = _merged(found.where("part is not null").select("part", "shard", "prints", "places"))
    spans = (found.where("key is not null").select("key", "spans")
             .unionByName(_traced(merged, found.where("texts is not null").select("shard", "texts", "runs")))
             .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    whole = F.when(F.col("uses") > 1, F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").alias("end"))))
    return (sized.select("key", "size", "uses").join(spans, "key", "left").where("uses > 1 or spans is not null")
            .select("key", F.coalesce(whole, "spans").alias("spans"), "uses"))


def remove_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``removed``, the spans of bytes that repeat, and ``kept``, the bytes that are left.

    Columns that already have these two names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = df.withColumn("_key", F.unhex(F.md5(content)))
    own = keyed.select(F.col("_key").alias("key"), content.alias("text"))
    spans = checkpoint(repeated_spans(own)).withColumnsRenamed({"key": "_key", "spans": "_spans", "uses": "_uses"})
    total = spans.agg(F.sum("_uses")).first()[0] or 0
    joined = join_by_use(keyed, spans, "_key", total, "left", "_uses").drop("_key")
    columns = [f for f in df.schema.fields if f.name not in ("removed", "kept")]
    schema = StructType(columns + StructType.fromDDL(f"removed {SPANS}, kept binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in codepoints.slices(batch, text):
                cut = [_cut((t or "").encode(), s) for t, s in zip(content, part.column("_spans").to_pylist())]
                own = [part.column(c.name) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([s for s, _ in cut], _SPAN_TYPE), pa.array([k for _, k in cut], pa.binary())],
                    schema.names)

    return joined.mapInArrow(run, schema)


def _cut(text: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """Spans united, and what is left without them."""
    united: list[dict] = []
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if united and span["start"] <= united[-1]["end"]:
            united[-1]["end"] = max(united[-1]["end"], span["end"])
        else:
            united.append(dict(span))
    edges = [0, *(e for s in united for e in (s["start"], s["end"])), len(text)]
    return united, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
