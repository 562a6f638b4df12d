"""Near-duplicate documents by compressed min-hashes.

A text's set of word shingles is sketched in registers that keep, for each hash function, the
leading zeros of the smallest hash and a few bits after them. Bands of registers put similar
texts into common buckets. Every bucket sends its texts to its smallest id, the centre; two
texts that share any bucket thus meet at a centre, and meet there once however many buckets
they share. At a centre the registers give an estimate of the Jaccard similarity, corrected
for chance collisions, and pairs near the threshold or above are confirmed on the full sets.
Only links that connect something leave the task, never all pairs of a group.

Equal sets are collapsed before all this. The texts of a large centre are dealt to blocks. Each
block is first compared within itself and with the centre; then only texts that are not yet
in the centre's component are compared with the other blocks.

Texts without a word have an empty set and are linked with nothing; a null text is empty. Rows
with a null id are kept, with a null component. Repeated rows are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm import codepoints
from filingframe.llm.components import components
from filingframe.llm.storage import checkpoint

BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
BLOCK = 512
COLUMNS = 4096
_SEEDS = np.random.default_rng(20).integers(0, 2**63, (2, REGISTERS), dtype=np.uint64)
_FACTORS, _MASKS = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and the number of the text of each.

    Words are runs of other characters than ASCII white space, A-Z in lower case. A text with
    fewer words than ``width`` has one shingle of all its words.
    """
    _, points, starts = codepoints.join(texts)
    first, end, at = codepoints.words(points, starts, codepoints.white(points))
    words = codepoints.mix(codepoints.word_hashes(codepoints.lower_ascii(points), first, end))
    counts = np.diff(at)
    left = np.repeat(at[1:], counts) - np.arange(len(words))  # words from here to the text's end
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        place = np.minimum(np.arange(len(words)) + i, len(words) - 1)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, words[place], np.uint64(i))
    owner = np.repeat(np.arange(len(texts)), counts)
    whole = (left >= width) | ((left == np.repeat(counts, counts)) & (left > 0))
    hashes, owner = codepoints.mix(hashes[whole]), owner[whole]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def registers(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A row of 16-bit registers for each set; ``heads`` tells where the sets begin."""
    out = np.empty((len(heads), REGISTERS), np.uint16)
    for i in range(REGISTERS if len(heads) else 0):
        least = np.minimum.reduceat((hashes ^ _MASKS[i]) * _FACTORS[i], heads)
        fraction, exponent = np.frexp(least.astype(np.float64) + 1)
        out[:, i] = (65 - exponent) << MANTISSA | ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    return out


def band_keys(rows: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for i in range(ROWS):
        keys = codepoints.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def estimate(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs of sketches, less the share that agrees by chance."""
    equal = np.empty((len(rows), len(rows)), np.float32)
    for i, row in enumerate(rows):
        equal[i] = (rows == row).mean(1)
    total = sizes[:, None] + sizes[None, :]
    chance = 0.72 * sizes[:, None] * sizes[None, :] / (total * total * float(1 << MANTISSA))
    return (equal - chance) / (1 - chance)


def common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common members of all pairs of sets."""
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = uses > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        some = np.zeros((len(sets), COLUMNS), np.float32)
        some[row[a:b], column[a:b] - start] = 1
        out += some @ some.T
    return np.rint(out).astype(np.int64)


def connect(linked: np.ndarray, ids: np.ndarray) -> tuple[list[int], list[int]]:
    """Ties each row to the smallest id that it reaches over ``linked``."""
    rest, a, b = np.ones(len(ids), bool), [], []
    for start in np.argsort(ids, kind="stable"):
        if rest[start]:
            rest[start], front = False, [start]
            while len(front):
                reached = linked[front].any(0) & rest
                rest[reached], front = False, np.flatnonzero(reached)
                a += ids[front].tolist()
                b += [int(ids[start])] * len(front)
    return a, b


def _sketch(df: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit hash of the set, and the band keys of each text."""
    kind = dict(df.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in codepoints.slices(batch, "text"):
                rows = len(texts)
                hashes, owner = shingle_sets(texts, width)
                sizes = np.bincount(owner, minlength=rows)
                full, heads = np.flatnonzero(sizes), np.flatnonzero(np.diff(owner, prepend=-1))
                sums = np.zeros((2, rows), np.uint64)
                keys = np.zeros((rows, BANDS), np.int64)
                if len(heads):
                    for i in range(2):
                        sums[i, full] = np.add.reduceat(codepoints.mix(hashes + np.uint64(i + 1)), heads)
                    keys[full] = band_keys(registers(hashes, heads))
                offsets = pa.array(np.arange(rows + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "size": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(sums[0].view(np.int64)), "set_b": pa.array(sums[1].view(np.int64)),
                    "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))})

    return df.mapInArrow(run, f"id {kind}, size bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _members(texts: DataFrame, width: int) -> DataFrame:
    """The full sets and registers of the texts that share a bucket with others."""
    homes = texts.schema["homes"].dataType.simpleString()
    kind = dict(texts.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in codepoints.slices(batch, "text"):
                hashes, owner = shingle_sets(content, width)
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                rows = registers(hashes, heads)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "homes": part.column("homes"),
                    "members": pa.array([x.tobytes() for x in np.split(hashes, heads[1:])], pa.binary()),
                    "registers": pa.array([x.tobytes() for x in rows], pa.binary())})

    return texts.mapInArrow(run, f"id {kind}, homes {homes}, members binary, registers binary")


def _links(rows: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Confirmed links within each group, between rows of different ``part`` and sides that differ.

    ``side`` is 0 for rows that are compared with all others, 1 for those that are compared
    only with side 0.
    """
    floor = threshold - 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    least = round(threshold * 100)

    def run(table: pa.Table) -> pa.Table:
        ids, side, part = (table.column(c).to_numpy() for c in ("id", "side", "part"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("members").to_pylist()]
        sketches = np.stack([np.frombuffer(x, np.uint16) for x in table.column("registers").to_pylist()])
        sizes = np.array([len(x) for x in sets])
        likely = estimate(sketches, sizes) >= floor
        likely &= (part[:, None] != part[None, :]) & ((side[:, None] == 0) | (side[None, :] == 0))
        some = np.flatnonzero(likely.any(1))
        a: list[int] = []
        b: list[int] = []
        if len(some):
            both = common([sets[i] for i in some])
            total = sizes[some][:, None] + sizes[some][None, :] - both
            a, b = connect((100 * both >= least * total) & likely[np.ix_(some, some)], ids[some])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy(*keys).applyInArrow(run, "a bigint, b bigint")


def near_duplicates(df: DataFrame, width: int = 5, threshold: float = 0.8, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """For every row its id, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``."""
    df = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketched = checkpoint(_sketch(df, width))
    full = sketched.where("size > 0 and id is not null")
    classes = full.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    banded = (full.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
              .select("id", F.explode("keys").alias("key")))
    buckets = banded.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    met = checkpoint(banded.join(buckets, "key").select("centre", "id").distinct())
    blocks = met.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    homes = met.join(blocks, "centre").groupBy("id").agg(
        F.collect_list(F.struct("centre", "blocks")).alias("homes"))  # at most one for each band
    members = checkpoint(_members(df.join(homes, "id"), width)).dropDuplicates(["id"])

    own = F.pmod(F.xxhash64("id"), F.col("home.blocks")).cast("int")
    at_home = members.select("id", "members", "registers", F.explode("homes").alias("home"))
    placed = at_home.withColumn("block", F.explode(F.when(
        F.col("id") == F.col("home.centre"), F.sequence(F.lit(0), F.col("home.blocks") - 1)).otherwise(F.array(own))))
    links = checkpoint(_links(placed.select(
        F.col("home.centre").alias("centre"), "block", "id", "members", "registers", F.col("id").alias("part"),
        F.lit(0).alias("side")), ["centre", "block"], threshold))
    if blocks.where("blocks > 1").limit(1).count():
        links = links.unionByName(_links_between(at_home.where("home.blocks > 1"), links, threshold))
    reached = components(links)

    found = classes.join(reached.select(F.col("id").alias("first"), "component"), "first", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return (sketched.join(found, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, component).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def _links_between(rows: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Links across the blocks of large centres, for texts outside the centre's component."""
    parts = checkpoint(components(links))
    part = F.coalesce("component", "id")
    rows = rows.join(parts, "id", "left").withColumn("part", part).drop("component")
    centres = parts.select(F.col("id").alias("centre"), F.col("component").alias("main"))
    rows = (rows.withColumn("centre", F.col("home.centre")).join(centres, "centre", "left")
            .withColumn("outside", F.col("part") != F.coalesce("main", "centre")))
    outside = (rows.where("outside").groupBy("centre")
               .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("outer")))
    rows = rows.join(outside, "centre")
    columns = ["centre", "id", "members", "registers", "part"]
    hashed = F.xxhash64("id")
    left = rows.where("outside").select(
        *columns, F.lit(0).alias("side"), F.pmod(hashed, F.col("outer")).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("home.blocks") - 1)).alias("j"))
    right = rows.select(
        *columns, F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("outer") - 1)).alias("i"),
        F.pmod(hashed, F.col("home.blocks")).cast("int").alias("j"))
    return _links(left.unionByName(right), ["centre", "i", "j"], threshold)
