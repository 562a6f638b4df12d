"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample turn each vector into balanced binary codes. The codes
are cut into short substrings, and each substring is a table of its own: vectors of one label
that agree on any substring meet at the smallest id among them. There the original vectors are
compared by cosine in double precision. A pair that meets at several centres is counted at
the smallest of them. Equal vectors are collapsed first, and large centres are dealt to blocks.

Vectors that are null or zero, or hold null or non-finite components, are linked with nothing,
and so are vectors without a label. Only vectors of equal length are compared. Rows with a null
id are kept, without links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.components import components
from filingframe.llm.near_duplicates import connect
from filingframe.llm.storage import checkpoint

SAMPLE = 5_000  # vectors that the rotations are learned from
BLOCK = 1_000
MISSED = 1e-4  # share of pairs at the threshold that no table may bring together, for vectors all around
APART = 0.01  # the same for vectors that share a direction
ROTATIONS = 200


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation of the principal axes after which signs lose least."""
    axes = np.linalg.svd(sample, full_matrices=False)[2].T
    flat = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def _table_keys(vectors: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], width: int) -> np.ndarray:
    """One key for each substring of each code."""
    dims = len(mean)
    square = np.zeros((len(vectors), dims))
    square[:, : min(dims, vectors.shape[1])] = vectors[:, :dims]
    out = []
    for number, rotation in enumerate(rotations):
        bits = (square - mean) @ rotation >= 0
        for start in range(0, max(1, bits.shape[1] - width + 1), width):
            part = bits[:, start:start + width]
            table = len(out) + 1
            out.append(part @ (1 << np.arange(part.shape[1], dtype=np.int64)) | table << 48)
    return np.stack(out, 1)


def _enough_rotations(sample: np.ndarray, mean: np.ndarray, threshold: float, width: int, tables: int) -> list[np.ndarray]:
    """Rotations for at least ``tables`` tables, and more where the vectors share a direction.

    There, centring widens angles, and codes agree less often than for vectors all around. So each vector
    of the sample gets a made-up partner at the threshold, and rotations are added until nearly all have met.
    """
    noise = np.random.default_rng(0).normal(size=sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = threshold * sample + math.sqrt(1 - threshold**2) * noise
    apart, rotations = np.ones(len(sample), bool), []
    while tables > 0 or apart.mean() > APART and len(rotations) < ROTATIONS:
        rotations.append(learn_rotation(sample - mean, len(rotations)))
        own, other = (_table_keys(v, mean, rotations[-1:], width) for v in (sample, partners))
        apart &= (own != other).all(1)
        tables -= own.shape[1]
    return rotations


def _units(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length 1, or null where there is none."""
    out: list[np.ndarray | None] = []
    for values in column.to_pylist():
        vector = np.array([math.nan if v is None else v for v in values or ()], float)
        top = np.abs(vector).max() if len(vector) else 0.0
        fits = np.isfinite(top) and top > 0
        out.append((vector / top) / np.linalg.norm(vector / top) if fits else None)
    return out


def similar_vectors(df: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """For every row its id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``."""
    rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"),
                     F.col(vector).alias("vector"))

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if v is None else v.tobytes() for v in _units(batch.column("vector"))]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "label": batch.column("label"),
                                              "vector": pa.array(units, pa.binary())})

    units = checkpoint(rows.mapInArrow(unit, "id bigint, label string, vector binary"))
    usable = units.where("id is not null and label is not null and vector is not null")
    classes = checkpoint(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sample = [np.frombuffer(r.vector) for r in classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]
    if not sample:
        return _result(units, classes.selectExpr("label", "vector", "0L as n_links", "id as component"), id_column)
    size = max({len(v) for v in sample}, key=[len(v) for v in sample].count)
    sample = np.stack([v for v in sample if len(v) == size])
    # longer substrings keep buckets small as the table grows; more rotations keep their recall
    width = min(size, max(16, math.ceil(math.log2(classes.count()))))
    agree = (1 - math.acos(threshold) / math.pi) ** width
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    mean = sample.mean(0)
    rotations = _enough_rotations(sample, mean, threshold, width, tables)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.frombuffer(v) for v in batch.column("vector").to_pylist()]
            for length in {len(v) for v in vectors}:
                own = [i for i, v in enumerate(vectors) if len(v) == length]
                found = _table_keys(np.stack([vectors[i] for i in own]), mean, rotations, width)
                offsets = pa.array(np.arange(len(own) + 1) * found.shape[1], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(own)), "label": batch.column("label").take(pa.array(own)),
                    "length": pa.array([length] * len(own), pa.int32()),
                    "keys": pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))})

    coded = (classes.select("id", "label", "vector").mapInArrow(keys, "id bigint, label string, length int, keys array<bigint>")
             .select("id", F.xxhash64("label", "length").alias("group"), F.explode("keys").alias("key")))
    buckets = coded.groupBy("group", "key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    met = checkpoint(coded.join(buckets, ["group", "key"]).select("centre", "id").distinct())
    blocks = met.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    homes = met.join(blocks, "centre").groupBy("id").agg(
        F.collect_list(F.struct("centre", "blocks")).alias("homes"))  # at most one for each table
    placed = (classes.join(homes, "id").withColumn("centres", F.col("homes.centre"))
              .withColumn("home", F.explode("homes"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("home.blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("home.blocks") - 1)))
              .select(F.col("home.centre").alias("centre"), F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j"), "block", "id", "copies", "vector", "centres"))
    found = checkpoint(placed.groupBy("centre", "i", "j").applyInArrow(_compare(threshold), "a bigint, b bigint, n bigint"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    reached = components(found.select("a", "b"))
    linked = (classes.join(counts, "id", "left").join(reached, "id", "left")
              .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    return _result(units, linked, id_column)


def _compare(threshold: float):
    """Counts the links of each row of a centre, and ties the row to the smallest id it reaches."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        vectors = np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()])
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if table.column("i")[0].as_py() != table.column("j")[0].as_py():
            linked &= block[:, None] != block[None, :]
        centre = table.column("centre")[0].as_py()
        smaller = [[c for c in row if c < centre] for row in table.column("centres").to_pylist()]
        known = {c: i for i, c in enumerate(sorted({c for row in smaller for c in row}))}
        homes = np.zeros((len(ids), len(known) + 1), np.float32)
        for i, row in enumerate(smaller):
            homes[i, [known[c] for c in row]] = 1
        linked &= homes @ homes.T == 0  # a pair with a smaller common centre is counted there
        rows = np.flatnonzero(linked.any(1))
        a, b = connect(linked[np.ix_(rows, rows)], ids[rows])
        least = dict(zip(a, b))
        counts = linked[rows] @ copies
        return pa.table({"a": pa.array(ids[rows], pa.int64()), "b": pa.array([least.get(i, i) for i in ids[rows].tolist()], pa.int64()),
                         "n": pa.array(counts, pa.int64())})

    return run


def _result(units: DataFrame, linked: DataFrame, id_column: str) -> DataFrame:
    component = F.coalesce("component", "id")
    return (units.join(linked, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
