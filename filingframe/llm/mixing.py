"""Mixing the sources of a corpus to target weights by whole documents.

Every source gets a share of all words by its weight, at most a few times its own size; what
it cannot take is shared among the others. A target is met with whole copies of the source
and, for the rest, a subset of its documents. Documents are counted by exact length. Every
length first gives its proportional part, so that the subset looks like the source, and a
bounded knapsack over the lengths left then fits the remaining words. Which documents of a
length are taken depends on a seeded hash of their id alone, so reruns agree.

Null and empty texts have length 0 and are never taken. A null source is a source of its own,
after all others. Rows with equal ids are taken together. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm.storage import checkpoint

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
KNAPSACK_WORDS = 1 << 16
GROUP = 1000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: Sequence[int], weights: Iterable[float], copies: int = MOST_COPIES) -> list[float]:
    """The words each source should give; together as many as all have, if the limits allow."""
    weights, out = list(weights), [0.0] * len(sizes)
    left, free = float(sum(sizes)), [i for i, n in enumerate(sizes) if n]
    while free:
        part = left / sum(weights[i] for i in free)
        above = [i for i in free if part * weights[i] > copies * sizes[i]]
        for i in above or free:
            out[i] = float(copies * sizes[i]) if above else part * weights[i]
        if not above:
            break
        left -= sum(out[i] for i in above)
        free = [i for i in free if i not in set(above)]
    return out


def fit(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come near ``budget``."""
    total = sum(n * c for n, c in zip(lengths, counts))
    if not total or budget >= total:
        return list(counts) if total else [0] * len(lengths)
    taken = [budget * c // total for c in counts]
    left = budget - sum(n * k for n, k in zip(lengths, taken))
    # the largest parts lost to rounding come first, until the knapsack can hold the rest
    order = sorted(range(len(lengths)), key=lambda i: (-(budget * counts[i] % total), -lengths[i]))
    moved = True
    while left > KNAPSACK_WORDS and moved:
        moved = False
        for i in order:
            if KNAPSACK_WORDS < left >= lengths[i] > 0 and taken[i] < counts[i]:
                taken[i], left, moved = taken[i] + 1, left - lengths[i], True
    # bit s of ``reached`` tells that s more words can be made up; counts split into powers of two
    reached, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i, n in enumerate(lengths):
        spare, power = counts[i] - taken[i], 1
        while n and spare > 0 and n * min(power, spare) <= left and not reached >> left:
            k = min(power, spare)
            steps.append((reached, i, k))
            reached |= (reached << (n * k)) & mask
            spare, power = spare - k, power * 2
    words = reached.bit_length() - 1
    for before, i, k in reversed(steps):
        if not before >> words & 1:
            taken[i] += k
            words -= lengths[i] * k
    return taken


def plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, copies: int = MOST_COPIES,
         seed: int = 0) -> DataFrame:
    """For each source and length: ``copies`` of every document, and one more up to hash ``cut``.

    ``sized`` has ``doc_id``, ``source`` and ``size``. One row for each source goes through the
    driver.
    """
    order = F.col("source").isNull()
    per_length = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sources = per_length.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("n"))
    found = sources.orderBy(order, "source").collect()
    goal = targets([r.n for r in found], [weights[i % len(weights)] for i in range(len(found))], copies)
    aims = sized.sparkSession.createDataFrame(
        [(r.source, r.n, t) for r, t in zip(found, goal)], "source string, source_size bigint, target double")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        size, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        whole = int(target // size) if size else 0
        extra = fit(group["size"].tolist(), group.documents.tolist(), round(target) - whole * size)
        return group.assign(copies=whole, extra=extra)

    fields = "source string, size bigint, documents bigint, source_size bigint, target double"
    chosen = (per_length.join(aims, per_length.source.eqNullSafe(aims.source)).drop(aims.source)
              .select("source", "size", "documents", "source_size", "target")
              .groupBy("source").applyInPandas(choose, f"{fields}, copies int, extra bigint"))
    return _cuts(sized, checkpoint(chosen), seed)


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a.source.eqNullSafe(b.source) & (a["size"] == b["size"])


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _cuts(sized: DataFrame, chosen: DataFrame, seed: int) -> DataFrame:
    """Adds the hash of the last document taken; hash ranges keep a frequent length apart."""
    partly = chosen.where("extra > 0").select("source", "size", "documents", "extra")
    share = F.col("hash") / F.lit(2.0**64) + 0.5
    ranged = (sized.join(partly, _same(sized, partly)).drop(partly.source).drop(partly["size"])
              .withColumn("hash", _hash(seed))
              .withColumn("range", F.floor(share * F.ceil(F.col("documents") / GROUP))))
    keys = ["source", "size", "range"]
    counts = ranged.groupBy(*keys).agg(F.count("*").alias("n"), F.first("extra").alias("extra"))
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("before < extra and before + n >= extra")
            .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("range").alias("r"),
                    (F.col("extra") - F.col("before")).alias("place")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
    cuts = (ranged.join(last, ranged.source.eqNullSafe(last.s) & (ranged["size"] == last.z)
                        & (ranged["range"] == last.r))
            .withColumn("rank", rank).where("rank = place")
            .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("hash").alias("cut")))
    return (chosen.join(cuts, chosen.source.eqNullSafe(cuts.s) & (chosen["size"] == cuts.z), "left")
            .select("source", "size", "source_size", "target", "copies", "cut"))


def mix_sources(df: DataFrame, weights: Sequence[float] = WEIGHTS, copies: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``times``, how often the mix takes the document.

    ``df`` needs ``doc_id``, ``source`` and either ``text`` or a ``size`` already counted.
    """
    sized = df if "size" in df.columns else df.withColumn("size", word_count())
    planned = plan(checkpoint(sized.select("doc_id", "source", "size")), weights, copies, seed)
    extra = F.coalesce((_hash(seed) <= F.col("cut")).cast("int"), F.lit(0))
    times = F.when(F.col("size") > 0, F.col("copies") + extra).otherwise(0)
    planned = planned.withColumnsRenamed({"source": "s", "size": "z"})
    return (sized.join(planned, sized.source.eqNullSafe(planned.s) & (sized["size"] == planned.z))
            .withColumn("times", times).drop("s", "z", "copies", "cut"))
