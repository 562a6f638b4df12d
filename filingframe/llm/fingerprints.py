"""Document fingerprints by one-permutation min-hashing, in column expressions only.

The words of a text form five-word shingles, and each shingle is hashed once. The top bits of a
hash choose one of 128 bins, and a bin keeps its smallest hash. An empty bin borrows from the
first filled bin in an order of its own, so that two texts borrow alike. The fingerprint holds
four bits of each bin, hashed with the bin's number, as hexadecimal digits; likeness is the share of equal digits,
less what agrees by chance.

A text with fewer than five words has one shingle. A text without words, or a null one, has an
empty fingerprint, which is like other empty ones and like nothing else.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGITS = "0123456789abcdef"
QUICK = 8
_SPACES = r"[ \t-\r]+"


def _orders() -> str:
    """For each bin the order in which it looks for a filled one."""
    seeded = random.Random(7)
    rows = [seeded.sample([b for b in range(BINS) if b != own], BINS - 1) for own in range(BINS)]
    return "array(" + ", ".join(f"array({', '.join(map(str, row))})" for row in rows) + ")"


def _bind(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bins(text: str, width: int = 5) -> Column:
    """The low-order bits of the 128 bins of a text column; null for a text without words."""
    last = [f"{(b << 64 - BIN_BITS | (1 << 64 - BIN_BITS) - 1) - (1 << 64 if b >= BINS // 2 else 0)}L" for b in range(BINS)]
    words = f"transform(array_remove(split({text}, '{_SPACES}'), ''), w -> xxhash64(w))"
    shingles = f"transform(sequence(1, greatest(size(h) - {width - 1}, 1)), i -> xxhash64(slice(h, i, {width})))"
    # the largest value of each bin stands at its end after sorting, and marks an empty bin
    ordered = f"sort_array(concat({shingles}, array({', '.join(last)})))"
    bin_of = f"shiftrightunsigned({{}}, {64 - BIN_BITS})"
    heads = f"filter(s, (x, i) -> i = 0 or {bin_of.format('x')} <> {bin_of.format('get(s, i - 1)')})"
    low = f"transform(v, x -> if((x & {(1 << 64 - BIN_BITS) - 1}L) = {(1 << 64 - BIN_BITS) - 1}L, null, x))"
    tries = ", ".join(f"get(b, get(get(o, i), {t}))" for t in range(QUICK))
    filled = f"transform(b, (x, i) -> coalesce(x, {tries}, get(b, filter(get(o, i), j -> get(b, j) is not null)[0])))"
    dense = _bind(_orders(), "o", filled)
    # a borrowed value gives other digits in each bin, so that short texts do not agree by chance
    digits = f"transform(if(exists(b, x -> x is null), {dense}, b), (x, i) -> cast(xxhash64(x, i) & 15 as tinyint))"
    body = _bind(ordered, "s", _bind(heads, "v", _bind(low, "b", digits)))
    return F.expr(_bind(words, "h", f"if(size(h) = 0, null, {body})").replace("\\", "\\\\"))


def digits(column: str) -> Column:
    """A fingerprint's text."""
    return F.coalesce(F.array_join(F.transform(column, lambda x: F.substring(F.lit(DIGITS), x.cast("int") + 1, F.lit(1))), ""),
                      F.lit(""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts from their bins."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / len(DIGITS)
    return (F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0).when(F.col(a).isNull() | F.col(b).isNull(), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next(df: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Adds ``next_<column>`` from the row with the next larger key; the last row gets the first one's.

    Rows are dealt to key ranges of about equal size. The first row of each range is also sent
    to the range before it, so every range finds its neighbours without one global order.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    bounds = df.agg(F.min(key).alias("first"), F.percentile_approx(key, shares, 10 * ranges).alias("bounds")).first()
    if bounds.first is None:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({bounds.first, *bounds.bounds})
    step = max(1, int(len(starts) ** 0.5))
    parts = [starts[i:i + step] for i in range(0, len(starts), step)]
    outer = f"array({', '.join(f'{p[0]}L' for p in parts)})"
    inner = "array(" + ", ".join(f"array({', '.join(f'{x}L' for x in p)})" for p in parts) + ")"
    coarse = f"size(filter({outer}, x -> x <= {key})) - 1"
    place = F.expr(_bind(coarse, "c", f"c * {step} + size(filter(get({inner}, c), x -> x <= {key})) - 1"))
    starting = F.expr(_bind(coarse, "c", f"array_contains(get({inner}, c), {key})"))
    here = F.struct(F.col("place").alias("range"), F.lit(0).alias("beyond"))
    ahead = F.struct(F.pmod(F.col("place") - 1, F.lit(len(starts))).cast("int").alias("range"), F.lit(1).alias("beyond"))
    dealt = (df.where(f"{key} is not null").withColumn("place", place)
             .withColumn("at", F.explode(F.when(starting, F.array(here, ahead)).otherwise(F.array(here)))))
    order = Window.partitionBy("at.range").orderBy("at.beyond", key)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("at.beyond = 0").drop("at", "place"))


def edited_fingerprints(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of each text and of its edited version, and their likeness.

    The edited text has its second half replaced by the beginning of the next text. Rows without a
    key have no next text: they get their own fingerprint, and null for the rest. Rows with equal keys
    follow each other in any order. An empty table gives no rows.
    """
    base = df.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("bins", bins("text"))
    both = with_next(base, ["text", "bins"], key)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    found = (both.select(key, "text", "bins", "next_bins", edited.alias("edited")).withColumn("edited_bins", bins("edited"))
             .select(key, "text", "edited", digits("bins").alias("fingerprint"), digits("edited_bins").alias("edited_fingerprint"),
                     likeness("bins", "edited_bins").alias("near_edited"), likeness("bins", "next_bins").alias("near_next")))
    alone = base.where(F.col(key).isNull()).select(key, "text", digits("bins").alias("fingerprint"))
    return found.unionByName(alone, allowMissingColumns=True)
