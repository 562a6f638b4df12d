"""Joins that keep frequent keys apart from the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1_000


def join_by_use(left: DataFrame, right: DataFrame, on: str, total: int, how: str = "inner",
                uses: str = "uses") -> DataFrame:
    """Joins ``right``, one row for each key, whose column ``uses`` counts the rows of ``left`` with that
    key and is dropped.

    Keys of more than a thousandth of the ``total`` rows number less than a thousand, so they are
    broadcast and their rows stay where they are. Only the others are shuffled, and none of
    them can fill a task. ``how`` is inner or left.
    """
    frequent = F.col(uses) * SHARE > total
    few, many = F.broadcast(right.where(frequent).drop(uses)), right.where(~frequent).drop(uses)
    near = left.join(few, on)
    return near.unionByName(left.join(few.select(on), on, "left_anti").join(many, on, how))
