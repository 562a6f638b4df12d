"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A good conversation has an optional system turn and then pairs of a user and an assistant turn;
it may also be empty. Each row is kept, given another role or deleted, and empty turns may be
inserted anywhere. The cheapest such edits win; among equally cheap ones, the one whose letters
come first: D (delete), I (insert), K (keep), R (other role).

A Viterbi search reads the rows in order. It holds one surviving path for each state of the
grammar in a tree of back-pointers that counts its references. As soon as all survivors share an
ancestor, the edits up to it are final and leave the search, so memory depends on how long paths
stay apart, not on the length of the conversation. Equally cheap paths are compared over all of
what is still undecided; their order is carried along, so no path is read twice.

Rows are dealt to tasks by ranges of conversation and turn. A conversation that spans several
tasks is first summed up there, as the cost from each state to each other; the states at the
borders follow from these few sums, and then every task repairs its own part.

Rows are ordered by turn, null turns first, then by role and text. Null roles and texts count as
one space. A null conversation id is a conversation of its own. Repeated rows are duplicates. A
table without rows gives none.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingframe.llm.storage import checkpoint

BEGIN, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the role that an inserted or changed turn takes
ROLES = ("", "system", "user", "assistant")
CLOSING = ("", "II", "I", "")  # inserts that complete a conversation
KEPT = {("s", BEGIN): SYSTEM, ("u", BEGIN): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
INSERT, CHANGE, DELETE, CUT_OFF = 2, 2, 3, 1
HOPELESS = 7  # a path dearer than another by more than this can't win: inserts and one deletion make up for any state
NEVER = 1 << 30

Survivors = tuple[tuple[int, int, int], ...]  # state, cost, place in the order of undecided edits


def ways(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one row, with their cost and the state after them."""
    yield "D", DELETE, state
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_OFF if fault == "truncated" else 0
    for before, cost, at in (("", 0, state), ("I", INSERT, FOLLOWING[state])):
        yield before + "R", cost + CHANGE + extra, FOLLOWING[at]
        if (initial, at) in KEPT:
            yield before + "K", cost + extra, KEPT[initial, at]


@cache
def advance(survivors: Survivors, initial: str, fault: str) -> tuple[int, Survivors, tuple[tuple[int, str], ...]]:
    """One row further: the least cost, the new survivors above it, and each one's origin and edits."""
    best: dict[int, tuple[int, int, str, int]] = {}
    for number, (state, cost, order) in enumerate(survivors):
        for edits, more, after in ways(state, initial, fault):
            best[after] = min(best.get(after, (NEVER,)), (cost + more, order, edits, number))
    least = min(cost for cost, *_ in best.values())
    live = {s: b for s, b in sorted(best.items()) if b[0] <= least + HOPELESS}
    ranks = {s: i for i, s in enumerate(sorted(live, key=lambda s: live[s][1:3]))}
    return (least, tuple((s, b[0] - least, ranks[s]) for s, b in live.items()),
            tuple((b[3], b[2]) for b in live.values()))


class Node:
    """The edits of one row on some surviving path; ``uses`` counts the nodes after it."""

    __slots__ = ("before", "edits", "uses")

    def __init__(self, before: Node | None, edits: str) -> None:
        self.before, self.edits, self.uses = before, edits, 0
        if before:
            before.uses += 1


class Search:
    """The surviving paths of one conversation, or of a part of it that begins in ``state``."""

    def __init__(self, state: int = BEGIN) -> None:
        self.survivors: Survivors = ((state, 0, 0),)
        self.nodes = [Node(None, "")]
        self.cost, self.open, self.due = 0, 0, 32

    def read(self, initial: str, fault: str) -> list[str]:
        """Takes one row; gives the edits of the rows that are decided by now."""
        least, self.survivors, origins = advance(self.survivors, initial, fault)
        self.cost += least
        old, self.nodes = self.nodes, [Node(self.nodes[number], edits) for number, edits in origins]
        for node in old:
            while node and not node.uses:
                node = node.before
                if node:
                    node.uses -= 1
        self.open += 1
        return self._decided() if self.open >= self.due else []

    def _decided(self) -> list[str]:
        path, node = [], self.nodes[0]
        while node.before:
            path.append(node)
            node = node.before
        done = []
        while path and node.uses == 1:
            node = path.pop()
            done.append(node.edits)
        node.before = None
        self.open -= len(done)
        self.due = max(32, 2 * self.open)  # looking again costs no more than what was read since
        return done

    def costs(self) -> dict[int, tuple[int, int]]:
        """Cost and order of the best path to each state."""
        return {state: (self.cost + cost, order) for state, cost, order in self.survivors}

    def finish(self, state: int | None) -> list[str]:
        """The edits of all rows left, ending in ``state``; null completes the conversation."""
        if state is None:
            state = closed(self.costs())
        node, done = self.nodes[[s for s, *_ in self.survivors].index(state)], []
        while node.before:
            done.append(node.edits)
            node = node.before
        return done[::-1]


def closed(costs: dict[int, tuple[int, int]]) -> int:
    """The state from which completing the conversation is cheapest."""
    return min(costs, key=lambda s: (costs[s][0] + INSERT * len(CLOSING[s]), costs[s][1]))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _last_character(text: str) -> Column:
    return F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)


def with_faults(df: DataFrame) -> DataFrame:
    """Rows in order, each with its first fault: blank, duplicate, truncated or none."""
    said = [F.col("conv_id"), F.col("role"), F.sha2("text", 256).alias("digest")]
    rows = df.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    again = (rows.groupBy(*said).agg(F.count("*").alias("n"), F.min(F.coalesce("turn", F.lit(-2**63))).alias("first"))
             .where("n > 1").withColumnsRenamed({"conv_id": "c", "role": "r"}).drop("n"))
    last = F.col("last")
    fault = (F.when(last == "", "blank").when(F.coalesce("turn", F.lit(-2**63)) > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    marked = rows.withColumn("last", _last_character("text")).join(
        again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
        & (F.sha2("text", 256) == F.col("digest")), "left")
    order = [F.col("conv_id"), F.col("turn"), F.col("role")]
    marked = marked.select("conv_id", "turn", "role", "text", fault.alias("fault"))
    return marked.repartitionByRange(*order).sortWithinPartitions(*order, "text")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[dict], list[bool]]]:
    """Each batch with its rows, and whether a conversation begins there.

    A row that equals the one before it is its duplicate.
    """
    before: dict | None = None
    for batch in batches:
        rows, begins = batch.to_pylist(), []
        for row in rows:
            begins.append(before is None or before["conv_id"] != row["conv_id"])
            if before and row["fault"] != "blank" and all(before[c] == row[c] for c in ("conv_id", "turn", "role", "text")):
                row["fault"] = "duplicate"
            before = row
        yield batch, rows, begins


def _borders(rows: DataFrame) -> DataFrame:
    """The states in which the search enters and leaves each part of a conversation that tasks share."""
    shared = rows.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    shared = F.broadcast(shared.select(F.col("conv_id").alias("c")))  # at most two for each task

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, searches = None, []

        def summed() -> Iterator[pa.RecordBatch]:
            found = [(*known, start, end, cost, order) for start, search in enumerate(searches)
                     for end, (cost, order) in search.costs().items()]
            if found:
                names = ["conv_id", "part", "start", "end", "cost", "order"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema=schema)

        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                            ("cost", pa.int64()), ("order", pa.int32())])
        for _, rows_read, begins in _in_order(batches):
            for row, first in zip(rows_read, begins):
                if first:
                    yield from summed()
                    known, searches = (row["conv_id"], row["part"]), [Search(s) for s in range(4)]
                for search in searches:
                    search.read(row["role"][:1], row["fault"])
        yield from summed()

    def solve(table: pd.DataFrame) -> pd.DataFrame:
        reached, origins = {BEGIN: (0, 0)}, []
        for _, part in sorted(table.groupby("part"), key=lambda p: p[0]):
            best: dict[int, tuple] = {}
            for start, end, cost, order in part[["start", "end", "cost", "order"]].itertuples(index=False):
                if start in reached:
                    best[end] = min(best.get(end, (NEVER,)), (reached[start][0] + cost, reached[start][1], order, start))
            ranks = {s: i for i, s in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
            reached = {s: (b[0], ranks[s]) for s, b in best.items()}
            origins.append({s: b[3] for s, b in best.items()})
        state, out = closed(reached), []
        for part, origin in zip(sorted(table.part.unique(), reverse=True), reversed(origins)):
            out.append((table.conv_id.iloc[0], part, origin[state], state if out else None))
            state = origin[state]
        return pd.DataFrame(out, columns=["c", "p", "enters", "leaves"]).astype({"leaves": "Int32"})

    found = rows.join(shared, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c").mapInArrow(
        sums, "conv_id bigint, part int, start int, end int, cost bigint, order int")
    return found.groupBy("conv_id").applyInPandas(solve, "c bigint, p int, enters int, leaves int")


def repair(df: DataFrame) -> DataFrame:
    """Every row with its ``fault``, its ``edits`` and the turns that take its place, ``repaired``.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. ``place``
    gives the order of the rows. ``edits`` has I for each turn inserted, and D, K or R for the row.
    """
    rows = checkpoint(with_faults(df)).withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id())
    borders = checkpoint(_borders(rows))
    rows = rows.join(F.broadcast(borders), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")),
                     "left").drop("c", "p", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[tuple[pa.RecordBatch, list[dict], list[dict]]] = deque()  # with rows and results so far
        undecided: deque[tuple[dict, list[dict]]] = deque()  # rows, and where their result goes
        search, state, leaves = Search(), BEGIN, None

        def take(decided: list[str], closing: bool = False) -> None:
            nonlocal state
            for edits in decided:
                row, results = undecided.popleft()
                after = CLOSING[replay(edits, row, state)[0]] if closing and not undecided else ""
                state, turns = replay(edits + after, row, state)
                results.append({"fault": row["fault"], "edits": edits + after, "repaired": turns})

        for batch, rows_read, begins in _in_order(batches):
            results: list[dict] = []
            waiting.append((batch, rows_read, results))
            for row, first in zip(rows_read, begins):
                if first:
                    take(search.finish(leaves), leaves is None)
                    state, leaves = row["enters"] or BEGIN, row["leaves"]
                    search = Search(state)
                undecided.append((row, results))
                take(search.read(row["role"][:1], row["fault"]))
            while waiting and len(waiting[0][2]) == len(waiting[0][1]):
                yield finished(*waiting.popleft())
        take(search.finish(leaves), leaves is None)
        for left in waiting:
            yield finished(*left)

    def finished(batch: pa.RecordBatch, _: list[dict], results: list[dict]) -> pa.RecordBatch:
        done = pa.RecordBatch.from_pylist(results, schema=pa.schema([
            ("fault", pa.string()), ("edits", pa.string()),
            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))
        own = ["conv_id", "place", "turn", "role", "text"]
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in own], *done.columns], [*own, *done.schema.names])

    return rows.mapInArrow(run, "conv_id bigint, place bigint, turn bigint, role string, text string, fault string, "
                                "edits string, repaired array<struct<role string, text string>>")


def replay(edits: str, row: dict, state: int) -> tuple[int, list[dict]]:
    """The state after the edits of one row, and the turns that they leave."""
    turns = []
    for edit in edits:
        if edit == "K":
            state = KEPT[row["role"][:1], state]
            turns.append({"role": row["role"], "text": row["text"]})
        elif edit != "D":
            state = FOLLOWING[state]
            turns.append({"role": ROLES[state], "text": "" if edit == "I" else row["text"]})
    return state, turns


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def report(df: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text of each conversation of ``df``.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles don't follow each other. The digest covers the lines ``role:text``
    in order; it is fed row by row, so a long conversation is never held as a whole.
    """
    rows = repair(df).drop("text").repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
        found: list[dict] = []
        row: dict | None = None
        for batch in batches:
            for following in batch.to_pylist():
                if row is None or row["conv_id"] != following["conv_id"]:
                    if row:
                        found.append(total | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                    total = dict.fromkeys(schema.names, 0) | {"conv_id": following["conv_id"]}
                    digest, audit, lines, turn = hashlib.sha256(), [], 0, None
                else:
                    total["illegal"] += row["role"][:1] + following["role"][:1] not in ("su", "ua", "au")
                row = following
                if row["turn"] is not None:
                    total["gaps"] += max(0, row["turn"] - turn - 1) if turn is not None else 0
                    turn = row["turn"]
                if row["fault"]:
                    total[row["fault"]] += 1
                audit.append(row["edits"])
                total["cost"] += sum({"D": DELETE, "I": INSERT, "K": 0, "R": CHANGE}[e] for e in row["edits"])
                total["cost"] += CUT_OFF * (row["fault"] == "truncated" and "D" not in row["edits"])
                for said in row["repaired"]:
                    digest.update(f"{chr(10) if lines else ''}{said['role']}:{said['text']}".encode())
                    lines += 1
            yield pa.RecordBatch.from_pylist(found, schema=schema)
            found = []
        if row:
            found.append(total | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return rows.mapInArrow(run, REPORT)
