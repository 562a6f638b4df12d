"""Conversation repair against a search over all edits; the turns are made up for the test."""

import hashlib
import itertools
import random
import re

from filingframe.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE = " \t\n\v\f\r"


def brute(rows, collapse=False):
    """Faults, cost, edits and text of one conversation, by growing all edits up to a bound.

    ``collapse`` keeps only the best path for each last role, which long conversations need.
    """
    rows = sorted(((t, r or " ", " " if x is None else x) for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    paths = {("", ""): (0, ())}  # initials so far and edits: cost and lines
    grammar = re.compile("(s?(ua)*u?)?")

    def grown(found):
        """All paths with up to two inserts more."""
        for _ in range(2):
            for (initials, edits), (cost, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    if grammar.fullmatch(initials + role[0]):
                        found.setdefault((initials + role[0], edits + "I"), (cost + 2, (*lines, f"{role}:")))
        return found

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for (initials, edits), (cost, lines) in grown(paths).items():
            after[initials, edits + "D"] = (cost + 3, lines)
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                for new, edit, more in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if grammar.fullmatch(initials + new[0]):
                        after[initials + new[0], edits + edit] = (cost + more, (*lines, f"{new}:{text}"))
        least = min(cost for cost, _ in after.values())
        paths = {k: v for k, v in after.items() if v[0] <= least + 9}
        if collapse:
            best = {k[0][-1:].replace("a", "ua"): k for k in sorted(paths, key=lambda k: (paths[k][0], k[1]), reverse=True)}
            paths = {(last, edits): paths[initials, edits] for last, (initials, edits) in best.items()}
    done = [(cost, edits, lines) for (initials, edits), (cost, lines) in grown(paths).items()
            if re.fullmatch("(s?(ua)+)?", initials)]
    cost, edits, lines = min(done)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations_, longest):
    random.seed(seed)
    rows = []
    for conv in range(conversations_):
        for turn in range(random.randint(1, longest)):
            role = random.choice(["user", "assistant"]) if random.random() < 0.3 else ("user", "assistant")[turn % 2]
            if random.random() < 0.1:
                role = random.choice(["system", "tool", None])
            row = (conv, turn if random.random() < 0.95 else None, role, random.choice(["Yes.", "no", f"{turn} ok!", f"é{turn}?", "", "  ", None]))
            rows += [row] * random.choice([0, 1, 1, 1, 1, 1, 1, 2])
    return rows


def found(df):
    return {r[0]: tuple(r)[1:] for r in conversations.report(df).collect()}


def wanted(rows, collapse=False):
    return {conv: brute(list(own), collapse) for conv, own in itertools.groupby(rows, key=lambda r: r[0])}


def test_repair_equals_a_search_over_all_edits(spark):
    rows = made_up(1, 150, 7)
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(df) == wanted(rows)
    assert found(df.limit(0)) == {}


def test_long_conversations_are_repaired_in_parts(spark):
    # one conversation has most rows, so several tasks share it
    rows = [r for r in made_up(2, 3, 60) if r[0] < 2] + [(9, *r[1:]) for r in made_up(3, 1, 900)]
    rows = [r for r in rows if r[1] is not None]
    whole = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = found(spark.createDataFrame(rows, SCHEMA))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", whole)
    assert got == wanted(rows, collapse=True)


def test_undecided_edits_stay_few():
    search, left = conversations.Search(), 0
    for i in range(5000):
        left += 1 - len(search.read("ua"[i % 2], "truncated" if i % 7 == 0 else ""))
        assert left <= 64
    assert len(search.finish(None)) == left
