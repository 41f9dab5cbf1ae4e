"""Repair of damaged conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns are kept, given another role or deleted,
and empty turns are inserted.  The cheapest edits are found by Hirschberg's method:
the costs of reaching each of four states from the start and those of going on from
it to the end meet in the middle of the conversation; each half is then solved in
the same way, between known states.  So memory beyond the conversation itself stays
small, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered, saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# States: nothing yet, after the system's, a user's and an assistant's turn.
STATES = range(4)
# The state after a turn of the role that can always follow, user or assistant.
NEXT = (2, 2, 3, 2)
# Where a system, user or assistant turn may follow, and the state after it.
AFTER_ROLE = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
# The cost of the turns to insert at the end.
CLOSING = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NEVER = 1 << 30

# A turn is a letter: s, u, a or o (any other role) if it is whole, in capitals if
# it is truncated; blank and repeated turns are a digit from 0 or from 4 on.
ROLES = "suao"
BLANK, REPEATED = "0123", "4567"


@lru_cache(maxsize=None)
def _step(turn: str, state: int) -> dict[int, tuple[int, str]]:
    """For each state after ``turn``: the least cost and, of the edits with that
    cost, the least letters.  Turns are inserted before, never after."""
    found: dict[int, tuple[int, str]] = {}
    for inserted in range(3):
        spent, letters = inserted * COSTS[INSERT], INSERT * inserted
        ways = [(DELETE, state, 0)]
        if turn.isalpha():
            extra = TRUNCATED_COST if turn.isupper() else 0
            ways.append((REROLE, NEXT[state], extra))
            if state in AFTER_ROLE[turn.lower()]:
                ways.append((KEEP, AFTER_ROLE[turn.lower()][state], extra))
        for edit, after, extra in ways:
            found[after] = min(found.get(after, (NEVER, "")), (spent + COSTS[edit] + extra, letters + edit))
        state = NEXT[state]
    return found


# The costs and ranks below only depend on differences between states, which are
# few, so nearly every step is looked up.
@lru_cache(maxsize=1 << 16)
def _forward(known: tuple, turn: str) -> tuple:
    """Cost and rank of every state after ``turn``.  The rank orders the states by
    their best edits so far; none of these begins with another."""
    best = {}
    for state, (cost, rank) in enumerate(known):
        if cost < NEVER:
            for after, (more, letters) in _step(turn, state).items():
                best[after] = min(best.get(after, (NEVER,)), (cost + more, rank, letters))
    least = min(b[0] for b in best.values())
    order = sorted(best, key=lambda s: best[s][1:])
    return tuple((best[s][0] - least, order.index(s)) if s in best else (NEVER, 0) for s in STATES)


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple, turn: str) -> tuple:
    """The cost from every state before ``turn`` to the end."""
    before = [min(more + costs[after] for after, (more, _) in _step(turn, state).items()) for state in STATES]
    least = min(before)
    return tuple(min(c - least, NEVER) for c in before)


def _solve(turns: str, begin: int, end: int, state: int, costs: tuple, edits: list[str]) -> int:
    """Appends the edits of ``turns[begin:end]`` and returns the state after them."""
    if end - begin == 1:
        after = _step(turns[begin], state)
        best = min(after, key=lambda s: (after[s][0] + costs[s], after[s][1]))
        edits.append(after[best][1])
        return best
    middle = (begin + end) // 2
    reached = tuple((0 if s == state else NEVER, 0) for s in STATES)
    for i in range(begin, middle):
        reached = _forward(reached, turns[i])
    left = costs
    for i in range(end - 1, middle - 1, -1):
        left = _backward(left, turns[i])
    crossing = min(STATES, key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    _solve(turns, begin, middle, state, tuple(0 if s == crossing else NEVER for s in STATES), edits)
    return _solve(turns, middle, end, crossing, costs, edits)


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The cheapest edits, in order, and their cost.  Of equally cheap ones, the
    least in ASCII order."""
    if not turns:
        return "", 0
    edits: list[str] = []
    state = _solve(turns, 0, len(turns), 0, CLOSING, edits)
    audit = "".join(edits) + INSERT * (CLOSING[state] // COSTS[INSERT])
    kept = (turn for turn, edit in zip(turns, audit.replace(INSERT, ""), strict=True) if edit != DELETE)
    return audit, sum(COSTS[e] for e in audit) + TRUNCATED_COST * sum(turn.isupper() for turn in kept)


_short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


class _Repaired:
    """The digest of a repaired conversation, taken turn by turn."""

    def __init__(self, audit: str):
        self._audit, self._at, self._state, self._sha, self._any = audit, 0, 0, hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self._sha.update(f"{chr(10) * self._any}{role}:{text}".encode())
        self._any = True

    def _new_role(self) -> str:
        self._state = NEXT[self._state]
        return "user" if self._state == 2 else "assistant"

    def _insert(self) -> None:
        while self._audit[self._at : self._at + 1] == INSERT:
            self._write(self._new_role(), "")
            self._at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self._audit[self._at]
        self._at += 1
        if edit == KEEP:
            self._state = AFTER_ROLE[role[0]][self._state]
            self._write(role, text)
        elif edit == REROLE:
            self._write(self._new_role(), text)

    def digest(self) -> str:
        self._insert()
        return self._sha.hexdigest()


COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"
REPAIRED = f"conv_id long, {COUNTS}, cost long, audit string, repaired_sha256 string"
_LEGAL = ("su", "ua", "au")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain = str.maketrans(BLANK + REPEATED + ROLES.upper(), ROLES * 3)
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            audit, cost = (_short_edits if len(turns) <= SHORT else cheapest_edits)(turns)
            roles = turns.translate(plain)
            legal = sum(roles.count(pair) for pair in _LEGAL)
            counts = [sum(map(turns.count, kind)) for kind in (BLANK, REPEATED, ROLES.upper())]
            rows.append((*counts, len(turns) - 1 - legal, cost, audit))
        if not rows:
            continue
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], ["conv_id", "gaps", *names])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits come first, then its turns in order."""
    names = [x.split()[0] for x in REPAIRED.split(", ")]
    current = None
    for batch in batches:
        done = []
        for role, text, found in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "found")), strict=True):
            if found is None:
                repaired.add(role, text)
                continue
            if current:
                done.append((*current.values(), repaired.digest()))
            current, repaired = found, _Repaired(found["audit"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names).cast(_RESULT)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current.values(), repaired.digest())], names).cast(_RESULT)


_RESULT = pa.schema([(x.split()[0], pa.int64() if "long" in x else pa.string()) for x in REPAIRED.split(", ")])
#: Conversations of at most so many turns are often damaged alike; their edits are kept.
SHORT = 32
#: Turns joined to one text at first, so that a long conversation meets in few rows.
STRETCH = 4096


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role,
    text), taken in the order of turn (null first), then role and text.

    Returns conv_id; ``gaps``, the numbers missing between its first and last turn;
    how many turns are ``blank``, ``duplicate`` (role and text stood before) or else
    ``truncated`` (no end of sentence); ``illegal``, neighbours whose roles can't
    follow each other; the ``cost`` and the ``audit`` of edits: K (keep), R (give the
    role user or assistant), D (delete) and I (insert an empty turn); and the SHA-256
    of the repaired ``role:text`` lines.

    A null role or text is empty, and null ids are one conversation.  A digest is
    taken in one pass, so the texts of a conversation go through one task, but are
    never held together; all else is spread over many tasks."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    seen = numbered(
        rows.withColumns({"kind": role, "last": last, "key": key}), ["conv_id", "turn", "role", "text"],
        keep=["conv_id", "turn", "kind", "last", "key"],
    )
    repeated = saved(seen.groupBy("conv_id", "key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_turns")
    joined = seen.alias("s").join(
        repeated.alias("r"), F.col("s.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("s.key") == F.col("r.key")), "left"
    ).select("s.*", "first")
    letter = (
        F.when(F.col("last") == "", F.translate("kind", ROLES, BLANK))
        .when(F.col("place") > F.col("first"), F.translate("kind", ROLES, REPEATED))
        .when(~F.col("last").isin(".", "!", "?"), F.upper("kind"))
        .otherwise(F.col("kind"))
    )
    in_order = lambda c: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", c))), lambda x: x[c]), "")
    stretches = joined.withColumn("letter", letter).groupBy("conv_id", F.expr(f"place div {STRETCH}").alias("place")).agg(in_order("letter").alias("turns"))
    whole = stretches.groupBy("conv_id").agg(in_order("turns").alias("turns"))
    span = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    gaps = seen.select("conv_id", "turn").distinct().groupBy("conv_id").agg(span.alias("gaps"))
    found = whole.alias("w").join(gaps.alias("g"), F.col("w.conv_id").eqNullSafe(F.col("g.conv_id"))).select("w.*", "gaps")
    judged = saved(found.mapInArrow(_judge, f"conv_id long, {COUNTS}, cost long, audit string"), "conversation_edits")
    both = judged.select("conv_id", F.struct(*judged.columns).alias("found")).unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("found").isNull(), "turn", "role", "text")
    return ordered.select("role", "text", "found").mapInArrow(_digest, REPAIRED)
