"""Repairs of conversations made up for the tests, against all possible edits."""

import hashlib
import itertools
import random
import re

import pytest

from changestream.llm.conversations import cheapest_edits, repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def judge(rows):
    """Faults of the rows (role, text) of a conversation."""
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def every_repair(rows, faults):
    """(cost, audit, repaired rows) of all edits with up to two turns inserted in each gap."""
    def follow(i, out, cost, audit, inserted):
        initials = "".join(r[:1] for r, _ in out)
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            yield cost, audit, out
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from follow(i, [*out, (role, "")], cost + 2, audit + "I", inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            yield from follow(i + 1, out, cost + 3, audit + "D", 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                yield from follow(i + 1, [*out, (role, text)], cost + extra, audit + "K", 0)
                for new in ("user", "assistant"):
                    yield from follow(i + 1, [*out, (new, text)], cost + 2 + extra, audit + "R", 0)

    return follow(0, [], 0, "", 0)


def sha(out):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repairs_equal_the_best_of_all(spark):
    rng = random.Random(5)
    talks = {}
    for c in range(60):
        rows = [(t // 2 * 2, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Hi.", "so", "", " \n", "é?", "b. "])) for t in range(rng.randrange(1, 5))]
        talks[c] = sorted(rows)
    frame = spark.createDataFrame([(c, t, r, x, 1) for c, rows in talks.items() for t, r, x in rows], "conv_id long, turn long, role string, text string, key int")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert len(got) == len(talks)
    for c, rows in talks.items():
        turns, rows = [t for t, _, _ in rows], [r[1:] for r in rows]
        faults = judge(rows)
        cost, audit, out = min(every_repair(rows, faults), key=lambda x: x[:2])
        pairs = [a[0][0] + b[0][0] for a, b in itertools.pairwise(rows)]
        want = (
            c, max(turns) - min(turns) + 1 - len(set(turns)), *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha(out),
        )
        assert tuple(got[c]) == want, rows


def quick_best(turns):
    """The least cost and letters by keeping the best whole text for every state."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    best = {0: (0, "")}

    def insert(best):
        for _ in range(2):
            for s, (cost, audit) in list(best.items()):
                t = 3 if s == 2 else 2
                best[t] = min(best.get(t, (1 << 30, "")), (cost + 2, audit + "I"))
        return best

    for turn in turns:
        new = {}
        for s, (cost, audit) in insert(best).items():
            ways = [(s, 3, "D")]
            if turn.isalpha():
                ways.append((3 if s == 2 else 2, 2 + turn.isupper(), "R"))
                if s in after.get(turn.lower(), {}):
                    ways.append((after[turn.lower()][s], turn.isupper() + 0, "K"))
            for t, more, letter in ways:
                new[t] = min(new.get(t, (1 << 30, "")), (cost + more, audit + letter))
        best = new
    return min(v for s, v in insert(best).items() if s in (0, 3))


@pytest.mark.parametrize("seed", range(4))
def test_longer_conversations(seed):
    rng = random.Random(seed)
    for _ in range(200):
        turns = "".join(rng.choice("uuaasoUA04") for _ in range(rng.randrange(1, 40)))
        assert cheapest_edits(turns)[::-1] == quick_best(turns), turns


def test_a_very_long_conversation():
    turns = "ua" * 50_000
    assert cheapest_edits(turns) == ("K" * 100_000, 0)


def test_odd_rows(spark):
    ddl = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (7, None, "user", "A."), (7, None, "user", "A."), (7, 3, None, "x")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, ddl)).collect()}
    assert (got[None].audit, got[None].blank, got[None].gaps) == ("DKI", 1, 0)
    assert (got[7].audit, got[7].duplicate, got[7].truncated, got[7].illegal, got[7].gaps) == ("KDR", 1, 1, 2, 0)
    assert repair_conversations(spark.createDataFrame([], ddl)).collect() == []
