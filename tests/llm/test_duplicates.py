"""Contamination, repeated lines and near duplicates against direct searches of
small made-up texts."""

import random
import re
from collections import defaultdict

import pytest
import xxhash

from changestream.operators.graph import connected_components
from changestream.llm.decontamination import contamination
from changestream.llm.line_dedup import drop_repeated_lines
from changestream.llm.simhash import close_fingerprints, near_duplicates, simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def found_items(words, items):
    """Hit word positions and the items whose passages occur in ``words``."""
    hit, ids = set(), set()
    for item_id, text in items:
        own = WORD.findall(ascii_lower(text))
        n = min(10, len(own))
        passages = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for p in range(len(words) - n + 1) if passages else ():
            if tuple(words[p : p + n]) in passages:
                hit.update(range(p, p + n))
                ids.add(item_id)
    return hit, ids


def test_contamination_matches_a_direct_search(spark):
    rng = random.Random(3)
    draw = lambda n: [rng.choice(["Alpha", "béta", "g4", "delta", "É", "zeta"]) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([4, 7, 9, 10, 11, 25])))) for i in range(30)]
    items += [(30, "solo7"), (31, ""), (32, None), (33, items[0][1]), (33, items[0][1])]
    docs = []
    for i in range(60):
        parts = [draw(rng.randint(0, 15)) if rng.random() < 0.6 else rng.choice(items[:31])[1].split() for _ in range(4)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w for p in parts for w in p)))
    docs += [(60, None), (61, ""), (62, "-- SOLO7 --"), (63, docs[0][1])]
    got = contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        words = WORD.findall(ascii_lower(texts[r.doc_id]))
        hit, ids = found_items(words, items)
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(words), len(hit), ids)
    assert sum(r.n_hit > 0 for r in got) > 10


def test_contamination_of_odd_rows(spark):
    ids = "doc_id long, text string, items int"
    words = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, None, None), (1, words, 1), (1, words, 1), (None, words, 1)], ids)
    items = spark.createDataFrame([(None, words), (5, None)], "item_id long, text string")
    assert sorted(r.n_hit for r in contamination(docs, items).collect()) == [0, 0, 12, 12]
    assert {r.n_hit for r in contamination(docs, items.limit(0)).collect()} == {0}
    assert contamination(docs.limit(0), items).collect() == []


def test_opposite_patterns_are_no_contamination(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    docs = spark.createDataFrame([(1, word), (2, word.translate(str.maketrans("ab", "ba")))], "doc_id long, text string")
    items = spark.createDataFrame([(1, word)], "item_id long, text string")
    assert {r.doc_id: r.n_hit for r in contamination(docs, items).collect()} == {1: 1, 2: 0}


def test_lines_match_a_direct_search(spark):
    rng = random.Random(5)
    pool = ["Common Line %d é" % i for i in range(12)] + ["short", "", " \t"]
    docs = []
    for i in range(50):
        lines = [rng.choice(["  %s", "%s\r", "%s"]) % rng.choice(pool) for _ in range(rng.randint(0, 6))]
        docs.append((i * 2 - 20, "\n".join(line.upper() if rng.random() < 0.2 and "é" not in line else line for line in lines)))
    docs += [(200, None), (201, "\n\n")]
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 10, 5).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or r.doc_id == max(holders[key(x)])]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_of_odd_rows(spark):
    rows = [(1, "x" * 50, 1)] * 6 + [(None, "x" * 50, None), (0, "x" * 50, 2), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_dropped) for r in got.collect()) == [(-1, 0), (-1, 0), (0, 1)] + [(1, 0)] * 6
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_rows_of_one_id_lose_their_own_lines(spark):
    line = lambda n: f"line {n} " * 8
    rows = [(i, line(0)) for i in range(9, 14)] + [(1, f"a\n{line(0)}"), (1, f"{line(0)}\nb\n{line(0)}"), (1, line(1))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").collect()
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in got) == [("a", 2, 1), ("b", 3, 2), (line(1), 1, 0)]


def test_time_follows_the_number_of_lines(spark):
    rows = [(i, "\n".join(f"a line that many documents hold, number {n}" for n in range(40_000))) for i in range(5)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_dropped for r in got) == [0] + [40_000] * 4


def slow_simhash(text):
    words = ascii_lower(text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_direct_search(spark):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choice(["Red", "blue", "grün", "x"]) for _ in range(rng.randint(0, 5)))) for i in range(150)]
    long = [f"word{i}" for i in range(400)]
    docs += [(200 + i, " \n".join(long[:i] + ["new"] + long[i + 1 :])) for i in range(0, 400, 10)] + [(900, None)]
    prints = {i: slow_simhash(t) for i, t in docs}
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, smallest[i] = changed or least < smallest[i], min(least, smallest[i])
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], smallest[i]) for i in prints}
    assert len(set(smallest.values())) < len(docs) - 30


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (4, "a b c", 1), (4, "a b c", 1)], "doc_id long, text string, root int")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [4, 4, 4]
    assert near_duplicates(docs.limit(0)).collect() == []
    assert simhash(b" \n", 3) == 0


@pytest.mark.parametrize("nodes", [2, 60])
def test_components_of_a_long_chain(spark, nodes):
    links = [(i, i + 1) for i in range(nodes - 1)] + [(100, 101), (100, 102), (7000, 7000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(1, nodes)} | {101: 100, 102: 100}


def test_lists_of_fingerprints_are_never_broadcast(spark, capsys):
    close_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
