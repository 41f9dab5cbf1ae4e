"""Mixes of small made-up corpora: targets, words taken, shards."""

from collections import Counter, defaultdict

import pytest

from changestream.llm.mixing import deal_blocks, mixed, mixing_plan

DOCS = "doc_id long, text string, source string, shard int"


def shared_out(sizes, weights, volume, most):
    """Targets by sharing again and again what is above a source's limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    limit = {s: most * sizes[s] for s in order}
    full = set()
    while True:
        left = volume * sum(sizes.values()) - sum(limit[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: limit[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > limit[s] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"b": 300, "a": 50, None: 90, "É": 10, "c": 0}, {"a": 7}, {None: 100, "z": 100}])
def test_sources_reach_their_targets(spark, sizes):
    rows, n = [], 0
    for source, words in sizes.items():
        for i in range(0, words, 5):
            rows.append((n := n + 1, " w\t" * min(5, words - i), source, 1))
        rows.append((n := n + 1, None, source, 1))
    plan = mixing_plan(spark.createDataFrame(rows, DOCS), block_docs=20, n_shards=5).collect()
    assert len(plan) == len(rows)
    target = shared_out(sizes, (3, 1, 2), 1.5, 2)
    sources = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in plan:
        source = sources[r.doc_id]
        assert (r.source_size, len(r.shards)) == (sizes[source], r.copies) and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target[source])
        taken[source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 2.5 for s in sizes)


def test_every_shard_gets_its_number_of_blocks(spark):
    blocks = [(s, b, 1) for s, n in (("a", 40), ("b", 13), (None, 7)) for b in range(n)]
    got = deal_blocks(spark.createDataFrame(blocks, "source string, block long, copy int"), 6, 1).collect()
    assert sorted((r.source or "", r.block) for r in got) == sorted((s or "", b) for s, b, _ in blocks)
    assert Counter(r.shard for r in got) == {i: 10 for i in range(6)}
    assert len({r.shard for r in got if r.source == "b"}) > 2


def test_every_shard_holds_its_share_of_every_source(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'one two three' text", "concat('s', id % 5) source", "1 shard")
    plan = mixing_plan(docs).collect()
    copies, got = Counter(), Counter()
    for r in plan:
        copies[r.doc_id % 5] += r.copies
        got.update((r.doc_id % 5, shard) for shard in r.shards)
    assert all(0.4 < got[source, shard] / (copies[source] / 16) < 1.8 for source in range(5) for shard in range(16))


def test_mix_holds_each_copy_and_repeats_itself(spark):
    rows = [(i, f"one two {i}", "ab"[i % 3 == 0], 9) for i in range(300)] + [(None, "x", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    first, again = ([(r.doc_id, r.shard) for r in mixed(docs, block_docs=30).collect()] for _ in range(2))
    assert first == again
    plan = {r.doc_id: sorted(r.shards) for r in mixing_plan(docs, block_docs=30).collect() if r.copies and r.doc_id is not None}
    got = defaultdict(list)
    for doc_id, shard in first:
        got[doc_id].append(shard)
    assert {k: sorted(v) for k, v in got.items()} == plan
    assert mixed(docs.limit(0)).collect() == []
