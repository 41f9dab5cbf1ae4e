"""The manifest of small made-up datasets against a plain computation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changestream.llm import manifest

DDL = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(leaves):
    """The root, and for every leaf its siblings on the way up."""
    proofs, members, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(row) > 1:
        above, groups = [], []
        for i in range(0, len(row), 3):
            run = row[i : i + 3]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    proofs[leaf] += run[:j] + run[j + 1 :]
            above.append(sha(*run))
            groups.append(sum(members[i : i + 3], []))
        row, members = above, groups
    return row[0], proofs


def plain_manifest(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(by_source[s], key=lambda r: r[0])) for s in order}
    built = {s: plain_tree([row_digest(r) for r in trees[s]]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    return {
        r[0]: (row_digest(r), built[s][0], root, sha(*built[s][1][i], *above[n]))
        for n, s in enumerate(order) for i, r in enumerate(trees[s])
    }


def made_up_rows(n):
    sources = [None, "é", "z", "", "big"]
    return [(i * 7 - 3, sources[min(i % 11, 4)], None if i % 5 else "en", i, None if i % 13 == 0 else f"a\n{i} ü", "clash") for i in range(n)]


@pytest.mark.parametrize("height", [1, 2, 5])
def test_addresses_fill_the_layout(height):
    places = [a for row in manifest.addresses(height) for a in row]
    assert sorted(places) == list(range(manifest.tree_size(height)))
    assert places[0] == 0


@pytest.mark.parametrize("n", [1, 2, 700])
def test_manifest_equals_plain_trees(spark, n, monkeypatch):
    rows = made_up_rows(n)
    docs = spark.createDataFrame(rows, DDL)
    built = manifest.build_manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lit("other")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify(built, changed).collect()}
    want = plain_manifest(rows)
    assert {k: tuple(r)[1:5] for k, r in got.items()} == want
    assert {k for k, r in got.items() if r.verified} == {r[0] for r in rows if r[0] % 2}


def test_odd_rows(spark):
    rows = [(1, "a", None, 1, "x", ""), (1, "a", None, 1, "x", ""), (None, None, None, None, None, None), (2, "a", "en", 0, "", "")]
    docs = spark.createDataFrame(rows, DDL)
    built = manifest.build_manifest(docs)
    assert sorted((r.doc_id, r.verified) for r in manifest.verify(built, docs).collect()) == [(1, True), (1, True), (2, True)]
    stranger = spark.createDataFrame([(9, "a", None, 1, "x", "")], DDL)
    assert manifest.verify(built, stranger).count() == 0
    assert manifest.verify(manifest.build_manifest(docs.limit(0)), docs).count() == 0
