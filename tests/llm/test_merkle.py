"""Fingerprints of small made-up texts."""

import random

import numpy as np

from changestream.llm.merkle import changed_paragraphs, fingerprints, likeness, trees


def tree(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return trees(data, np.array([0, len(data)]))[0]


def made_up_text(seed):
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choice("aé bcd efg hi jklm").strip() + str(rng.randrange(99)) for _ in range(30))
    return "\n\n".join("\n".join(line() for _ in range(3)) for _ in range(4))


def test_roots_are_equal_for_equal_texts_only():
    text = made_up_text(1)
    texts = ["", " ", "\n", "\n\n", "a", "a ", "a b", "b a", text, text + "\n", text.replace("\n\n", "\n")]
    assert len({tree(t)[:16] for t in texts}) == len(texts)
    joined = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    assert trees(joined, offsets) == [tree(t) for t in texts]


def test_opposite_patterns_have_different_roots():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert tree(word)[:16] != tree(word.translate(str.maketrans("ab", "ba")))[:16]


def test_changes_are_located():
    text = made_up_text(2)
    lines = text.split("\n")
    edited = "\n".join(lines[:5] + [lines[5][:40] + "x" + lines[5][41:]] + lines[6:])
    assert changed_paragraphs(tree(text), tree(edited)) == [5]
    assert changed_paragraphs(tree(text), tree(text)) == []
    assert 0.85 < likeness(tree(text), tree(edited)) < 1
    assert likeness(tree(text), tree(made_up_text(3))) < 0.1
    assert 0.5 < likeness(tree(text), tree(text[: len(text) * 2 // 3] + made_up_text(3)[: len(text) // 3])) < 0.8


def test_short_and_monotonous_texts_are_compared_too():
    assert likeness(tree("one two three four"), tree("one two three five")) == 0.75
    assert 0.6 < likeness(tree("same " * 300), tree("same " * 200 + "other " * 100)) < 0.75


def test_columns_and_odd_rows(spark):
    rows = [(1, "a b", "a b", 7), (1, "a b", "a b", 7), (None, None, "x", None), (2, "", None, 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint int")
    got = fingerprints(frame, "text", ("other",))
    assert got.columns == ["doc_id", "fingerprint", "other_fingerprint", "near_other"]
    assert sorted((r.doc_id or 0, r.near_other) for r in got.collect()) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert fingerprints(frame.limit(0)).collect() == []
