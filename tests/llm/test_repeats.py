"""Repeated passages and spans against a direct search of small made-up texts."""

import random
from collections import Counter

import pytest

from changestream.llm.passage_dedup import drop_repeated_passages
from changestream.llm.span_dedup import drop_repeated_spans

DOCS = "doc_id long, text string, first int, runs string"


def made_up_texts(seed, alphabet, join):
    """Random texts that share passages, copies, prefixes and suffixes."""
    rng = random.Random(seed)
    draw = lambda n: [rng.choice(alphabet) for _ in range(n)]
    shared = [draw(rng.randint(5, 60)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [draw(rng.randint(0, 25)) if rng.random() < 0.6 else rng.choice(shared) for _ in range(rng.randint(0, 5))]
        text = [x for part in parts for x in part]
        if text and rng.random() < 0.3:
            text[rng.randrange(len(text))] = rng.choice(alphabet)
        texts.append(join.join(text))
    return texts + texts[:5] + ["", join.join(alphabet[:1] * 70), join.join(alphabet[:2] * 40), None]


def covered(n, starts, length):
    return {i for s in starts for i in range(s, min(n, s + length))}


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_direct_search(spark, seed):
    texts = made_up_texts(seed, ["a", "b", "é", "c\n"], "")
    rows = [(i * 3, t, 0, "x") for i, t in enumerate(texts)]
    length = 12
    data = {i: (t or "").encode() for i, t, _, _ in rows}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, DOCS), length).collect()}
    assert len(got) == len(rows)
    for i, d in data.items():
        gone = covered(len(d), [p for p in range(len(d) - length + 1) if seen[d[p : p + length]] > 1], length)
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(d) if p not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), len(gone))
        assert got[i].n_spans == sum(p - 1 not in gone for p in gone)


@pytest.mark.parametrize("seed", [1, 2])
def test_spans_match_a_direct_search(spark, seed):
    texts = made_up_texts(seed, ["a", "b", "ça", "dd"], " ")
    rows = [(i * 3, t, 0, "x") for i, t in enumerate(texts)]
    length = 8
    seen, expected = set(), {}
    for i, t, _, _ in rows:
        words, starts = (t or "").split(), []
        for p in range(len(words) - length + 1):
            window = tuple(words[p : p + length])
            if window in seen:
                starts.append(p)
            seen.add(window)
        gone = covered(len(words), starts, length)
        expected[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    got = drop_repeated_spans(spark.createDataFrame(rows, DOCS), length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


@pytest.mark.parametrize("drop", [drop_repeated_passages, drop_repeated_spans])
def test_odd_rows(spark, drop):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text, 0, "x"), (1, text, 0, "x"), (None, text, 0, None), (None, None, None, None), (2, "", 0, "x")]
    got = drop(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.n_removed for r in got) == [0] * 5
    assert drop(spark.createDataFrame([], DOCS)).collect() == []


def test_patterns_do_not_make_spans_alike(spark):
    # a word and its opposite (the Thue-Morse sequence), which simple hashes confuse
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    rows = [(1, " ".join([word] * 20), 0, "x"), (2, " ".join([word.translate(str.maketrans("ab", "ba"))] * 20), 0, "x")]
    assert [r.n_removed for r in drop_repeated_spans(spark.createDataFrame(rows, DOCS)).collect()] == [0, 0]
