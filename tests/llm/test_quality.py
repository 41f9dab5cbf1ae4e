"""The quality classifier on texts made up for the tests."""

import random

from changestream.llm.quality import scored, train

DOCS = "doc_id long, text string, score string"


def made_up_text(rng, good):
    words = [rng.choice("stone river light green walk seven under table".split()) for _ in range(rng.randint(20, 60))]
    if not good:
        words = [w for w in words[:12] for _ in range(4)] if rng.random() < 0.5 else [w + "###" for w in words]
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    good = {i: rng.random() < 0.7 for i in range(600)}
    rows = [(i, made_up_text(rng, g), None) for i, g in good.items()] + [(None, None, None), (700, "", "x"), (700, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = [(i, int(g)) for i, g in good.items() if i % 2] + [(2, None), (None, 1), (9999, 1)]
    got = scored(docs, train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [(r.score >= 0.5) == good[r.doc_id] for r in got if r.doc_id in good and r.doc_id % 2 == 0]
    assert sum(held_out) / len(held_out) > 0.95


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in scored(docs, train(docs, none)).collect()] == [0.5]
    assert scored(docs.limit(0), train(docs.limit(0), none)).collect() == []
