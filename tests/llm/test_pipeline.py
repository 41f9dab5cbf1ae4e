"""The corpus pipeline on small documents made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("stone river light green walk seven under table".split()) + str(rng.randrange(500)) for _ in range(n))
    line, item = "This line stands in far too many of the documents", text(12)
    docs = {i: f"{text(40)}\n{line}" if i % 4 == 0 else text(60) for i in range(300)}
    docs |= {i: " ".join(w for w in text(8).split() for _ in range(8)) for i in range(300, 400)}
    docs |= {400: docs[1], 401: docs[2] + " " + item}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in docs.items()] + [(None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = frame
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == frame.columns
        seen.append({r.doc_id: r for r in kept.collect()})
    good, lines, unique, clean = seen
    assert len([i for i in good if i is not None and i < 300]) > 290
    assert len([i for i in good if i is not None and 300 <= i < 400]) < 10
    assert sum(line in r.text for r in lines.values()) == 1 and all(r.n_chars == len(r.text) for r in lines.values())
    assert set(lines) - set(unique) == {400}
    assert set(unique) - set(clean) == {401}
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mix.collect()} <= set(clean) - {None}
    assert mix.columns == [*frame.columns, "shard"]


CLASHING = ("n_lines", "n_dropped", "score", "fingerprint", "component_id", "n_hit", "items", "last", "line", "root", "copies", "size")


def saved_tables(spark, path, docs, items=()):
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_extra_columns_keep_their_values(spark, tmp_path):
    rows = [(i, f"one two {i} " * 5 + "\n" + "the same long line " * 3, "en", "s", 9) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.lit("as given").alias(c) for c in CLASHING])
    mix = corpus_pipeline.run(spark, saved_tables(spark, tmp_path, docs))
    assert mix.columns == [*docs.columns, "shard"]
    rows = mix.select(*CLASHING).collect()
    assert rows and {value for row in rows for value in row} == {"as given"}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, saved_tables(spark, tmp_path, docs, [(1, "a b"), (None, None)])).collect() == []
