"""Removal of lines that many documents repeat.

The lines seen so far are kept as sorted runs of line hashes in levels.  Each
batch of documents adds one run, without the lines already known to repeat
often enough; when a level has collected several runs, they are merged into
one run of the next level.  Runs hold a count and the largest document for
each line, never the line's documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"
LINE = ["line", "check"]


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _hashes(min_chars: int) -> Column:
    """Two independent hashes of each line without outer white space and with
    A-Z lower-cased; null for lines of fewer than ``min_chars`` characters."""
    stripped = F.transform(_lines(), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    keys = F.transform(stripped, lambda key: F.when(F.length(key) >= min_chars, F.translate(key, UPPER, LOWER)))
    return F.transform(
        keys,
        lambda key: F.when(
            key.isNotNull(), F.struct(F.xxhash64(key).alias("line"), F.xxhash64(F.lit(1), key).alias("check"))
        ),
    )


def _different(lines: str) -> Column:
    """The different hashes of a list, found by sorting: comparing each with each
    would take long for documents of very many lines."""
    ordered = F.array(F.sort_array(F.array_compact(lines)))
    return F.transform(ordered, lambda keys: F.filter(keys, lambda key, i: (i == 0) | (key != keys[F.greatest(i - 1, F.lit(0))])))[0]


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy(LINE).agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("last"))


def _stored(run: DataFrame) -> DataFrame:
    return saved(run.sortWithinPartitions(LINE), "line_runs")


def frequent_lines(batches: list[DataFrame], min_docs: int, fan_in: int = 3) -> DataFrame:
    """The lines of at least ``min_docs`` documents, with ``last``, the
    largest of these documents.

    ``batches`` hold doc_id and the hashes of the document's different lines;
    every document of a batch is larger than those of the next."""
    levels: list[list[DataFrame]] = [[]]
    for batch in batches:
        run = batch.groupBy(LINE).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last"))
        for known in (run for level in levels for run in level):
            run = run.join(known.where(F.col("n_docs") >= min_docs), LINE, "left_anti")
        levels[0].append(_stored(run))
        for depth, level in enumerate(levels):
            if len(level) == fan_in:
                if depth + 1 == len(levels):
                    levels.append([])
                levels[depth + 1].append(_stored(_merged(level)))
                level.clear()
    return _stored(_merged([run for level in levels for run in level]).where(F.col("n_docs") >= min_docs))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, n_batches: int = 4, counts: bool = True
) -> DataFrame:
    """``docs`` without the lines of ``min_chars`` or more characters that at
    least ``min_docs`` documents hold, except in the largest such doc_id.

    Lines are compared without outer white space and with A-Z lower-cased.
    Keeps all columns, with the remaining lines as ``text`` (a null text is
    one empty line), and with ``counts`` adds n_lines (before) and n_dropped,
    which replace columns of these names.  Each row counts as a document; one
    without an id counts too but loses nothing."""
    # rows may share a doc_id, so a document is told by its text too
    document = ["doc_id", "__text"]
    docs = docs.withColumn("__text", F.xxhash64("text"))
    held = saved(
        docs.select(*document, _hashes(min_chars).alias("lines")).where(F.size(F.array_compact("lines")) > 0), "lines"
    )
    bounds = held.agg(F.percentile_approx("doc_id", [i / n_batches for i in range(1, n_batches)])).first()[0] or []
    number = sum([F.coalesce(F.col("doc_id") <= b, F.lit(True)).cast("int") for b in sorted(set(bounds))], F.lit(0))
    different = held.select("doc_id", F.explode(_different("lines")).alias("at")).select("doc_id", "at.*")
    frequent = frequent_lines([different.where(number == i) for i in range(len(set(bounds)) + 1)], min_docs)
    dropped = (
        held.select(*document, F.posexplode("lines").alias("place", "at")).select(*document, "place", "at.*")
        .join(frequent, LINE)
        .where(F.col("doc_id") < F.col("last"))
        .groupBy(document)
        .agg(F.collect_set("place").alias("__dropped"))
    )
    # the lines are split once for each text, whatever their number
    kept = F.transform(F.array(_lines()), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__dropped"), lambda place: lines[place]), "\n"
    ))[0]
    n_dropped = F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long")
    added = {"n_lines": F.size(_lines()).cast("long"), "n_dropped": n_dropped} if counts else {}
    docs = docs.drop(*added)
    text = F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)
    return (
        docs.join(dropped, document, "left")
        .withColumns(added | {"text": text})
        .select(*[c for c in docs.columns if c != "__text"], *added)
    )
