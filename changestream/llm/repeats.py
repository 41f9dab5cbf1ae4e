"""Finding every window of a corpus that occurs more than once.

A window is ``length`` consecutive items (bytes or words) of one document.
Comparing all windows would move several bytes for every item of the corpus.
Instead, neighbouring windows that share their smallest short gram (their
anchor) travel as one path.  Equal windows have equal anchors, so

- a path whose anchor occurs nowhere else has no repeated window;
- paths with equal content repeat in full;
- where one anchor has several different paths, one path of each content is
  cut into shorter paths and these are compared again, down to single windows.

Only counts and smallest positions are kept for a group of equal paths, so a
passage shared by a large part of the corpus never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE_SPACE, SpanHashes, byte_class, text_blocks, window_minima, window_rows, word_spans
from .tables import saved

IN_WORD = byte_class(WHITE_SPACE, inside=False)
PATHS = "key long, path long, doc_id long, block int, first int, windows int"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    ``gram`` is the anchor's length, at most ``length``.  ``widths`` are the
    numbers of neighbouring windows compared together after the first
    comparison, falling to 1.  With ``later_only`` the first of all equal
    windows (smallest document, then position) is not a repeat."""

    length: int
    gram: int
    widths: tuple[int, ...]
    words: bool
    later_only: bool

    def items(self, data: np.ndarray, offsets: np.ndarray):
        """Item values, each row's offsets into them, item start and end bytes."""
        if self.words:
            starts, ends, rows = word_spans(data, offsets, IN_WORD)
            return SpanHashes(data).of(starts, ends), rows, starts, ends
        every = np.arange(len(data) + 1)
        return data, offsets, every[:-1], every[1:]


def _batch(schema: str, columns: list[np.ndarray]) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": np.int64, "int": np.int32}
    arrays = [
        pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(kinds[x.split()[1]]))
        for x, c in zip(schema.split(", "), columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names)


def _whole_paths(kind: Windows) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            items, rows, _, _ = kind.items(data, offsets)
            hashes = SpanHashes(items)
            first, row = window_rows(rows, kind.length)
            if not len(first):
                continue
            grams = hashes.grams(kind.gram)
            anchor = window_minima(grams, kind.length - kind.gram + 1)[first]
            change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(row) != 0)) + 1
            begin = np.concatenate([[0], change])
            last = np.append(change, len(first)) - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            position = first[begin] - rows[row[begin]]
            yield _batch(PATHS, [
                grams[anchor[begin]], hashes.of(first[begin], first[last] + kind.length),
                ids[row[begin]], position, position, last - begin + 1,
            ])

    return cut


def _shorter_paths(kind: Windows, width: int) -> Callable:
    """Cuts each row's run of windows into paths of ``width``, counted from
    the anchor so that equal windows of different rows fall into like paths.

    A path's key is the text that all ``width`` windows share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            items, rows, _, _ = kind.items(data, offsets)
            hashes = SpanHashes(items)
            column = {n: batch.column(n).to_numpy() for n in ("doc_id", "block", "first", "windows")}
            anchor = window_minima(hashes.grams(kind.gram), kind.length - kind.gram + 1)[rows[:-1]]
            count = column["windows"].astype(np.int64)
            row = np.repeat(np.arange(len(count)), count)
            inside = np.arange(len(row)) - (np.cumsum(count) - count)[row]
            start = inside + (column["first"] - column["block"] + rows[:-1])[row]
            part = (anchor[row] - start) // width
            change = np.flatnonzero((np.diff(part) != 0) | (np.diff(row) != 0)) + 1
            begin = np.concatenate([[0], change])
            last = np.append(change, len(row)) - 1
            nearest = anchor[row[begin]] - part[begin] * width
            yield _batch(PATHS, [
                hashes.of(nearest, nearest - width + 1 + kind.length),
                hashes.of(start[begin], start[last] + kind.length),
                column["doc_id"][row[begin]], column["block"][row[begin]],
                column["first"][row[begin]] + inside[begin], last - begin + 1,
            ])

    return cut


def _passages(kind: Windows) -> Callable:
    """The text of every path listed in a document's ``open`` column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            _, rows, starts, ends = kind.items(data, offsets)
            paths = batch.column("open")
            row = np.repeat(np.arange(len(paths)), np.diff(paths.offsets.to_numpy()))
            first, windows = (paths.flatten().field(i).to_numpy() for i in (0, 1))
            begin = starts[rows[row] + first]
            end = ends[rows[row] + first + windows + kind.length - 2]
            whole = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(first), pa.array(first), pa.array(windows),
                    pa.array([whole[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                ],
                ["doc_id", "block", "first", "windows", "text"],
            )

    return cut


def _judged(paths: DataFrame, later_only: bool) -> DataFrame:
    """Paths that repeat in full (``repeated``) and those to cut further
    (``open``): one of each content, where their key has several contents.

    What is known of each content, and of each key, is written before it is joined:
    Spark can then split the join's rows of a very common one."""
    place = F.struct("doc_id", "first")
    contents = saved(
        paths.groupBy("key", "path").agg(F.min(place).alias("lead"), F.max(place).alias("last")), "contents"
    )
    branches = saved(contents.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.lit(True).alias("branches")), "branches")
    known = contents.join(branches, "key", "left").withColumn("branches", F.coalesce("branches", F.lit(False)))
    contents = saved(known.where("branches or lead <> last"), "contents")
    repeated = F.col("lead") != F.col("last")
    if later_only:
        repeated = repeated & (place != F.col("lead"))
    return (
        paths.join(contents, ["key", "path"])
        .select(
            "doc_id", "block", "first", "windows",
            repeated.alias("repeated"),
            (F.col("branches") & (place == F.col("lead"))).alias("open"),
        )
        .where("repeated or open")
    )


def repeated_windows(docs: DataFrame, kind: Windows) -> DataFrame:
    """All repeated windows of ``docs`` (doc_id, text), as runs: a row
    (doc_id, first, windows) says that so many windows from item ``first`` on
    also occur elsewhere.  Documents without an id are not compared."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    paths = docs.mapInArrow(_whole_paths(kind), PATHS)
    shared = saved(paths.groupBy("key").count().where("count > 1").select("key"), "shared")
    judged = saved(_judged(saved(paths.join(shared, "key", "left_semi"), "paths"), kind.later_only), "repeats")
    found = [judged]
    listed = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("open"))
    passages = saved(
        docs.join(listed, "doc_id").mapInArrow(
            _passages(kind), "doc_id long, block int, first int, windows int, text binary"
        ),
        "passages",
    )
    still_open = passages
    for width in kind.widths:
        paths = saved(still_open.mapInArrow(_shorter_paths(kind, width), PATHS), "paths")
        judged = saved(_judged(paths, kind.later_only), "repeats")
        found.append(judged)
        if width > 1:
            still_open = passages.select("doc_id", "block", "text").join(
                judged.where("open").select("doc_id", "block", "first", "windows"), ["doc_id", "block"]
            )
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    return runs.where("repeated").select("doc_id", "first", "windows")


def with_repeats(docs: DataFrame, kind: Windows) -> DataFrame:
    """``docs`` (doc_id, text) with the list ``runs`` of their repeated
    windows, null where there are none."""
    runs = repeated_windows(docs, kind).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left")


def repeated_items(batch: pa.RecordBatch, rows: np.ndarray, length: int) -> np.ndarray:
    """True for every item of a block that a repeated window covers."""
    runs = batch.column("runs")
    counts = np.diff(runs.offsets.to_numpy())
    row = np.repeat(np.arange(len(counts)), counts)
    first, windows = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
    begin = rows[row] + first
    change = np.zeros(rows[-1] + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + windows + length - 1, -1)
    return np.cumsum(change[:-1]) > 0
