"""A text-quality classifier trained on the corpus that it scores.

Word vectors come from random indexing: every word has a fixed random vector
of few ones and minus ones, and a word's own vector is the sum of its
neighbours' over the whole corpus.  Words share a table of fixed size by their
hash.  A document is the mean of its words' vectors beside a few measures of
its shape; a two-layer network turns that into a probability, which a
temperature fitted on rows kept aside calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE_SPACE, byte_class, lower_ascii, rough_hashes, row_sums, text_blocks, word_spans

WORDS, SIZE = 1 << 14, 32
#: Rows of the word table that travel together when the partial sums are added.
SLICE = 256
#: Sums of tasks are added in so many groups before they meet.
GROUPS = 64
SHAPES = 8
IN_WORD = byte_class(WHITE_SPACE, inside=False)
SYMBOL = byte_class(bytes(i for i in range(33, 127) if not chr(i).isalnum()))
DIGIT = byte_class(b"0123456789")


def _random_vectors() -> np.ndarray:
    rng = np.random.default_rng(11)
    vectors = np.zeros((WORDS, SIZE), np.int16)
    for sign in (1, -1):
        for _ in range(3):
            vectors[np.arange(WORDS), rng.integers(0, SIZE, WORDS)] = sign
    return vectors


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, rows = word_spans(data, offsets, IN_WORD)
    hashes = rough_hashes(data, starts, ends)
    return (hashes % np.uint64(WORDS)).astype(np.int64), hashes, starts, ends, rows


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all words, of length one, from every document.

    Each task adds up its own table; the tables, of fixed size, are then added
    slice by slice, first those of every GROUPS-th task, then these sums."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, table = _random_vectors(), np.zeros((WORDS, SIZE), np.int64)
        for _, data, offsets in text_blocks(batches):
            word, _, _, _, rows = _words(lower_ascii(data), offsets)
            if len(word) < 2:
                continue
            near = fixed[word]
            context = np.zeros_like(near)
            inside = np.ones(len(word) - 1, bool)
            inside[rows[(rows > 0) & (rows < len(word))] - 1] = False
            context[1:] += near[:-1] * inside[:, None]
            context[:-1] += near[1:] * inside[:, None]
            order = np.argsort(word.astype(np.int16), kind="stable")
            begin = np.flatnonzero(np.diff(word[order], prepend=-1))
            table[word[order[begin]]] += np.add.reduceat(context[order], begin, axis=0, dtype=np.int64)
        slices = table.reshape(-1, SLICE * SIZE)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(len(slices), dtype=np.int32)), pa.array([TaskContext.get().partitionId() % GROUPS] * len(slices), pa.int32()),
                pa.array([s.tobytes() for s in slices]),
            ],
            ["slice", "tasks", "sums"],
        )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for *key, part in zip(batch.column("slice").to_pylist(), batch.column("tasks").to_pylist(), batch.column("sums"), strict=True):
                total[*key] = total.get((*key,), 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([k[i] for k in total], pa.int32()) for i in range(2)), pa.array([t.tobytes() for t in total.values()], pa.binary())],
            ["slice", "tasks", "sums"],
        )

    kind = "slice int, tasks int, sums binary"
    partial = docs.select("text").mapInArrow(sums, kind).repartition("slice", "tasks").mapInArrow(added, kind)
    whole = partial.withColumn("tasks", F.lit(0)).repartition("slice").mapInArrow(added, kind)
    table = np.zeros((WORDS // SLICE, SLICE * SIZE))
    for number, _, part in whole.collect():
        table[number] = np.frombuffer(part, np.int64)
    vectors = table.reshape(WORDS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def features(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row of numbers for each text of a block."""
    word, hashes, starts, ends, rows = _words(lower_ascii(data), offsets)
    count = np.diff(rows)
    some = np.maximum(count, 1)
    row = np.repeat(np.arange(len(count)), count)
    pooled = np.zeros((len(count), SIZE), np.float32)
    full = np.flatnonzero(count)
    if len(full):
        pooled[full] = np.add.reduceat(vectors[word], rows[:-1][full], axis=0)
    size = np.maximum(np.diff(offsets), 1)
    again = np.zeros(len(word), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    pairs = np.unique(np.stack([row.astype(np.uint64), hashes]), axis=1)[0] if len(word) else np.empty(0, np.uint64)
    alone = (ends - starts == 1) & SYMBOL[data[starts]] if len(word) else again
    length = np.bincount(row, ends - starts, len(count)) / some
    shape = np.stack(
        [
            np.log1p(count) / 5, length / 10, row_sums(SYMBOL[data], offsets) / size * 5, row_sums(DIGIT[data], offsets) / size * 5,
            row_sums(again, rows) / some * 2, np.bincount(pairs.astype(np.int64), minlength=len(count)) / some,
            row_sums(alone, rows) / some * 2, row_sums(data == 10, offsets) / some * 10,
        ],
        axis=1,
    )
    return np.hstack([pooled / some[:, None], shape]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the two layers, the features' scale, the temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.tanh((rows - self.center) / self.scale @ first + bias) @ second + offset

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def _fitted(vectors: np.ndarray, rows: np.ndarray, good: np.ndarray, hidden: int = 32, epochs: int = 40) -> QualityModel:
    rng = np.random.default_rng(5)
    aside = np.arange(len(rows)) % 8 == 7
    x, y = rows[~aside].astype(np.float64), good[~aside].astype(np.float64)
    width = SIZE + SHAPES
    center, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    share = (good.sum() + 1) / (len(good) + 2)
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(np.log(share / (1 - share)))]
    mean, square, step = [0.0] * 4, [0.0] * 4, 0
    x = (x - center) / scale
    for _ in range(epochs if 0 < good.sum() < len(good) else 0):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            inner = np.tanh(x[part] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(inner @ weights[2] + weights[3]))) - y[part]) / len(part)
            back = np.outer(error, weights[2]) * (1 - inner**2)
            step += 1
            for i, gradient in enumerate((x[part].T @ back, back.sum(0), inner.T @ error, error.sum())):
                gradient = gradient + 1e-4 * weights[i]
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                square[i] = 0.999 * square[i] + 0.001 * gradient**2
                weights[i] = weights[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, center, scale, tuple(weights), 1.0)
    if not aside.any():
        return model
    logits, truth = model.logits(rows[aside]), good[aside]
    loss = lambda t: np.logaddexp(0, np.where(truth, -logits, logits) / t).mean()
    return QualityModel(vectors, center, scale, tuple(weights), min(np.geomspace(0.5, 5, 40), key=loss))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """A model for ``labels`` (doc_id, quality: 1 good, 0 bad).

    Word vectors come from all of ``docs``; the network learns from at most
    ``most`` labelled documents, the first by a hash of their id.  Null labels
    are skipped.  Without both kinds of label every text gets the share of
    good ones."""
    vectors = word_vectors(docs)
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = docs.sparkSession.sparkContext.broadcast(vectors)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            rows = [r.tobytes() for r in features(data, offsets, known.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "row"])

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(measured, "doc_id long, quality int, row binary")
        .collect()
    )
    sample.sort()
    rows = np.array([np.frombuffer(r.row, np.float32) for r in sample]).reshape(-1, SIZE + SHAPES)
    return _fitted(vectors, rows, np.array([r.quality == 1 for r in sample], bool))


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every document.

    Null and empty texts are scored like others, by their features of zero.
    Repeated rows stay; columns besides doc_id and text are not read."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            scores = known.value.scores(features(data, offsets, known.value.vectors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, unchanged."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            yield batch.filter(pa.array(known.value.scores(features(data, offsets, known.value.vectors)) >= least))

    return docs.mapInArrow(keep, docs.schema)
