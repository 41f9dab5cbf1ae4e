"""Finding benchmark passages in training documents by winnowing.

From every ten consecutive words, both sides select the five-word gram with
the smallest hash.  Documents and benchmark therefore select the same gram in
any passage of ten words that they share, and only documents' grams that the
benchmark has selected too are extended to whole passages and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import SpanHashes, byte_class, lower_ascii, text_blocks, window_minima, window_rows, word_spans
from .tables import saved

IN_WORD = byte_class(bytes(range(0x00, 0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)), inside=False)

#: The selected benchmark grams are summarised in so many bits (8 MB).  More
#: grams than bits only let more documents' grams through to the join.
FILTER_BITS = 1 << 26
PASSAGES = "array<struct<passage:long,first:int,length:int>>"


def _passages(data: np.ndarray, offsets: np.ndarray, lengths: list[int], length: int, gram: int):
    """Word offsets of the rows, and for each passage length: row, first word,
    passage hash and the hash of the gram selected in it."""
    starts, ends, rows = word_spans(data, offsets, IN_WORD)
    hashes = SpanHashes(SpanHashes(data).of(starts, ends))
    found = []
    for n in lengths:
        first, row = window_rows(rows, n)
        if len(first):
            width = gram if n == length else n
            grams = hashes.grams(width)
            chosen = window_minima(grams, n - width + 1)[first]
            found.append((n, row, first, hashes, grams[chosen]))
    return rows, found


def _bits(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def benchmark_passages(benchmark: DataFrame, length: int = 10, gram: int = 5) -> DataFrame:
    """Every passage of each item: ``length`` consecutive words, or all words
    of an item that has fewer.  Returns item_id, passage and gram (hashes) and
    the number of words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            data = lower_ascii(data)
            rows, found = _passages(data, offsets, list(range(1, length + 1)), length, gram)
            count = np.diff(rows)
            for n, row, first, hashes, grams in found:
                own = (count[row] == n) | (n == length)
                row, first, grams = row[own], first[own], grams[own]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(row)), pa.array(hashes.of(first, first + n).view(np.int64)),
                        pa.array(grams.view(np.int64)), pa.array(np.full(len(row), n, np.int32)),
                    ],
                    ["item_id", "passage", "gram", "length"],
                )

    return benchmark.select("item_id", "text").mapInArrow(cut, "item_id long, passage long, gram long, length int")


def _filter(passages: DataFrame) -> np.ndarray:
    """Which hash values the benchmark's grams have, as FILTER_BITS bits."""
    value = F.pmod("gram", F.lit(FILTER_BITS)) + 1  # bitmaps number their bits from 1
    parts = (
        passages.select(F.bitmap_bucket_number(value).alias("part"), F.bitmap_bit_position(value).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        begin = (part - 1) * len(bits)
        out[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, gram: int = 5) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items.

    Returns doc_id, n_words, n_hit (words inside any benchmark passage) and
    ``items``, the ids of the items with such passages, for every document.
    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased; null texts have none.  Repeated benchmark rows change
    nothing, nor do items without an id except that they count as hits.  Rows
    that repeat a doc_id share their hits; a document without an id is not
    searched.  Columns besides the ids and texts are not read."""
    passages = saved(benchmark_passages(benchmark, length, gram), "benchmark")
    spark = docs.sparkSession
    lengths = sorted(r.length for r in passages.select("length").distinct().collect())
    known = spark.sparkContext.broadcast(_filter(passages))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            rows, found = _passages(lower_ascii(data), offsets, lengths, length, gram)
            hits = [np.empty((4, 0), np.int64)]
            for n, row, first, hashes, grams in found:
                bit = _bits(grams)
                hit = np.flatnonzero(known.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                row, first = row[hit], first[hit]
                hits.append(np.stack([row, hashes.of(first, first + n).view(np.int64), first - rows[row], np.full(len(row), n)]))
            row, passage, first, size = np.concatenate(hits, axis=1)
            order = np.argsort(row, kind="stable")
            entries = pa.StructArray.from_arrays(
                [pa.array(passage[order]), pa.array(first[order].astype(np.int32)), pa.array(size[order].astype(np.int32))],
                ["passage", "first", "length"],
            )
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)), entries
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(rows)), lists], ["doc_id", "n_words", "passages"]
            )

    searched = saved(
        docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, n_words long, passages {PASSAGES}"), "searched"
    )
    candidates = searched.select("doc_id", F.explode("passages").alias("at")).select("doc_id", "at.*")
    different = saved(passages.select("passage", "length").distinct(), "passages")
    hits = saved(candidates.join(different, ["passage", "length"]), "hits")
    words = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "length"))).alias("hits")).select(
        "doc_id",
        F.expr(
            """aggregate(hits, struct(0L as n, 0L as upto), (s, x) -> struct(
                s.n + greatest(0L, x.first + x.length - greatest(s.upto, cast(x.first as long))) as n,
                greatest(s.upto, cast(x.first + x.length as long)) as upto)).n"""
        ).alias("n_hit"),
    )
    owners = saved(passages.select("passage", "length", "item_id").distinct(), "owners")
    items = (
        hits.select("doc_id", "passage", "length").distinct()
        .join(owners, ["passage", "length"])
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"))
    )
    return (
        searched.select("doc_id", "n_words")
        .join(words.join(items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        )
    )
