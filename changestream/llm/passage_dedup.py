"""Removal of long byte passages that occur more than once in a corpus.

Neighbouring positions that share an anchor are compared together, by a hash of all
text that their passages cover (see ``repeats``).  Where one anchor has different
texts, these are compared again in shorter and shorter runs, down to single passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import row_sums, text_blocks
from .repeats import Windows, repeated_items, with_repeats


def drop_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes that any passage of ``length`` bytes
    covers which also starts elsewhere, in the same document or another.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes; they need not be valid UTF-8.  A null text
    is empty.  Rows that repeat a doc_id are taken as the same document, so a
    row is no repeat of itself; a document without an id stays whole.  All
    copies of a passage go, the first too.  Other columns are not read."""
    widths = sorted({max(1, length // 12), max(1, length // 100), 1}, reverse=True)
    kind = Windows(length, max(1, length // 3), tuple(widths), words=False, later_only=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            gone = repeated_items(batch, offsets, length)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[offsets[:-1][offsets[:-1] < len(gone)]] = gone[offsets[:-1][offsets[:-1] < len(gone)]]
            removed = row_sums(gone, offsets)
            left = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed),
                    pa.array(row_sums(opens, offsets)), kept.cast(pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return with_repeats(docs, kind).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
