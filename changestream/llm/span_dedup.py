"""Removal of word spans that occur earlier in a corpus.

Consecutive spans that share an anchor are compared together as one path (see
``repeats``); only where paths with the same anchor differ are single spans compared.
The first document and position of each content tell the original from its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import row_sums, text_blocks
from .repeats import Windows, repeated_items, with_repeats


def drop_repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words that any span of ``length`` words
    covers which also starts earlier: in a smaller doc_id, or before in the
    same document.

    Words are separated by ASCII white space.  Returns doc_id, n_words,
    n_removed and ``kept``, the remaining words joined by one space.  A null
    text has no words.  Rows that repeat a doc_id are taken as the same
    document; a document without an id stays whole.  Other columns are not
    read."""
    kind = Windows(length, max(1, length * 3 // 10), (1,), words=True, later_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            _, rows, starts, ends = kind.items(data, offsets)
            gone = repeated_items(batch, rows, length)
            removed = row_sums(gone, rows)
            whole, kept = data.tobytes(), []
            for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                words = whole[begin:end].split()
                if removed[i]:
                    stays = np.flatnonzero(~gone[rows[i] : rows[i + 1]])
                    words = [words[j] for j in stays.tolist()]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return with_repeats(docs, kind).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
