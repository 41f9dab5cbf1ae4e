"""Document fingerprints that tell where two texts differ.

A fingerprint is a written-out Merkle tree.  A document consists of sections
(ended by an empty line), these of paragraphs (lines), and these of phrases of
a few words, which end where a word's hash says so: an edit moves no phrase
border but those beside it.  Every node's hash covers the hashes below it, so equal
roots mean equal texts, and only differing branches need to be compared.

Written form: the root in 16 hex digits; each section as ``/`` and 8 digits,
each of its paragraphs as ``:`` and 8 digits, each phrase in 8 digits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import WHITE_SPACE, SpanHashes, byte_class, rough_hashes, text_blocks, word_spans

IN_WORD = byte_class(WHITE_SPACE, inside=False)
ROOT, NODE, PHRASE = 16, 8, 8
#: One word in so many ends its phrase.
PHRASE_WORDS = np.uint64(4)
#: No phrase is longer than so many words, and the first words of a document
#: are phrases of their own, so that short texts can be compared too.
MOST_WORDS = 16
#: Bytes of text handled at once; a tree's working arrays are many times its text.
TREE_BYTES = 1 << 18
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_NEW_LINE = 10


def _digits(hashes: np.ndarray, count: int) -> np.ndarray:
    shifts = np.arange(60, 60 - 4 * count, -4).astype(np.uint64)
    return _DIGITS[(hashes[:, None] >> shifts & np.uint64(15)).astype(np.uint8)]


def trees(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The written tree of each text of a block (bytes and row offsets)."""
    sizes = np.diff(offsets)
    starts, ends, rows = word_spans(data, offsets, IN_WORD)
    last_words = rough_hashes(data, starts, ends) % PHRASE_WORDS == 0
    line_ends = np.flatnonzero(data == _NEW_LINE)
    number = np.arange(len(starts))
    resets = np.zeros(len(starts) + 1, np.int64)
    resets[1:][last_words] = number[last_words] + 1
    for first in (rows, np.searchsorted(starts, line_ends)):
        resets[first] = first
    since = number - np.maximum.accumulate(resets[:-1])
    last_words |= since % MOST_WORDS == MOST_WORDS - 1
    last_words |= number - np.repeat(rows[:-1], np.diff(rows)) < MOST_WORDS
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    empty = line_ends[~begins[line_ends] & (data[line_ends - 1] == _NEW_LINE)]

    level = np.zeros(len(data) + 1, np.int8)  # 1: a phrase begins, 2: a paragraph, 3: a section, 4: a document
    level[ends[last_words]] = 1
    level[line_ends + 1] = 2
    level[empty + 1] = 3
    level[offsets[:-1][sizes > 0]] = 4
    level[len(data)] = 0
    begin = np.flatnonzero(level)
    level = level[begin]
    hashes = SpanHashes(data).of(begin, np.append(begin[1:], len(data)))

    columns = [_digits(hashes, PHRASE)]
    shown = [np.ones((len(begin), PHRASE), bool)]
    below, places = hashes, np.arange(len(begin))
    for depth, mark, digits in ((2, b":", NODE), (3, b"/", NODE), (4, b"", ROOT)):
        opens = np.flatnonzero(level[places] >= depth)
        below = SpanHashes(below).of(opens, np.append(opens[1:], len(below)))
        places = places[opens]
        text = np.zeros((len(begin), len(mark) + digits), np.uint8)
        text[places] = np.hstack([np.tile(np.frombuffer(mark, np.uint8), (len(places), 1)), _digits(below, digits)])
        columns.append(text)
        shown.append(np.repeat(np.isin(np.arange(len(begin)), places)[:, None], text.shape[1], axis=1))
    shown = np.hstack(shown[::-1])
    written = np.hstack(columns[::-1])[shown].tobytes().decode("ascii")
    until = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.searchsorted(begin, offsets)]
    return [written[a:b] or "0" * ROOT for a, b in zip(until[:-1].tolist(), until[1:].tolist(), strict=True)]


def _paragraphs(tree: str) -> list[str]:
    return [p for section in tree[ROOT:].split("/")[1:] for p in section.split(":")[1:]]


def _phrases(paragraphs: Counter) -> Counter:
    found: Counter = Counter()
    for paragraph, times in paragraphs.items():
        for i in range(NODE, len(paragraph), PHRASE):
            found[paragraph[i : i + PHRASE]] += times
    return found


def likeness(a: str, b: str) -> float:
    """The share of phrases that two trees have in common, from 0 to 1.

    Paragraphs with equal hashes are counted whole; only the others' phrases
    are compared."""
    if a[:ROOT] == b[:ROOT]:
        return 1.0
    left, right = Counter(_paragraphs(a)), Counter(_paragraphs(b))
    size = lambda paragraphs: sum((len(p) - NODE) // PHRASE * n for p, n in paragraphs.items())
    total, equal = size(left) + size(right), left & right
    common = size(equal) + (_phrases(left - equal) & _phrases(right - equal)).total()
    return 2 * common / total


def changed_paragraphs(a: str, b: str) -> list[int]:
    """The numbers of the paragraphs of ``a``, from 0, that ``b`` lacks."""
    if a[:ROOT] == b[:ROOT]:
        return []
    there, changed = Counter(_paragraphs(b)), []
    for i, paragraph in enumerate(_paragraphs(a)):
        if there[paragraph]:
            there[paragraph] -= 1
        else:
            changed.append(i)
    return changed


def fingerprints(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the ``fingerprint`` of column ``text`` and, for each
    column named in ``others``, its fingerprint (``<name>_fingerprint``) and
    likeness to that of ``text`` (``near_<name>``).

    The text columns themselves are dropped, and columns that have a result's
    name are replaced.  A null text is empty; the fingerprint of an empty text
    is all zeros.  Repeated rows stay."""
    results = ["fingerprint string"] + [f"{o}_fingerprint string, near_{o} double" for o in others]
    names = [x.split()[0] for x in ", ".join(results).split(", ")]
    rows = rows.drop(*names)
    carried = [f for f in rows.schema.fields if f.name not in (text, *others)]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches, text, TREE_BYTES):
            own = trees(data, offsets)
            columns = [pa.array(own, pa.string())]
            for other in others:
                theirs = [t for _, d, o in text_blocks(iter([batch]), other, TREE_BYTES) for t in trees(d, o)]
                near = [likeness(a, b) for a, b in zip(own, theirs, strict=True)]
                columns += [pa.array(theirs, pa.string()), pa.array(near, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in carried] + columns, [f.name for f in carried] + names)

    schema = rows.select(*[f.name for f in carried]).schema
    for field in ", ".join(results).split(", "):
        schema = schema.add(*field.split())
    return rows.mapInArrow(added, schema)
