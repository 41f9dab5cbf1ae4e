"""Token ids of a corpus in compact files with random access.

Documents are ordered by id and encoded; about a million ids at a time form a
shard.  Each shard is compressed with a grammar of its own (Re-Pair): pairs of
neighbouring ids that occur often are replaced by a new symbol, again and again,
until no pair is frequent.  A shard is one row of a Parquet table:

- ``rules``: the two symbols that each new symbol stands for;
- ``lengths``: how many ids each new symbol stands for, by which a reader finds
  any id of a document without decoding what lies before it;
- ``symbols``: the compressed ids, 16 bits each where they fit, else 32;
- ``doc_ids``, ``begins`` and ``counts``: each document's id, its first symbol and
  its number of ids.  No symbol crosses the border of a document.

All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .arrays import ragged, rough_hashes, row_sums, text_blocks

SHARD_IDS = 1 << 20
#: A pair that occurs less often than this gets no symbol.
LEAST_PAIRS = 6
#: Compression ends when a round shortens the shard by less than this share.
LEAST_GAIN = 0.03
#: Encoded words that a worker remembers at most, before it starts anew.
KNOWN_WORDS = 1 << 20
#: New words encoded as one text.
JOINED_WORDS = 1000
#: Bytes of text encoded at once.
ENCODED_BYTES = 4 << 20

SHARD = (
    "part int, start long, n_ids long, base int, rules binary, lengths binary, symbols binary, width int, "
    "doc_ids binary, begins binary, counts binary"
)
NAMES = [x.split()[0] for x in SHARD.split(", ")]
_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in SHARD.split(", ")]

# Kinds of bytes, between which byte-level tokenizers always split a text: ASCII
# letters, digits and signs.  White space and bytes beyond ASCII are kind 0.
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = 3
_KINDS[0x30:0x3A] = 2
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = 1
# A space or line feed starts a new piece if one of these bytes follows: no white
# space, nor the first byte of a white-space character beyond ASCII.
_STARTS = np.ones(256, bool)
_STARTS[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
# How byte-level tokenizers write a space and a line feed.
_OPENERS = ("Ġ", "Ċ")


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True where a new piece surely starts: with each text, at white space before a
    word and between letters, digits and signs, but not after an apostrophe (``'s``)."""
    before, after = data[:-1], data[1:]
    kind = _KINDS[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (before != 0x27)
    spaces = ((before == 0x20) | (before == 0x0A)) & _STARTS[after]
    spaces[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    starts[: len(data) - 1] |= spaces
    starts[offsets] = True
    return starts


def _content(words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words and each word's offsets into them."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _splits_at_words(config: dict) -> bool:
    """True for byte-level pair encodings, in which no token reaches from one word
    over the white space to the next."""
    splitter, model = config["pre_tokenizer"] or {}, config["model"]
    return (
        not any(config.get(part) for part in ("normalizer", "truncation", "padding"))
        and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        and "merges" in model and model["vocab"].keys() >= {*_OPENERS}
    )


class Encoder:
    """Encodes texts with a tokenizer, given as the text of its ``tokenizers`` file.

    Where the tokenizer allows it, each different word is encoded once.  The
    names of special tokens in a text are ordinary text."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._by_word = _splits_at_words(json.loads(tokenizer))
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith(_OPENERS)]] = True
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._hashes, self._by_hash = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._ids, self._starts, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each encoded by itself, and their numbers."""
        whole = data.tobytes()
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in pairwise(offsets.tolist())]
        ids = [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, sum(map(len, ids)))
        return flat, np.fromiter(map(len, ids), np.int64, len(ids))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and each text's offsets into them."""
        if not self._by_word:
            ids, sizes = self._encode(data, offsets)
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        borders = np.flatnonzero(_piece_starts(data, offsets))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        row = self._rows(words.dictionary)[words.indices.to_numpy()]
        sizes = self._sizes[row]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[ragged(self._starts[row], sizes)], ends[np.searchsorted(borders, offsets)]

    def _rows(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The place of each different word in the table of encoded words."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        data, offsets = _content(words)
        hashes = rough_hashes(data, offsets[:-1], offsets[1:])
        place = np.searchsorted(self._hashes, hashes)
        row = np.append(self._by_hash, -1)[place]
        # equal hashes only suggest a word; one that shares its hash with another is new
        same = pc.equal(self._known.take(pa.array(row, mask=row < 0)), words)
        new = np.flatnonzero(~pc.fill_null(same, False).to_numpy(zero_copy_only=False))
        if len(new):
            row[new] = len(self._known) + np.arange(len(new))
            self._learn(words.take(pa.array(new)))
            new = new[np.argsort(hashes[new])]
            self._hashes = np.insert(self._hashes, place[new], hashes[new])
            self._by_hash = np.insert(self._by_hash, place[new], row[new])
        return row

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        """Adds the ids of new words to the table.

        Words with white space at most in front are encoded many at a time, as a
        text in which each starts with a space or line feed: only there has a
        token one in front.  Words without get a line feed, whose id is dropped."""
        data, offsets = _content(words)
        gap = (data == 0x20) | (data == 0x0A)
        spaced = gap[offsets[:-1]]
        first = offsets[:-1] + spaced
        simple = (row_sums(gap, offsets) == spaced) & (first < offsets[1:])
        simple[simple] = _STARTS[data[first[simple]]]

        text, places = _content(words.filter(pa.array(simple)))
        bare = ~spaced[simple]
        text = np.insert(text, places[:-1][bare], 0x0A)
        places = places + np.concatenate([[0], np.cumsum(bare)])
        ids, _ = self._encode(text, np.append(places[:-1:JOINED_WORDS], places[-1]))
        begins = np.flatnonzero(self._opens[ids])
        others, counts = self._encode(*_content(words.filter(pa.array(~simple))))

        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[simple], sizes[simple] = begins + bare, np.diff(begins, append=len(ids)) - bare
        starts[~simple], sizes[~simple] = len(ids) + np.cumsum(counts) - counts, counts
        self._known = pa.concat_arrays([self._known, words])
        self._starts = np.concatenate([self._starts, len(self._ids) + starts])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, ids, others])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder that all tasks of a worker share."""
    return Encoder(tokenizer)


def compress(ids: np.ndarray, begins: np.ndarray, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair in rounds: (symbols, first symbol of every document, rules, base).

    Symbol ``base + i`` stands for the pair ``rules[i]``.  A round counts pairs in
    a table of slots and replaces the frequent ones; where two overlap, the more
    frequent one is replaced.  Of pairs that share a slot, one is counted and the
    others wait for a later round.  ``begins`` holds the offset of every document."""
    base = free = int(ids.max(initial=0)) + 1
    symbols, begins, rules = ids.astype(np.uint32), begins.astype(np.int64), []
    bits = max(10, len(ids).bit_length() - 4)
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        slot = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - bits)
        slot = slot.astype(np.int32)
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        owner = np.zeros(1 << bits, np.uint64)
        owner[slot] = pairs
        counted = owner[slot] == pairs
        counted[begins[1:] - 1] = False
        place = np.flatnonzero(counted)
        slot = slot[place]
        weight = np.bincount(slot, minlength=1 << bits)[slot]
        frequent = weight >= least
        place, slot = place[frequent], slot[frequent]
        # equally frequent pairs are told apart by their slot
        weight = (weight[frequent] << bits) + slot
        apart = np.diff(place) > 1
        # where a pair overlaps itself, as in a run of one id, every other one counts
        number = np.arange(len(place))
        follows = np.concatenate([[False], ~apart & (weight[1:] == weight[:-1])])[: len(place)]
        chosen = (number - np.maximum.accumulate(np.where(follows, 0, number))) % 2 == 0
        chosen[1:] &= apart | (weight[1:] >= weight[:-1])
        chosen[:-1] &= apart | (weight[:-1] >= weight[1:])
        place, slot = place[chosen], slot[chosen]
        taken = np.bincount(slot, minlength=1 << bits) >= least
        place, slot = place[taken[slot]], slot[taken[slot]]
        if len(place) < max(1, LEAST_GAIN * len(symbols)):
            break
        number = np.cumsum(taken) + (free - 1)
        symbols[place] = number[slot]
        rules.append(owner[taken])
        free += len(rules[-1])
        stays = np.ones(len(symbols), bool)
        stays[place + 1] = False
        begins = begins - np.searchsorted(place, begins)
        symbols = symbols[stays]
    found = np.concatenate(rules) if rules else np.empty(0, np.uint64)
    return symbols, begins, np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32), base


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """The number of ids that each rule stands for."""
    lengths = np.zeros(len(rules), np.uint32)
    open_rules = np.arange(len(rules))
    while len(open_rules):
        parts = rules[open_rules].astype(np.int64) - base
        sizes = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        lengths[open_rules] = np.where((sizes > 0).all(axis=1), sizes.sum(axis=1), 0)
        open_rules = open_rules[lengths[open_rules] == 0]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.uint32)
    while len(pairs := np.flatnonzero(symbols >= base)):
        wide = np.repeat(symbols, 1 + (symbols >= base))
        place = pairs + np.arange(len(pairs))
        wide[place], wide[place + 1] = rules[symbols[pairs] - base].T
        symbols = wide
    return symbols


class Shard:
    """A row of the table of shards, ready for reading."""

    def __init__(self, row: dict):
        self.base = row["base"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], "<u4")
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
        self.doc_ids, self.begins, self.counts = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "begins", "counts"))

    def ids(self) -> np.ndarray:
        """The ids of all documents, one after another."""
        return expand(self.symbols, self.rules, self.base)

    def read(self, document: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``begin`` to ``end`` of the shard's ``document``-th document.  Only
        the symbols that hold them are decoded."""
        borders = [*self.begins, len(self.symbols)]
        symbols = self.symbols[borders[document] : borders[document + 1]].astype(np.int64)
        sizes = np.ones(len(symbols), np.int64)
        sizes[symbols >= self.base] = self.lengths[symbols[symbols >= self.base] - self.base]
        ends = np.cumsum(sizes)
        end = int(self.counts[document]) if end is None else min(end, int(self.counts[document]))
        if begin >= end:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(ends, [begin, end - 1], "right")
        skipped = begin - (ends[first] - sizes[first])
        return expand(symbols[first : last + 1], self.rules, self.base)[skipped : skipped + end - begin]


def _written(start: int, docs: list[tuple[np.ndarray, np.ndarray]], ids: list[np.ndarray]) -> pa.RecordBatch:
    doc_ids, counts = (np.concatenate(c).astype("<i8") for c in zip(*docs, strict=True))
    symbols, begins, rules, base = compress(np.concatenate(ids), np.cumsum(counts) - counts)
    width = 2 if base + len(rules) <= 1 << 16 else 4
    row = (
        TaskContext.get().partitionId(), start, int(counts.sum()), base, rules.astype("<u4").tobytes(), rule_lengths(rules, base).astype("<u4").tobytes(),
        symbols.astype(f"<u{width}").tobytes(), width, doc_ids.tobytes(), begins.astype("<i8").tobytes(), counts.tobytes(),
    )
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _TYPES, strict=True)], NAMES)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Writes the ids of all texts, ascending by doc_id, as shards under ``path``.

    ``end_id`` closes every document.  A null text is empty; repeated rows are
    written as often as they occur, documents without an id first.  A document is
    never split, so a shard is as large as its longest one at least.  The
    tokenizer's file is sent to the executors."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = held = 0
        rows, ids = [], []
        for batch, data, offsets in text_blocks(batches, most=ENCODED_BYTES):
            found, ends = encoder(tokenizer.value)(data, offsets)
            rows.append((batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(), np.diff(ends) + 1))
            ids.append(np.insert(found, ends[1:], end_id))
            held += len(ids[-1])
            if held >= shard_ids:
                yield _written(start, rows, ids)
                start, held, rows, ids = start + held, 0, [], []
        if rows:
            yield _written(start, rows, ids)

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n_parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards under ``path``: doc_id, ``start`` (the number
    of ids before it in the whole corpus), n_tokens and the CRC-32 of its ids as
    little-endian 32-bit integers."""
    shards = spark.read.parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                ids = shard.ids().astype("<u4")
                ends = np.cumsum(shard.counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - shard.counts).tolist(), ends.tolist(), strict=True)]
                doc_ids = pa.array(shard.doc_ids, mask=shard.doc_ids == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), row["part"], np.int32)), doc_ids,
                        pa.array(row["start"] + ends - shard.counts), pa.array(shard.counts), pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # one row for each part: as many as the writing job had tasks
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = shards.mapInArrow(read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
