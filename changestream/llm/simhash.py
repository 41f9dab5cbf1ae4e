"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so two that differ in at most d bits agree in at
least 8 - d of their 8 bytes.  An inverted index lists the fingerprints under
every choice of 8 - d byte positions with their values; fingerprints that
share a list have reached the least number of equal bytes and are verified
bit by bit.  A list holds at most 256 ** d different fingerprints, whatever
the size of the corpus, and copies share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import lower_ascii, text_blocks
from ..operators.graph import connected_components
from .tables import saved

#: Shingles whose bits are counted at once.
SHINGLES = 1 << 15


def simhash(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes.

    A shingle is ``shingle`` consecutive words joined by spaces; a text of
    fewer words is one shingle, and one without words has fingerprint 0."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)], np.uint64)
    bits = sum(
        np.unpackbits(hashes[i : i + SHINGLES].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
        for i in range(0, len(hashes), SHINGLES)
    )
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the ``fingerprint`` (a long) of every document's whole text,
    A-Z lower-cased; a null text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            whole = lower_ascii(data).tobytes()
            prints = [simhash(whole[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _shared_bytes(a: str, b: str):
    different = F.col(a).bitwiseXOR(F.col(b))
    equal = [(F.shiftrightunsigned(different, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)]
    return reduce(lambda x, y: x + y, equal)


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of the different values in ``prints``
    (fingerprint) with at most ``max_distance`` differing bits."""
    lists = []
    for number, missing in enumerate(combinations(range(8), max_distance)):
        mask = (1 << 64) - 1 - sum(255 << 8 * i for i in missing)
        signed = mask - (1 << 64) if mask >> 63 else mask
        lists.append(F.struct(F.lit(number).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("values")))
    # Spark takes the index to be as small as ``prints``; without the hint it would
    # send the whole of it to every executor, by way of the driver
    index = prints.select("fingerprint", F.explode(F.array(*lists)).alias("list")).select("fingerprint", "list.*").hint("merge")
    return (
        index.withColumnRenamed("fingerprint", "a")
        .join(index.withColumnRenamed("fingerprint", "b"), ["positions", "values"])
        .where(F.col("a") < F.col("b"))
        .where(_shared_bytes("a", "b") >= 8 - max_distance)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id that links
    lead to.  Texts without words are linked like any other.  Repeated rows
    stay; a document without an id gets its component but never names one.
    Columns besides doc_id and text are not read."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(close_fingerprints(classes, max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
