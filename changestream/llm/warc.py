"""Web archives: writing pages as WARC files and merging their indexes.

Pages with equal large payloads are stored once; the others revisit it.  Every
archive is read back into a run of captures sorted by URL key and time.  The
runs are cut at common borders, and each stretch of keys is merged from all
runs with a tree of losers into one globally ordered capture history.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .tables import saved

RECORD_END = "\r\n\r\n"
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
NAMES = [x.split()[0] for x in CAPTURE.split(", ")]
_HEADER = re.compile(rb"\r\n([A-Za-z-]+): ([^\r\n]*)")
#: Borders are read from about so many captures for each stretch of keys.
SAMPLES = 20


def write_archives(pages: DataFrame, path: str, captured_at: str, min_bytes: int = 1000, archive_bytes: int = 16 << 20) -> None:
    """Writes one WARC record for each row of ``pages`` (page_id, url, html)
    to compressed archives under ``path``.

    Of the pages with an equal payload of at least ``min_bytes`` bytes, the
    one with the largest page_id is a response and the others are revisits of
    it; smaller payloads are always responses.  A null html is empty.  An
    archive holds about ``archive_bytes`` bytes."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html")).withColumns(
        {"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")}
    )
    copies = saved(
        pages.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"),
        "payloads",
    )
    mean = pages.agg(F.avg("size")).first()[0] or 0
    revisits = F.coalesce((F.col("size") >= min_bytes) & (F.col("page_id") < F.col("first")), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20"),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisits, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first")),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(RECORD_END),
    )
    (
        pages.join(copies, "digest", "left")
        .select(F.concat(header, block))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 500))))
        .text(path)
    )


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: the host's labels from
    the last to the first, then path and query, without scheme or fragment."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = host.removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive."""
    stream = zlib.decompressobj(31)
    held, rest = bytearray(), archive

    def fill(until: int) -> bool:
        nonlocal rest
        while len(held) < until and rest and not stream.eof:
            held.extend(stream.decompress(rest, max(1 << 20, until - len(held))))
            rest = stream.unconsumed_tail
        return len(held) >= until

    while True:
        size = 1 << 12
        while (end := held.find(b"\r\n\r\n")) < 0 and fill(size):
            size *= 2
        end = held.find(b"\r\n\r\n")
        if end < 0:
            return
        fields = {k.decode(): v.decode() for k, v in _HEADER.findall(bytes(held[:end]))}
        begin = end + 4
        length = int(fields["Content-Length"])
        fill(begin + length + 4)
        yield fields, bytes(held[begin : begin + length])
        del held[: begin + length + 4]


def _capture(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(_HEADER.findall(http))[b"Content-Length"])
    page, refers_to = (fields.get(n, "<urn:page:>")[10:-1] for n in ("WARC-Record-ID", "WARC-Refers-To"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of page {page} does not match its header")
    url = fields["WARC-Target-URI"]
    return (
        url_key(url), fields["WARC-Date"], int(page) if page else None, url, kind,
        int(refers_to) if refers_to else None, size, digest,
    )


def _order(capture) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs of captures with a tree of losers.

    The inner nodes keep the run that lost there, so that each capture taken
    costs one comparison for each level of the tree."""
    sources = [iter(r) for r in runs]
    done = (1,)
    pull = lambda i: next(((0, *_order(c), i, c) for c in sources[i]), done)
    heads = [pull(i) for i in range(len(sources))]
    if not heads:
        return
    width = len(heads)
    losers = [0] * width
    winners = [0] * width + list(range(width))
    less = lambda a, b: heads[a][:5] < heads[b][:5]
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if less(b, a) else (a, b)
    best = winners[1]
    while heads[best] is not done:
        yield heads[best][-1]
        heads[best] = pull(best)
        node = (best + width) // 2
        while node:
            if less(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives under ``path`` in one global order.

    Returns the fields of each capture, and ``stretch`` and ``position``: by
    these two numbers, captures are ordered by URL key, time and page.  The
    payload of every response is checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = sorted((_capture(*r) for r in read_records(content.as_buffer())), key=_order)
                columns = [pa.array(c) for c in zip(*found, strict=True)] or [pa.array([])] * len(NAMES)
                run = pa.StructArray.from_arrays([c.cast(t) for c, t in zip(columns, kinds, strict=True)], NAMES)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), run)], ["captures"])

    kinds = [pa.int64() if "long" in x else pa.string() for x in CAPTURE.split(", ")]
    entry = "struct<" + CAPTURE.replace(" ", ":").replace(",:", ",") + ">"
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    runs = saved(archives.mapInArrow(read, f"captures array<{entry}>"), "capture_runs")

    n_stretches = int(spark.conf.get("spark.sql.shuffle.partitions"))
    each = runs.select(F.explode("captures").alias("c")).select("c.url_key", "c.captured_at", F.coalesce("c.page_id", F.lit(-1)).alias("page_id"))
    share = min(1.0, n_stretches * SAMPLES / max(1, runs.agg(F.sum(F.size("captures"))).first()[0] or 0))
    sample = sorted(map(tuple, each.where(F.pmod(F.xxhash64("page_id", "url_key"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(2 * n_stretches * SAMPLES).collect()))
    borders = sample[SAMPLES::SAMPLES]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("captures"):
                stretches: dict[int, list] = {}
                for capture in run.as_py():
                    stretches.setdefault(bisect_right(borders, _order(list(capture.values()))), []).append(capture)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(stretches), pa.int32()), pa.array(list(stretches.values()), batch.schema.field("captures").type)],
                    ["stretch", "captures"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches: dict[int, list] = {}
        for batch in batches:
            for stretch, run in zip(batch.column("stretch").to_pylist(), batch.column("captures"), strict=True):
                stretches.setdefault(stretch, []).append(run)
        for stretch, found in stretches.items():
            merged = list(merge_runs((tuple(c.as_py().values()) for c in run.values) for run in found))
            columns = [pa.array(c, t) for c, t in zip(zip(*merged, strict=True), kinds, strict=True)]
            places = [pa.array([stretch] * len(merged), pa.int32()), pa.array(range(len(merged)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + places, [*NAMES, "stretch", "position"])

    return (
        runs.mapInArrow(cut, f"stretch int, captures array<{entry}>")
        .repartition(n_stretches, "stretch")
        .mapInArrow(merge, f"{CAPTURE}, stretch int, position long")
    )


def archived(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` to new archives in the shared work folder and returns
    their capture history.  Repeated rows are written as often as they occur;
    a page without an id is always a response.  Columns besides page_id, url
    and html are not read."""
    spark = pages.sparkSession
    path = fresh_path(spark, "archives")
    write_archives(pages, path, captured_at)
    return capture_history(spark, path)
