"""Web archives: round trips of small pages made up for the tests."""

import hashlib
import random

from changestream.llm.warc import archived, merge_runs, url_key


def test_round_trip(spark):
    rng = random.Random(2)
    bodies = ["", "é" * 600, "x" * 999, "y" * 1000, "a\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n" * 40, None]
    rows = [(i, rng.choice(["http://b.example/p", "https://www.a.example/q?x=1#f", "bad url\n", None]), rng.choice(bodies), 1) for i in range(80)]
    rows += [(100, "http://[bad", "y" * 1000, 1), (100, "http://[bad", "y" * 1000, 1), (None, None, "y" * 1000, None)]
    got = archived(spark.createDataFrame(rows, "page_id long, url string, html string, stretch int")).collect()
    assert len(got) == len(rows)
    payloads = {i: (html or "").encode() for i, _, html, _ in rows}
    largest = {}
    for i, payload in payloads.items():
        if i is not None and len(payload) >= 1000:
            largest[payload] = max(i, largest.get(payload, i))
    for r in got:
        payload = payloads[r.page_id]
        first = largest.get(payload, r.page_id) if r.page_id is not None else None
        expected = ("response", None) if first == r.page_id else ("revisit", first)
        assert (r.record_type, r.refers_to) == expected
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    got.sort(key=lambda r: (r.stretch, r.position))
    order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
    assert order == sorted(order)


def test_no_pages(spark):
    assert archived(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_runs_are_merged_in_order():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted((rng.choice("abc"), "", rng.randrange(5)) for _ in range(rng.randrange(7))) for _ in range(n)]
        assert list(merge_runs(runs)) == sorted(c for run in runs for c in run)


def test_url_keys_keep_sites_together():
    assert url_key("https://www.News.example.org/a/b?c=d#e") == "org,example,news)/a/b?c=d"
    assert url_key("http://example.org") == "org,example)/"
