"""Streams over topic files: late rows against the watermark, restarts from
checkpoints, and agreement with the batch jobs on closed windows."""

import os
import re
import time
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import event, topic_frame
from changestream.operators.archive import archive_from_records
from changestream.operators.windows import namespace_counts
from changestream.sources.warehouse import VersionedTable, same_rows
from changestream.streaming import jobs

ONCE = {"availableNow": True}


def _write_files(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times so the
    file source reads them in order."""
    offset = 0
    for i, times in enumerate(batches):
        payloads = [event(offset + j, "u", 0, t) for j, t in enumerate(times)]
        df = topic_frame(spark, payloads)
        path = f"{folder}/batch={i:03d}"
        df.coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + 10 * i
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))
        offset += len(times)


LATE = [[0, 10, 29, 30, 59, 60], [200], [205], [20, 100, 130, 150], [600]]


@pytest.fixture(scope="module")
def topic_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("topic")
    payloads = []
    for i in range(300):
        payloads.append(event(i, f"user{i % 7}", i % 4, (i * 7) % 900, bot=i % 5 == 0))
    payloads += ["not json", '{"id": 999}', payloads[3]]  # a bad value, an untimed event, a repeat
    rows = topic_frame(spark, payloads).collect()
    table = pa.Table.from_pylist([r.asDict() for r in rows], schema=pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
        ("key", pa.binary()), ("value", pa.binary())]))
    pq.write_table(table, str(folder / "topic_records.parquet"))
    return str(folder)


@dataclass(frozen=True)
class NewCheckpoints(jobs.StreamLayout):
    """The same tables, for queries that start from nothing."""

    name: str = "new"

    def checkpoint(self, name):
        return f"{self.root}/{self.name}/{name}"


def test_feed_publisher_stream(spark, tmp_path):
    from changestream.sources.feed import read_capture_stream

    capture = tmp_path / "capture"
    capture.mkdir()
    # a made-up capture: heartbeats, framing lines, good and bad payloads
    (capture / "part1.txt").write_text(
        ':ok\n\nevent: message\nid: [{"offset": 1}]\ndata: {"id": 1, "title": "Caf\\u00e9"}\n\n'
        'data:{"id": 2}\ndata: {broken\nretry: 3000\ndata: \t{"id": 3}\r\n', encoding="utf-8")
    layout = jobs.StreamLayout(str(tmp_path / "pub"))
    jobs.await_all([jobs.start_feed_publisher(read_capture_stream(spark, str(capture)), layout, "wiki-changes",
                                              trigger=ONCE)])
    topic = jobs.read_batches(spark, layout.table("topic"))
    payloads = sorted(bytes(r.value).decode("utf-8") for r in topic.collect())
    assert payloads == ['{"id": 1, "title": "Caf\\u00e9"}', '{"id": 2}', '{"id": 3}']
    assert all(r.key is None for r in topic.collect())
    assert [r.payload for r in jobs.read_batches(spark, layout.table("feed_rejects")).collect()] == ["{broken"]


def test_failed_check_keeps_the_old_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3), check=lambda rows: same_rows(rows, spark.range(3)))
    with pytest.raises(RuntimeError, match="failed its check"):
        table.write(spark.range(4), check=lambda rows: same_rows(rows, spark.range(3)))
    assert table.read().count() == 3


def test_publishing_under_a_new_checkpoint_keeps_earlier_messages(spark, tmp_path):
    from changestream.sources.feed import read_capture_stream

    root = str(tmp_path / "pub")
    for run in range(2):
        capture = tmp_path / f"capture{run}"
        capture.mkdir()
        (capture / "part.txt").write_text("".join(f'data: {{"id": {run * 10 + i}}}\n' for i in range(3 + run)) + "data: {\n")
        lines = read_capture_stream(spark, str(capture))
        jobs.await_all([jobs.start_feed_publisher(lines, NewCheckpoints(root, f"run{run}"), "wiki-changes", trigger=ONCE)])
    topic = jobs.read_batches(spark, f"{root}/tables/topic")
    assert topic.count() == 7 and topic.distinct().count() == 7
    assert jobs.read_batches(spark, f"{root}/tables/feed_rejects").count() == 2


def test_actions_are_matched_by_user_and_minute(spark, capsys):
    events = spark.range(1).selectExpr("0 partition", "id offset", "string(id) user", "string(id % 2) type", "'t' title", "timestamp_seconds(id) event_time")
    jobs.flagged_user_actions(events).explain()
    assert re.search(r"Join \[editor#\d+, minute#\d+L?\], \[user#\d+, action_minute#\d+L?\]", capsys.readouterr().out)


def test_archive_batches_hold_no_payloads(spark):
    comment = "a long comment " * 50
    rows = jobs.archive_batch(topic_frame(spark, [event(1, "u", 0, 5, comment=comment), "[1]", "{", None])).collect()
    assert [(r.offset, r.reason, r.rejected) for r in rows] == [(0, None, None), (1, "not_object", "[1]"), (2, "not_json", "{"), (3, "not_json", None)]
    assert len(str(rows[0])) < len(comment)
