"""Jobs over the long-retention topic on small cases made up for the tests."""

import itertools
import random

from conftest import T0_MS, event, topic_frame
from changestream.operators import daily
from changestream.operators.archive import archive_from_records, newest_from_records, recent_events
from changestream.operators.events import parse_events, timed_events

HOUR = 3600


def page_events(spark, events):
    records = topic_frame(spark, events).withColumnRenamed("timestamp", "ingest_time")
    fields = ("type", "wiki", "title", "user", "timestamp", "length", "revision")
    return parse_events(records, fields, keep=("partition", "offset", "ingest_time"))


def test_loading_a_day_again_changes_nothing(spark, tmp_path):
    day = 86_400
    events = [event(i, "ab"[i % 2], 0, i * 5000) for i in range(40)] + [event(99, "late", 0, 10)]
    records = topic_frame(spark, events, [T0_MS + i * 5_000_000 for i in range(40)] + [T0_MS + 2 * day * 1000])
    days = daily.ingest_days(records)
    assert len(days) == 3
    read = lambda: sorted(map(tuple, daily.read_days(spark, str(tmp_path / "load")).collect()))
    for d in days:
        daily.load_day(records, d, str(tmp_path / "load"))
    once = read()
    assert [r[2:] for r in once] == [(19, 0, 3, 2), (17, 0, 2, 1), (5, 0, 2, 1)]
    daily.load_day(records, days[0], str(tmp_path / "load"))
    assert read() == once
    assert sum(r[2] for r in once) == timed_events(records).count()


def test_newest_events_over_many_tasks(spark):
    events = [event(i % 90, "u", i % 3, i % 90) for i in range(400)] + [{"id": 7, "timestamp": "soon"}]
    records = topic_frame(spark, events, [T0_MS + 1000 * (i % 97) for i in range(401)]).repartition(7)
    want = recent_events(archive_from_records(records), 20).collect()
    assert newest_from_records(records, 20).collect() == want
