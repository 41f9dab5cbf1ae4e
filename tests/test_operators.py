"""Operator details: label joins with and without broadcast, per-namespace
ranking, time of day, and a hot key."""

from pyspark.sql import functions as F

from conftest import T0_MS, event, topic_frame
from changestream.functions.text import utc_time_of_day
from changestream.operators import archive as ar
from changestream.operators.events import timed_events
from changestream.operators.windows import namespace_counts, user_counts


def _labels(spark):
    return spark.createDataFrame([(0, "Main", "d", "content"), (-1, "Special", None, "infrastructure")],
                                 "namespace int, label string, description string, type string")


def test_utc_time_of_day(spark):
    df = spark.createDataFrame([(str(T0_MS + 3723_000),), ("-1000",), ("abc",), ("",), (None,), ("1772409627386",)],
                               "ts string")
    got = [r[0] for r in df.select(utc_time_of_day(F.col("ts"))).collect()]
    assert got == ["01:02:03", "23:59:59", None, None, None, "00:00:27"]


def test_recent_by_namespace_ranks_and_ties(spark):
    rows = [(f"NS0_{t}_{i}", "0", str(t)) for i, t in enumerate([5, 9, 9, 1])] + [("NS1_x_", "1", "abc")]
    df = spark.createDataFrame(
        [(k, "", "", "", "", "false", ns, ts) for k, ns, ts in rows],
        "row_key string, id string, type string, title string, user string, bot string, namespace string, timestamp string",
    )
    got = [(r.namespace, r.rank, r.row_key) for r in ar.recent_by_namespace(df, n=3).orderBy("namespace", "rank").collect()]
    assert got == [("0", 1, "NS0_9_1"), ("0", 2, "NS0_9_2"), ("0", 3, "NS0_5_0"), ("1", 1, "NS1_x_")]


def test_hot_key_counts_stay_exact(spark):
    # a third of all events come from one bot account in one namespace
    payloads = [event(i, "hotbot", 0, i % 120, bot=True) for i in range(300)]
    payloads += [event(1000 + i, f"u{i % 50}", i % 7, (i * 3) % 120) for i in range(600)]
    records = topic_frame(spark, payloads)
    counts = namespace_counts(timed_events(records, ("namespace",)))
    assert counts.agg(F.sum("change_count")).first()[0] == 2 * 900
    users = user_counts(timed_events(records, ("user",)))
    hot = users.where(F.col("user") == "hotbot").agg(F.sum("user_edit_count")).first()[0]
    assert hot == 300
