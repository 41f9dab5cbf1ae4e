"""A small hand-built feed with known answers: a six-edit burst (flagged),
exactly five edits (not flagged), a rank tie, a bot burst split across a
minute boundary and an unlabelled namespace."""

import pytest
from pyspark.sql import functions as F

from conftest import event, secs, topic_frame
from changestream.operators import reports
from changestream.operators.archive import archive_from_records
from changestream.operators.events import timed_events
from changestream.operators.windows import detect_anomalies, namespace_counts, user_counts
from changestream.plans.archive import overview


@pytest.fixture(scope="module")
def records(spark):
    evs = []
    for t in (0, 5, 10, 15, 20, 25):
        evs.append(("ana", False, 0, t))
    for t in (30, 35, 40, 45, 50):
        evs.append(("bo", False, 1, t))
    evs.append(("di", False, 1, 31))
    for t in (57, 58, 59, 60, 61, 62):
        evs.append(("cy", True, 828, t))
    return topic_frame(spark, [event(i + 1, u, ns, t, bot=b) for i, (u, b, ns, t) in enumerate(evs)])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(0, "Main Article", "articles", "content"), (1, "Talk", None, "discussion")],
        "namespace int, label string, description string, type string",
    )


@pytest.fixture(scope="module")
def counts(records):
    return namespace_counts(timed_events(records, ("namespace",)))


def test_user_counts_and_anomalies(records):
    uc = user_counts(timed_events(records, ("user",)))
    got = sorted((secs(r.window_start), r.user, r.user_edit_count) for r in uc.collect())
    assert got == [(0, "ana", 6), (0, "bo", 5), (0, "cy", 3), (0, "di", 1), (60, "cy", 3)]
    flagged = detect_anomalies(uc).collect()
    assert [(secs(r.window_start), r.user, r.user_edit_count, r.anomaly) for r in flagged] == [(0, "ana", 6, True)]
    summary = reports.anomaly_summary(detect_anomalies(uc)).collect()
    assert [(r.user, r.peak_edits_per_min, r.flagged_windows, secs(r.first_flagged), secs(r.last_flagged))
            for r in summary] == [("ana", 6, 1, 0, 0)]


def test_totals_latest_and_rates(counts):
    totals = sorted(tuple(r) for r in reports.namespace_totals(counts).collect())
    assert totals == [(0, 12), (1, 12), (828, 12)]
    once = sorted(tuple(r) for r in reports.namespace_totals(counts, non_overlapping=True).collect())
    assert once == [(0, 6), (1, 6), (828, 6)]
    latest = sorted((r.namespace, secs(r.window_start), r.change_count) for r in reports.latest_counts(counts).collect())
    assert latest == [(0, 0, 6), (1, 30, 6), (828, 60, 3)]
    carried = sorted((secs(r.window_start), r.total_edits) for r in reports.edit_rate(counts).collect())
    assert carried == [(-30, 6), (0, 15), (30, 18), (60, 15)]
    plain = sorted((secs(r.window_start), r.total_edits) for r in reports.edit_rate(counts, False).collect())
    assert plain == [(-30, 6), (0, 15), (30, 12), (60, 3)]


def test_overview(records, counts):
    row = overview(reports.total_edits(counts), archive_from_records(records)).first()
    assert tuple(row) == (36, 18, 6, 12)


def test_empty_input(spark):
    empty = topic_frame(spark, [])
    c = namespace_counts(timed_events(empty, ("namespace",)))
    assert c.count() == 0
    assert tuple(overview(reports.total_edits(c), archive_from_records(empty)).first()) == (0, 0, 0, 0)
    assert reports.total_edits(c, non_overlapping=True).first()[0] == 0


def test_edit_rate_carries_idle_namespaces(spark):
    rows = [(0, "A", 6), (30, "B", 6), (60, "B", 3)]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2]) for r in rows], "s int, namespace string, change_count bigint"
    ).select(F.timestamp_seconds(F.col("s") + 1704067200).alias("window_start"), "namespace", "change_count")
    got = sorted((secs(r.window_start), r.total_edits) for r in reports.edit_rate(df).collect())
    assert got == [(0, 6), (30, 12), (60, 9)]


def test_edit_rate_spans_blocks(spark):
    # points on both sides of a day boundary exercise the block offsets
    day = 86400
    rows = [(day - 30, 1, 2), (day, 1, 5), (day + 30, 2, 1), (3 * day, 1, 1)]
    df = spark.createDataFrame(rows, "s bigint, namespace bigint, change_count bigint").select(
        F.timestamp_seconds(F.col("s")).alias("window_start"), "namespace", "change_count")
    got = sorted((int(r.window_start.timestamp()), r.total_edits) for r in reports.edit_rate(df).collect())
    assert got == [(day - 30, 2), (day, 5), (day + 30, 6), (3 * day, 2)]


def test_reports_from_events_table_equal_raw(spark, tmp_path, data_root):
    from changestream.plans import activity
    from changestream.plans.events_table import build_events_table, timed_from_table

    data_dir = f"{data_root}/odd"
    path = build_events_table(spark, data_dir, str(tmp_path / "events"))
    from_table = namespace_counts(timed_from_table(spark, path, ("namespace",)))
    raw = activity.namespace_counts(spark, data_dir)
    assert from_table.count() == raw.count() > 0
    assert from_table.exceptAll(raw).count() == 0
    users = user_counts(timed_from_table(spark, path, ("user",)))
    assert users.exceptAll(activity.user_counts(spark, data_dir)).count() == 0


def test_edit_rate_carries_across_idle_days(spark):
    # namespace 1 is idle for two whole days; its last count carries over
    day = 86400
    rows = [(10, 1, 4), (10, 2, 1), (day + 10, 2, 2), (3 * day + 10, 2, 5), (3 * day + 40, 1, 7),
            (3 * day + 70, None, 3)]
    df = spark.createDataFrame(rows, "s bigint, namespace bigint, change_count bigint").select(
        F.timestamp_seconds(F.col("s")).alias("window_start"), "namespace", "change_count")
    got = sorted((int(r.window_start.timestamp()), r.total_edits) for r in reports.edit_rate(df).collect())
    assert got == [(10, 5), (day + 10, 6), (3 * day + 10, 9), (3 * day + 40, 12), (3 * day + 70, 15)]
