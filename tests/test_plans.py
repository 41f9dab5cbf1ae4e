"""Physical-plan shape: pruned scans, broadcast label joins, top-k without a
global sort, partial aggregation, and no Python in any plan."""

import pytest

from changestream.plans import activity, archive, ingest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_counts_scan_reads_only_value(spark, sf):
    p = plan(activity.namespace_counts(spark, sf))
    assert "ReadSchema: struct<value:binary>" in p
    assert "partial_count" in p


def test_label_join_is_broadcast(spark, sf):
    p = plan(activity.top_namespaces_labelled(spark, sf))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_top_k_without_global_sort(spark, sf):
    p = plan(archive.recent_events(spark, sf))
    assert "TakeOrderedAndProject" in p


def test_per_namespace_top_k_limits_before_shuffle(spark, sf):
    p = plan(archive.recent_events_by_namespace(spark, sf))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [
    activity.namespace_counts, activity.edit_rate, activity.user_activity_profile,
    archive.archive_rows, archive.feed_rows, archive.cells_to_events, ingest.decode_feed_all,
    ingest.parse_events,
])
def test_no_python_in_plans(spark, sf, job):
    p = plan(job(spark, sf))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p
