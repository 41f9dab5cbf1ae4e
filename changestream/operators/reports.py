"""Reports over window counts and anomalies: totals, rankings, top-k lists,
the latest count per namespace and the edit-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import is_bot
from .windows import minute_aligned


def namespace_totals(counts: DataFrame, non_overlapping: bool = False) -> DataFrame:
    """``total_edits`` per namespace: the sum of its window counts.

    Sliding windows overlap, so every event counts twice; with
    ``non_overlapping`` only minute-aligned windows count and every event
    counts once."""
    if non_overlapping:
        counts = counts.where(minute_aligned(F.col("window_start")))
    return counts.groupBy("namespace").agg(
        F.sum("change_count").cast("bigint").alias("total_edits")
    )


def total_edits(counts: DataFrame, non_overlapping: bool = False) -> DataFrame:
    """One row: the sum of all window counts, 0 on empty input."""
    if non_overlapping:
        counts = counts.where(minute_aligned(F.col("window_start")))
    return counts.agg(
        F.coalesce(F.sum("change_count"), F.lit(0)).cast("bigint").alias("total_edits")
    )


def top_namespaces(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` namespaces with the greatest ``total_edits``, ties by
    namespace ascending (null first).  Planned as a top-k, not a full sort."""
    return totals.orderBy(
        F.col("total_edits").desc(), F.col("namespace").asc_nulls_first()
    ).limit(n)


def rank_activity(counts: DataFrame) -> DataFrame:
    """``activity_rank`` by count, descending, within each window start; ties
    share a rank and leave gaps (1, 1, 3)."""
    w = Window.partitionBy("window_start").orderBy(F.col("change_count").desc())
    return counts.withColumn("activity_rank", F.rank().over(w))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Per namespace, its count row with the greatest ``window_start``.

    A max-by aggregate, so a busy namespace is reduced map-side before the
    shuffle.  Columns: namespace, change_count, window_start, window_end."""
    latest = F.max_by(
        F.struct("change_count", "window_start", "window_end"), F.col("window_start")
    )
    return counts.groupBy("namespace").agg(latest.alias("_l")).select(
        "namespace", "_l.change_count", "_l.window_start", "_l.window_end"
    )


def top_current(latest: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` namespaces with the largest latest count, ties by namespace
    ascending (null first)."""
    return latest.orderBy(
        F.col("change_count").desc(), F.col("namespace").asc_nulls_first()
    ).limit(n)


# Width of the blocks the edit-rate running sum is split into.  Each block is
# summed in its own task; only one row per block meets in the block offsets.
RATE_BLOCK_SECONDS = 86_400


def _running_total(per_window: DataFrame, value: str) -> DataFrame:
    """Running sum of ``value`` over ``window_start`` order, computed in two
    levels so that no single task sees the whole series: a running sum inside
    each day, plus the total of all earlier days."""
    block = F.floor(F.unix_seconds(F.col("window_start")) / RATE_BLOCK_SECONDS)
    blocked = per_window.withColumn("_block", block)
    inner = Window.partitionBy("_block").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = blocked.withColumn("_within", F.sum(value).over(inner))
    block_sums = blocked.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select(
        "_block", F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    return within.join(offsets, "_block").select(
        "window_start", (F.col("_within") + F.col("_offset")).cast("bigint").alias("total_edits")
    )


def _previous_counts(counts: DataFrame) -> DataFrame:
    """``counts`` with ``_prev``: the namespace's count in its previous
    window (0 for its first), computed per namespace and day block so that
    no task holds a namespace's whole history.  Inside a block a lag finds
    the previous window; the first window of a block takes the last count of
    the namespace's nearest earlier block from a table of one row per
    namespace and block."""
    block = F.floor(F.unix_seconds(F.col("window_start")) / RATE_BLOCK_SECONDS)
    blocked = counts.withColumn("_block", block)
    in_block = Window.partitionBy("namespace", "_block").orderBy("window_start")
    with_lag = blocked.withColumn("_lag", F.lag("change_count", 1).over(in_block))
    last = blocked.groupBy("namespace", "_block").agg(
        F.max_by("change_count", "window_start").alias("_last")
    )
    by_block = Window.partitionBy("namespace").orderBy("_block")
    carried = last.select(
        "namespace", "_block", F.lag("_last", 1, 0).over(by_block).alias("_carried")
    )
    joined = with_lag.join(
        carried,
        (with_lag["_block"] == carried["_block"]) & with_lag["namespace"].eqNullSafe(carried["namespace"]),
    )
    return joined.select(
        with_lag["window_start"],
        with_lag["namespace"],
        with_lag["change_count"],
        F.coalesce(F.col("_lag"), F.col("_carried")).alias("_prev"),
    )


def edit_rate(counts: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Edit-rate series, one point per distinct ``window_start``.

    With ``carry_forward`` a point is the sum, over every namespace seen so
    far, of its count at its latest window not after the point, so idle
    namespaces keep their last count.  Computed as per-namespace changes
    (count minus the namespace's previous count) summed per window and then
    accumulated.  Without it, a point is the plain total of its window."""
    if not carry_forward:
        return counts.groupBy("window_start").agg(
            F.sum("change_count").cast("bigint").alias("total_edits")
        )
    deltas = _previous_counts(counts).withColumn("_delta", F.col("change_count") - F.col("_prev"))
    per_window = deltas.groupBy("window_start").agg(F.sum("_delta").alias("_delta"))
    return _running_total(per_window, "_delta")


def rate_tail(rate: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` points of a rate series, oldest first."""
    return rate.orderBy(F.col("window_start").desc()).limit(n).orderBy("window_start")


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Per user over flagged windows: peak count, number of flagged windows,
    first and last flagged window start."""
    return anomalies.groupBy("user").agg(
        F.max("user_edit_count").alias("peak_edits_per_min"),
        F.count(F.lit(1)).alias("flagged_windows"),
        F.min("window_start").alias("first_flagged"),
        F.max("window_start").alias("last_flagged"),
    )


def top_anomalous_users(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the highest peak, ties by user (null first)."""
    return summary.orderBy(
        F.col("peak_edits_per_min").desc(), F.col("user").asc_nulls_first()
    ).limit(n)


def recent_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest flagged windows, newest first, ties by user (null first)."""
    return anomalies.where(F.col("anomaly").eqNullSafe(True)).orderBy(
        F.col("window_start").desc(), F.col("user").asc_nulls_first()
    ).limit(n)


def activity_subtotals(events: DataFrame) -> DataFrame:
    """Changes, bot changes and different editors by wiki, namespace and type, with
    all subtotals and the grand total.

    The flags ``by_wiki``, ``by_namespace`` and ``by_type`` tell a subtotal from a
    group of nulls.  Events are first counted per editor, so the eight groupings
    repeat these counts rather than the events."""
    keys = ["wiki", "namespace", "type"]
    per_user = events.groupBy(*keys, "user").agg(F.count("*").alias("n"), F.count_if(is_bot(F.col("bot"))).alias("bots"))
    totals = per_user.cube(*keys).agg(
        *[(F.grouping(k) == 0).alias(f"by_{k}") for k in keys],
        F.sum("n").alias("changes"), F.sum("bots").alias("bot_changes"), F.count_distinct("user").alias("editors"),
    )
    return totals.select("by_wiki", "by_namespace", "by_type", *keys, "changes", "bot_changes", "editors")


HOURS_PER_DAY = 24


def hour_baseline(events: DataFrame, least: int = 5, factor: float = 2.0) -> DataFrame:
    """Changes per namespace and clock hour (UTC) beside what is usual: the mean of
    the same hour on earlier days.

    Days on which the whole topic was silent in that hour don't count; where only the
    namespace was, it counts as 0.  ``unusual`` marks hours with more than ``least``
    changes and more than ``factor`` times the usual number."""
    number = F.floor(F.unix_seconds("event_time") / 3600)
    counts = events.groupBy("namespace", number.alias("n")).agg(F.count("*").alias("changes"))
    hour_of_day = F.pmod("n", F.lit(HOURS_PER_DAY))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each hour of the topic
    active = counts.select("n").distinct().withColumn("earlier_days", F.count("*").over(earlier(hour_of_day)))
    seen = F.coalesce(F.sum("changes").over(earlier("namespace", hour_of_day)), F.lit(0))
    rows = counts.withColumn("seen", seen).join(active, "n")
    usual = F.when(F.col("earlier_days") > 0, F.col("seen") / F.col("earlier_days"))
    return rows.select(
        "namespace", F.timestamp_seconds(F.col("n") * 3600).alias("hour"), "changes", "earlier_days", usual.alias("usual_changes"),
        F.when(usual.isNotNull(), (F.col("changes") > least) & (F.col("changes") > factor * usual)).alias("unusual"),
    )
