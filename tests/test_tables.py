"""Result tables: window layouts, the label CSV, repointed tables."""

import datetime as dt

import pytest

from changestream.sources import warehouse
from changestream.sources.labels import labels_csv_roundtrip

LABELS = [(0, "Main, Article", 'Say "hi"', "content"), (1, "Talk", None, "discussion"), (-1, "Spécial", "", "infrastructure")]


def test_label_csv_round_trip(spark, tmp_path):
    labels = spark.createDataFrame(LABELS, "namespace int, label string, description string, type string")
    back = labels_csv_roundtrip(spark, labels, str(tmp_path / "labels"))
    assert dict(back.dtypes)["namespace"] == "int"
    got = {r.namespace: tuple(r) for r in back.collect()}
    assert got[0] == LABELS[0] and got[1] == LABELS[1]
    assert got[-1][1] == "Spécial"


def test_window_layouts_read_alike(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    flat = spark.createDataFrame(
        [(t0, t0 + dt.timedelta(minutes=1), 0, 3), (t0, t0 + dt.timedelta(minutes=1), None, 1)],
        "window_start timestamp, window_end timestamp, namespace bigint, change_count bigint",
    )
    nested_path = warehouse.write_new(warehouse.to_layout(flat, "nested"), str(tmp_path / "nested"))
    flat_path = warehouse.write_new(flat, str(tmp_path / "flat"))
    a = warehouse.read_window_table(spark, nested_path)
    b = warehouse.read_window_table(spark, flat_path)
    assert a.columns == b.columns
    key = repr
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key) == sorted(flat.collect(), key=key)


def test_window_reader_refuses_unknown_layout(spark, tmp_path):
    path = warehouse.write_new(spark.range(3), str(tmp_path / "other"))
    with pytest.raises(ValueError):
        warehouse.read_window_table(spark, path)


def test_report_table_is_repointed_not_deleted(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reports_t LOCATION '{tmp_path}/db'")
    first = warehouse.save_report(spark, spark.range(2), "reports_t.r", str(tmp_path / "r"))
    second = warehouse.save_report(spark, spark.range(5), "reports_t.r", str(tmp_path / "r"))
    assert spark.table("reports_t.r").count() == 5
    assert first != second and spark.read.parquet(first).count() == 2


def test_managed_table_is_not_replaced(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS managed_t LOCATION '{tmp_path}/db2'")
    spark.range(1).write.saveAsTable("managed_t.m")
    with pytest.raises(RuntimeError):
        warehouse.save_report(spark, spark.range(3), "managed_t.m", str(tmp_path / "m"))
    assert spark.table("managed_t.m").count() == 1
