"""Archive rows, keys, cells and upserts."""

import base64

from pyspark.sql import functions as F

from conftest import T0_MS, event, topic_frame
from changestream.functions.json import EVENT_FIELDS
from changestream.operators import archive as ar
from changestream.sources.warehouse import VersionedTable


def test_defaults_and_key(spark):
    recs = topic_frame(
        spark,
        [{"id": 7, "namespace": 14, "timestamp": T0_MS}, {}, {"id": 0, "user": "", "bot": "False", "namespace": 0}],
        ingest_ms=[T0_MS + 5, T0_MS, T0_MS + 9],
    )
    rows = {r.offset: r for r in ar.archive_rows(recs).collect()}
    assert rows[0].row_key == f"NS14_{T0_MS}_7" and rows[0].bot == "false" and rows[0].type == ""
    assert rows[1].row_key == f"NS0_{T0_MS}_" and rows[1].id == "" and rows[1].timestamp == str(T0_MS)
    assert rows[2].bot == "False" and rows[2].id == "0" and rows[2].timestamp == str(T0_MS + 9)


def test_numbers_and_strings_as_text(spark):
    recs = topic_frame(spark, ['{"id": 1500000005004.5, "namespace": "828", "timestamp": "17", "title": "a\\u00e9"}'])
    r = ar.archive_rows(recs).first()
    assert (r.id, r.namespace, r.timestamp, r.title) == ("1500000005004.5", "828", "17", "aé")


def test_latest_record_wins(spark):
    payload = {"id": 1, "namespace": 0, "timestamp": T0_MS}
    recs = topic_frame(spark, [dict(payload, title="old"), dict(payload, title="new")],
                       ingest_ms=[T0_MS + 1, T0_MS + 2])
    out = ar.archive_from_records(recs).collect()
    assert len(out) == 1 and out[0].title == "new"


def test_key_order_is_binary(spark):
    recs = topic_frame(spark, [{"id": 1, "namespace": n, "timestamp": T0_MS} for n in (-1, 0, 1, 2, 10, 14, 100, 118)])
    keys = [r.row_key.split("_")[0] for r in ar.scan_first(ar.archive_from_records(recs), 100).collect()]
    assert keys == ["NS-1", "NS0", "NS100", "NS10", "NS118", "NS14", "NS1", "NS2"]


def test_cells_round_trip_and_base64(spark):
    long_title = "Talk:" + "été " * 30 + ": fin"
    recs = topic_frame(spark, [{"id": 1, "title": long_title, "namespace": 1, "timestamp": T0_MS}, {"id": 2}])
    rows = ar.archive_from_records(recs)
    cells = ar.to_cells(rows)
    assert cells.count() == 14
    versioned = cells.withColumn("version", F.lit(1).cast("bigint"))
    back = ar.from_cells(versioned).select("row_key", *EVENT_FIELDS)
    assert sorted(back.collect()) == sorted(rows.collect())
    encoded = ar.cells_base64(cells).collect()
    assert all("\n" not in r.value_b64 and "\r" not in r.value_b64 for r in encoded)
    decoded = sorted(tuple(base64.b64decode(x).decode("utf-8") for x in r) for r in encoded)
    assert decoded == sorted(tuple(r) for r in cells.collect())


def test_from_cells_newest_version_and_missing(spark):
    cells = spark.createDataFrame(
        [("k1", "event:title", "a", 1), ("k1", "event:title", "b", 2), ("k1", "event:id", "9", 1),
         ("k2", "event:other", "x", 1), ("k3", "event:user:extra", "u", 1)],
        "row_key string, column string, value string, version bigint",
    )
    exact = {r.row_key: r for r in ar.from_cells(cells).collect()}
    assert exact["k1"].title == "b" and exact["k1"].id == "9" and exact["k1"].user is None
    assert exact["k2"].title is None and exact["k3"].user is None
    split = {r.row_key: r for r in ar.from_cells(cells, exact=False).collect()}
    assert split["k3"].user == "u"
    compact = ar.compact_cells(cells)
    assert compact.count() == 4
    assert sorted(ar.compact_cells(compact).collect()) == sorted(compact.collect())


def test_merge_later_write_wins_new_on_tie(spark):
    schema = "row_key string, id string, type string, title string, user string, bot string, namespace string, timestamp string, write_ms bigint"
    old = spark.createDataFrame([("a", "1", "", "old", "", "false", "0", "1", 10),
                                 ("b", "2", "", "old", "", "false", "0", "1", 10),
                                 ("c", "3", "", "old", "", "false", "0", "1", 30)], schema)
    new = spark.createDataFrame([("a", "1", "", "new", "", "false", "0", "1", 20),
                                 ("b", "2", "", "new", "", "false", "0", "1", 10),
                                 ("c", "3", "", "new", "", "false", "0", "1", 20),
                                 ("d", "4", "", "new", "", "false", "0", "1", 1)], schema)
    got = {r.row_key: r.title for r in ar.merge_archive(old, new).collect()}
    assert got == {"a": "new", "b": "new", "c": "old", "d": "new"}


def test_versioned_table_replaces(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_repair_leaves_nothing_to_repair(spark):
    new = ar.latest_rows(ar.archive_rows(topic_frame(spark, [event(i, f"u{i}", 0, i) for i in range(4)])))
    cells = ar.to_cells(new).withColumn("version", F.lit(1).cast("bigint"))
    # one event is not archived, one lacks its title, one has another user
    archived = cells.where("row_key not like '%\\_1' and not (row_key like '%\\_2' and column = 'event:title')").withColumn(
        "value", F.expr("if(row_key like '%\\_3' and column = 'event:user', 'kept', value)"))
    missing = ar.missing_events(archived, new)
    assert sorted((r.id, r.reason, r.title, len(r.absent)) for r in missing.collect()) == [
        ("1", "missing", "Page_1", 7), ("2", "partial", "Page_2", 1)]
    repaired = archived.unionByName(ar.repair_cells(missing))
    assert ar.missing_events(repaired, new).count() == 0
    assert {r.id: r.user for r in ar.from_cells(repaired).collect()} == {"0": "u0", "1": "u1", "2": "u2", "3": "kept"}


def test_export_restores_text_exactly(spark):
    rows = [("k é", "event:title", " a\n\"b\" ", 1), ("k é", "event:title", "old", 0), ("k é", "event:user", "", 1),
            ("k é", "event:user:x", "later name", 1), ("k é", "other", "ignored", 1), ("k2", "event:id", "7", 1)]
    cells = spark.createDataFrame(rows, "row_key string, column string, value string, version bigint")
    lines = ar.export_lines(cells)
    assert lines.count() == 2
    got = {r.row_key: (r.id, r.title, r.user, r.bot) for r in ar.import_lines(lines).collect()}
    assert got == {"k é": (None, " a\n\"b\" ", "", None), "k2": ("7", None, None, None)}
