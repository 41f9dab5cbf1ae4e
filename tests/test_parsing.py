"""Lenient and strict payload parsing, quarantine reasons and feed decoding."""

from pyspark.sql import functions as F

from conftest import T0_MS, topic_frame
from changestream.functions.json import strict_json_valid
from changestream.functions.text import text_as_number, utc_time_of_day
from changestream.operators.archive import archive_rows
from changestream.operators.events import event_objects, parse_events, timed_events, with_bot_flag, with_event_time
from changestream.operators.feed import decode_feed
from changestream.operators.quality import late_arrivals, split_malformed, timestamp_unit_audit
from changestream.operators.windows import namespace_counts
from changestream.sources.labels import LABELS_DDL, labels_csv_roundtrip

# Payload variants seen on live feeds; all made up for the test.
GOOD = '{"id": 1, "type": "edit", "bot": true, "namespace": 0, "timestamp": %d, "extra": {"a": [1]}}' % T0_MS
PAYLOADS = [
    GOOD,                                              # 0 strict object
    "{}",                                              # 1 empty object
    '{"id": 2.5, "namespace": "14", "timestamp": %d}' % T0_MS,  # 2 wrong types
    '{"id": 3, "timestamp": 17',                       # 3 truncated
    "",                                                # 4 empty
    "null",                                            # 5 JSON null
    "42",                                              # 6 number
    '[{"id": 4}]',                                     # 7 array
    "{'id': 5, 'timestamp': %d}" % T0_MS,              # 8 single-quoted names
    '{"id": 6, "timestamp": %d} {"id": 0}' % T0_MS,    # 9 trailing object
    '\t{"id": 7, "bot": "TRUE", "timestamp": %d} \r' % T0_MS,  # 10 padded
    '{"id": 8, "timestamp": %d}]x' % T0_MS,            # 11 trailing bracket
    '{"a": 1}, 0]',                                    # 12 trailing list tail
    '"change"',                                        # 13 string
    None,                                              # 14 null value
]


def test_lenient_fields(spark):
    rows = {r.offset: r for r in with_bot_flag(parse_events(topic_frame(spark, PAYLOADS))).collect()}
    assert rows[0].id == 1 and rows[0].bot == "true" and rows[0].is_bot
    assert rows[2].id is None and rows[2].namespace is None and rows[2].timestamp == T0_MS
    for off in (3, 4, 5, 6, 7, 13, 14):
        assert rows[off].id is None and rows[off].timestamp is None
    assert rows[8].id == 5 and rows[9].id == 6
    assert rows[10].id == 7 and rows[10].bot == "TRUE" and rows[10].is_bot is False
    assert all(r.is_bot is not None for r in rows.values())


def test_event_time_in_ms(spark):
    ev = with_event_time(parse_events(topic_frame(spark, [GOOD]), ("timestamp",), keep=()))
    assert ev.select(F.unix_millis("event_time")).first()[0] == T0_MS


def test_strict_kinds(spark):
    good, rejects = split_malformed(topic_frame(spark, PAYLOADS))
    reasons = {r.offset: r.reason for r in rejects.collect()}
    assert sorted(r.offset for r in good.collect()) == [0, 1, 2, 10]
    assert reasons == {3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object", 7: "not_object",
                       8: "not_json", 9: "not_json", 11: "not_json", 12: "not_json", 13: "not_object",
                       14: "not_json"}


def test_timestamp_audit_counts_objects_only(spark):
    seconds = '{"id": 9, "timestamp": %d}' % (T0_MS // 1000)
    audit = {r.unit: r for r in timestamp_unit_audit(topic_frame(spark, PAYLOADS + [seconds])).collect()}
    # objects without a timestamp: {} and the object before the text "], 0]"
    assert audit["missing"].events == 2
    assert audit["seconds"].events == 1
    assert audit["milliseconds"].events == 6
    assert event_objects(topic_frame(spark, PAYLOADS)).count() == 8


def test_decode_feed(spark):
    lines = [":ok", "", "event: message", "id: 7", 'data: {"id": 1}', 'data:{"id": 2}',
             'data: \t{"id": 3}\r', "data: {broken", "retry: 3000", "Data: {}", "data: [1, 2]",
             "data:", " data: {}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    all_rows = {r.line_no: (r.payload, r.valid) for r in decode_feed(df, validate=False).collect()}
    assert all_rows == {4: ('{"id": 1}', True), 5: ('{"id": 2}', True), 6: ('{"id": 3}', True),
                        7: ("{broken", False), 10: ("[1, 2]", True), 11: ("", False)}
    assert sorted(r.line_no for r in decode_feed(df).collect()) == [4, 5, 6, 10]


def test_decode_feed_strips_unicode_white_space(spark):
    lines = ["data: {\"id\": 1}　", "data: [1] ", "data: {\"t\": \"a b\"}\t\r"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    got = {r.line_no: (r.payload, r.valid) for r in decode_feed(df, validate=False).collect()}
    assert got == {0: ('{"id": 1}', True), 1: ("[1]", True), 2: ('{"t": "a b"}', True)}


def test_late_arrivals_boundaries(spark):
    from changestream.operators.quality import late_arrivals

    payloads = [{"id": i, "timestamp": T0_MS} for i in range(4)] + [{"id": 9}]
    ingest = [T0_MS + 60_000, T0_MS + 60_001, T0_MS - 5_000, T0_MS + 7_200_000, T0_MS + 999_999]
    got = sorted((r.id, r.lateness_ms) for r in late_arrivals(topic_frame(spark, payloads, ingest_ms=ingest)).collect())
    assert got == [(1, 60_001), (3, 7_200_000)]


def test_timestamp_unit_boundaries(spark):
    from changestream.operators.quality import timestamp_unit

    values = [None, 10**8 - 1, 10**8, 10**11 - 1, 10**11, 10**14 - 1, 10**14, -5]
    df = spark.createDataFrame([(v,) for v in values], "ts bigint")
    got = [r[0] for r in df.select(timestamp_unit(F.col("ts"))).collect()]
    assert got == ["missing", "other", "seconds", "seconds", "milliseconds", "milliseconds", "other", "other"]


def test_strict_json_takes_repeated_names_and_apostrophes(spark):
    texts = {'{"id":1,"id":2,"title":"O\'Neil"}': True, "{'id':1}": False, '{"a":"x\ty"}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in rows.select("t", strict_json_valid(F.col("t")).alias("ok")).collect()} == texts


def test_only_decimal_numbers_are_numeric(spark):
    texts = {"NaN": None, "Infinity": None, "12d": None, "": None, "12": 12.0, "-1.5e3": -1500.0, "1e30": 1e30}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", text_as_number(F.col("t")).alias("n"), utc_time_of_day(F.col("t")).alias("at"))
    got = {r.t: r for r in rows.collect()}
    assert {t: r.n for t, r in got.items()} == texts
    assert got["1e30"]["at"] is not None and got["NaN"]["at"] is None and got["12"]["at"] == "00:00:00"


def test_events_far_out_of_range_are_late_but_not_counted(spark):
    records = topic_frame(spark, [{"timestamp": ms, "id": 1, "namespace": 0} for ms in (-10**17, -2**63, 2**63 - 1, 9_223_372_036_854_775)])
    assert [r.event_time for r in late_arrivals(records).collect()] == [None, None]
    assert namespace_counts(timed_events(records)).collect() == []


def test_labels_survive_the_csv_file(spark, tmp_path):
    rows = [(1, " Main ", 'a "quoted"\nline, and more', "x"), (2, "b", None, "y")]
    labels = spark.createDataFrame(rows, LABELS_DDL)
    assert sorted(map(tuple, labels_csv_roundtrip(spark, labels, str(tmp_path / "labels")).collect())) == rows


def test_payloads_cut_off_inside_a_nested_value_have_no_fields(spark):
    cut = '{"id": 1, "namespace": 2, "timestamp": %d, "user": {"a":' % T0_MS
    records = topic_frame(spark, [cut, cut + " 1}}", '{"id": {"a": 1}, "namespace": 2, "user": 5} tail'])
    rows = {r.offset: (r.id, r.namespace, r.user) for r in parse_events(records).collect()}
    assert rows == {0: (None, None, None), 1: (1, 2, '{"a":1}'), 2: (None, 2, "5")}
    assert namespace_counts(timed_events(records)).count() == 2


def test_archived_numbers_are_plain_decimals(spark):
    spelled = {"1.50": "1.5", "1e3": "1000", "1000.0": "1000", "-0": "0", "-1.25E2": "-125", "1.5e-6": "0.0000015",
               "1e20": "1" + "0" * 20, "1500000099805.5": "1500000099805.5", '"1.50"': "1.50", '"1e3"': "1e3"}
    records = topic_frame(spark, [f'{{"id": {number}}}' for number in spelled])
    assert [r.id for r in archive_rows(records).orderBy("offset").collect()] == list(spelled.values())
