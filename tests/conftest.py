import datetime as dt
import json
import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

T0_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("changestream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


TOPIC_DDL = (
    "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, "
    "timestamp_type int, key binary, value binary"
)


def topic_frame(spark, payloads, ingest_ms=None, partition=0):
    """Topic records built from payloads (dicts are serialised as JSON, text
    is taken as is, None is a null value)."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, (dict, list)) else p
        ms = ingest_ms[i] if ingest_ms else T0_MS + 1000 * i
        ts = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)
        value = None if text is None else text.encode("utf-8")
        rows.append(("wiki-changes", partition, i, ts, 0, None, value))
    return spark.createDataFrame(rows, TOPIC_DDL)


def event(id_, user, ns, t_s, bot=False, **extra):
    """A change event at ``t_s`` seconds after 2024-01-01 00:00 UTC."""
    e = {"id": id_, "type": "edit", "title": f"Page_{id_}", "user": user, "bot": bot,
         "namespace": ns, "timestamp": T0_MS + int(t_s * 1000)}
    e.update(extra)
    return e


def secs(ts) -> int:
    """Seconds after 2024-01-01 00:00 UTC of a timestamp."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() - T0_MS / 1000)
