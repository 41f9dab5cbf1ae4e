"""Captured server-sent-events feeds.

A feed is text lines: ``event: message``, ``id: ...``, ``data: {json}``,
blank separators, ``:`` heartbeats and ``retry:`` hints.  Only ``data:``
lines carry change events.  Each line stands alone, so decoding needs no
ordering and runs in any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import strict_json_valid
from ..functions.text import strip_unicode_ws

DATA_PREFIX = "data:"


def decode_feed(lines: DataFrame, validate: bool = True) -> DataFrame:
    """Payloads of the ``data:`` lines.

    ``lines`` has ``value`` and, for captures, ``line_no`` (carried along
    when present; a text stream has none).  The payload is the text after
    the prefix with outer Unicode white space removed.  With ``validate``
    only payloads that are strict JSON (of any kind) remain, as
    ``(line_no, payload)``; without it every data line remains, with a
    boolean ``valid``."""
    position = ["line_no"] if "line_no" in lines.columns else []
    data = lines.where(F.col("value").startswith(DATA_PREFIX)).select(
        *position,
        strip_unicode_ws(F.expr(f"substring(value, {len(DATA_PREFIX) + 1})")).alias("payload"),
    )
    valid = strict_json_valid(F.col("payload"))
    if validate:
        return data.where(valid)
    return data.withColumn("valid", valid)

