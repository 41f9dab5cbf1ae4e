"""Text, number and time helpers used by the display and archive operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (Java's \s under (?U) follows
# the Unicode White_Space property: space, tab, CR, LF, NBSP, ideographic
# space and the rest).
_OUTER_UNICODE_WS = "(?U)^\\s+|\\s+$"

# Largest magnitude in epoch milliseconds that fits a microsecond timestamp and
# leaves a day's room for the window around it.
MAX_EPOCH_MS = 9_223_372_036_854_775 - 86_400_000

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_unicode_ws(text: Column) -> Column:
    """Remove all leading and trailing Unicode white space.

    ``trim`` only removes spaces, so tabs and carriage returns around feed
    payloads need this instead."""
    return F.regexp_replace(text, _OUTER_UNICODE_WS, "")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when null or out of range."""
    return F.when(
        ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms)
    )


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds (bigint)."""
    return F.unix_millis(ts)


def text_as_number(text: Column) -> Column:
    """Text that spells a decimal number, as a double; else null ('NaN',
    'Infinity' and '12d' too, which a cast would take).

    Used to order archived timestamps, which are stored as text."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def utc_time_of_day(ms_text: Column) -> Column:
    """'HH:mm:ss' in UTC of an epoch-millisecond value stored as text, or null
    when the text is not numeric.  Computed arithmetically so the result does
    not depend on the session time zone."""
    ms = text_as_number(ms_text)
    secs = F.floor(F.pmod(ms, F.lit(86_400_000.0)) / 1000)
    return F.when(
        ms.isNotNull() & (F.abs(ms) < F.lit(float("inf"))),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(secs / 3600).cast("int"),
            F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
        ),
    )


def base64_text(text: Column) -> Column:
    """Standard base64 (with padding) of the UTF-8 bytes of ``text`` on one
    line, whatever its length."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")


def unbase64_text(b64: Column) -> Column:
    """Inverse of ``base64_text``."""
    return F.decode(F.unbase64(b64), "UTF-8")
