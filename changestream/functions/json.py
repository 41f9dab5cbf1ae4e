"""JSON parsing expressions for change-event payloads.

Two parsing policies exist side by side, because the jobs downstream of the
topic treat bad input differently:

* The *lenient* policy (``lenient_fields``) is the one the counting jobs use.
  It accepts one JSON object with outer white space, single-quoted names and
  trailing text after the object.  Numeric fields take JSON integers only;
  text fields keep whatever value the payload holds, rendered as text.
* The *strict* policy (``strict_json_valid``) is the one the archive and
  the quarantine use: RFC 8259 JSON with double-quoted names and strings and
  nothing after the value but white space.

Spark's JSON readers all ignore text after the first value, so strictness is
checked by counting the elements of the payload inside two array wrappers:
``[T]`` must hold exactly one element and ``[T,0]`` exactly two.  If a ``]``
inside ``T`` closed the first wrapper early, the second wrapper would close
at the same place and hold one element; if text after the value started with
``,`` the first wrapper would hold two or more; anything else after the value
makes both fail.  Counting only tokenizes the text.  The tokenizer behind it
tolerates single quotes and raw control characters, so the few payloads that
contain either are parsed once more with single quotes disallowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The seven change-event fields every job reads, with the types the stream
# applies on read.  ``bot`` is text because feeds send it both as a JSON
# boolean and as strings such as "true" or "yes".
EVENT_FIELDS = ("id", "type", "title", "user", "bot", "namespace", "timestamp")
EVENT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("type", StringType()),
        StructField("title", StringType()),
        StructField("user", StringType()),
        StructField("bot", StringType()),
        StructField("namespace", LongType()),
        StructField("timestamp", LongType()),
    ]
)

# What only page reports read: the wiki, and the page's length and revision number
# before and after the change.
_BEFORE_AFTER = StructType([StructField("old", LongType()), StructField("new", LongType())])
PAGE_SCHEMA = StructType(
    [StructField("wiki", StringType()), StructField("length", _BEFORE_AFTER), StructField("revision", _BEFORE_AFTER)]
)

# Holds the text of a payload that the parser could not read in full.
_CORRUPT = "_corrupt"

# JSON white space: space, tab, line feed and carriage return.
_JSON_WS = "[ \\t\\n\\r]*"


def event_schema(fields=EVENT_FIELDS) -> StructType:
    """The schema of the given event and page ``fields``.

    Parsing only the fields a job needs keeps the JSON converter from
    materialising the rest."""
    wanted = set(fields)
    known = EVENT_SCHEMA.fields + PAGE_SCHEMA.fields
    unknown = wanted - {f.name for f in known}
    if unknown:
        raise ValueError(f"unknown event fields: {sorted(unknown)}")
    return StructType([f for f in known if f.name in wanted])


def lenient_fields(text: Column, fields=EVENT_FIELDS) -> Column:
    """Struct of the requested event fields under the lenient policy.

    A payload that is not a JSON object, truncated ones included, gives a null
    struct or one of nulls; a field of the wrong type gives null for that field
    only.  The parser keeps the fields it read before a payload breaks off
    inside a nested value, so what it reports as corrupt is checked whole."""
    schema = event_schema(fields).add(_CORRUPT, StringType())
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT})
    whole = lambda e: e[_CORRUPT].isNull() | F.json_object_keys(e[_CORRUPT]).isNotNull()
    return F.transform(F.array(parsed), lambda e: F.when(whole(e), e))[0]


def lenient_is_object(text: Column) -> Column:
    """True when ``text`` parses as one JSON object under the lenient policy.

    Parsing into a string map accepts any field value, so only payloads that
    are not objects (truncated text, arrays, scalars) give null."""
    return F.from_json(text, "map<string,string>").isNotNull() & text.rlike(
        "^" + _JSON_WS + "\\{"
    )


def _element_count(text: Column, suffix: str) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))


def _without_quirks(text: Column) -> Column:
    """False for single-quoted names and raw control characters in strings."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"}).isNotNull()


def strict_json_valid(text: Column) -> Column:
    """True when ``text`` is strict JSON of any kind with only white space
    around it; false otherwise (also for null)."""
    needs_parser = text.rlike("['\\x00-\\x1F]")
    valid = (
        (_element_count(text, "]") == 1)
        & (_element_count(text, ",0]") == 2)
        & (~needs_parser | _without_quirks(text))
    )
    return F.coalesce(valid, F.lit(False))


def starts_object(text: Column) -> Column:
    """True when the first non-white-space character is ``{``."""
    return text.rlike("^" + _JSON_WS + "\\{")


def strict_kind(text: Column) -> Column:
    """'object', 'not_object' (valid JSON of another kind) or 'not_json'."""
    return (
        F.when(~strict_json_valid(text), F.lit("not_json"))
        .when(starts_object(text), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def is_strict_object(text: Column) -> Column:
    """True when ``text`` is one strict JSON object."""
    return strict_json_valid(text) & F.coalesce(starts_object(text), F.lit(False))


# A value that a string-typed JSON field renders in floating-point form
# (a JSON number with a fraction or exponent).  Such numbers are re-read
# from the payload so the archive keeps their decimal text.
_FLOAT_TEXT = "^-?[0-9]+(\\.[0-9]+([eE][-+]?[0-9]+)?|[eE][-+]?[0-9]+)$"


def text_fields_schema(fields) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def exact_number_text(raw: Column, text: Column, field: str) -> Column:
    """``raw`` (a field as the string-typed parser renders it), except that a
    number with a fraction or exponent is re-read from ``text`` and written as
    a plain decimal without exponent or trailing zeros."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    exact = F.try_variant_get(value, "$", "string")
    plain = F.when(F.schema_of_variant(value) == "DOUBLE", _plain_decimal(exact)).otherwise(exact)
    return F.when(raw.rlike(_FLOAT_TEXT), F.coalesce(plain, raw)).otherwise(raw)


def _plain_decimal(number: Column) -> Column:
    """A number's text without exponent, up to 21 digits before the point;
    numbers that are larger keep their text."""
    small = F.abs(number.try_cast("double")) < 1
    digits = F.when(small, number.try_cast("decimal(38,37)").cast("string")).otherwise(
        number.try_cast("decimal(38,17)").cast("string")
    )
    return F.coalesce(F.regexp_replace(digits, "\\.?0+$", ""), number)
