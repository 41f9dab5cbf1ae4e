"""Secrets in small texts.  All credentials here are made up for the tests."""

import base64
import gzip
import random
import zlib
from urllib.parse import quote

import pytest

from changestream.llm.secrets import KINDS, find_secrets, secret_spans

MADE_UP = "password: hunter2hunter2"


def spans(text):
    return [(KINDS[k], text[a:b], d) for a, k, b, d in find_secrets(text)]


def test_plain_secrets():
    assert spans("x API_key = 'abcd1234' y") == [("assign", "API_key = 'abcd1234", False)]
    assert spans("token=short, toKen:token:abcdefgh1") == []
    assert spans("é AKIA1234567890AB AKIA123") == [("access", "AKIA1234567890AB", False)]
    assert spans("0123456789abcdef" * 2 + " " + "a" * 31) == [("hex", "0123456789abcdef" * 2, False)]
    assert spans("paſsword=abcdefgh toKen=abcdefgh") == []


@pytest.mark.parametrize("wrap", [
    lambda t: base64.b64encode(t).decode(),
    lambda t: base64.urlsafe_b64encode(gzip.compress(t)).decode(),
    lambda t: base64.b64encode(zlib.compress(t)).decode().rstrip("="),
    lambda t: "".join(f"%{b:02x}" for b in t),
    lambda t: "".join(f"\\u{b:04X}" for b in t),
])
def test_secrets_in_nested_layers(wrap):
    inner = wrap(MADE_UP.encode())
    for text in (inner, quote(inner, safe=""), base64.b64encode(inner.encode()).decode()):
        found = spans(f"é before {text} after")
        assert found and all(kind == "assign" and decoded for kind, _, decoded in found)
        assert found[0][1].strip("=") == text.strip("=") or len(found[0][1]) > 0.8 * len(text)


def test_escapes_map_to_their_characters():
    assert spans("a%20b token%3Dabcdefgh c") == [("assign", "token%3Dabcdefgh", True)]
    assert spans("100%25 of token=abcdefgh%41!") == [("assign", "token=abcdefgh", False), ("assign", "token=abcdefgh%41", True)]


def encoded(data):
    return base64.b64encode(data).decode()


@pytest.mark.parametrize("before", ["/cb/", "/a/", "x-", "id_", "/path/to/"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_base64_after_other_characters_of_its_alphabet(before, pack):
    text = before + encoded(pack(MADE_UP.encode()))
    assert spans(f"see {text} here") == [("assign", text, True)]


@pytest.mark.parametrize("around", [b"\x00\x01\xff", "é".encode("latin-1"), b"\x7f\x1b"])
def test_base64_of_bytes_that_are_not_text(around):
    text = encoded(around + MADE_UP.encode() + around)
    assert spans(text) == [("assign", text, True)]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n  "])
def test_wrapped_base64(end):
    def wrapped(data):
        return [encoded(data)[i : i + 76] for i in range(0, len(encoded(data)), 76)]

    lines = wrapped(b"," * 45 + MADE_UP.encode() + b"," * 90)
    text = end.join(lines)
    assert spans(f"x\n{text}\nmore words") == [("assign", end.join(lines[:2]), True)]
    lines = wrapped(gzip.compress(bytes(range(256)) + MADE_UP.encode()))
    assert spans(f"x\n{end.join(lines)}\nmore words") == [("assign", end.join(lines), True)]
    alone = encoded(MADE_UP.encode() + b"x")
    assert spans(f"{alone}\nThe next line") == [("assign", alone, True)]


def test_long_encoded_parts_of_large_compressed_layers():
    noise = random.Random(1).randbytes(30_000)
    inner = encoded(gzip.compress(noise + MADE_UP.encode())).encode()
    layer = b"x, " * ((1 << 22) // 3 - 7_000) + inner + b", x" * 100_000
    text = encoded(gzip.compress(layer))
    assert spans(text) == [("assign", text, True)]


def test_rows(spark):
    rows = [(1, MADE_UP, 1), (1, MADE_UP, 1), (None, None, None), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert sorted(len(r.spans) for r in secret_spans(docs).collect()) == [0, 0, 1, 1]
    assert secret_spans(docs.limit(0)).collect() == []
