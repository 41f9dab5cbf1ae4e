"""Round trips of token ids of small made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from changestream.llm import token_ids

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
END = 2


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return path, plain


def made_up_text(rng):
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "it's", "7", "12", "é", "Ü", " ", " ", "　", "漢", "!", "--", ".'t", "<|endoftext|>", "\x85", "\x1c", "#"]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(0, 60)))


@pytest.mark.parametrize("name", FILES)
def test_encoding_word_by_word_equals_whole_texts(name):
    path, plain = tokenizer(name)
    with open(path, encoding="utf-8") as f:
        encode = token_ids.Encoder(f.read())
    rng = random.Random(1)
    texts = [made_up_text(rng) for _ in range(5000)]
    encoded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    ids, ends = encode(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def encoded(encode, texts):
    parts = [t.encode() for t in texts]
    ids, ends = encode(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    return [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def test_new_words_are_encoded_many_at_a_time():
    path, plain = tokenizer(FILES[0])
    with open(path, encoding="utf-8") as f:
        encode = token_ids.Encoder(f.read())
    given = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encode._tokenizer = Counting()
    texts = [" ".join(f"w{'abcdefghij'[i % 10]}{i}x{j}" for j in range(50)) for i in range(100)]
    assert encoded(encode, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert 0 < len(given) < 50


def test_words_that_share_a_hash_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "rough_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64) % 4)
    path, plain = tokenizer(FILES[0])
    with open(path, encoding="utf-8") as f:
        encode = token_ids.Encoder(f.read())
    rng = random.Random(4)
    for _ in range(20):
        texts = [made_up_text(rng) for _ in range(40)]
        assert encoded(encode, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("kind", ["random", "runs", "phrases", "short"])
def test_compressed_ids_expand_to_themselves(kind):
    rng = np.random.default_rng(3)
    ids = {
        "random": rng.integers(0, 9, 5000), "runs": np.repeat([7, 1, 7], 999),
        "phrases": np.tile(rng.integers(0, 60_000, 50), 90), "short": np.array([5]),
    }[kind].astype(np.uint32)
    begins = np.unique(np.concatenate([[0], rng.integers(0, len(ids), 9)]))
    symbols, firsts, rules, base = token_ids.compress(ids, begins)
    assert np.array_equal(token_ids.expand(symbols, rules, base), ids)
    assert len(symbols) < len(ids) / 2 or kind in ("random", "short")
    for a, b, begin, end in zip(firsts, [*firsts[1:], len(symbols)], begins, [*begins[1:], len(ids)], strict=True):
        assert np.array_equal(token_ids.expand(symbols[a:b], rules, base), ids[begin:end])
    lengths = token_ids.rule_lengths(rules, base)
    assert [len(token_ids.expand(np.array([base + i]), rules, base)) for i in range(len(rules))] == lengths.tolist()


def test_files_give_back_every_document(spark, tmp_path):
    path, plain = tokenizer(FILES[0])
    rng = random.Random(2)
    rows = [(i * 37 % 501 - 40, made_up_text(rng) * rng.choice([1, 40]), 1) for i in range(200)]
    rows += [(900, None, 1), (901, "", 1), (902, "word " * 30_000, 1), (None, "no id", 1), (5000, "twice", 1), (5000, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(5)
    token_ids.write_token_ids(docs, str(tmp_path / "ids"), path, END, shard_ids=3000)
    got = sorted(token_ids.read_documents(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for found, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        assert tuple(found) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in spark.read.parquet(str(tmp_path / "ids")).collect():
        shard = token_ids.Shard(row.asDict())
        for i, doc_id in enumerate(shard.doc_ids.tolist()):
            ids = [*plain.encode(texts.get(doc_id, "no id"), add_special_tokens=False).ids, END]
            begin = rng.randrange(len(ids) + 1)
            end = begin + rng.randrange(50)
            assert shard.read(i, begin, end).tolist() == ids[begin:end]
            assert shard.read(i)[-1] == END


def test_no_documents(spark, tmp_path):
    path, _ = tokenizer(FILES[0])
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_ids.write_token_ids(docs, str(tmp_path / "ids"), path, END)
    assert token_ids.read_documents(spark, str(tmp_path / "ids")).collect() == []
