"""Packed token ids against the tokenizer itself, over texts made up for the
tests."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bankmart.llm import token_files


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    data = token_files.pack_ids(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(data, bits, len(ids)) == ids).all()


def test_any_run_of_ids_is_read_from_its_blocks():
    rng = np.random.default_rng(1)
    docs = [(None, rng.integers(0, 99, 5)), (None, rng.integers(0, 99, 0))] + [(k, rng.integers(0, 99, n)) for k, n in
                                                                             [(-3, 20_000), (7, 0), (7, 8192), (2**60, 3)]]

    class Kept(io.BytesIO):
        def close(self):
            pass

    stream = Kept()
    writer = token_files.TokenFileWriter(stream, 7)
    for key, ids in docs:
        writer.add(key, ids.astype("<u4"))
    writer.close()
    file = token_files.TokenFile(stream)
    everything = np.concatenate([ids for _, ids in docs])
    for first, end in [(0, 0), (0, 28_200), (8191, 8193), (8192, 16_384), (28_199, 28_200), (5, 20_005)]:
        assert (file.ids(first, end) == everything[first:end]).all()
    assert [(k, list(ids)) for k, _, ids in file.documents()] == [(k, list(ids)) for k, ids in docs]


def test_encoder_equals_the_tokenizer():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    encode, plain, rng = token_files.TextEncoder(definition), Tokenizer.from_str(definition), random.Random(2)
    assert encode.by_words
    pieces = [*"aZ09_'!.-#\n\t \x0b\x1c\x85\xa0é²ªµßÄİıſŉΣςжЖё中かが゛가é👍…", "'S", "'Ll", "n't", "hello", "World's", "don'T", "<|endoftext|>", "   ", "1234"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        assert list(encode(text)) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " ", "One's 2nd <|endoftext|> text", "word " * 30_000]
    rows = [(i, texts[i] if i < 5 else " ".join(rng.choices(["alpha", "Beta's", "x1"], k=rng.randint(1, 40))), 0) for i in range(200)]
    rows += [(None, "no key", 1), (None, None, 1), (9, rows[9][1], 2), (2**60 + 1, "wide", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    files = token_files.write_token_files(docs, end_id=1)
    plain = Tokenizer.from_file(token_files.default_tokenizer())
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    want = {(i, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in rows}
    assert {(r.key, tuple(r.ids)) for r in got} == want
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += len(r.ids)


def test_no_documents(spark):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), end_id=1)
    assert token_files.read_token_files(files).count() == 0
