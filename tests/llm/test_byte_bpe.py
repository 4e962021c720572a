"""Byte-level BPE against the tiktoken library and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from gardien.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(PATH)
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    """Texts made up for the test: rare scripts, long runs, blanks, special strings."""
    rng = random.Random(5)
    letters = "aeiounrst éüñß\n\t  .,!?'0123456789漢字ひらλΣжы🙂 ́\x1c\x85"
    made = ["".join(rng.choices(letters, k=rng.randint(0, 400))) for _ in range(300)]
    return made + [
        "", " ", "a", "a" * 5000, "=" * 3001, " " * 700 + "x", "ab" * 900, "<|endoftext|> it's we'll",
        "".join(rng.choices("abcdef0123456789", k=4000)), "\r\n\r\n  \n", "é" * 300,
    ]


def test_ids_equal_the_library(library):
    texts = odd_texts()
    ids, counts = byte_bpe.Codec(byte_bpe.read_ranks(PATH)).encode(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert got.tolist() == library.encode_ordinary(text), text[:60]


def test_cache_reset_keeps_results(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 50)
    codec = byte_bpe.Codec(byte_bpe.read_ranks(PATH))
    for text in odd_texts()[:40]:
        assert codec.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_documents_round_trip(spark, library):
    texts = [*odd_texts(), None, "twice", "twice"]
    rows = [(i if i % 7 else None, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    encoded = byte_bpe.encode_documents(docs, PATH, decode=True)
    got = sorted((r.doc_id or -1, r.n_tokens, bytes(r.token_ids), bytes(r.decoded)) for r in encoded.collect())
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id or -1, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()))
    assert got == sorted(want)
    back = byte_bpe.decode_documents(encoded, PATH)
    assert sorted(r.text for r in back.collect()) == sorted(text or "" for text in texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, PATH).collect() == []


def test_digests_of_a_folder(spark, data_root, library):
    folder = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = byte_bpe.encoding_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
