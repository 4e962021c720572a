"""Word-level token counts against the tokenizer itself."""

import os
import random

from tokenizers import Tokenizer

from gardien.llm import word_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str]:
    """Texts made up for the test: special strings, rare letters, long runs."""
    rng = random.Random(3)
    letters = "aeiounrstAEIOÉÜéüñß\n\t  .,!?'<|>0123456789漢字ΣσİıſǅЖ🙂́\xa0\x85\x1c–’"
    made = ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(400)]
    common = ["The Quick brown fox; it's 42°C!", "we'll've DON'T", "<|endoftext|>", "a<|startoftext|>b", "<|END|>"]
    return [*made, *common, "", " \n", "x" * 5000, "!" * 999, "1" * 50, "ΑΣ ΟΔΟΣ", "l'été ''s 'S 'Re"]


def test_counts_equal_the_tokenizer(spark):
    texts = [*odd_texts(), None, "twice", "twice"]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in word_tokens.count_tokens(docs, PATH).collect())
    library = Tokenizer.from_file(PATH)
    size = [len((t or "").encode()) for t in texts]
    tokens = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == sorted((i if i % 5 else -1, size[i], tokens[i]) for i in range(len(texts)))


def test_whole_tokens_are_single_tokens():
    library = Tokenizer.from_file(PATH)
    whole = word_tokens.whole_tokens(library)
    assert len(whole) > 20_000
    for word in random.Random(1).sample(sorted(whole), 500):
        assert len(library.encode(f"{word} {word}", add_special_tokens=False).ids) == 2


def test_cache_reset_keeps_counts(monkeypatch):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 20)
    library = Tokenizer.from_file(PATH)
    counter = word_tokens.WordCounter(library.to_str(), word_tokens.whole_tokens(library))
    for text in odd_texts()[:60]:
        assert counter.count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]


def test_folder_and_empty_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = word_tokens.token_budget(spark, folder, limit=500).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 500) for r in rows)
    assert word_tokens.count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
