"""Token counts of whole texts under a word-level BPE vocabulary.

Most words of a text are a single token. Before any text is read, every vocabulary
string that ends a word is encoded on its own, and those that come back as exactly one
token form the set of whole tokens. A text is then cut into words, each word in the set
counts as one, and only the distinct remaining words go through the merges.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gardien.llm.batches import text_slices

CONTEXT_TOKENS = 2048
CACHED_WORDS = 500_000

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Texts of these characters are normalised by lower-casing alone; any other text, and any
# that may hold a special token, is counted by the tokenizer itself.
PLAIN = regex.compile(r"[\t\n\r\x20-\x7e\xa0-įı-ž‐-‧€]*+")
SPECIAL_START = "<|"


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Words that the vocabulary encodes as one token, each proven by encoding it alone."""
    suffix = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"]
    texts = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token.endswith(suffix):
            text = _as_text(token.removesuffix(suffix))
            if text and PLAIN.fullmatch(text) and WORD.fullmatch(text) and text == text.lower():
                texts.append(text)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(text for text, e in zip(texts, encoded, strict=True) if len(e.ids) == 1)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others are numbered from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


_BYTES = _byte_letters()


def _as_text(token: str) -> str:
    try:
        return bytes(_BYTES[letter] for letter in token).decode()
    except (KeyError, UnicodeDecodeError):
        return ""  # a part of a character is no word


class WordCounter:
    """Counts the tokens of texts; words met before are remembered."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.merged: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        counts = [0] * len(texts)
        plain = [i for i, text in enumerate(texts) if SPECIAL_START not in text and PLAIN.fullmatch(text)]
        words = [WORD.findall(texts[i].lower()) for i in plain]
        rest = [[word for word in found if word not in self.whole] for found in words]
        self._merge(set(chain.from_iterable(rest)))
        for i, found, parts in zip(plain, words, rest, strict=True):
            counts[i] = len(found) - len(parts) + sum(map(self.merged.__getitem__, parts))
        others = sorted(set(range(len(texts))).difference(plain))
        for i in others:
            counts[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return counts

    def _merge(self, words: set[str]) -> None:
        new = words.difference(self.merged)
        if len(self.merged) + len(new) > CACHED_WORDS:
            self.merged.clear()
            new = words
        ordered = list(new)
        for first in range(0, len(ordered), 10_000):
            part = ordered[first:first + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.merged.update((word, len(e)) for word, e in zip(part, encoded, strict=True))


_counters: dict[str, WordCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens of each whole text: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    Counts equal the tokenizer's own, without added special tokens, truncation or
    padding; special strings inside a text count as it counts them. A NULL text counts
    as empty (0 bytes, 0 tokens). Repeated rows and NULL ids are counted like any other
    row, other columns are ignored, and an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokenizer)))
    key = hashlib.sha256(definition.encode()).hexdigest()
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        if key not in _counters:
            _counters.clear()
            _counters[key] = WordCounter(*shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                columns = [part.column("doc_id"), part.column("n_bytes"), pa.array(_counters[key].count(texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_budget(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Used to plan shards by token count and to find documents that must be split.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
