"""Byte-level BPE encoding and decoding with length-bucketed numpy matrices.

Texts are cut by the vocabulary's split pattern. Each distinct piece is encoded once:
pieces of similar length form the rows of a padded matrix of token ids, and in every
round each row merges its leftmost pair of minimum rank. Pair ranks come from a hash
table, merged columns are squeezed out and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.llm.batches import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
# Longer pieces (runs of one character, encoded blobs) would need one round per byte.
MATRIX_BYTES = 128
MATRIX_CELLS = 1 << 18
CACHED_PIECES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """Rank of the token that two neighbouring tokens merge into, looked up by hash."""

    BITS = 20

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slot(keys)
        order = np.argsort(slots, kind="stable")
        keys, values, slots = keys[order], values[order], slots[order]
        place = np.arange(len(keys)) - np.searchsorted(slots, slots)
        self.depth = int(place.max(initial=0)) + 1
        self.keys = np.full((self.depth, 1 << self.BITS), -1, np.int64)
        self.values = np.full((self.depth, 1 << self.BITS), NO_PAIR, np.int32)
        self.keys[place, slots] = keys
        self.values[place, slots] = values

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; padding (-1) pairs with nothing."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slots = self._slot(keys)
        found = np.full(keys.shape, NO_PAIR, np.int32)
        for level in range(self.depth):
            np.copyto(found, self.values[level][slots], where=self.keys[level][slots] == keys)
        found[(left < 0) | (right < 0)] = NO_PAIR
        return found


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.pair_ranks = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.piece_sizes = np.zeros(0, np.int64)
        self.piece_ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of tokens of each text."""
        split = [self.pattern.findall(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        new = set(pieces).difference(self.known)
        if new and len(self.known) + len(new) > CACHED_PIECES:
            self._forget()
            new = set(pieces)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.piece_sizes[at]
        starts = (np.cumsum(self.piece_sizes) - self.piece_sizes)[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        of_text = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        return self.piece_ids[_ranges(starts, sizes)], np.diff(ends[np.concatenate(([0], of_text))])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.token_bytes[_ranges(self.token_starts[ids], self.token_sizes[ids])].tobytes()

    def _learn(self, pieces: list[str]) -> None:
        encoded = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        counts = np.ones(len(pieces), np.int64)
        merged: list[tuple[np.ndarray, np.ndarray]] = []  # places in the output and ids, in piece order later
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in encoded), np.int64, len(encoded))
        rest = np.flatnonzero(whole < 0)
        rows: dict[int, np.ndarray] = {}
        width = 2
        while len(rest) and width <= MATRIX_BYTES:
            bucket = rest[(sizes[rest] <= width) & (sizes[rest] > width // 2)]
            step = max(1, MATRIX_CELLS // width)
            for first in range(0, len(bucket), step):
                part = bucket[first:first + step]
                at = starts[part, None] + np.arange(width)
                inside = np.arange(width) < sizes[part, None]
                matrix = np.where(inside, flat[np.minimum(at, len(flat) - 1)], np.int32(-1))
                done = self._merge_rows(matrix)
                counts[part] = (done >= 0).sum(axis=1)
                merged.append((part, done))
            width *= 2
        for piece in rest[sizes[rest] > MATRIX_BYTES]:
            rows[piece] = self._merge_long(flat[starts[piece]:starts[piece] + sizes[piece]].tolist())
            counts[piece] = len(rows[piece])
        places = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int32)
        alone = whole >= 0
        ids[places[alone]] = whole[alone]
        for part, done in merged:
            ids[_ranges(places[part], counts[part])] = done[done >= 0]
        for piece, tokens in rows.items():
            ids[places[piece]:places[piece] + len(tokens)] = tokens
        first = len(self.known)
        self.known.update(zip(pieces, range(first, first + len(pieces)), strict=True))
        self.piece_sizes = np.concatenate((self.piece_sizes, counts))
        self.piece_ids = np.concatenate((self.piece_ids, ids))

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row to its end; finished rows keep their tokens at the left, then -1."""
        result = np.full(ids.shape, -1, np.int32)
        live = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(live):
            width = ids.shape[1]
            if width == 1:
                result[live, 0] = ids[:, 0]
                break
            column = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), column]
            ended = best == NO_PAIR
            if ended.any():
                result[live[ended], :width] = ids[ended]
                go = ~ended
                live, ids, ranks, column, best = live[go], ids[go], ranks[go], column[go], best[go]
                if not len(live):
                    break
            row = np.arange(len(live))
            ids[row, column] = best
            place = np.arange(width - 1)
            ids = np.take_along_axis(ids, place + (place > column[:, None]), axis=1)
            place = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, place + (place >= column[:, None]), axis=1)
            left = column > 0
            ranks[row[left], column[left] - 1] = self.pair_ranks(ids[row[left], column[left] - 1], best[left])
            right = column < width - 2
            ranks[row[right], column[right]] = self.pair_ranks(best[right], ids[row[right], column[right] + 1])
        return result

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece in the same order, with a heap of pairs over linked tokens."""
        left, right = np.array(ids[:-1]), np.array(ids[1:])
        heap = [(rank, at) for at, rank in enumerate(self.pair_ranks(left, right).tolist()) if rank != NO_PAIR]
        heapq.heapify(heap)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = {}

        def rank_of(a: int, b: int) -> int:
            if (a, b) not in pair:
                pair[a, b] = int(self.pair_ranks(np.array([a]), np.array([b]))[0])
            return pair[a, b]

        while heap:
            rank, at = heapq.heappop(heap)
            other = after[at]
            if ids[at] < 0 or other >= len(ids) or rank_of(ids[at], ids[other]) != rank:
                continue
            ids[at], ids[other] = rank, -1
            after[at] = after[other]
            if after[at] < len(ids):
                before[after[at]] = at
                if (new := rank_of(rank, ids[after[at]])) != NO_PAIR:
                    heapq.heappush(heap, (new, at))
            if before[at] >= 0 and (new := rank_of(ids[before[at]], rank)) != NO_PAIR:
                heapq.heappush(heap, (new, before[at]))
        return [token for token in ids if token >= 0]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenated index ranges ``starts[i] .. starts[i] + sizes[i]``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


_codecs: dict[int, Codec] = {}


def _codec(key: int, ranks: dict[bytes, int], pattern: str) -> Codec:
    """The worker's codec for one vocabulary, built once per Python process."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks, pattern)
    return _codecs[key]


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False,
) -> DataFrame:
    """Encode each whole text: ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, ready to be
    appended to a training shard. With ``decode`` the ids are also turned back into
    bytes, as ``decoded``. No special tokens are added or recognised. A NULL text counts
    as empty and gives no tokens; repeated rows and NULL ids are encoded like any other
    row; other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hash((frozenset(ranks.items()), pattern))
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())]
    fields += [("decoded", pa.binary())] * decode
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, shared.value, pattern)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = codec.encode([text or "" for text in part.column("text").to_pylist()])
                each = np.split(ids, np.cumsum(counts)[:-1])
                columns = [part.column("doc_id"), pa.array(counts), pa.array([x.astype("<u4").tobytes() for x in each])]
                if decode:
                    columns.append(pa.array([codec.decode(x) for x in each], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    spark_type = "doc_id long, n_tokens long, token_ids binary" + ", decoded binary" * decode
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, spark_type)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn ``token_ids`` of :func:`encode_documents` back into text: ``doc_id`` and ``text``.

    NULL ids give an empty text. Ids cut inside a character decode with replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks := read_ranks(ranks_path))
    key = hash((frozenset(ranks.items()), SPLIT_PATTERN))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, shared.value, SPLIT_PATTERN)
        for batch in batches:
            for part in text_slices(batch, "token_ids"):
                ids = [np.frombuffer(x or b"", "<u4") for x in part.column("token_ids").to_pylist()]
                texts = [codec.decode(x).decode(errors="replace") for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], schema=schema)

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    Equal digests over two runs or two tokenizer versions show that a re-encoded corpus
    is unchanged without storing its ids; ``decoded_sha256`` proves the round trip.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path, decode=True)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
