"""Removal of passages that occur more than once in the corpus, byte for byte.

A byte goes if it lies in a 400-byte string that starts anywhere else too. Strings are
first sorted by a fingerprint: the smallest hash of all 128-byte windows in them. Equal
strings have equal fingerprints, and neighbouring strings mostly share theirs, so a text
falls into short fragments that only need comparing with fragments of the same fingerprint.
Most fingerprints are unique and are done with. Fragments that are there twice as a whole,
told by a second hash, are repeated throughout.

Different fragments of one fingerprint are joined to small texts of their own. On the
Burrows-Wheeler transform of such a text, intervals of equal beginnings are extended
backwards in breadth, which yields the common prefixes of neighbouring suffixes by
increasing length. The search stops at 400 bytes: neighbours without a prefix length by
then share at least that much.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.llm.batches import text_slices
from gardien.llm.shingles import mix
from gardien.session import new_run_dir

LENGTH = 400
WINDOW = 128
# Different fragments with one fingerprint that a task compares; beyond, strings are compared by hash over all tasks.
GROUP_FRAGMENTS = 4_000
TRANSFORM_BYTES = 1 << 19
# Texts up to this many bytes share one table of powers.
SHORT_TEXT = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_CONTENT_BASE = 0xD6E8FEB86659FD93


def _accumulated(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_short_powers = functools.cache(lambda base: _accumulated(base, SHORT_TEXT))


def _powers(base: int, count: int) -> np.ndarray:
    return _short_powers(base)[:count] if count <= SHORT_TEXT else _accumulated(base, count)


def _running_sums(data: np.ndarray, seed: int) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(seed, len(data)))))


def window_hashes(data: np.ndarray, size: int, seed: int = _BASE) -> np.ndarray:
    """A hash of each run of ``size`` bytes, from running sums."""
    total = _running_sums(data, seed)
    return mix((total[size:] - total[:-size]) * _powers(pow(seed, -1, 1 << 64), len(data) - size + 1))


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` neighbouring values: the end of one block and the beginning of the next."""
    size = len(values) - span + 1
    blocks = np.full(-(-len(values) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, span)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(ends[:size], np.minimum.accumulate(blocks, axis=1).ravel()[span - 1:span - 1 + size])


def fragments_of(data: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts led by one window: first start, number of starts, fingerprint, hash of all bytes."""
    hashes = window_hashes(data, window)
    low = lowest(hashes, length - window + 1)
    # A run also ends where its leading window is left behind, even if an equal one follows.
    changes = (low[1:] != low[:-1]) | (hashes[:len(low) - 1] == low[:-1])
    first = np.flatnonzero(np.concatenate(([True], changes)))
    starts = np.diff(np.concatenate((first, [len(low)])))
    total = _running_sums(data, _CONTENT_BASE)
    content = mix((total[first + starts + length - 1] - total[first]) * _powers(pow(_CONTENT_BASE, -1, 1 << 64), len(low))[first])
    return first, starts, low[first], content


def sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs of small numbers, and a number for each pair in that order.

    Position and pair share one 64-bit number if they fit, as numbers sort faster than positions.
    """
    size = len(high)
    bits = size.bit_length()
    low_bits = int(low.max()).bit_length()
    pair = (high << low_bits) | low
    if int(high.max()).bit_length() + low_bits + bits < 64:
        both = np.sort((pair << bits) | np.arange(size))
        return both & ((1 << bits) - 1), both >> bits
    order = np.argsort(pair)
    return order, pair[order]


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and the place of each in that order."""
    size = len(text)
    rank, known = text, 1
    while True:
        after = np.zeros(size, np.int64)
        after[:-known] = rank[known:] + 1 if known < size else 0
        order, pair = sorted_pairs(rank, after)
        new = np.concatenate(([0], np.cumsum(pair[1:] != pair[:-1])))
        rank = np.empty(size, np.int64)
        rank[order] = new
        known *= 2
        if new[-1] == size - 1:
            return order, rank


def long_repeats(text: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions of ``text`` whose next ``length`` symbols also start elsewhere in it."""
    order, place = suffix_array(text)
    size = len(text)
    letters, before = text[order - 1], place[order - 1]  # the transform, and the step from a suffix to the one a symbol longer
    # Neighbours with the same letter before them stay neighbours after the step, so runs of a letter are moved as one.
    begins = np.concatenate(([True], letters[1:] != letters[:-1]))
    run = np.cumsum(begins) - 1
    run_low = np.flatnonzero(begins)
    run_high = np.concatenate((run_low[1:], [size])) - 1
    prefix = np.full(size + 1, -1, np.int32)
    prefix[[0, size]] = 0
    low, high = np.array([0]), np.array([size - 1])
    for value in range(length):
        if not len(low):
            break
        sizes = run[high] - run[low] + 1
        interval = np.repeat(np.arange(len(low)), sizes)
        runs = np.arange(len(interval)) + np.repeat(run[low] - np.cumsum(sizes) + sizes, sizes)
        first, last = np.maximum(run_low[runs], low[interval]), np.minimum(run_high[runs], high[interval])
        by, pair = sorted_pairs(interval, letters[first])
        start = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        low, high = np.minimum.reduceat(before[first[by]], start), np.maximum.reduceat(before[last[by]], start)
        new = prefix[high + 1] < 0
        low, high = low[new], high[new]
        prefix[high + 1] = value
    same = np.flatnonzero(prefix[:size] < 0)
    marked = np.zeros(size, bool)
    marked[order[same]] = marked[order[same - 1]] = True
    return marked


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key"))


def _fingerprints(texts: DataFrame, length: int, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, columns = [], []
                for key, text in zip(part.column("key").to_pylist(), part.column("text"), strict=True):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    if len(data) >= length:
                        columns.append(fragments_of(data, length, window))
                        keys.append(np.full(len(columns[-1][0]), key))
                if keys:
                    first, starts, prints, contents = (np.concatenate(c) for c in zip(*columns, strict=True))
                    values = np.concatenate(keys), (first << 16) | starts, prints.view(np.int64), contents.view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["key", "place", "print", "content"])

    return texts.select("key", "text").mapInArrow(run, "key long, place long, print long, content long")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each fragment that needs comparing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, found in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "found")), strict=True):
                data = text.encode()
                for f in found:
                    first, starts = f["place"] >> 16, f["place"] & 0xFFFF
                    out.append((f["print"], key, first, f["many"], data[first:first + starts + length - 1]))
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(("print", "key", "first", "many", "bytes"), row, strict=True)) for row in out])
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(("print", "key", "first", "many", "bytes"), row, strict=True)) for row in out])

    return texts.mapInArrow(run, "print long, key long, first long, many boolean, bytes binary")


def _compare(fragments: DataFrame, length: int) -> DataFrame:
    """Runs of repeated string starts, by the transform of all fragments of some fingerprints at a time."""
    names = ["key", "first", "starts"]

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(row[3]) + 1 for row in rows])
        text = np.frombuffer(b"\0".join(row[3] for row in rows) + b"\0", np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        text[ends - 1] = 256 + np.arange(len(rows))  # no string reaches over the end of its fragment
        at, runs = _runs(long_repeats(text, length))
        row = np.searchsorted(ends, at, side="right")
        keys, first = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(first[row] + at - (ends - sizes)[row]), pa.array(runs)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("print", "key", "first", "bytes")), strict=True)

        held, size = [], 0
        for _, group in itertools.groupby(rows(), key=lambda row: row[0]):
            for row in group:
                held.append(row)
                size += len(row[3])
            if size > TRANSFORM_BYTES:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    return fragments.repartition("print").sortWithinPartitions("print").mapInArrow(run, "key long, first long, starts long")


def _compare_hashes(fragments: DataFrame, length: int) -> DataFrame:
    """The same for fingerprints of very many fragments: every string by two hashes, grouped over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, found in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "bytes")), strict=True):
                data = np.frombuffer(found, np.uint8)
                x, y = (window_hashes(data, length, seed).view(np.int64) for seed in (_BASE, _CONTENT_BASE))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), key)), pa.array(first + np.arange(len(x))), pa.array(x), pa.array(y)], ["key", "first", "x", "y"])

    strings = fragments.select("key", "first", "bytes").mapInArrow(run, "key long, first long, x long, y long")
    twice = strings.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("x", "y")
    return strings.join(twice, ["x", "y"], "left_semi").select("key", "first", F.lit(1).cast("long").alias("starts"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, window: int = WINDOW, group_fragments: int = GROUP_FRAGMENTS) -> DataFrame:
    """Remove repeated passages: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the remaining bytes; a cut may fall inside a character. One row per input
    row; repeated rows are copies of each other. A NULL text counts as empty; texts shorter
    than ``length`` bytes keep everything. Other columns are ignored; an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    scratch = new_run_dir(spark, "repeated_passages")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(table.schema).parquet(f"{scratch}/{name}")

    texts = _keyed(docs)
    prints = stored(_fingerprints(texts, length, window), "prints")
    place = F.xxhash64("key", "place")
    # Copies of a whole text are told apart from passages; they need no comparing.
    in_two_places = F.min(place) < F.max(place)
    # What the joins look up is written first: Spark splits the rows of a frequent passage only if the other side is a plain table.
    known = stored(prints.groupBy("print").agg(in_two_places.alias("shared")).where("shared").select("print"), "known")
    shared = stored(prints.join(known, "print"), "shared")
    contents = stored(
        shared.groupBy("print", "content").agg(in_two_places.alias("twice"), F.min(F.struct("key", "place")).alias("at")), "contents")
    # Every start of a fragment that is there twice is repeated; one of them stands for all.
    twice = shared.join(contents.where("twice").select("print", "content"), ["print", "content"], "left_semi")
    whole_runs = twice.select("key", F.shiftright("place", 16).alias("first"), F.col("place").bitwiseAND(0xFFFF).alias("starts")).distinct()
    sizes = contents.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    varied = stored(sizes.select("print", (F.col("n") > group_fragments).alias("many")), "varied")
    found = contents.join(varied, "print").groupBy("at.key").agg(F.collect_list(F.struct("at.place", "print", "many")).alias("found"))
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"))
    fragments = stored(_cut(distinct.join(found, "key"), length), "fragments")
    compared = _compare(fragments.where("NOT many"), length).unionByName(_compare_hashes(fragments.where("many"), length))
    repeats = compared.unionByName(whole_runs)
    runs = repeats.groupBy("key").agg(F.collect_list(F.struct("first", "starts")).alias("runs"))
    copies = texts.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("copied")).where("copied")
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                out = []
                for doc_id, text, runs, copied in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "runs", "copied")), strict=True):
                    data = np.frombuffer(text.encode(), np.uint8)
                    gone = np.full(len(data), bool(copied) and len(data) >= length)
                    for r in runs or ():
                        gone[r["first"]:r["first"] + r["starts"] + length - 1] = True
                    out.append((doc_id, len(data), int(gone.sum()), len(_runs(gone)[0]), data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    whole = texts.join(runs.join(copies, "key", "full"), "key", "left").select("doc_id", "text", "runs", "copied")
    return whole.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the digest of what remains."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
