"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

Each distinct shingle set gets a signature of 40 MinHash symbols of 16 bits. Two sets
differ in a symbol with a probability of one minus their similarity. The signature is
split into 8 chunks of 5 symbols; by the pigeonhole principle two signatures that differ
in at most 15 symbols have a chunk with at most one differing symbol. Every chunk is
therefore entered 5 times in the index, each time without one of its symbols, and such a
pair is certain to meet. Pairs of similarity 0.8 differ in 8 symbols on average and miss
each other in all chunks with a probability of about 2 in 100,000.

Sets that meet are compared on all their shingles. Large meetings are cut into blocks, so
that no task holds more than two blocks, and a task reports at most one link per document,
enough to keep linked documents connected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.graph import connected_components
from gardien.llm.batches import text_slices
from gardien.llm.shingles import mix, shingle_sets
from gardien.session import ensure_checkpoint_dir

CHUNKS = 8
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Shingles of the documents in one block of a meeting.
BLOCK_SHINGLES = 1 << 18
PERCENT = 80

_FACTORS = (mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1))
_SHIFTS = mix(np.arange(1001, 1001 + SYMBOLS, dtype=np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The low 16 bits of the minimum of each of the hash functions; one row per non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    rows = np.empty((len(sets), SYMBOLS), np.uint16)
    for k in range(SYMBOLS):
        rows[:, k] = np.minimum.reduceat(((flat ^ _SHIFTS[k]) * _FACTORS[k]) >> np.uint64(16), starts) & np.uint64(0xFFFF)
    return rows


def index_keys(rows: np.ndarray) -> np.ndarray:
    """For each signature one key per chunk and left-out symbol."""
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK_SYMBOLS):
            kept = [chunk * CHUNK_SYMBOLS + s for s in range(CHUNK_SYMBOLS) if s != out]
            packed = np.zeros(len(rows), np.uint64)
            for column in kept:
                packed = (packed << np.uint64(16)) | rows[:, column].astype(np.uint64)
            keys.append(mix(packed ^ mix(np.array([len(keys) + 1], np.uint64))))
    return np.stack(keys, axis=1).view(np.int64)


def shingle_signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two hashes ``a`` and ``b`` of the whole set, and its index ``keys``."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("keys", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                full = np.flatnonzero(sizes)
                a, b = np.zeros((2, len(sets)), np.int64)
                keys = np.zeros((0, CHUNKS * CHUNK_SYMBOLS), np.int64)
                if len(full):
                    chosen = [sets[i] for i in full]
                    flat = np.concatenate(chosen)
                    starts = np.cumsum([0, *map(len, chosen)])[:-1]
                    a[full] = np.add.reduceat(flat, starts).view(np.int64)
                    b[full] = np.add.reduceat(mix(flat ^ _SHIFTS[0]), starts).view(np.int64)
                    keys = index_keys(signatures(chosen))
                per_row = np.where(sizes > 0, keys.shape[1], 0)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(per_row))).astype(np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(a), pa.array(b), lists], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, a long, b long, keys array<long>",
    )


def _meetings(members: DataFrame) -> DataFrame:
    """The index entries (``doc``, ``key``, ``blocks``) worth comparing.

    Keys with one document are left out, and of several keys with the same documents only
    one stays. ``blocks`` is the number of blocks that a large meeting is cut into.
    """
    entries = members.select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("keys").alias("key"))
    seen = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"),
    ).where("n > 1")
    kept = seen.groupBy("n", "x", "y").agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"))
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    return entries.join(kept.select("key", blocks), "key").select("doc", "key", "blocks")


def _links_of(sets: list[np.ndarray], blocks: np.ndarray, pair: tuple[int, int], percent: int) -> np.ndarray:
    """For each set the first set it is connected to by sufficiently similar pairs.

    Only pairs between the two blocks count, or all pairs if there is one block.
    """
    rows, columns = np.flatnonzero(blocks == pair[0]), np.flatnonzero(blocks == pair[1])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[value] > 1
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    width = int(value[-1]) + 1 if len(value) else 0
    step = min(max(width, 1), max(64, (1 << 22) // len(sets)))
    for low in range(0, width, step):
        part = slice(*np.searchsorted(value, [low, low + step]))
        present = np.zeros((len(sets), step), np.float32)
        present[owner[part], value[part] - low] = 1
        common += present[rows] @ present[columns].T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns][None] - common)
    left, right = np.nonzero(linked)
    left, right = rows[left], columns[right]
    group = np.arange(len(sets))
    while True:
        new = group.copy()
        np.minimum.at(new, left, group[right])
        np.minimum.at(new, right, new[left])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(percent: int):
    """Compare the sets of each meeting; rows arrive sorted by meeting."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def settle(pair: tuple[int, int], rows: list[tuple]) -> tuple[list[int], list[int]]:
        ids = [row[0] for row in rows]
        sets = [np.frombuffer(row[2], np.uint64) for row in rows]
        group = _links_of(sets, np.array([row[1] for row in rows]), pair, percent)
        far = np.flatnonzero(group != np.arange(len(ids)))
        return [ids[i] for i in far], [ids[group[i]] for i in far]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("key", "i", "j", "doc", "block", "shingles")), strict=True)

        us, vs = [], []
        for (_, i, j), meeting in itertools.groupby(rows(), key=lambda row: row[:3]):
            u, v = settle((i, j), [row[3:] for row in meeting])
            us += u
            vs += v
            if len(us) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], schema=schema)
                us, vs = [], []
        yield pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], schema=schema)

    return run


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """The hashed shingles of each text, as bytes."""
    schema = pa.schema([("doc", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.binary())], schema=schema)

    return docs.mapInArrow(run, "doc long, shingles binary")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by pairs whose shingle sets overlap by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (whether the row is that document), one row per input row. Words are runs of
    non-blank characters with ASCII letters lower-cased; a document of fewer than ``words``
    words is one shingle; one without words, or with a NULL text, is linked with nothing.
    Rows repeated with the same id are one document. A row with a NULL id is never linked
    and is kept. Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = shingle_signatures(docs, words).checkpoint(eager=True)
    sets = ["n_shingles", "a", "b"]
    # Equal sets are one member; its smallest id speaks for all of them.
    members = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets).agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"),
    ).checkpoint(eager=True)
    met = _meetings(members).checkpoint(eager=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    compared = _full_sets(texts.join(met.select("doc").distinct(), "doc", "left_semi"), words).dropDuplicates(["doc"])
    placed = met.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")).join(compared, "doc")
    # A block meets itself and every other block of its meeting.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = placed.select("key", "doc", "block", "shingles", other).select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc", "block", "shingles",
    )
    links = cells.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_compare(percent), "u long, v long")
    groups = connected_components(links)
    named = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *sets, F.coalesce("component", "doc_id").alias("component"),
    )
    found = signed.select("doc_id", *sets).join(named, sets, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay."""
    dropped = near_duplicate_groups(docs, words, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
