"""Benchmark decontamination: windows of documents that repeat a benchmark item.

Only windows that share a run of five words with some item can resemble one, so those are
fingerprinted: a window as long as the item, placed where the shared words would put it.
Fingerprints are 64-bit SimHashes over weighted word shingles. Split into 8 blocks of 8
bits, two fingerprints that differ in at most 15 bits have a block that differs in at most
one; every item is therefore indexed under each block and each of its one-bit variants,
and no pair within the radius is missed. Shared words and blocks are looked up by their hashes
alone; each text is fetched once, for all its windows. Candidates are verified by the exact weighted
similarity of their shingles. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.session import ensure_checkpoint_dir

WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 8, 8
RADIUS = 2 * BLOCKS - 1
# Most words and index entries of all items together that are shipped whole to every task, some 50 bytes each.
BROADCAST_ENTRIES = 2_000_000


def split_words(text: Column) -> Column:
    """Lower-cased words between blanks; none for NULL or blank texts."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingle_at(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + step) for step in range(WORDS)])


def weighted_shingles(words: Column) -> Column:
    """Distinct shingles of a word list, each with the number of its letters as weight."""
    def shingle(at: Column) -> Column:
        letters = sum(F.length(F.get(words, at + step)) for step in range(WORDS))
        return F.struct(_shingle_at(words, at).alias("hash"), letters.cast("long").alias("weight"))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - WORDS), shingle))


def fingerprint(shingles: Column) -> Column:
    """SimHash: the 8 blocks of a 64-bit fingerprint, each bit the weighted vote of all shingles."""
    def vote(bit: Column) -> Column:
        total = F.aggregate(
            shingles, F.lit(0).cast("long"),
            lambda sum_, s: sum_ + F.when(F.getbit(s["hash"], bit) == 1, s["weight"]).otherwise(-s["weight"]),
        )
        return F.when(total > 0, 1).otherwise(0)

    def block(number: Column) -> Column:
        bits = F.sequence(number * BLOCK_BITS, number * BLOCK_BITS + BLOCK_BITS - 1)
        return F.aggregate(bits, F.lit(0), lambda value, bit: value * 2 + vote(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), block)


def _distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _similarity(a: Column, b: Column) -> Column:
    """Weight of the common shingles over the weight of all."""
    def weight(shingles: Column) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s["weight"])

    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents that contain a benchmark item, with the place of the best match of each item.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the window (words
    counted from 0), ``similarity`` and the ``distance`` of the fingerprints. Items of fewer
    than five words name no passage and match nothing, nor do NULL texts. Repeated items or
    documents give one row per pair of ids; a document without id can't be named and is
    left out. Other columns are ignored; with an empty table the result is empty. Of pairs
    at a similarity of exactly 0.8 about one in fifty lies beyond the fingerprint radius,
    at 0.9 fewer than one in a thousand.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") >= WORDS).select(
        "item_id", F.xxhash64("item_id", "words").alias("item"), "words", F.size("words").alias("size"),
    )
    entries = items.agg(F.coalesce(F.sum(F.col("size") + BLOCKS * (BLOCK_BITS + 1)), F.lit(0))).first()[0]
    small = F.broadcast if entries <= BROADCAST_ENTRIES else lambda rows: rows
    at = F.explode(F.sequence(F.lit(0), F.size("words") - WORDS)).alias("at")
    places = items.select("words", "size", at).select(_shingle_at(F.col("words"), F.col("at")).alias("hash"), "at", "size").distinct()
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("key"), "text")
    worded = texts.select("doc_id", "key", split_words(F.col("text")).alias("doc_words")).where(F.size("doc_words") >= WORDS)
    hashes = F.transform(F.sequence(F.lit(0), F.size("doc_words") - WORDS), lambda position: _shingle_at(F.col("doc_words"), position))
    positions = worded.select("doc_id", "key", F.posexplode(hashes).alias("position", "hash"))
    start = F.greatest(F.col("position") - F.col("at"), F.lit(0)).alias("first_word")
    starts = positions.join(small(places), "hash").select("doc_id", "key", "size", start).distinct().checkpoint(eager=True)
    # Only texts with a window are fetched, each once; its windows are cut where it arrives.
    named = texts.join(starts.select("doc_id", "key"), ["doc_id", "key"], "left_semi").dropDuplicates(["doc_id", "key"])
    windows = named.select("doc_id", "key", split_words(F.col("text")).alias("doc_words")).join(starts, ["doc_id", "key"]).select(
        "doc_id", "first_word", "size", F.slice("doc_words", F.col("first_word") + 1, F.col("size")).alias("words"),
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def marked(rows: DataFrame) -> DataFrame:
        # A fixed number of tasks, as few bytes take long here; written out, so that no fingerprint is worked out again for each of its blocks.
        with_shingles = rows.repartition(tasks, F.xxhash64("words")).withColumn("shingles", weighted_shingles(F.col("words"))).drop("words")
        return with_shingles.withColumn("blocks", fingerprint(F.col("shingles"))).checkpoint(eager=True)

    found, known = marked(windows), marked(items)
    variants = F.concat(F.array(F.lit(0)), F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS - 1)), lambda bit: F.pow(F.lit(2), bit).cast("int")))
    index = known.select("item", "size", F.posexplode("blocks").alias("block", "exact")).select(
        "item", "size", "block", "exact", F.explode(variants).alias("variant"),
    ).select("item", "size", "block", F.col("exact").bitwiseXOR(F.col("variant")).alias("value"))
    window = ["doc_id", "first_word", "size"]
    content = F.xxhash64("shingles").alias("content")
    blocks = found.select(*window, content, F.posexplode("blocks").alias("block", "value"))
    near = blocks.join(small(index), ["size", "block", "value"]).select(*window, "content", "item").distinct()
    details = known.select("item", "item_id", F.col("shingles").alias("item_shingles"), F.col("blocks").alias("item_blocks")).dropDuplicates(["item"])
    candidates = found.withColumn("content", content).join(near, [*window, "content"]).join(small(details), "item")
    near = candidates.withColumn("distance", _distance(F.col("blocks"), F.col("item_blocks")))
    similarity = _similarity(F.col("shingles"), F.col("item_shingles"))
    verified = near.where(F.col("distance") <= RADIUS).withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    best = F.max(F.struct("similarity", -F.col("first_word"), "size", "distance"))
    return verified.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.size").alias("n_words"), "best.similarity", "best.distance",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay. Rows without id are kept."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
