"""Exact de-duplication of texts in three steps that no large group of copies can overload.

Copies are first merged inside each task, then the survivors of several tasks meet in
salted groups, and last the winners of the salts meet. Each step groups by the text
itself next to its digest, so texts are only merged when they are equal. A group of any
size reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 16

# Runs of blanks other than a single space.
_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"

EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _BLANKS, " ")


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: ``digest``, ``check``, ``keep_id`` and ``group_size``.

    ``check`` is a second, independent hash, so that two texts sharing a digest stay apart
    when members are matched with their group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("content"))
    rows = texts.select(
        "doc_id", "content", F.sha2("content", 256).alias("digest"),
        # One salt per task: its copies collapse before they are shuffled.
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    )
    salted = rows.groupBy("digest", "salt", "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return whole.select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size")


def find_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Tell for each row which row of equal text stays.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept``
    and ``text_sha256``, one row per input row. Texts are equal if they are identical
    after :func:`normalised`; NULL and empty texts form one group. Rows
    repeated with the same id are all marked kept; NULL ids never win against others, and
    a group without any id keeps all its rows. Other columns are ignored; an empty table
    gives an empty result.
    """
    content = normalised(F.col("text"))
    members = docs.select(F.col("doc_id").cast("long"), content.alias("content")).select(
        "doc_id", F.sha2("content", 256).alias("digest"), F.xxhash64("content").alias("check"),
    )
    # Most texts are alone; only true groups are joined back. Adaptive execution splits the hot ones.
    groups = copy_groups(docs, salts).where("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return members.join(groups, ["digest", "check"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has; all columns stay."""
    dropped = find_copies(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays and the size of its group."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
