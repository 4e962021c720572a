"""Dense global positions and new identifiers without a single-partition window.

A window over the whole table (``row_number().over(Window.orderBy(...))``) moves every
row into one task. Instead the rows are range-partitioned and sorted by the order
key, each partition numbers its own rows, and the offsets of earlier partitions -- one
small row per partition -- are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gardien.session import ensure_checkpoint_dir

_ROW_BITS = 33


def global_positions(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based rank of each row by ``order_col`` (unique), over the whole input.

    The range-partitioned rows are checkpointed to the shared checkpoint folder first,
    so that the partition counts and the numbering see the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per partition: the running offsets are a tiny single-task window.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0),
        ).alias("_offset"),
    )
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("_pos", F.col("_offset") + within + F.lit(1))
        .drop("_part", "_mid", "_offset")
    )


def ids_after(high_water: Column, seq: Column, first_seq: Column) -> Column:
    """New ids above ``high_water`` that increase with ``seq`` within a batch.

    Like a database sequence, ids are drawn per request, so a batch leaves gaps where
    requests were rejected; an id is never handed out twice as long as the high-water
    mark is carried with the snapshot.
    """
    return high_water + (seq - first_seq) + F.lit(1)


# Key of the marks (largest id ever handed out, by table) that a snapshot carries next to its tables.
HIGH_WATER = "_high_water"


def table_high_water(db, table: str) -> Column:
    """The id above which new rows of ``table`` are numbered.

    It is the mark that the snapshot recorded, so an id freed by a deletion is never
    handed out again and a small batch does not scan the table. A table without a mark
    is scanned for its largest id.
    """
    mark = db.get(HIGH_WATER, {}).get(table)
    if mark is not None:
        return F.lit(mark).cast("bigint")
    return db[table].select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
