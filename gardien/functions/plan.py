"""Plan helpers: size-checked broadcasts, written intermediate rows, deduplication of copies and the active flag."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gardien.session import new_run_dir

# Largest catalog table (roles, permissions, grants) that is shipped whole to every task.
CATALOG_BROADCAST_ROWS = 100_000
# Largest set of keys, such as repeated or deleted ids, that is shipped whole to every task.
BROADCAST_KEYS = 2_000_000


def broadcast_bounded(df: DataFrame, max_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave the join to the planner.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the small catalog
    tables it is meant for; beyond the bound the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def drop_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key``: rows repeated in the audit log are exact copies."""
    return df.dropDuplicates([key])


def only_ids(df: DataFrame, ids: DataFrame | None, col: str) -> DataFrame:
    """The rows whose ``col`` is among ``ids`` (its first column); all rows when ``ids`` is None."""
    if ids is None:
        return df
    return df.join(ids.select(F.col(ids.columns[0]).alias(col)).distinct(), col, "left_semi")


def active(col: str | Column = "actif") -> Column:
    """An account flag is active only when true; NULL counts as inactive."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def materialize(df: DataFrame) -> DataFrame:
    """Write intermediate rows once as a table in the shared scratch folder and read them back.

    Several results are derived from them, and reading them again instead of recomputing
    their joins also cuts the lineage a lost executor would have to replay. Callers leave out
    bearer tokens and passwords, so that none is stored there.
    """
    path = new_run_dir(df.sparkSession, "judged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_keys(keys: DataFrame) -> DataFrame:
    """Write a set of keys, found by an aggregation or join, and broadcast it unless it is large.

    It is known to be small only once it is written. Then the rows of a large table can be looked up in it where they are,
    else both are shuffled.
    """
    written = materialize(keys)
    return F.broadcast(written) if written.count() <= BROADCAST_KEYS else written


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one of the rows that are equal in every column.

    Only rows whose ``key`` is repeated or has a NULL are compared; the others stay where they are.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    repeated = df.where(complete).groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    marked = df.join(written_keys(repeated), list(key), "left")
    compare = ~complete | F.col("_n").isNotNull()
    return marked.where(~compare).select(*df.columns).unionByName(marked.where(compare).select(*df.columns).distinct())
