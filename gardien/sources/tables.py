"""Reading and writing the identity tables under their fixed schemas.

A *snapshot* is a folder holding one Parquet dataset per table. Every table is read
with its declared schema, never inferred, so a file with a drifted type fails at
read time instead of deep inside a job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gardien.functions.ids import HIGH_WATER as HIGH_WATER_KEY
from gardien.schemas import CORE_TABLES, SCHEMAS

# Marker file that makes a written snapshot usable; readers of a snapshot check it.
READY_MARKER = "_SNAPSHOT_READY"
# Column that partitions the audit log of a written snapshot.
AUDIT_DAY = "jour"
# Entry of the tables read from a snapshot that lists the days its audit log is partitioned by.
AUDIT_DAYS = "_audit_days"
# Entry of a snapshot, and of the tables read from it, that holds the failed logins of each counted day.
DAILY_FAILURES = "_daily_failures"
DAILY_FAILURES_SCHEMA = "jour date, tentatives_echouees bigint"

# A dataset in a manifest: its path or, if later datasets replace some of its days, {"path": ..., "without": [days]}.
Dataset = str | dict
Days = Sequence[dt.date | None]


def table_path(base: str, name: str) -> str:
    """Location of a table inside a folder of ``<name>.parquet`` datasets."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` under its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return df.select(*SCHEMAS[name].fieldNames())


def read_tables(spark: SparkSession, base: str, names: Iterable[str] = CORE_TABLES) -> dict[str, DataFrame]:
    """Read several tables of ``base``; a dict from table name to DataFrame."""
    return {name: read_table(spark, base, name) for name in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Iterable[str] = ()) -> None:
    """Write one table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def audit_day(logs: DataFrame) -> Column:
    """The day of each audit row; on a snapshot it is the partition, so filters on it skip files."""
    return F.col(AUDIT_DAY) if AUDIT_DAY in logs.columns else F.to_date("date_heure")


def in_days(day: Column, days: Days) -> Column:
    """Whether ``day`` is one of ``days``, of which None stands for rows without a date; never NULL."""
    known = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(False))
    return known | day.isNull() if None in days else known


def split_dataset(dataset: Dataset) -> tuple[str, Days]:
    """The path of a listed dataset and the days of it that no longer count."""
    if isinstance(dataset, str):
        return dataset, ()
    return dataset["path"], [dt.date.fromisoformat(day) if day else None for day in dataset["without"]]


def _without(dataset: Dataset, days: Days) -> Dataset:
    path, before = split_dataset(dataset)
    left_out = {day.isoformat() if day else None for day in (*before, *days)}
    return {"path": path, "without": sorted(left_out, key=str)} if left_out else path


def _write_part(df: DataFrame, name: str, path: str) -> None:
    if name == "logs_connexion":
        # Small days end up in one file each, large ones are split over several tasks.
        df = df.withColumn(AUDIT_DAY, F.to_date("date_heure")).hint("rebalance", AUDIT_DAY)
        write_table(df, path, partition_by=[AUDIT_DAY])
    else:
        write_table(df, path)


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    appended: Mapping[str, DataFrame] | None = None,
    inherited: Mapping[str, Iterable[Dataset]] | None = None,
    high_water: Mapping[str, int] | None = None,
    audit_days: tuple[Days, DataFrame] | None = None,
    daily_failures: DataFrame | None = None,
) -> str:
    """Write a set of tables to a new snapshot folder and mark it usable.

    ``tables`` are written whole. ``appended`` holds only the new rows of append-only
    changes (audit rows, new sessions, new accounts): they are written on their own
    and the snapshot's manifest lists them next to the datasets they extend, given in
    ``inherited``, so a batch of logins never rewrites the audit log. ``audit_days`` names days of
    the audit log and holds all their rows: only these days are written anew, and the files of all others
    stay as they are. Tables neither written nor extended keep the datasets ``inherited`` names for them.

    The audit log is partitioned by the day of ``date_heure`` so that reports over a time range prune
    whole partitions. ``daily_failures`` counts the failed logins of some days; counts that
    ``inherited`` names stay valid for the days whose audit rows did not change. The manifest is the ready marker
    and is written last: a reader that finds it knows every listed dataset is complete.
    """
    before = {name: list(datasets) for name, datasets in (inherited or {}).items()}
    manifest: dict[str, list[Dataset]] = {name: datasets for name, datasets in before.items() if name not in tables}
    root = path.rstrip("/")
    for name, df in tables.items():
        _write_part(df, name, table_path(path, name))
        manifest[name] = [table_path(path, name)]
    changed: list[dt.date | None] = []
    if audit_days and audit_days[0]:
        changed, rows = list(audit_days[0]), audit_days[1]
        target = f"{root}/logs_connexion.days.parquet"
        _write_part(rows, "logs_connexion", target)
        manifest["logs_connexion"] = [*(_without(dataset, changed) for dataset in before.get("logs_connexion", ())), target]
    for name, df in (appended or {}).items():
        target = f"{root}/{name}.appended.parquet"
        _write_part(df, name, target)
        manifest[name] = [*manifest.get(name, ()), target]
        if name == "logs_connexion" and DAILY_FAILURES in manifest:
            changed += [row[0] for row in _audit_log(spark, target).select(AUDIT_DAY).distinct().collect()]
    counts = [] if "logs_connexion" in tables else [_without(dataset, changed) for dataset in manifest.pop(DAILY_FAILURES, ())]
    if daily_failures is not None:
        write_table(daily_failures, f"{root}/{DAILY_FAILURES}.parquet")
        counts.append(f"{root}/{DAILY_FAILURES}.parquet")
    manifest.pop(DAILY_FAILURES, None)
    if counts:
        manifest[DAILY_FAILURES] = counts
    if high_water:
        manifest[HIGH_WATER_KEY] = {name: int(v) for name, v in high_water.items()}
    marker = spark.createDataFrame([(json.dumps(manifest),)], "tables string")
    marker.coalesce(1).write.mode("overwrite").text(f"{root}/{READY_MARKER}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _day_folders(spark: SparkSession, path: str) -> list[dt.date | None]:
    """The days that a dataset is partitioned by; none if it is not, or is empty."""
    folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{AUDIT_DAY}=*")
    found = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders)
    names = [folder.getPath().getName().removeprefix(f"{AUDIT_DAY}=") for folder in found or ()]
    return [None if name.startswith("__") else dt.date.fromisoformat(name) for name in names]


def _audit_log(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """The valid rows of one dataset of the audit log with their day, from the partitions or else from the timestamps."""
    path, replaced = split_dataset(dataset)
    fields = list(SCHEMAS["logs_connexion"].fields)
    if _day_folders(spark, path):
        logs = spark.read.schema(T.StructType([*fields, T.StructField(AUDIT_DAY, T.DateType())])).parquet(path)
    else:
        logs = spark.read.schema(T.StructType(fields)).parquet(path).withColumn(AUDIT_DAY, F.to_date("date_heure"))
    return logs.where(~in_days(F.col(AUDIT_DAY), replaced)) if replaced else logs


def _daily_failures(spark: SparkSession, datasets: Iterable[Dataset]) -> DataFrame:
    """The failed logins of every day that has a valid count."""
    counts = spark.createDataFrame([], DAILY_FAILURES_SCHEMA)
    for path, replaced in map(split_dataset, datasets):
        counts = counts.unionByName(spark.read.schema(DAILY_FAILURES_SCHEMA).parquet(path).where(~in_days(F.col("jour"), replaced)))
    return counts


def dataset_paths(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, list[Dataset]]:
    """Where the rows of each table are: the datasets a snapshot lists, or the one in a plain folder."""
    manifest = snapshot_manifest(spark, base) or {}
    found = {name: manifest.get(name, [table_path(base, name)]) for name in names}
    return found | {name: manifest[name] for name in (DAILY_FAILURES,) if name in manifest}


def snapshot_manifest(spark: SparkSession, path: str) -> dict[str, list[Dataset]] | None:
    """The dataset list of a completely written snapshot, or None when ``path`` is not one."""
    marker = f"{path.rstrip('/')}/{READY_MARKER}"
    if not path_exists(spark, marker):
        return None
    return json.loads(spark.read.text(marker).first()[0])


def read_snapshot(spark: SparkSession, path: str, names: Iterable[str] = CORE_TABLES) -> dict[str, DataFrame]:
    """Read the tables of a snapshot written by :func:`write_snapshot`, following its manifest.

    Raises if the snapshot was not completely written.
    """
    manifest = snapshot_manifest(spark, path)
    if manifest is None:
        raise ValueError(f"snapshot at {path} is incomplete or missing")
    out = {}
    if HIGH_WATER_KEY in manifest:
        out[HIGH_WATER_KEY] = manifest[HIGH_WATER_KEY]
    for name in names:
        schema = SCHEMAS[name]
        parts = manifest.get(name, [table_path(path, name)])
        cols = list(schema.fieldNames())
        if name == "logs_connexion":
            # Keep the day column so that time-range reports prune whole days.
            frames = [_audit_log(spark, p).select(*cols, AUDIT_DAY) for p in parts]
            folders = [_day_folders(spark, split_dataset(p)[0]) for p in parts]
            if all(folders):
                out[AUDIT_DAYS] = sorted({day for days in folders for day in days}, key=str)
            if DAILY_FAILURES in manifest:
                out[DAILY_FAILURES] = _daily_failures(spark, manifest[DAILY_FAILURES])
        else:
            frames = [spark.read.schema(schema).parquet(p).select(*cols) for p in parts]
        df = frames[0]
        for extra in frames[1:]:
            df = df.unionByName(extra)
        out[name] = df
    return out
