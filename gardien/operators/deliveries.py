"""Later deliveries of audit rows, merged into the stored login audit log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.plan import drop_copies, materialize
from gardien.operators.audit import failed
from gardien.operators.commands import CommandResult
from gardien.schemas import SCHEMAS
from gardien.sources.tables import DAILY_FAILURES, audit_day, in_days

Tables = Mapping[str, DataFrame]

_COLUMNS = SCHEMAS["logs_connexion"].fieldNames()


def merged_log(db: Tables) -> DataFrame:
    """The audit log with its delivery: one row per id, the delivered row where both hold it."""
    delivered = drop_copies(db["logs_connexion_suite"].select(_COLUMNS))
    stored = drop_copies(db["logs_connexion"].select(_COLUMNS))
    return stored.join(delivered.select("id"), "id", "left_anti").unionByName(delivered)


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.to_date("date_heure").alias("jour"), F.lit(name).alias("log"), failed("succes").alias("failed"))


def merge_audit_delivery(db: Tables) -> tuple[CommandResult, DataFrame]:
    """Merge ``logs_connexion_suite`` into ``logs_connexion``, a day at a time.

    A delivered row replaces the stored one of its id in every column, which may move it to
    another day. Only days on which a row was added, removed or changed are written anew, without
    repeated rows. Returns per such day the distinct ids and failures before and after, and
    next to them the failed logins of every day that has no valid count yet.
    """
    stored, row = db["logs_connexion"], F.struct(*_COLUMNS)
    delivered = drop_copies(db["logs_connexion_suite"]).select("id", row.alias("new"))
    replaced = drop_copies(stored.join(delivered.select("id"), "id", "left_semi")).select("id", row.alias("old"))
    changed = materialize(delivered.join(replaced, "id", "left").where(~F.col("new").eqNullSafe(F.col("old"))))
    touched = changed.select(F.explode(F.when(
        F.col("old").isNull(), F.array(F.to_date("new.date_heure")),
    ).otherwise(F.array(F.to_date("new.date_heure"), F.to_date("old.date_heure")))).alias("day")).distinct()
    # As long as the calendar at most.
    days = [found.day for found in touched.collect()]
    before = drop_copies(stored.where(in_days(audit_day(stored), days)).select(_COLUMNS))
    after = before.join(changed.select("id"), "id", "left_anti").unionByName(changed.select("new.*"))

    def count(log: str, only_failed: bool = False):
        return F.count_if((F.col("log") == log) & (F.col("failed") if only_failed else F.lit(True)))

    report = materialize(_counts(before, "before").unionByName(_counts(after, "after")).groupBy("jour").agg(
        count("before").alias("rows_before"), count("after").alias("rows_after"),
        count("before", True).alias("failures_before"), count("after", True).alias("failures_after"),
    ))
    counted = [found.jour for found in db[DAILY_FAILURES].select("jour").collect()] if DAILY_FAILURES in db else []
    others = stored.where(~in_days(audit_day(stored), [*days, *counted]))
    fresh = others.groupBy(F.to_date("date_heure").alias("jour")).agg(
        F.count_distinct(F.when(failed("succes"), F.col("id"))).alias("tentatives_echouees"),
    )
    failures = report.select("jour", F.col("failures_after").alias("tentatives_echouees")).unionByName(fresh)
    return CommandResult(report, base=db, audit_days=(days, after)), failures


# Expected result as DuckDB SQL over views named like the tables.
MERGED_LOG_SQL = """
SELECT DISTINCT * FROM logs_connexion_suite
UNION ALL SELECT DISTINCT * FROM logs_connexion WHERE id NOT IN (SELECT id FROM logs_connexion_suite)
"""

MERGE_AUDIT_DELIVERY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM logs_connexion), m AS ({MERGED_LOG_SQL}),
c AS ((SELECT * FROM s EXCEPT SELECT * FROM m) UNION ALL (SELECT * FROM m EXCEPT SELECT * FROM s)),
j AS (SELECT DISTINCT CAST(date_heure AS DATE) AS jour FROM c)
SELECT jour,
  (SELECT count(*) FROM s WHERE CAST(date_heure AS DATE) = jour) AS rows_before,
  (SELECT count(*) FROM m WHERE CAST(date_heure AS DATE) = jour) AS rows_after,
  (SELECT count(*) FROM s WHERE CAST(date_heure AS DATE) = jour AND NOT succes) AS failures_before,
  (SELECT count(*) FROM m WHERE CAST(date_heure AS DATE) = jour AND NOT succes) AS failures_after
FROM j
"""
