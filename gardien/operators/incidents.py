"""Answers to attacks: which sessions to close and whose password to reset."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.plan import materialize
from gardien.functions.time import ts_literal
from gardien.operators.audit import failed
from gardien.operators.commands import CommandResult
from gardien.operators.deliveries import MERGED_LOG_SQL, merged_log

Tables = Mapping[str, DataFrame]

ATTACK_THRESHOLD = 10


def attack_windows(logs: DataFrame, threshold: int = ATTACK_THRESHOLD) -> DataFrame:
    """Addresses with at least ``threshold`` failed logins in a quarter of an hour, and its start.

    ``logs`` holds each audit row once.
    """
    start = F.date_trunc("hour", "date_heure") + F.make_dt_interval(mins=F.floor(F.minute("date_heure") / 15) * 15)
    failures = logs.where(failed("succes") & F.col("adresse_ip").isNotNull())
    return failures.groupBy("adresse_ip", start.alias("window_start")).count().where(F.col("count") >= threshold).drop("count")


def contain_brute_force(db: Tables, as_of=None, threshold: int = ATTACK_THRESHOLD) -> tuple[CommandResult, DataFrame]:
    """Close the live sessions opened from an address after it tried many passwords.

    Attacks are looked for in the whole audit log with its later delivery. Returns the sessions with the latest
    attack before each was opened, the sessions table with them closed, and the existing
    accounts they belong to, which need a new password.
    """
    # A quarter of an hour is one entry, so the list of an address is as long as the calendar allows.
    attacks = materialize(attack_windows(merged_log(db), threshold).groupBy("adresse_ip").agg(
        F.collect_list("window_start").alias("_attacks"),
    ))
    live = db["sessions"].where((F.col("actif") == F.lit(True)) & (F.col("date_expiration") > ts_literal(as_of)))
    origins = db["sessions_origine"].join(attacks, "adresse_ip").select(F.col("session_id").alias("id"), "adresse_ip", "_attacks")
    opened = live.select("id", "utilisateur_id", "date_creation").join(origins, "id").withColumn(
        "attack_start", F.array_max(F.filter("_attacks", lambda start: start <= F.col("date_creation"))),
    ).where(F.col("attack_start").isNotNull())
    accounts = db["utilisateurs"].select(F.col("id").alias("utilisateur_id"), "email", F.lit(True).alias("_exists"))
    hit = materialize(opened.join(accounts, "utilisateur_id", "left").select(
        "id", "utilisateur_id", "email", "adresse_ip", "attack_start", "_exists",
    ))
    closed = db["sessions"].join(hit.select("id", F.lit(True).alias("_closed")), "id", "left").withColumn(
        "actif", F.when(F.col("_closed"), False).otherwise(F.col("actif")),
    ).select(db["sessions"].columns)
    resets = hit.where("_exists").select(F.col("utilisateur_id").alias("id"), "email").distinct()
    return CommandResult(hit.drop("_exists"), {"sessions": closed}, base=db), resets


# Expected result as DuckDB SQL over views named like the tables.
CONTAIN_BRUTE_FORCE_SQL = f"""
WITH a AS (
  SELECT adresse_ip, time_bucket(INTERVAL 15 MINUTE, date_heure) AS window_start FROM ({MERGED_LOG_SQL}) m
  WHERE succes = false AND adresse_ip IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT s.id, s.utilisateur_id, any_value(u.email) AS email, o.adresse_ip, max(a.window_start) AS attack_start
FROM sessions s JOIN sessions_origine o ON o.session_id = s.id
JOIN a ON a.adresse_ip = o.adresse_ip AND a.window_start <= s.date_creation
LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
WHERE s.actif AND s.date_expiration > TIMESTAMP '2024-03-28 12:00:00'
GROUP BY s.id, s.utilisateur_id, o.adresse_ip
"""
