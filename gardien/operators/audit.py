"""Reports over the login audit log.

The audit log is the largest table. Rows repeated with the same id are exact copies,
so per-day and per-account counts either count distinct ids or drop copies first.
Aggregations run with map-side partial aggregation, which keeps the hot keys of the
log (a monitoring probe with a tenth of the rows, one hammered address) from
concentrating raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gardien.functions.plan import drop_copies, materialize, only_ids
from gardien.functions.text import nfc_equals
from gardien.functions.time import as_of_date, ts_literal
from gardien.sources.tables import AUDIT_DAY, AUDIT_DAYS, DAILY_FAILURES, Days, audit_day, in_days
from gardien.schemas import (
    DEFAULT_HISTORY,
    MSG_DISABLED,
    MSG_LOGIN,
    MSG_LOGOUT,
    MSG_UNKNOWN_EMAIL,
    MSG_WRONG_PASSWORD,
)

Tables = Mapping[str, DataFrame]

# Up to so many accounts, their history is looked up day by day; for more, one pass over the log is cheaper.
LOOKUP_ACCOUNTS = 10_000


def is_login(col: str | Column = "message") -> Column:
    """A successful login row: message is the login message up to Unicode normalization."""
    return F.coalesce(nfc_equals(col, MSG_LOGIN), F.lit(False))


def is_logout(col: str | Column = "message") -> Column:
    return F.coalesce(nfc_equals(col, MSG_LOGOUT), F.lit(False))


def failed(col: str | Column = "succes") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(False), F.lit(False))


def login_history(db: Tables, k: int = DEFAULT_HISTORY, ids: DataFrame | None = None) -> DataFrame:
    """Each account's ``k`` newest audit rows (ties: larger id first), with ``position``.

    ``dense_rank`` gives exact copies the same rank, so the top-``k`` filter needs no
    prior deduplication; Spark then inserts a per-partition group limit before the
    shuffle, so even the busiest account ships at most ``k`` rows per map task. Copies
    are dropped afterwards on (utilisateur_id, id), which the window's partitioning
    already satisfies. ``ids``, a DataFrame with one column of account ids, limits the
    work to those accounts; for few of them a snapshot's log is read from its newest day back, and
    only as far as needed.
    """
    logs = db["logs_connexion"].where(F.col("utilisateur_id").isNotNull())
    if ids is None:
        return _newest(logs, k)
    if AUDIT_DAYS in db and ids.limit(LOOKUP_ACCOUNTS + 1).count() <= LOOKUP_ACCOUNTS:
        return _newest(_recent_rows(logs, db[AUDIT_DAYS], k, ids), k)
    return _newest(only_ids(logs, ids, "utilisateur_id"), k)


def _newest(logs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("utilisateur_id").orderBy(F.desc("date_heure"), F.desc("id"))
    ranked = logs.withColumn("position", F.dense_rank().over(order)).where(F.col("position") <= k)
    return ranked.dropDuplicates(["utilisateur_id", "id"]).select(
        "id", "utilisateur_id", "email_tentative", "date_heure", "adresse_ip", "user_agent", "succes", "message",
        F.col("position").cast("int").alias("position"),
    )


def _recent_rows(logs: DataFrame, days: Days, k: int, ids: DataFrame) -> DataFrame:
    """Rows of the accounts ``ids`` that hold the ``k`` newest of each.

    Days are read from the newest back, each time twice as many as before. An account that has ``k`` rows is
    not looked for in older days, and the search ends when no account is left.
    """
    days = sorted(days, key=lambda day: "" if day is None else str(day), reverse=True)
    asked = ids.toDF("utilisateur_id").distinct()
    found, step = logs.limit(0).drop(AUDIT_DAY), 1
    while days:
        now, days = days[:step], days[step:]
        rows = _newest(only_ids(logs.where(in_days(F.col(AUDIT_DAY), now)), asked, "utilisateur_id"), k).drop("position")
        found = materialize(found.unionByName(rows))
        complete = found.groupBy("utilisateur_id").count().where(F.col("count") >= k)
        asked = materialize(asked.join(complete, "utilisateur_id", "left_anti").select("utilisateur_id"))
        if asked.isEmpty():
            break
        step *= 2
    return found


def failed_logins_per_day(db: Tables, as_of=None) -> DataFrame:
    """Distinct failed attempts per date from midnight seven days before ``as_of``'s date on.

    There is no upper bound; dates without failures are absent. Days that the snapshot has
    counted already are taken from its counts, without reading their audit rows.
    """
    start = F.date_sub(as_of_date(as_of), 7)
    logs = db["logs_connexion"].where(failed("succes") & (F.col("date_heure") >= start.cast("timestamp_ntz")))
    if AUDIT_DAY in logs.columns:
        # A snapshot's audit log is partitioned by day: skip the days before the window.
        logs = logs.where(F.col(AUDIT_DAY) >= start)
    if DAILY_FAILURES not in db:
        return _failures_by_day(logs)
    counted = db[DAILY_FAILURES].where(F.col("jour") >= start)
    # One row per day of the calendar.
    days = [row.jour for row in counted.select("jour").collect()]
    fresh = _failures_by_day(logs.where(~in_days(audit_day(logs), days)))
    return fresh.unionByName(counted.where("tentatives_echouees > 0"))


def _failures_by_day(failures: DataFrame) -> DataFrame:
    return failures.groupBy(F.to_date("date_heure").alias("jour")).agg(F.count_distinct("id").alias("tentatives_echouees"))


def _outcome_counts(prefix: str = "") -> list[Column]:
    def n(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, 1)).alias(name)

    msg = F.col("message")
    known = [
        (nfc_equals(msg, MSG_LOGIN), "logins"),
        (nfc_equals(msg, MSG_LOGOUT), "logouts"),
        (nfc_equals(msg, MSG_WRONG_PASSWORD), "wrong_password"),
        (nfc_equals(msg, MSG_DISABLED), "disabled"),
        (nfc_equals(msg, MSG_UNKNOWN_EMAIL), "unknown_email"),
    ]
    cols = [n(F.coalesce(cond, F.lit(False)), name) for cond, name in known]
    any_known = F.lit(False)
    for cond, _ in known:
        any_known = any_known | F.coalesce(cond, F.lit(False))
    cols.append(n(~any_known, "other"))
    return cols


def login_outcomes_per_day(db: Tables) -> DataFrame:
    """Per date: logins, logouts, each kind of failure and other messages; copies once."""
    logs = drop_copies(db["logs_connexion"].select("id", "date_heure", "message"))
    return logs.groupBy(F.to_date("date_heure").alias("jour")).agg(*_outcome_counts())


def user_login_stats(db: Tables) -> DataFrame:
    """Per account: attempts, successes, failures, first/last success and distinct addresses."""
    logs = drop_copies(
        db["logs_connexion"].where(F.col("utilisateur_id").isNotNull())
        .select("id", "utilisateur_id", "date_heure", "adresse_ip", "succes", "message")
    )
    success = is_login("message")
    return logs.groupBy("utilisateur_id").agg(
        F.count(F.when(~is_logout("message"), 1)).alias("attempts"),
        F.count(F.when(success, 1)).alias("successes"),
        F.count(F.when(failed("succes"), 1)).alias("failures"),
        F.min(F.when(success, F.col("date_heure"))).alias("first_success"),
        F.max(F.when(success, F.col("date_heure"))).alias("last_success"),
        F.count_distinct("adresse_ip").alias("distinct_ips"),
    )


def password_spraying_ips(db: Tables, min_emails: int = 20) -> DataFrame:
    """Addresses whose failed logins name at least ``min_emails`` distinct typed emails."""
    logs = drop_copies(
        db["logs_connexion"].where(failed("succes") & F.col("adresse_ip").isNotNull())
        .select("id", "adresse_ip", "email_tentative", "date_heure")
    )
    stats = logs.groupBy("adresse_ip").agg(
        F.count("*").alias("failures"),
        F.count_distinct("email_tentative").alias("distinct_emails"),
        F.min("date_heure").alias("first_seen"),
        F.max("date_heure").alias("last_seen"),
    )
    return stats.where(F.col("distinct_emails") >= min_emails)


def credential_stuffing_targets(db: Tables, min_failures: int = 100) -> DataFrame:
    """Typed emails with at least ``min_failures`` failed attempts, known account or not."""
    logs = drop_copies(
        db["logs_connexion"].where(failed("succes"))
        .select("id", "email_tentative", "adresse_ip", "utilisateur_id")
    )
    stats = logs.groupBy("email_tentative").agg(
        F.count("*").alias("failures"),
        F.count_distinct("adresse_ip").alias("distinct_ips"),
        F.max(F.col("utilisateur_id").isNotNull()).alias("known"),
    )
    return stats.where(F.col("failures") >= min_failures)


def deleted_account_traces(db: Tables) -> DataFrame:
    """Emails of deleted accounts that survive in the audit log.

    An email qualifies when it has a successful row with no account attached and no
    current account holds it exactly.
    """
    detached = drop_copies(
        db["logs_connexion"].where(F.col("utilisateur_id").isNull())
        .select("id", "email_tentative", "date_heure", "succes")
    )
    stats = detached.groupBy("email_tentative").agg(
        F.count("*").alias("rows"),
        F.max("date_heure").alias("last_seen"),
        F.max(F.coalesce(F.col("succes"), F.lit(False))).alias("_any_success"),
    ).where(F.col("_any_success"))
    held = db["utilisateurs"].select(F.col("email").alias("email_tentative")).where(F.col("email_tentative").isNotNull())
    return stats.join(held, "email_tentative", "left_anti").select("email_tentative", "rows", "last_seen")


def last_success(db: Tables, as_of=None) -> DataFrame:
    """Per account id, the latest successful login at or before ``as_of``."""
    logs = db["logs_connexion"].where(
        F.col("utilisateur_id").isNotNull() & is_login("message") & (F.col("date_heure") <= ts_literal(as_of))
    )
    return logs.groupBy("utilisateur_id").agg(F.max("date_heure").alias("last_success"))


def registration_followup(db: Tables, days: int = 7) -> DataFrame:
    """For each creation date in the first quarter of 2024: accounts created and activated.

    An account is activated when it logs in successfully within ``days`` days of its
    creation. Successful logins are first reduced to one row per (account, day) holding
    that day's first and last login, so a busy account adds at most one row per day to
    the join; the window test on those bounds is exact for windows of a day or more.
    """
    users = db["utilisateurs"].where(
        F.col("id").isNotNull()
        & (F.col("date_creation") >= F.lit("2024-01-01").cast("timestamp_ntz"))
        & (F.col("date_creation") < F.lit("2024-04-01").cast("timestamp_ntz"))
    ).select("id", "date_creation")
    window_end = F.col("date_creation") + F.make_dt_interval(days=F.lit(max(days, 0)))
    if days >= 1:
        daily = (
            db["logs_connexion"].where(F.col("utilisateur_id").isNotNull() & is_login("message"))
            .groupBy(F.col("utilisateur_id").alias("id"), F.to_date("date_heure").alias("d"))
            .agg(F.min("date_heure").alias("first_t"), F.max("date_heure").alias("last_t"))
        )
        cond = (
            (users["id"] == daily["id"])
            & (daily["d"] >= F.to_date(users["date_creation"]))
            & (daily["d"] <= F.to_date(window_end))
            & (daily["last_t"] >= users["date_creation"])
            & (daily["first_t"] < window_end)
        )
        activated = users.join(daily, cond, "left_semi").select("id").withColumn("_act", F.lit(1))
        flagged = users.join(activated, "id", "left")
    else:
        flagged = users.withColumn("_act", F.lit(None).cast("int"))
    return flagged.groupBy(F.to_date("date_creation").alias("jour")).agg(
        F.count("*").alias("created"),
        F.count("_act").alias("activated"),
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
FAILED_LOGINS_PER_DAY_SQL = """
SELECT CAST(date_heure AS DATE) AS jour, CAST(count(DISTINCT id) AS BIGINT) AS tentatives_echouees
FROM logs_connexion
WHERE succes = false
  AND date_heure >= CAST(CAST(TIMESTAMP '2024-03-28 12:00:00' AS DATE) - INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY 1
"""

LOGIN_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY utilisateur_id ORDER BY date_heure DESC, id DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM logs_connexion WHERE utilisateur_id IS NOT NULL) d
QUALIFY position <= 50
"""

LOGIN_OUTCOMES_PER_DAY_SQL = """
SELECT CAST(date_heure AS DATE) AS jour,
  count(*) FILTER (WHERE m = 'Connexion réussie') AS logins,
  count(*) FILTER (WHERE m = 'Déconnexion') AS logouts,
  count(*) FILTER (WHERE m = 'Mot de passe incorrect') AS wrong_password,
  count(*) FILTER (WHERE m = 'Compte désactivé') AS disabled,
  count(*) FILTER (WHERE m = 'Email inexistant') AS unknown_email,
  count(*) FILTER (WHERE m IS NULL OR m NOT IN ('Connexion réussie', 'Déconnexion', 'Mot de passe incorrect',
                                               'Compte désactivé', 'Email inexistant')) AS other
FROM (SELECT DISTINCT id, date_heure, nfc_normalize(message) AS m FROM logs_connexion) d
GROUP BY 1
"""

USER_LOGIN_STATS_SQL = """
SELECT utilisateur_id,
  count(*) FILTER (WHERE m IS NULL OR m <> 'Déconnexion') AS attempts,
  count(*) FILTER (WHERE m = 'Connexion réussie') AS successes,
  count(*) FILTER (WHERE succes = false) AS failures,
  min(date_heure) FILTER (WHERE m = 'Connexion réussie') AS first_success,
  max(date_heure) FILTER (WHERE m = 'Connexion réussie') AS last_success,
  count(DISTINCT adresse_ip) AS distinct_ips
FROM (SELECT DISTINCT id, utilisateur_id, date_heure, adresse_ip, succes, nfc_normalize(message) AS m
      FROM logs_connexion WHERE utilisateur_id IS NOT NULL) d
GROUP BY utilisateur_id
"""

PASSWORD_SPRAYING_IPS_SQL = """
SELECT adresse_ip, count(*) AS failures, count(DISTINCT email_tentative) AS distinct_emails,
  min(date_heure) AS first_seen, max(date_heure) AS last_seen
FROM (SELECT DISTINCT id, adresse_ip, email_tentative, date_heure FROM logs_connexion
      WHERE succes = false AND adresse_ip IS NOT NULL) d
GROUP BY adresse_ip HAVING count(DISTINCT email_tentative) >= 20
"""

CREDENTIAL_STUFFING_TARGETS_SQL = """
SELECT email_tentative, count(*) AS failures, count(DISTINCT adresse_ip) AS distinct_ips,
  bool_or(utilisateur_id IS NOT NULL) AS known
FROM (SELECT DISTINCT id, email_tentative, adresse_ip, utilisateur_id FROM logs_connexion WHERE succes = false) d
GROUP BY email_tentative HAVING count(*) >= 100
"""

DELETED_ACCOUNT_TRACES_SQL = """
SELECT email_tentative, count(*) AS "rows", max(date_heure) AS last_seen
FROM (SELECT DISTINCT id, email_tentative, date_heure, succes FROM logs_connexion WHERE utilisateur_id IS NULL) d
GROUP BY email_tentative
HAVING bool_or(coalesce(succes, false))
   AND email_tentative NOT IN (SELECT email FROM utilisateurs WHERE email IS NOT NULL)
"""

REGISTRATION_FOLLOWUP_SQL = """
WITH s AS (
  SELECT DISTINCT utilisateur_id, date_heure FROM logs_connexion
  WHERE utilisateur_id IS NOT NULL AND nfc_normalize(message) = 'Connexion réussie'
),
u AS (
  SELECT id, date_creation FROM utilisateurs
  WHERE date_creation >= TIMESTAMP '2024-01-01 00:00:00' AND date_creation < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT CAST(date_creation AS DATE) AS jour, count(*) AS created,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM s WHERE s.utilisateur_id = u.id AND s.date_heure >= u.date_creation
      AND s.date_heure < u.date_creation + INTERVAL 7 DAY)) AS activated
FROM u GROUP BY 1
"""
