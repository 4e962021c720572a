"""Batches of account commands: registrations, logins, logouts, updates and deletions.

Each operator takes the snapshot tables and a batch of parsed request rows and returns
one outcome row per request plus the changed tables; nothing changes in place. Order
inside a batch follows ``seq``: the first valid registration or logout per key wins,
the first deletion, and the last update. Per-key winners are found with an aggregate
and a join, never with a window, so a hot key is pre-aggregated before it shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gardien.functions.ids import ids_after, table_high_water
from gardien.functions.plan import materialize
from gardien.functions.text import is_blank
from gardien.functions.time import ts_literal
from gardien.operators.access import AUTHORIZE_REQUESTS_SQL, authorize_requests
from gardien.operators.credentials import (
    first_account_by_email, new_salt, random_tokens, salted_sha256, sha256_verdict,
)
from gardien.operators.outcomes import delete_outcome, login_outcome, register_outcome, update_outcome
from gardien.operators.sessions import valid_sessions
from gardien.sources.requests import PARSED_REQUESTS_SQL
from gardien.sources.tables import Days, audit_day, in_days
from gardien.schemas import (
    DEFAULT_ROLE,
    MSG_DISABLED,
    MSG_LOGIN,
    MSG_LOGOUT,
    MSG_UNKNOWN_EMAIL,
    MSG_WRONG_PASSWORD,
    SCHEMAS,
    SESSION_HOURS,
)

Tables = Mapping[str, DataFrame]


@dataclass
class CommandResult:
    """Outcome rows of a batch, the tables it rewrote and the rows it appended.

    ``tables`` are whole new versions; ``appended`` holds only the new rows of tables
    that the batch extends without changing existing rows. ``audit_days`` names the days of the audit
    log in which rows changed and holds all rows of these days. :meth:`table` gives the
    full new version of any kind.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    base: Mapping[str, DataFrame] = field(default_factory=dict)
    audit_days: tuple[Days, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if name == "logs_connexion" and self.audit_days:
            days, rows = self.audit_days
            logs = self.base[name]
            return _conform(logs.where(~in_days(audit_day(logs), days)), name).unionByName(_conform(rows, name))
        if name in self.appended:
            return _conform(self.base[name], name).unionByName(self.appended[name])
        return self.base[name]


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order, casting to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def with_defaults(table: str, rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """New rows in the table's layout, absent columns filled from ``defaults`` or NULL.

    An explicit NULL stays NULL.
    """
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def _first_seq(batch: DataFrame) -> Column:
    return batch.select(F.min("seq")).scalar()


def _audit_rows(rows: DataFrame, db: Tables, as_of, first_seq: Column) -> DataFrame:
    """Audit log rows for (seq, utilisateur_id, email_tentative, succes, message)."""
    return rows.select(
        ids_after(table_high_water(db, "logs_connexion"), F.col("seq"), first_seq).alias("id"),
        "utilisateur_id", "email_tentative", ts_literal(as_of).alias("date_heure"), "succes", "message",
    )


def register_users(db: Tables, signups: DataFrame, as_of=None) -> CommandResult:
    """Apply registrations: validate, reject duplicates, create accounts with the default role.

    Outcomes, first match wins: ``bad_request``, ``missing_fields``, ``duplicate_email``
    (an existing account's email, or that of an earlier created request),
    ``constraint_violation`` (format or length), ``created``.
    """
    reqs = signups.select("seq", "email", "password", "nom", "prenom", "parse_error")
    existing = db["utilisateurs"].select("email").where(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    staged = reqs.join(existing, "email", "left").withColumn("_stage", register_outcome(F.coalesce(F.col("_taken"), F.lit(False))))
    winners = staged.where(F.col("_stage") == "created").groupBy("email").agg(F.min("seq").alias("_winner"))
    judged = staged.join(winners, "email", "left")
    contested = F.col("_stage").isin("constraint_violation", "created") & F.col("_winner").isNotNull()
    outcome = F.when(contested & (F.col("seq") > F.col("_winner")), F.lit("duplicate_email")).otherwise(F.col("_stage"))
    # Passwords are hashed before the judged rows are written, so no plain password is stored.
    judged = judged.withColumn("outcome", outcome).withColumn("_salt", new_salt())
    judged = materialize(
        judged.withColumn(
            "password_hash",
            F.when(F.col("outcome") == "created", salted_sha256(F.col("_salt"), F.col("password"))),
        ).drop("password", "_salt")
    )
    outcomes = judged.select("seq", "outcome", "email")

    created = judged.where(F.col("outcome") == "created")
    first_seq = _first_seq(reqs)
    as_of_ts = ts_literal(as_of)
    accounts = created.select(
        ids_after(table_high_water(db, "utilisateurs"), F.col("seq"), first_seq).alias("id"),
        "email", "password_hash", "nom", "prenom",
    )
    users = with_defaults("utilisateurs", accounts, {
        "actif": F.lit(True), "date_creation": as_of_ts, "date_modification": as_of_ts,
    })
    default_role = db["roles"].where(F.col("nom") == DEFAULT_ROLE).select(F.min("id")).scalar()
    assignments = created.select(
        ids_after(table_high_water(db, "utilisateurs"), F.col("seq"), first_seq).alias("utilisateur_id"),
        default_role.alias("role_id"),
    ).where(F.col("role_id").isNotNull())
    roles = with_defaults("utilisateur_roles", assignments, {"date_assignation": as_of_ts})
    return CommandResult(outcomes, appended={"utilisateurs": users, "utilisateur_roles": roles}, base=db)


def process_logins(db: Tables, logins: DataFrame, as_of=None) -> CommandResult:
    """Classify login attempts, open a 24-hour session per success and append audit rows.

    Outcomes, first match wins: ``bad_request``, ``missing_fields``,
    ``constraint_violation`` (email over 255 characters), ``unknown_email``,
    ``disabled``, ``unsupported_hash``, ``wrong_password``, ``success``.
    """
    reqs = logins.select("seq", "email", "password", "parse_error")
    accounts = first_account_by_email(db["utilisateurs"])
    joined = reqs.join(accounts, "email", "left")
    verdict = sha256_verdict(F.col("password_hash"), F.col("password"))
    outcome = login_outcome(F.col("utilisateur_id"), F.col("actif"), verdict)
    judged = materialize(joined.withColumn("outcome", outcome).withColumn(
        "utilisateur_id",
        F.when(~F.col("outcome").isin("bad_request", "missing_fields", "constraint_violation", "unknown_email"),
               F.col("utilisateur_id")),
    ).drop("password_hash", "password"))
    outcomes = judged.select("seq", "outcome", "utilisateur_id")

    first_seq = _first_seq(reqs)
    as_of_ts = ts_literal(as_of)
    wins = judged.where(F.col("outcome") == "success")
    new_sessions = wins.select(
        ids_after(table_high_water(db, "sessions"), F.col("seq"), first_seq).alias("id"),
        "utilisateur_id", random_tokens().alias("token"),
        as_of_ts.alias("date_creation"),
        (as_of_ts + F.make_dt_interval(hours=F.lit(SESSION_HOURS))).alias("date_expiration"),
        F.lit(True).alias("actif"),
    )
    sessions = with_defaults("sessions", new_sessions, {})
    messages = {
        "unknown_email": MSG_UNKNOWN_EMAIL, "disabled": MSG_DISABLED,
        "wrong_password": MSG_WRONG_PASSWORD, "success": MSG_LOGIN,
    }
    message = F.lit(None).cast("string")
    for name, text in messages.items():
        message = F.when(F.col("outcome") == name, F.lit(text)).otherwise(message)
    logged = judged.where(F.col("outcome").isin(*messages)).select(
        "seq", "utilisateur_id", F.col("email").alias("email_tentative"),
        (F.col("outcome") == "success").alias("succes"), message.alias("message"),
    )
    logs = with_defaults("logs_connexion", _audit_rows(logged, db, as_of, first_seq), {})
    return CommandResult(outcomes, appended={"sessions": sessions, "logs_connexion": logs}, base=db)


def process_logouts(db: Tables, logouts: DataFrame, as_of=None) -> CommandResult:
    """End the named session of each logout request and log it.

    Outcomes: ``missing_token``, ``invalid_token`` (no valid session, or an earlier
    request of the batch logged the token out) and ``logged_out``.
    """
    reqs = logouts.select("seq", "token")
    chosen = valid_sessions(db, as_of).groupBy("token").agg(
        F.min_by("utilisateur_id", "id").alias("_uid"), F.min("id").alias("_session_id"),
    )
    joined = reqs.join(chosen, "token", "left")
    winners = joined.where(F.col("_session_id").isNotNull() & ~is_blank("token")).groupBy("token").agg(
        F.min("seq").alias("_winner"),
    )
    judged = materialize(joined.join(winners, "token", "left").withColumn(
        "outcome",
        F.when(is_blank("token"), F.lit("missing_token"))
        .when(F.col("_session_id").isNull() | (F.col("seq") != F.col("_winner")), F.lit("invalid_token"))
        .otherwise(F.lit("logged_out")),
    ).drop("token"))
    outcomes = judged.select(
        "seq", "outcome", F.when(F.col("outcome") == "logged_out", F.col("_uid")).alias("utilisateur_id"),
    )
    done = judged.where(F.col("outcome") == "logged_out")
    closed = done.select(F.col("_session_id").alias("id"), F.lit(True).alias("_closed"))
    sessions = db["sessions"].join(closed, "id", "left").withColumn(
        "actif", F.when(F.coalesce(F.col("_closed"), F.lit(False)), F.lit(False)).otherwise(F.col("actif")),
    )
    emails = db["utilisateurs"].select(F.col("id").alias("_uid"), F.col("email").alias("email_tentative"))
    logged = done.join(emails, "_uid", "left").select(
        "seq", F.col("_uid").alias("utilisateur_id"), "email_tentative",
        F.lit(True).alias("succes"), F.lit(MSG_LOGOUT).alias("message"),
    )
    logs = with_defaults("logs_connexion", _audit_rows(logged, db, as_of, _first_seq(reqs)), {})
    return CommandResult(
        outcomes, {"sessions": _conform(sessions, "sessions")}, appended={"logs_connexion": logs}, base=db,
    )


def update_users(db: Tables, updates: DataFrame, as_of=None) -> CommandResult:
    """Full overwrites of nom, prenom and actif; a missing field becomes NULL.

    Outcomes, first match wins: ``not_authorized``, ``bad_request``, ``not_found``,
    ``constraint_violation`` (a name over 100 characters), ``updated``. The last
    updated request per account wins. Authorization uses the tables before the batch.
    """
    reqs = updates.select("seq", "kind", "token", "target_id", "nom", "prenom", "actif", "parse_error")
    decisions = authorize_requests(db, reqs, as_of).select("seq", "decision")
    ids = db["utilisateurs"].select(F.col("id").alias("target_id")).where(F.col("target_id").isNotNull()) \
        .distinct().withColumn("_exists", F.lit(True))
    judged = reqs.join(decisions, "seq", "left").join(ids, "target_id", "left").withColumn(
        "outcome", update_outcome(F.col("decision"), F.col("_exists").isNotNull()),
    )
    judged = materialize(judged.drop("token"))
    ok = F.col("outcome") == "updated"
    outcomes = judged.select(
        "seq", "outcome", "target_id",
        F.when(ok, F.col("nom")).alias("nom"), F.when(ok, F.col("prenom")).alias("prenom"),
        F.when(ok, F.col("actif")).alias("actif"),
    )
    winners = judged.where(ok).groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct("nom", "prenom", "actif"), "seq").alias("_new"),
    )
    users = db["utilisateurs"].join(winners, "id", "left")
    hit = F.col("_new").isNotNull()
    users = users.select(
        "id", "email", "password_hash",
        F.when(hit, F.col("_new.nom")).otherwise(F.col("nom")).alias("nom"),
        F.when(hit, F.col("_new.prenom")).otherwise(F.col("prenom")).alias("prenom"),
        F.when(hit, F.col("_new.actif")).otherwise(F.col("actif")).alias("actif"),
        "date_creation",
        F.when(hit, ts_literal(as_of)).otherwise(F.col("date_modification")).alias("date_modification"),
    )
    return CommandResult(outcomes, {"utilisateurs": _conform(users, "utilisateurs")}, base=db)


def delete_users(db: Tables, deletes: DataFrame, as_of=None) -> CommandResult:
    """Delete accounts with cascades to their roles and sessions; audit rows are detached.

    Outcomes, first match wins: ``not_authorized``, ``self_delete``, ``not_found``
    (unknown, or deleted by an earlier request), ``deleted``.
    """
    reqs = deletes.select("seq", "kind", "token", "target_id")
    decisions = authorize_requests(db, reqs, as_of).select("seq", "decision", F.col("utilisateur_id").alias("_actor"))
    accounts = db["utilisateurs"].where(F.col("id").isNotNull()).groupBy(F.col("id").alias("target_id")).agg(
        F.min("email").alias("_email"),
    ).withColumn("_exists", F.lit(True))
    staged = reqs.join(decisions, "seq", "left").join(accounts, "target_id", "left").withColumn(
        "_stage", delete_outcome(F.col("decision"), F.col("_actor"), F.col("_exists").isNotNull()),
    )
    winners = staged.where(F.col("_stage") == "deleted").groupBy("target_id").agg(F.min("seq").alias("_winner"))
    again = (F.col("_stage") == "deleted") & (F.col("seq") != F.col("_winner"))
    judged = staged.join(winners, "target_id", "left").withColumn("outcome", F.when(again, F.lit("not_found")).otherwise(F.col("_stage")))
    judged = materialize(judged.drop("token"))
    outcomes = judged.select(
        "seq", "outcome", "target_id", F.when(F.col("outcome") == "deleted", F.col("_email")).alias("email"),
    )
    gone = judged.where(F.col("outcome") == "deleted").select(F.col("target_id").alias("id"))
    logs = db["logs_connexion"]
    days = days_holding(logs, gone, "utilisateur_id")
    return CommandResult(
        outcomes, cascade_delete(db, "utilisateurs", gone), base=db,
        audit_days=(days, detach_audit_rows(logs.where(in_days(audit_day(logs), days)), gone)),
    )


def cascade_delete(db: Tables, table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Remove parent rows by id and, as the foreign keys declare, the child rows that name them.

    Deleting an account removes its role assignments and sessions; a role, its
    assignments and grants; a permission, its grants.
    """
    children = {
        "utilisateurs": (("utilisateur_roles", "utilisateur_id"), ("sessions", "utilisateur_id")),
        "roles": (("utilisateur_roles", "role_id"), ("role_permissions", "role_id")),
        "permissions": (("role_permissions", "permission_id"),),
    }[table]
    out = {table: db[table].join(keys, "id", "left_anti")}
    for child, col in children:
        out[child] = db[child].join(keys.withColumnRenamed("id", col), col, "left_anti")
    return {name: _conform(df, name) for name, df in out.items()}


def days_holding(logs: DataFrame, keys: DataFrame, col: str) -> Days:
    """The days that hold audit rows whose ``col`` is among ``keys``, found from two columns of the log.

    Their list is as long as the calendar at most.
    """
    hit = logs.join(keys.toDF(col), col, "left_semi")
    return [row.day for row in hit.select(audit_day(logs).alias("day")).distinct().collect()]


def detach_audit_rows(logs: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Set ``utilisateur_id`` to NULL on the audit rows of deleted accounts; keep the rows."""
    gone = user_ids.select(F.col("id").alias("utilisateur_id")).distinct().withColumn("_gone", F.lit(True))
    joined = logs.join(gone, "utilisateur_id", "left")
    return _conform(
        joined.withColumn("utilisateur_id", F.when(F.col("_gone").isNull(), F.col("utilisateur_id"))),
        "logs_connexion",
    )


# Expected results as DuckDB SQL for the outcome rows of each batch, over views named like the tables.
_EMAIL_RULE = "regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')"

REGISTER_USERS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) p WHERE kind = 'register'),
s AS (
  SELECT c.*, CASE
    WHEN parse_error THEN 'bad_request'
    WHEN email IS NULL OR email = '' OR password IS NULL OR password = '' THEN 'missing_fields'
    WHEN email IN (SELECT email FROM utilisateurs WHERE email IS NOT NULL) THEN 'duplicate_email'
    WHEN NOT {_EMAIL_RULE} OR length(rtrim(email, ' ')) > 255 OR coalesce(length(rtrim(nom, ' ')) > 100, false)
         OR coalesce(length(rtrim(prenom, ' ')) > 100, false) THEN 'constraint_violation'
    ELSE 'candidate' END AS stage
  FROM c
),
w AS (SELECT email, min(seq) AS winner FROM s WHERE stage = 'candidate' GROUP BY email)
SELECT s.seq, CASE
    WHEN s.stage IN ('constraint_violation', 'candidate') AND w.winner IS NOT NULL AND s.seq > w.winner
      THEN 'duplicate_email'
    WHEN s.stage = 'candidate' THEN 'created'
    ELSE s.stage END AS outcome,
  s.email
FROM s LEFT JOIN w ON w.email = s.email
"""

PROCESS_LOGINS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) p WHERE kind = 'login'),
a AS (SELECT email, arg_min(id, id) AS uid, arg_min(actif, id) AS act, arg_min(password_hash, id) AS h
      FROM utilisateurs WHERE email IS NOT NULL AND id IS NOT NULL GROUP BY email),
j AS (
  SELECT c.seq, a.uid, CASE
    WHEN c.parse_error THEN 'bad_request'
    WHEN c.email IS NULL OR c.email = '' OR c.password IS NULL OR c.password = '' THEN 'missing_fields'
    WHEN length(rtrim(c.email, ' ')) > 255 THEN 'constraint_violation'
    WHEN a.uid IS NULL THEN 'unknown_email'
    WHEN NOT coalesce(a.act, false) THEN 'disabled'
    WHEN a.h IS NULL OR NOT regexp_full_match(a.h, 'sha256\\$(.*)\\$([0-9a-f]{{64}})', 's') THEN 'unsupported_hash'
    WHEN sha256(regexp_extract(a.h, '^sha256\\$(.*)\\$([0-9a-f]{{64}})$', 1, 's') || c.password)
         <> regexp_extract(a.h, '^sha256\\$(.*)\\$([0-9a-f]{{64}})$', 2, 's') THEN 'wrong_password'
    ELSE 'success' END AS outcome
  FROM c LEFT JOIN a ON a.email = c.email
)
SELECT seq, outcome,
  CASE WHEN outcome IN ('bad_request', 'missing_fields', 'constraint_violation', 'unknown_email') THEN NULL
       ELSE uid END AS utilisateur_id
FROM j
"""

PROCESS_LOGOUTS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) p WHERE kind = 'logout'),
v AS (
  SELECT s.token, arg_min(s.utilisateur_id, s.id) AS uid FROM sessions s JOIN utilisateurs u ON u.id = s.utilisateur_id
  WHERE s.actif = true AND s.date_expiration > TIMESTAMP '2024-03-28 12:00:00' AND coalesce(u.actif, false)
  GROUP BY s.token
),
j AS (SELECT c.seq, c.token, v.uid FROM c LEFT JOIN v ON v.token = c.token),
w AS (SELECT token, min(seq) AS winner FROM j WHERE uid IS NOT NULL AND token <> '' GROUP BY token)
SELECT j.seq, CASE
    WHEN j.token IS NULL OR j.token = '' THEN 'missing_token'
    WHEN j.uid IS NULL OR j.seq <> w.winner THEN 'invalid_token'
    ELSE 'logged_out' END AS outcome,
  CASE WHEN j.token <> '' AND j.uid IS NOT NULL AND j.seq = w.winner THEN j.uid END AS utilisateur_id
FROM j LEFT JOIN w ON w.token = j.token
"""

UPDATE_USERS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) p WHERE kind = 'update'),
d AS ({AUTHORIZE_REQUESTS_SQL}),
j AS (
  SELECT c.*, CASE
    WHEN coalesce(d.decision, '') <> 'allowed' THEN 'not_authorized'
    WHEN c.parse_error THEN 'bad_request'
    WHEN c.target_id IS NULL OR c.target_id NOT IN (SELECT id FROM utilisateurs WHERE id IS NOT NULL) THEN 'not_found'
    WHEN coalesce(length(rtrim(c.nom, ' ')) > 100, false) OR coalesce(length(rtrim(c.prenom, ' ')) > 100, false)
      THEN 'constraint_violation'
    ELSE 'updated' END AS outcome
  FROM c LEFT JOIN d ON d.seq = c.seq
)
SELECT seq, outcome, target_id,
  CASE WHEN outcome = 'updated' THEN nom END AS nom,
  CASE WHEN outcome = 'updated' THEN prenom END AS prenom,
  CASE WHEN outcome = 'updated' THEN actif END AS actif
FROM j
"""

DELETE_USERS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) p WHERE kind = 'delete'),
d AS ({AUTHORIZE_REQUESTS_SQL}),
s AS (
  SELECT c.seq, c.target_id, u.email, CASE
    WHEN coalesce(d.decision, '') <> 'allowed' THEN 'not_authorized'
    WHEN c.target_id = d.utilisateur_id THEN 'self_delete'
    WHEN u.id IS NULL THEN 'not_found'
    ELSE 'candidate' END AS stage
  FROM c LEFT JOIN d ON d.seq = c.seq LEFT JOIN utilisateurs u ON u.id = c.target_id
),
w AS (SELECT target_id, min(seq) AS winner FROM s WHERE stage = 'candidate' GROUP BY target_id)
SELECT s.seq, CASE
    WHEN s.stage <> 'candidate' THEN s.stage
    WHEN s.seq = w.winner THEN 'deleted'
    ELSE 'not_found' END AS outcome,
  s.target_id,
  CASE WHEN s.stage = 'candidate' AND s.seq = w.winner THEN s.email END AS email
FROM s LEFT JOIN w ON w.target_id = s.target_id
"""
