"""Upkeep of the tables: catalog deletions with their cascades, reference repair and pseudonymous copies."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.plan import drop_copies, materialize
from gardien.functions.text import simple_lower
from gardien.operators.audit import DELETED_ACCOUNT_TRACES_SQL, deleted_account_traces
from gardien.operators.commands import CommandResult, cascade_delete, days_holding
from gardien.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from gardien.sources.tables import audit_day, in_days

Tables = Mapping[str, DataFrame]


def delete_roles_and_permissions(
    db: Tables, roles: Sequence[str], permissions: Sequence[str],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete roles and permissions by exact name with the assignments and grants that depend on them.

    Returns the deleted keys as (table, key, rows) and the tables without them. Names
    that match nothing are ignored.
    """
    gone_roles = db["roles"].where(F.col("nom").isin(*roles)).select("id").distinct()
    gone_perms = db["permissions"].where(F.col("nom").isin(*permissions)).select("id").distinct()
    tables = cascade_delete(db, "roles", gone_roles)
    tables |= cascade_delete({**db, **tables}, "permissions", gone_perms)

    def lost(table: str, *owners: tuple[str, DataFrame]) -> DataFrame:
        keys = PRIMARY_KEYS[table]
        rows = db[table].groupBy(*keys).agg(F.count("*").alias("rows"))
        hit = [rows.join(ids.withColumnRenamed("id", col), col, "left_semi").select(*rows.columns) for col, ids in owners]
        found = hit[0] if len(hit) == 1 else hit[0].union(hit[1]).distinct()
        return found.select(
            F.lit(table).alias("table"), F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key"), "rows",
        )

    deleted = (
        lost("roles", ("id", gone_roles)).union(lost("permissions", ("id", gone_perms)))
        .union(lost("utilisateur_roles", ("role_id", gone_roles)))
        .union(lost("role_permissions", ("role_id", gone_roles), ("permission_id", gone_perms)))
    )
    return deleted, tables


REPAIRED = ("utilisateur_roles", "role_permissions", "sessions", "logs_connexion")


def repair_references(db: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Drop repeated keys and dangling references as the declared keys and delete rules would have.

    Of rows with one key the smallest stays, for assignments the earliest. Assignments,
    grants and sessions of missing parents go; audit rows of missing accounts stay
    without their account. Returns (table, rows_read, duplicates, orphans, detached,
    rows_written) and the repaired tables.
    """
    reports, tables = [], {}
    for table in REPAIRED:
        keys = PRIMARY_KEYS[table]
        cols = SCHEMAS[table].fieldNames()
        rest = [c for c in cols if c not in keys]
        if rest:
            # A row chosen by value, not by arrival, so that a rerun keeps the same one.
            unique = db[table].groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"), F.count("*").alias("_copies"))
            unique = unique.select(*keys, "_row.*", "_copies")
        else:
            unique = db[table].groupBy(*keys).agg(F.count("*").alias("_copies"))
        missing = F.lit(False)
        for child, col, parent, parent_col in FOREIGN_KEYS:
            if child == table:
                ids = db[parent].select(F.col(parent_col).alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
                unique = unique.join(ids, col, "left")
                missing = missing | (F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
        checked = materialize(unique.select(*cols, "_copies", missing.alias("_missing")))
        detach = table == "logs_connexion"
        if detach:
            tables[table] = checked.withColumn(
                "utilisateur_id", F.when(~F.col("_missing"), F.col("utilisateur_id")),
            ).select(*cols)
        else:
            tables[table] = checked.where(~F.col("_missing")).select(*cols)
        n, bad, read = F.count("*"), F.count_if("_missing"), F.coalesce(F.sum("_copies"), F.lit(0))
        zero = F.lit(0).cast("bigint")
        reports.append(checked.agg(
            F.lit(table).alias("table"), read.alias("rows_read"), (read - n).alias("duplicates"),
            (zero if detach else bad).alias("orphans"), (bad if detach else zero).alias("detached"),
            (n if detach else n - bad).alias("rows_written"),
        ))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report, tables


def _keyed_digest(spark: SparkSession, secret: str):
    """HMAC-SHA-256 of a column under ``secret``, as a function of (kind, column).

    The padded keys are values of a one-row table read by scalar subqueries, so neither
    they nor the secret appear in query plans or event logs.
    """
    key = hashlib.sha256(secret.encode("utf-8")).digest().ljust(64, b"\0")
    pads = spark.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary",
    )
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def digest(kind: str, col: str) -> Column:
        text = F.concat(F.lit(f"{kind}:"), F.col(col).cast("string")).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

    return digest


def pseudonymize_login_audit(db: Tables, secret: str) -> tuple[DataFrame, DataFrame]:
    """The audit log and the accounts with ids, emails and addresses replaced by keyed digests.

    Equal values get equal pseudonyms, in both tables and in every run with the same
    ``secret``; without it no pseudonym can be computed from a guessed value. NULL stays
    NULL. User agents, names and password hashes are left out.
    """
    digest = _keyed_digest(db["logs_connexion"].sparkSession, secret)
    logs = drop_copies(db["logs_connexion"].drop("user_agent")).select(
        "id", digest("compte", "utilisateur_id").alias("compte"), digest("email", "email_tentative").alias("email"),
        digest("adresse", "adresse_ip").alias("adresse_ip"), "date_heure", "succes", "message",
    )
    accounts = db["utilisateurs"].select(
        digest("compte", "id").alias("compte"), digest("email", "email").alias("email"), "actif", "date_creation",
    )
    return logs, accounts


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
DELETE_ROLES_AND_PERMISSIONS_SQL = """
WITH r AS (SELECT id FROM roles WHERE nom = 'support'), p AS (SELECT id FROM permissions WHERE nom = 'read_reports')
SELECT 'roles' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM roles WHERE id IN (FROM r) GROUP BY ALL
UNION ALL SELECT 'permissions', CAST(id AS VARCHAR), count(*) FROM permissions WHERE id IN (FROM p) GROUP BY ALL
UNION ALL SELECT 'utilisateur_roles', utilisateur_id || ',' || role_id, count(*) FROM utilisateur_roles
  WHERE role_id IN (FROM r) GROUP BY ALL
UNION ALL SELECT 'role_permissions', role_id || ',' || permission_id, count(*) FROM role_permissions
  WHERE role_id IN (FROM r) OR permission_id IN (FROM p) GROUP BY ALL
"""

REPAIR_REFERENCES_SQL = """
WITH ur AS (SELECT DISTINCT utilisateur_id, role_id FROM utilisateur_roles),
rp AS (SELECT DISTINCT role_id, permission_id FROM role_permissions),
s AS (SELECT DISTINCT id, utilisateur_id FROM sessions), l AS (SELECT DISTINCT id, utilisateur_id FROM logs_connexion),
c AS (
  SELECT 'utilisateur_roles' AS "table", (SELECT count(*) FROM utilisateur_roles) AS rows_read, count(*) AS n,
    count(*) FILTER (WHERE utilisateur_id NOT IN (SELECT id FROM utilisateurs) OR role_id NOT IN (SELECT id FROM roles))
      AS orphans, 0 AS detached FROM ur
  UNION ALL SELECT 'role_permissions', (SELECT count(*) FROM role_permissions), count(*),
    count(*) FILTER (WHERE role_id NOT IN (SELECT id FROM roles) OR permission_id NOT IN (SELECT id FROM permissions)), 0
    FROM rp
  UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions), count(*),
    count(*) FILTER (WHERE utilisateur_id NOT IN (SELECT id FROM utilisateurs)), 0 FROM s
  UNION ALL SELECT 'logs_connexion', (SELECT count(*) FROM logs_connexion), count(*), 0,
    count(*) FILTER (WHERE utilisateur_id NOT IN (SELECT id FROM utilisateurs)) FROM l
)
SELECT "table", rows_read, rows_read - n AS duplicates, orphans, detached, n - orphans AS rows_written FROM c
"""


# Erasure and merging of accounts ------------------------------------------------------

def _loosely(email: str) -> Column:
    """An email without outer spaces, in lower case."""
    return simple_lower(F.trim(email))


def erase_deleted_account_data(db: Tables) -> CommandResult:
    """Erase the emails, addresses and agents of deleted accounts from the audit log.

    A row without account is erased if its email is one that a deleted account left behind, or
    one typed with other case or outer spaces, unless an existing account's email is alike. Returns every audit
    row once, as it then is, with ``erased``; only days with erased rows are written anew.
    """
    logs = db["logs_connexion"]
    left = materialize(deleted_account_traces(db).select("email_tentative").where("email_tentative != ''"))
    held = db["utilisateurs"].select(_loosely("email").alias("_alike"))
    alike = materialize(left.select(_loosely("email_tentative").alias("_alike")).distinct().join(held, "_alike", "left_anti"))
    typed = logs.where(F.col("utilisateur_id").isNull()).select("email_tentative").distinct()
    erased = materialize(left.unionByName(
        typed.withColumn("_alike", _loosely("email_tentative")).join(alike, "_alike", "left_semi").select("email_tentative"),
    ).distinct())

    def erase(rows: DataFrame) -> DataFrame:
        hit = F.col("_erased").isNotNull() & F.col("utilisateur_id").isNull()
        marked = drop_copies(rows).join(erased.withColumn("_erased", F.lit(True)), "email_tentative", "left").withColumn("erased", hit)
        values = {"email_tentative": F.lit(""), "adresse_ip": F.lit(None), "user_agent": F.lit(None)}
        return marked.select(*[
            F.when(F.col("erased"), values[name]).otherwise(F.col(name)).alias(name) if name in values else F.col(name)
            for name in SCHEMAS["logs_connexion"].fieldNames()
        ], "erased")

    days = days_holding(logs.where(F.col("utilisateur_id").isNull()), erased, "email_tentative")
    rows = erase(logs.where(in_days(audit_day(logs), days))).drop("erased")
    return CommandResult(erase(logs), base=db, audit_days=(days, rows))


def merge_duplicate_accounts(db: Tables) -> CommandResult:
    """Merge accounts of exactly equal email into the one of smallest id.

    Their assignments, sessions and audit rows then name the account that stays. Of several
    assignments it then has to one role, the earliest stays. Returns the accounts merged away with the numbers of
    roles, sessions and audit rows that named them.
    """
    users = db["utilisateurs"].where(F.col("id").isNotNull() & F.col("email").isNotNull())
    shared = users.groupBy("email").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    merged = materialize(users.select("id", "email").join(shared, "email").where("id != kept_id").select("id", "kept_id", "email"))
    keys = merged.select(F.col("id").alias("utilisateur_id"), "kept_id")

    def renamed(rows: DataFrame) -> DataFrame:
        owner = F.coalesce("kept_id", "utilisateur_id")
        return rows.join(keys, "utilisateur_id", "left").withColumn("utilisateur_id", owner).select(rows.columns)

    def named(table: str, counted: Column, name: str) -> DataFrame:
        return db[table].join(keys, "utilisateur_id").groupBy(F.col("utilisateur_id").alias("id")).agg(counted.alias(name))

    report = merged
    counts = {
        "roles": named("utilisateur_roles", F.count_distinct("role_id"), "roles"),
        "sessions": named("sessions", F.count(F.lit(1)), "sessions"),
        "audit_rows": named("logs_connexion", F.count_distinct(db["logs_connexion"]["id"]), "audit_rows"),
    }
    for name, counted in counts.items():
        report = report.join(counted, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    assignments = renamed(db["utilisateur_roles"])
    grown = merged.select(F.col("kept_id").alias("utilisateur_id")).distinct()
    once = assignments.join(grown, "utilisateur_id", "left_semi").groupBy("utilisateur_id", "role_id").agg(
        F.min("date_assignation").alias("date_assignation"),
    )
    logs = db["logs_connexion"]
    days = days_holding(logs, merged.select("id"), "utilisateur_id")
    return CommandResult(
        report.select("id", "kept_id", "email", *counts), base=db,
        tables={
            "utilisateurs": db["utilisateurs"].join(merged.select("id"), "id", "left_anti"),
            "utilisateur_roles": assignments.join(grown, "utilisateur_id", "left_anti").unionByName(once),
            "sessions": renamed(db["sessions"]),
        },
        audit_days=(days, renamed(logs.where(in_days(audit_day(logs), days)))),
    )


ERASE_DELETED_ACCOUNT_DATA_SQL = f"""
WITH t AS (SELECT email_tentative AS e FROM ({DELETED_ACCOUNT_TRACES_SQL}) d WHERE email_tentative <> ''),
a AS (
  SELECT lower(trim(e, ' ')) AS e FROM t
  WHERE lower(trim(e, ' ')) NOT IN (SELECT lower(trim(email, ' ')) FROM utilisateurs WHERE email IS NOT NULL)
),
l AS (
  SELECT DISTINCT *, utilisateur_id IS NULL AND (
    email_tentative IN (SELECT e FROM t) OR lower(trim(email_tentative, ' ')) IN (SELECT e FROM a)) AS erased
  FROM logs_connexion
)
SELECT id, utilisateur_id, CASE WHEN erased THEN '' ELSE email_tentative END AS email_tentative, date_heure,
  CASE WHEN NOT erased THEN adresse_ip END AS adresse_ip, CASE WHEN NOT erased THEN user_agent END AS user_agent,
  succes, message, erased
FROM l
"""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (SELECT id, email, min(id) OVER (PARTITION BY email) AS kept_id FROM utilisateurs)
SELECT id, kept_id, email,
  (SELECT count(DISTINCT role_id) FROM utilisateur_roles WHERE utilisateur_id = k.id) AS roles,
  (SELECT count(*) FROM sessions WHERE utilisateur_id = k.id) AS sessions,
  (SELECT count(DISTINCT l.id) FROM logs_connexion l WHERE l.utilisateur_id = k.id) AS audit_rows
FROM k WHERE id <> kept_id
"""
