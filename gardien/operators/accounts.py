"""Account reads: lookups, details, paging, access reviews and email collisions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gardien.functions.plan import active
from gardien.functions.text import simple_lower
from gardien.functions.time import ts_literal
from gardien.operators import rbac
from gardien.operators.audit import last_success
from gardien.schemas import DEFAULT_PAGE, DEFAULT_PAGE_SIZE
from gardien.sources.requests import PARSED_REQUESTS_SQL as _PARSED

Tables = Mapping[str, DataFrame]

# Pages whose last position is within this bound are cut with a per-partition top-k;
# deeper pages rank all accounts with a range-partitioned sort instead.
TOP_K_PAGE_LIMIT = 100_000


def find_users_by_email(db: Tables, lookups: DataFrame) -> DataFrame:
    """Accounts whose email equals a looked-up email exactly; (seq, email) in, one row per match."""
    wanted = lookups.where(F.col("email").isNotNull()).select("seq", "email")
    users = db["utilisateurs"].select("id", "email", "nom", "prenom", "actif")
    return wanted.join(users, "email").select("seq", "id", "email", "nom", "prenom", "actif")


def user_details(db: Tables, gets: DataFrame) -> DataFrame:
    """Answer get-user requests (seq, target_id) with the full profile and roles, or not found."""
    users = db["utilisateurs"].select(
        F.col("id").alias("target_id"), "email", "nom", "prenom", "actif", "date_creation", "date_modification",
        F.lit(True).alias("_found"),
    )
    users = rbac.with_roles(users, db, id_col="target_id")
    out = gets.select("seq", "target_id").join(users, "target_id", "left")
    return out.select(
        "seq", "target_id", F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "email", "nom", "prenom", "actif", "date_creation", "date_modification", "roles",
    )


def _resolve_paging(page: int | None, page_size: int | None) -> tuple[int, int]:
    page = DEFAULT_PAGE if not page else int(page)
    page_size = DEFAULT_PAGE_SIZE if not page_size else int(page_size)
    if page < 0 or page_size < 0:
        raise ValueError("page and page_size must not be negative")
    return page, page_size


def page_summary(db: Tables, lists: DataFrame) -> DataFrame:
    """Answer list requests (seq, page, page_size) with paging totals; negative values are errors.

    The account total is a scalar subquery, computed once for the whole batch.
    """
    total = db["utilisateurs"].select(F.count("*")).scalar()
    page = F.when(F.coalesce(F.col("page"), F.lit(0)) == 0, F.lit(DEFAULT_PAGE)).otherwise(F.col("page"))
    size = F.when(F.coalesce(F.col("page_size"), F.lit(0)) == 0, F.lit(DEFAULT_PAGE_SIZE)).otherwise(F.col("page_size"))
    error = (page < 0) | (size < 0)
    return lists.select(
        "seq",
        F.when(~error, page).cast("bigint").alias("page"),
        F.when(~error, size).cast("bigint").alias("page_size"),
        F.when(~error, total).cast("bigint").alias("total"),
        F.when(~error, F.ceil(total / size)).cast("bigint").alias("total_pages"),
        error.alias("error"),
    )


def list_users_page(db: Tables, page: int | None = DEFAULT_PAGE, page_size: int | None = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of account profiles in id order; 0 or None means the default.

    Shallow pages use Spark's top-k (each partition keeps only the first
    ``page * page_size`` ids). Deep pages rank all accounts with a range-partitioned
    sort and per-partition offsets, so no task holds more than its own range.
    """
    page, page_size = _resolve_paging(page, page_size)
    first = (page - 1) * page_size
    users = db["utilisateurs"].select(*rbac.PROFILE_COLUMNS)
    if first + page_size <= TOP_K_PAGE_LIMIT:
        cut = users.orderBy("id").offset(first).limit(page_size)
        order = Window.orderBy("id")
        # At most TOP_K_PAGE_LIMIT rows remain, so numbering them in one window is bounded.
        paged = cut.withColumn("position", F.row_number().over(order))
    else:
        from gardien.functions.ids import global_positions

        ranked = global_positions(users, "id")
        paged = ranked.where(
            (F.col("_pos") > first) & (F.col("_pos") <= first + page_size)
        ).withColumn("position", (F.col("_pos") - first).cast("int")).drop("_pos")
    return rbac.with_roles(paged, db).select(
        F.col("position").cast("int").alias("position"), *rbac.PROFILE_COLUMNS, "roles",
    )


def _live_sessions(db: Tables, as_of=None) -> DataFrame:
    live = db["sessions"].where(
        (F.col("actif") == F.lit(True)) & (F.col("date_expiration") > ts_literal(as_of))
        & F.col("utilisateur_id").isNotNull()
    )
    return live.groupBy(F.col("utilisateur_id").alias("id")).agg(F.count("*").alias("live_sessions"))


def access_review(db: Tables, as_of=None, default_role: str = "user") -> DataFrame:
    """Accounts holding any existing role other than the default one, for periodic review.

    Lists their roles, their permission names, their last successful login at or
    before ``as_of`` and how many of their sessions are still live.
    """
    held = rbac.account_roles(db)
    privileged = held.where(F.col("role") != F.lit(default_role)).select(F.col("utilisateur_id").alias("id")).distinct()
    users = db["utilisateurs"].select("id", "email", "actif").join(privileged, "id", "left_semi")
    names = rbac.role_names(db).withColumnRenamed("utilisateur_id", "id")
    perms = (
        rbac.account_grants(db)
        .groupBy(F.col("utilisateur_id").alias("id"))
        .agg(F.array_sort(F.collect_set("permission")).alias("permissions"))
    )
    last = last_success(db, as_of).withColumnRenamed("utilisateur_id", "id")
    out = (
        users.join(names, "id", "left")
        .join(perms, "id", "left")
        .join(last, "id", "left")
        .join(_live_sessions(db, as_of), "id", "left")
    )
    return out.select(
        "id", "email", "actif",
        F.coalesce(F.col("roles"), F.array().cast("array<string>")).alias("roles"),
        F.coalesce(F.col("permissions"), F.array().cast("array<string>")).alias("permissions"),
        "last_success",
        F.coalesce(F.col("live_sessions"), F.lit(0)).cast("bigint").alias("live_sessions"),
    )


def dormant_privileged_accounts(
    db: Tables, as_of=None, days: int = 30, privileged: Sequence[str] = ("admin", "moderator"),
) -> DataFrame:
    """Active accounts with a privileged role whose last successful login is missing or too old."""
    held = (
        rbac.account_roles(db).where(F.col("role").isin(*privileged))
        .groupBy(F.col("utilisateur_id").alias("id"))
        .agg(F.array_sort(F.collect_set("role")).alias("roles"))
    )
    users = db["utilisateurs"].where(active("actif")).select("id", "email")
    last = last_success(db, as_of).withColumnRenamed("utilisateur_id", "id")
    cutoff = ts_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    out = users.join(held, "id").join(last, "id", "left")
    return out.where(F.col("last_success").isNull() | (F.col("last_success") < cutoff)).select(
        "id", "email", "roles", "last_success",
    )


def email_case_collisions(db: Tables) -> DataFrame:
    """Groups of accounts whose emails are equal once lower-cased but spelled differently."""
    users = db["utilisateurs"].where(F.col("email").isNotNull()).select(
        "id", "email", simple_lower("email").alias("email_lower"),
    )
    # Find the colliding groups from distinct spellings first, so arrays are only built
    # for the few groups that are reported, not for every account.
    colliding = (
        users.select("email_lower", "email").distinct()
        .groupBy("email_lower").agg(F.count("*").alias("_spellings"))
        .where(F.col("_spellings") >= 2).select("email_lower")
    )
    return users.join(colliding, "email_lower", "left_semi").groupBy("email_lower").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.array_sort(F.collect_set("email")).alias("emails"),
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
_ROLE_NAMES_SQL = """
  SELECT ur.utilisateur_id AS uid, list_sort(list_distinct(list(r.nom))) AS roles
  FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id GROUP BY ur.utilisateur_id
"""

FIND_USERS_BY_EMAIL_SQL = f"""
WITH c AS ({_PARSED})
SELECT c.seq, u.id, u.email, u.nom, u.prenom, u.actif
FROM c JOIN utilisateurs u ON u.email = c.email WHERE c.kind = 'login'
"""

USER_DETAILS_SQL = f"""
WITH c AS ({_PARSED}), n AS ({_ROLE_NAMES_SQL})
SELECT c.seq, c.target_id, u.id IS NOT NULL AS found, u.email, u.nom, u.prenom, u.actif, u.date_creation,
  u.date_modification, CASE WHEN u.id IS NOT NULL THEN coalesce(n.roles, []::VARCHAR[]) END AS roles
FROM c LEFT JOIN utilisateurs u ON u.id = c.target_id LEFT JOIN n ON n.uid = u.id
WHERE c.kind = 'get'
"""

PAGE_SUMMARY_SQL = f"""
WITH c AS ({_PARSED}),
p AS (
  SELECT seq, CASE WHEN coalesce(page, 0) = 0 THEN 1 ELSE page END AS pg,
    CASE WHEN coalesce(page_size, 0) = 0 THEN 10 ELSE page_size END AS sz
  FROM c WHERE kind = 'list'
),
t AS (SELECT count(*) AS total FROM utilisateurs)
SELECT seq,
  CASE WHEN pg >= 0 AND sz >= 0 THEN pg END AS page,
  CASE WHEN pg >= 0 AND sz >= 0 THEN sz END AS page_size,
  CASE WHEN pg >= 0 AND sz >= 0 THEN total END AS total,
  CASE WHEN pg >= 0 AND sz >= 0 THEN CAST(ceil(total / sz) AS BIGINT) END AS total_pages,
  NOT (pg >= 0 AND sz >= 0) AS error
FROM p, t
"""

LIST_USERS_PAGE_SQL = f"""
WITH n AS ({_ROLE_NAMES_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY id) AS rn FROM utilisateurs)
SELECT CAST(rn AS INTEGER) AS position, o.id, o.email, o.nom, o.prenom, o.actif, o.date_creation,
  coalesce(n.roles, []::VARCHAR[]) AS roles
FROM o LEFT JOIN n ON n.uid = o.id WHERE rn BETWEEN 1 AND 10
"""

_LAST_SUCCESS_SQL = """
  SELECT utilisateur_id AS uid, max(date_heure) AS last_success FROM logs_connexion
  WHERE utilisateur_id IS NOT NULL AND nfc_normalize(message) = 'Connexion réussie'
    AND date_heure <= TIMESTAMP '2024-03-28 12:00:00'
  GROUP BY utilisateur_id
"""

ACCESS_REVIEW_SQL = f"""
WITH n AS ({_ROLE_NAMES_SQL}),
pr AS (SELECT DISTINCT ur.utilisateur_id AS uid FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id
       WHERE r.nom <> 'user'),
pe AS (
  SELECT ur.utilisateur_id AS uid, list_sort(list_distinct(list(p.nom))) AS permissions
  FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id JOIN role_permissions rp ON rp.role_id = r.id
  JOIN permissions p ON p.id = rp.permission_id GROUP BY ur.utilisateur_id
),
ls AS ({_LAST_SUCCESS_SQL}),
lv AS (SELECT utilisateur_id AS uid, count(*) AS live FROM sessions
       WHERE actif = true AND date_expiration > TIMESTAMP '2024-03-28 12:00:00' GROUP BY utilisateur_id)
SELECT u.id, u.email, u.actif, coalesce(n.roles, []::VARCHAR[]) AS roles,
  coalesce(pe.permissions, []::VARCHAR[]) AS permissions, ls.last_success,
  CAST(coalesce(lv.live, 0) AS BIGINT) AS live_sessions
FROM utilisateurs u JOIN pr ON pr.uid = u.id LEFT JOIN n ON n.uid = u.id LEFT JOIN pe ON pe.uid = u.id
LEFT JOIN ls ON ls.uid = u.id LEFT JOIN lv ON lv.uid = u.id
"""

DORMANT_PRIVILEGED_ACCOUNTS_SQL = f"""
WITH h AS (
  SELECT ur.utilisateur_id AS uid, list_sort(list_distinct(list(r.nom))) AS roles
  FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id WHERE r.nom IN ('admin', 'moderator')
  GROUP BY ur.utilisateur_id
),
ls AS ({_LAST_SUCCESS_SQL})
SELECT u.id, u.email, h.roles, ls.last_success
FROM utilisateurs u JOIN h ON h.uid = u.id LEFT JOIN ls ON ls.uid = u.id
WHERE u.actif = true AND (ls.last_success IS NULL
  OR ls.last_success < TIMESTAMP '2024-03-28 12:00:00' - INTERVAL 30 DAY)
"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_lower, list_sort(list(id)) AS ids, list_sort(list_distinct(list(email))) AS emails
FROM utilisateurs WHERE email IS NOT NULL
GROUP BY lower(email) HAVING count(DISTINCT email) >= 2
"""
