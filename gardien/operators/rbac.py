"""Role-based access control over whole tables: who holds which role and permission.

The catalog tables (roles, permissions, their grants) are small and fixed in size, so
they are size-checked and broadcast; the account-sized tables are joined by account
id, which lets Spark reuse one hash partitioning for the join, the deduplication and
the per-account window that follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gardien.functions.plan import active, broadcast_bounded, only_ids

Tables = Mapping[str, DataFrame]

# Roles whose combinations, at most two to their power, are broadcast without counting them.
COMBINED_ROLES = 16


def valid_grants(db: Tables) -> DataFrame:
    """Distinct grants whose role and permission both exist, with the permission's fields.

    Columns: role_id, permission_id, permission, ressource, action, description.
    """
    roles = db["roles"].select(F.col("id").alias("role_id")).where(F.col("role_id").isNotNull()).distinct()
    perms = db["permissions"].where(F.col("id").isNotNull()).select(
        F.col("id").alias("permission_id"), F.col("nom").alias("permission"), "ressource", "action", "description",
    )
    grants = (
        db["role_permissions"].select("role_id", "permission_id").distinct()
        .join(broadcast_bounded(roles), "role_id", "left_semi")
        .join(broadcast_bounded(perms), "permission_id")
    )
    return broadcast_bounded(grants)


def existing_roles(db: Tables) -> DataFrame:
    """Roles that exist, as (role_id, role)."""
    roles = db["roles"].where(F.col("id").isNotNull()).select(F.col("id").alias("role_id"), F.col("nom").alias("role"))
    return broadcast_bounded(roles)


def account_roles(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Distinct (utilisateur_id, role_id, role) of assignments whose role exists, for ``ids`` or all accounts."""
    return (
        only_ids(db["utilisateur_roles"].select("utilisateur_id", "role_id"), ids, "utilisateur_id")
        .where(F.col("utilisateur_id").isNotNull())
        .join(existing_roles(db), "role_id")
        .distinct()
    )


def account_grants(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """(utilisateur_id, role_id, permission fields) for every assignment with a grant, not deduplicated."""
    return (
        only_ids(db["utilisateur_roles"].select("utilisateur_id", "role_id"), ids, "utilisateur_id")
        .where(F.col("utilisateur_id").isNotNull())
        .join(valid_grants(db), "role_id")
    )


def with_permissions(db: Tables, accounts: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Add ``permissions`` to each of ``accounts`` (``utilisateur_id``): NULL for accounts without any.

    Very many accounts share few combinations of roles. The sorted permission list is worked out once per
    combination, so that every account is joined with one row. ``ids`` as in :func:`effective_permissions`.
    """
    grants = valid_grants(db)
    roles = db["roles"].select(F.col("id").alias("role_id"))
    # So few roles have a bounded number of combinations; for more, the combinations are counted.
    few = roles.limit(COMBINED_ROLES + 1).count() <= COMBINED_ROLES
    assigned = only_ids(db["utilisateur_roles"].select("utilisateur_id", "role_id"), ids, "utilisateur_id")
    sets = assigned.where(F.col("utilisateur_id").isNotNull()).join(F.broadcast(roles) if few else roles, "role_id", "left_semi").groupBy("utilisateur_id").agg(
        F.array_sort(F.collect_set("role_id")).alias("role_ids"),
    )
    entry = F.struct("ressource", "action", F.col("permission").alias("nom"), "permission_id", "description")
    listed = sets.select("role_ids").distinct().withColumn("role_id", F.explode("role_ids")).join(grants, "role_id")
    lists = listed.groupBy("role_ids").agg(F.array_sort(F.collect_set(entry)).alias("permissions"))
    held = sets.join(F.broadcast(lists) if few else broadcast_bounded(lists), "role_ids").drop("role_ids")
    return accounts.join(held, "utilisateur_id", "left")


def effective_permissions(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct permission an existing account reaches through any of its roles.

    ``ids``, a DataFrame with one column of account ids, limits the work to those accounts.

    ``actif`` is ignored. ``position`` ranks an account's permissions by ressource,
    action and name in code point order.
    """
    users = db["utilisateurs"].select(F.col("id").alias("utilisateur_id"), "email").where(F.col("utilisateur_id").isNotNull())
    listed = with_permissions(db, users, ids).select("utilisateur_id", "email", F.posexplode("permissions").alias("_at", "_p"))
    return listed.select(
        "utilisateur_id", "email", F.col("_p.nom").alias("permission"), "_p.ressource", "_p.action", (F.col("_at") + 1).alias("position"),
    )


def permission_details(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Per account, the sorted array of its distinct permissions; empty, never NULL, when it has none.

    ``ids``, a DataFrame with one column of account ids, limits the work to those accounts.
    """
    users = db["utilisateurs"].select(F.col("id").alias("utilisateur_id")).where(F.col("utilisateur_id").isNotNull())
    listed = with_permissions(db, only_ids(users, ids, "utilisateur_id"), ids)
    items = F.transform("permissions", lambda e: F.struct(e["nom"], e["ressource"], e["action"], e["description"]))
    none = F.array().cast("array<struct<nom:string,ressource:string,action:string,description:string>>")
    return listed.select("utilisateur_id", F.coalesce(items, none).alias("permissions"))


def grants(permissions: Column, ressource: Column, action: Column) -> Column:
    """Whether a list of permissions holds exactly this ressource and action; never NULL."""
    return F.coalesce(F.exists(permissions, lambda p: (p["ressource"] == ressource) & (p["action"] == action)), F.lit(False))


def has_permission(db: Tables, checks: DataFrame) -> DataFrame:
    """Answer permission checks (seq, utilisateur_id, ressource, action) with a never-NULL boolean.

    True exactly when the account exists, is active and one of its existing roles grants
    an existing permission with exactly that ressource and action.
    """
    return answer_checks(db, checks).select("seq", "a_permission")


def answer_checks(db: Tables, checks: DataFrame) -> DataFrame:
    """The checks with their ``a_permission`` answer added."""
    users = db["utilisateurs"].where(active("actif") & F.col("id").isNotNull()).select(F.col("id").alias("utilisateur_id"))
    asked = checks.select("seq", "utilisateur_id", "ressource", "action")
    return asked.join(with_permissions(db, users), "utilisateur_id", "left").select(
        *asked.columns, grants(F.col("permissions"), F.col("ressource"), F.col("action")).alias("a_permission"),
    )


def role_names(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Per account id with at least one existing role: sorted distinct role names."""
    return (
        account_roles(db, ids)
        .groupBy("utilisateur_id")
        .agg(F.array_sort(F.collect_set("role")).alias("roles"))
    )


def with_roles(users: DataFrame, db: Tables, id_col: str = "id", ids: DataFrame | None = None) -> DataFrame:
    """Attach the sorted role names of each account; an account without roles gets ``[]``."""
    names = role_names(db, ids).withColumnRenamed("utilisateur_id", id_col)
    joined = users.join(names, id_col, "left")
    return joined.withColumn("roles", F.coalesce(F.col("roles"), F.array().cast("array<string>")))


PROFILE_COLUMNS = ("id", "email", "nom", "prenom", "actif", "date_creation")


def user_profiles(db: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Every account with its profile fields and sorted role names; never the password hash.

    ``ids``, a DataFrame with one column of account ids, limits the work to those accounts.
    """
    users = only_ids(db["utilisateurs"].select(*PROFILE_COLUMNS), ids, "id")
    return with_roles(users, db, ids=ids).select(*PROFILE_COLUMNS, "roles")


def users_per_role(db: Tables) -> DataFrame:
    """Distinct accounts per role, empty roles included, largest first (ties by name).

    Accounts count whether active or not and whether or not they still exist.
    """
    counts = (
        db["utilisateur_roles"].where(F.col("utilisateur_id").isNotNull())
        .groupBy("role_id")
        .agg(F.count_distinct("utilisateur_id").alias("nombre_utilisateurs"))
    )
    roles = db["roles"].select(F.col("id").alias("role_id"), F.col("nom").alias("role"))
    joined = roles.join(counts, "role_id", "left").select(
        "role", F.coalesce(F.col("nombre_utilisateurs"), F.lit(0)).cast("bigint").alias("nombre_utilisateurs"),
    )
    # The result has one row per role, so ranking it in one window is bounded by the catalog.
    order = Window.orderBy(F.desc("nombre_utilisateurs"), F.asc("role"))
    return joined.withColumn("position", F.row_number().over(order))


def users_with_all_roles(db: Tables, names: Sequence[str] = ("admin", "moderator")) -> DataFrame:
    """Relational division: accounts that hold a role of every given name.

    Names compare exactly and repeats count once; extra roles are allowed but not listed.
    """
    wanted = sorted(set(names))
    if not wanted:
        return db["utilisateurs"].select("id", "email", F.array().cast("array<string>").alias("roles")).limit(0)
    held = (
        account_roles(db).where(F.col("role").isin(wanted))
        .groupBy("utilisateur_id")
        .agg(F.count_distinct("role").alias("n"))
        .where(F.col("n") == len(wanted))
    )
    users = db["utilisateurs"].select("id", "email")
    return users.join(held.withColumnRenamed("utilisateur_id", "id"), "id", "left_semi").select(
        "id", "email", F.array(*[F.lit(n) for n in wanted]).alias("roles"),
    )


def role_permission_matrix(db: Tables) -> DataFrame:
    """Every (role, permission) pair of the catalogs with whether the role grants it.

    The permission catalog is gathered into one bounded array by a scalar subquery and
    exploded next to each role, so no join multiplies the tables.
    """
    perms = broadcast_bounded(db["permissions"])
    perm_array = perms.select(
        F.collect_list(F.struct(F.col("id").alias("permission_id"), F.col("nom").alias("permission"))),
    ).scalar()
    grid = db["roles"].select(F.col("id").alias("role_id"), F.col("nom").alias("role"), F.explode(perm_array).alias("p"))
    grid = grid.select("role_id", "role", "p.permission_id", "p.permission")
    granted = db["role_permissions"].select("role_id", "permission_id").distinct().withColumn("_g", F.lit(True))
    return grid.join(broadcast_bounded(granted), ["role_id", "permission_id"], "left").select(
        "role", "permission", F.coalesce(F.col("_g"), F.lit(False)).alias("granted"),
    )


def users_per_permission(db: Tables) -> DataFrame:
    """Per permission: distinct existing accounts holding it, in total and among active ones."""
    users = db["utilisateurs"].where(F.col("id").isNotNull()).select(
        F.col("id").alias("utilisateur_id"), active("actif").alias("_active"),
    )
    pairs = (
        users.join(account_grants(db), "utilisateur_id")
        .dropDuplicates(["utilisateur_id", "permission_id"])
    )
    counts = pairs.groupBy("permission_id").agg(
        F.count("*").alias("all_users"),
        F.count(F.when(F.col("_active"), 1)).alias("active_users"),
    )
    perms = db["permissions"].select(
        F.col("id").alias("permission_id"), F.col("nom").alias("permission"), "ressource", "action",
    )
    return perms.join(counts, "permission_id", "left").select(
        "permission", "ressource", "action",
        F.coalesce(F.col("all_users"), F.lit(0)).cast("bigint").alias("all_users"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
_GRANTS_SQL = """
  SELECT DISTINCT rp.role_id, p.id AS pid, p.nom, p.ressource, p.action, p.description
  FROM role_permissions rp JOIN roles r ON r.id = rp.role_id JOIN permissions p ON p.id = rp.permission_id
"""

EFFECTIVE_PERMISSIONS_SQL = f"""
WITH g AS ({_GRANTS_SQL}),
x AS (
  SELECT DISTINCT u.id AS uid, u.email, g.pid, g.nom, g.ressource, g.action
  FROM utilisateurs u JOIN utilisateur_roles ur ON ur.utilisateur_id = u.id JOIN g ON g.role_id = ur.role_id
)
SELECT uid AS utilisateur_id, email, nom AS permission, ressource, action,
  CAST(row_number() OVER (PARTITION BY uid ORDER BY ressource, action, nom, pid) AS INTEGER) AS position
FROM x
"""

PERMISSION_DETAILS_SQL = f"""
WITH g AS ({_GRANTS_SQL}),
x AS (
  SELECT DISTINCT ur.utilisateur_id AS uid, g.pid, g.nom, g.ressource, g.action, g.description
  FROM utilisateur_roles ur JOIN g ON g.role_id = ur.role_id
),
a AS (
  SELECT uid, list(struct_pack(nom := nom, ressource := ressource, action := action, description := description)
                   ORDER BY ressource, action, nom, pid) AS permissions
  FROM x GROUP BY uid
)
SELECT u.id AS utilisateur_id,
  coalesce(a.permissions, []::STRUCT(nom VARCHAR, ressource VARCHAR, action VARCHAR, description VARCHAR)[]) AS permissions
FROM utilisateurs u LEFT JOIN a ON a.uid = u.id
"""

HAS_PERMISSION_SQL = f"""
WITH g AS ({_GRANTS_SQL}),
t AS (
  SELECT DISTINCT u.id AS uid, g.ressource, g.action
  FROM utilisateurs u JOIN utilisateur_roles ur ON ur.utilisateur_id = u.id JOIN g ON g.role_id = ur.role_id
  WHERE coalesce(u.actif, false)
)
SELECT c.seq, EXISTS (
  SELECT 1 FROM t WHERE t.uid = c.utilisateur_id AND t.ressource = c.ressource AND t.action = c.action
) AS a_permission
FROM access_checks c
"""

_ROLE_NAMES_SQL = """
  SELECT ur.utilisateur_id AS uid, list_sort(list_distinct(list(r.nom))) AS roles
  FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id GROUP BY ur.utilisateur_id
"""

USER_PROFILES_SQL = f"""
WITH n AS ({_ROLE_NAMES_SQL})
SELECT u.id, u.email, u.nom, u.prenom, u.actif, u.date_creation, coalesce(n.roles, []::VARCHAR[]) AS roles
FROM utilisateurs u LEFT JOIN n ON n.uid = u.id
"""

USERS_PER_ROLE_SQL = """
WITH c AS (SELECT role_id, count(DISTINCT utilisateur_id) AS n FROM utilisateur_roles GROUP BY role_id)
SELECT r.nom AS role, CAST(coalesce(c.n, 0) AS BIGINT) AS nombre_utilisateurs,
  CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, r.nom ASC) AS INTEGER) AS position
FROM roles r LEFT JOIN c ON c.role_id = r.id
"""

USERS_WITH_ALL_ROLES_SQL = """
WITH h AS (
  SELECT ur.utilisateur_id AS uid FROM utilisateur_roles ur JOIN roles r ON r.id = ur.role_id
  WHERE r.nom IN ('admin', 'moderator') GROUP BY ur.utilisateur_id HAVING count(DISTINCT r.nom) = 2
)
SELECT u.id, u.email, ['admin', 'moderator'] AS roles FROM utilisateurs u WHERE u.id IN (SELECT uid FROM h)
"""

ROLE_PERMISSION_MATRIX_SQL = """
SELECT r.nom AS role, p.nom AS permission,
  EXISTS (SELECT 1 FROM role_permissions rp WHERE rp.role_id = r.id AND rp.permission_id = p.id) AS granted
FROM roles r, permissions p
"""

USERS_PER_PERMISSION_SQL = f"""
WITH g AS ({_GRANTS_SQL}),
x AS (
  SELECT DISTINCT u.id AS uid, coalesce(u.actif, false) AS act, g.pid
  FROM utilisateurs u JOIN utilisateur_roles ur ON ur.utilisateur_id = u.id JOIN g ON g.role_id = ur.role_id
)
SELECT p.nom AS permission, p.ressource, p.action,
  CAST(count(x.uid) AS BIGINT) AS all_users, CAST(count(x.uid) FILTER (WHERE x.act) AS BIGINT) AS active_users
FROM permissions p LEFT JOIN x ON x.pid = p.id GROUP BY p.id, p.nom, p.ressource, p.action
"""
