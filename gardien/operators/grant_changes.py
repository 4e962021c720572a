"""Access reviews between two snapshots, and how much each grant is used.

The earlier snapshot is held in the tables ``role_permissions_avant`` and
``utilisateur_roles_avant``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gardien.functions.plan import active, broadcast_bounded
from gardien.operators import rbac

Tables = Mapping[str, DataFrame]


def _both(now: DataFrame, before: DataFrame) -> DataFrame:
    """The rows of both snapshots with ``_now``; comparing is then one aggregation, without a join."""
    return now.withColumn("_now", F.lit(True)).unionByName(before.withColumn("_now", F.lit(False)))


def _one_sided() -> Column:
    """Only one of the two snapshots holds the group."""
    return F.min("_now") == F.max("_now")


def role_grant_changes(db: Tables) -> DataFrame:
    """Every role grant and role assignment that only one of the two snapshots holds."""
    grants = _both(db["role_permissions"], db["role_permissions_avant"]).groupBy("role_id", "permission_id").agg(
        F.max("_now").alias("_added"), _one_sided().alias("_changed"),
    ).select(
        F.lit("grant").alias("kind"), F.lit(None).cast("bigint").alias("utilisateur_id"), "role_id", "permission_id",
        "_added", "_changed", F.lit(None).cast("timestamp_ntz").alias("date_assignation"),
    )
    assignments = _both(db["utilisateur_roles"], db["utilisateur_roles_avant"]).groupBy("utilisateur_id", "role_id").agg(
        F.max("_now").alias("_added"), _one_sided().alias("_changed"), F.max("date_assignation").alias("date_assignation"),
    ).select(
        F.lit("assignment").alias("kind"), "utilisateur_id", "role_id", F.lit(None).cast("bigint").alias("permission_id"),
        "_added", "_changed", "date_assignation",
    )
    roles = db["roles"].select(F.col("id").alias("role_id"), F.col("nom").alias("role"))
    perms = db["permissions"].select(F.col("id").alias("permission_id"), F.col("nom").alias("permission"))
    changed = grants.unionByName(assignments).where("_changed")
    return (
        changed.join(broadcast_bounded(roles), "role_id", "left").join(broadcast_bounded(perms), "permission_id", "left")
        .select("kind", "utilisateur_id", "role_id", "permission_id",
                F.when(F.col("_added"), "added").otherwise("removed").alias("change"),
                "role", "permission", "date_assignation")
    )


def access_gained_and_lost(db: Tables) -> DataFrame:
    """Every permission an account holds in only one of the two snapshots, with the roles that give it there."""
    def held(assignments: str, grants: str) -> DataFrame:
        given = broadcast_bounded(db[grants].select("role_id", "permission_id").distinct())
        return db[assignments].select("utilisateur_id", "role_id").join(given, "role_id")

    both = _both(held("utilisateur_roles", "role_permissions"), held("utilisateur_roles_avant", "role_permissions_avant"))
    changed = both.groupBy("utilisateur_id", "permission_id").agg(
        F.max("_now").alias("_gained"), _one_sided().alias("_changed"),
        F.array_sort(F.collect_set("role_id")).alias("role_ids"),
    ).where("_changed")
    perms = db["permissions"].select(F.col("id").alias("permission_id"), F.col("nom").alias("permission"))
    return changed.join(broadcast_bounded(perms), "permission_id", "left").select(
        "utilisateur_id", "permission_id", "permission",
        F.when(F.col("_gained"), "gained").otherwise("lost").alias("change"), "role_ids",
    )


def role_grant_usage(db: Tables, checks: DataFrame) -> DataFrame:
    """Per role grant: members of the role, members who were allowed by it, and members who need it.

    ``users`` counts active members that a permission check asked about with exactly the
    grant's ressource and action. ``losing`` counts members to whom no other role gives
    the permission.
    """
    accounts = db["utilisateurs"].where(F.col("id").isNotNull()).select(
        F.col("id").alias("utilisateur_id"), active("actif").alias("_active"),
    )
    asked = checks.select("utilisateur_id", "ressource", "action").distinct().withColumn("_asked", F.lit(True))
    held = rbac.account_grants(db).join(accounts, "utilisateur_id").groupBy(
        "utilisateur_id", "permission_id", "ressource", "action", "_active",
    ).agg(F.collect_set("role_id").alias("_roles"))
    members = held.join(asked, ["utilisateur_id", "ressource", "action"], "left").select(
        F.explode("_roles").alias("role_id"), "permission_id",
        (F.col("_active") & F.col("_asked").isNotNull()).alias("_used"), (F.size("_roles") == 1).alias("_needed"),
    )
    counts = members.groupBy("role_id", "permission_id").agg(
        F.count("*").alias("members"), F.count_if("_used").alias("users"), F.count_if("_needed").alias("losing"),
    )
    grants = rbac.valid_grants(db).select("role_id", "permission_id", "permission").join(rbac.existing_roles(db), "role_id")
    return grants.join(counts, ["role_id", "permission_id"], "left").na.fill(0, ["members", "users", "losing"]).select(
        "role_id", "permission_id", "role", "permission", "members", "users", "losing",
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
ROLE_GRANT_CHANGES_SQL = """
WITH g AS (
  (SELECT role_id, permission_id, 'added' AS change FROM role_permissions
   EXCEPT SELECT role_id, permission_id, 'added' FROM role_permissions_avant)
  UNION ALL
  (SELECT role_id, permission_id, 'removed' FROM role_permissions_avant
   EXCEPT SELECT role_id, permission_id, 'removed' FROM role_permissions)
),
a AS (
  SELECT utilisateur_id, role_id, 'added' AS change, max(date_assignation) AS d FROM utilisateur_roles
  WHERE (utilisateur_id, role_id) NOT IN (SELECT (utilisateur_id, role_id) FROM utilisateur_roles_avant) GROUP BY ALL
  UNION ALL
  SELECT utilisateur_id, role_id, 'removed', max(date_assignation) FROM utilisateur_roles_avant
  WHERE (utilisateur_id, role_id) NOT IN (SELECT (utilisateur_id, role_id) FROM utilisateur_roles) GROUP BY ALL
)
SELECT 'grant' AS kind, NULL AS utilisateur_id, role_id, permission_id, change, r.nom AS role, p.nom AS permission,
  NULL AS date_assignation
FROM g LEFT JOIN roles r ON r.id = role_id LEFT JOIN permissions p ON p.id = permission_id
UNION ALL
SELECT 'assignment', utilisateur_id, role_id, NULL, change, r.nom, NULL, d FROM a LEFT JOIN roles r ON r.id = role_id
"""

ACCESS_GAINED_AND_LOST_SQL = """
WITH n AS (
  SELECT utilisateur_id, permission_id, list_sort(list(DISTINCT role_id)) AS role_ids
  FROM utilisateur_roles JOIN role_permissions USING (role_id) GROUP BY ALL
),
b AS (
  SELECT utilisateur_id, permission_id, list_sort(list(DISTINCT role_id)) AS role_ids
  FROM utilisateur_roles_avant JOIN role_permissions_avant USING (role_id) GROUP BY ALL
),
x AS (
  SELECT *, 'gained' AS change FROM n ANTI JOIN b USING (utilisateur_id, permission_id)
  UNION ALL SELECT *, 'lost' FROM b ANTI JOIN n USING (utilisateur_id, permission_id)
)
SELECT x.*, p.nom AS permission FROM x LEFT JOIN permissions p ON p.id = x.permission_id
"""

ROLE_GRANT_USAGE_SQL = f"""
WITH ok AS (SELECT c.* FROM access_checks c JOIN ({rbac.HAS_PERMISSION_SQL}) h ON h.seq = c.seq WHERE h.a_permission),
g AS (
  SELECT DISTINCT rp.role_id, rp.permission_id, r.nom AS role, p.nom AS permission, p.ressource, p.action
  FROM role_permissions rp JOIN roles r ON r.id = rp.role_id JOIN permissions p ON p.id = rp.permission_id
),
m AS (SELECT DISTINCT utilisateur_id AS uid, role_id FROM utilisateur_roles
      WHERE utilisateur_id IN (SELECT id FROM utilisateurs))
SELECT g.role_id, g.permission_id, g.role, g.permission, count(m.uid) AS members,
  count(m.uid) FILTER (WHERE EXISTS (SELECT 1 FROM ok WHERE ok.utilisateur_id = m.uid AND ok.ressource = g.ressource
                                     AND ok.action = g.action)) AS users,
  count(m.uid) FILTER (WHERE NOT EXISTS (SELECT 1 FROM m o JOIN g og ON og.role_id = o.role_id WHERE o.uid = m.uid
                                         AND o.role_id <> g.role_id AND og.permission_id = g.permission_id)) AS losing
FROM g LEFT JOIN m ON m.role_id = g.role_id GROUP BY ALL
"""
