"""The role and permission catalogs: loading with seed fallback and resolving grants by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.plan import broadcast_bounded
from gardien.schemas import SEED_PERMISSIONS, SEED_ROLES

Tables = Mapping[str, DataFrame]

CATALOG_SCHEMA = "kind string, id bigint, nom string, ressource string, action string, description string"


def load_catalog(db: Tables) -> DataFrame:
    """Roles and permissions as one list; a table that is empty is replaced by the seed rows.

    Emptiness is a scalar subquery, so the choice is made inside the plan.
    """
    spark = db["roles"].sparkSession
    roles = db["roles"].select(
        F.lit("role").alias("kind"), "id", "nom", F.lit(None).cast("string").alias("ressource"),
        F.lit(None).cast("string").alias("action"), "description",
    )
    perms = db["permissions"].select(F.lit("permission").alias("kind"), "id", "nom", "ressource", "action", "description")
    seed_roles = spark.createDataFrame(
        [("role", i, n, None, None, None) for i, n in SEED_ROLES], CATALOG_SCHEMA,
    )
    seed_perms = spark.createDataFrame(
        [("permission", i, n, r, a, None) for i, n, r, a in SEED_PERMISSIONS], CATALOG_SCHEMA,
    )
    no_roles = db["roles"].select(F.count("*") == 0).scalar()
    no_perms = db["permissions"].select(F.count("*") == 0).scalar()
    return (
        roles.unionByName(seed_roles.where(no_roles))
        .unionByName(perms)
        .unionByName(seed_perms.where(no_perms))
    )


def resolve_grants(db: Tables, names: DataFrame) -> DataFrame:
    """Turn (role_nom, permission_nom) pairs into ids; exact names, rejected when one is unknown."""
    pairs = names.select("role_nom", "permission_nom").distinct()
    roles = broadcast_bounded(db["roles"].groupBy(F.col("nom").alias("role_nom")).agg(F.min("id").alias("role_id")))
    perms = broadcast_bounded(
        db["permissions"].groupBy(F.col("nom").alias("permission_nom")).agg(F.min("id").alias("permission_id"))
    )
    out = pairs.join(roles, "role_nom", "left").join(perms, "permission_nom", "left")
    status = F.when(F.col("role_id").isNotNull() & F.col("permission_id").isNotNull(), F.lit("resolved")).otherwise(
        F.lit("rejected"),
    )
    return out.select("role_nom", "permission_nom", "role_id", "permission_id", status.alias("status"))


def add_resolved_grants(db: Tables, resolved: DataFrame) -> DataFrame:
    """The grant table with the resolved pairs added, skipping pairs already present."""
    new = resolved.where(F.col("status") == "resolved").select("role_id", "permission_id").distinct()
    current = db["role_permissions"].select("role_id", "permission_id")
    fresh = new.join(current.where(F.col("role_id").isNotNull() & F.col("permission_id").isNotNull()).distinct(),
                     ["role_id", "permission_id"], "left_anti")
    return current.unionByName(fresh)


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
LOAD_CATALOG_SQL = """
SELECT 'role' AS kind, id, nom, CAST(NULL AS VARCHAR) AS ressource, CAST(NULL AS VARCHAR) AS action, description FROM roles
UNION ALL
SELECT 'role', i, n, NULL, NULL, NULL
FROM (VALUES (1, 'admin'), (2, 'moderator'), (3, 'user')) s(i, n) WHERE NOT EXISTS (SELECT 1 FROM roles)
UNION ALL
SELECT 'permission', id, nom, ressource, action, description FROM permissions
UNION ALL
SELECT 'permission', i, n, r, a, NULL
FROM (VALUES (1, 'read_users', 'users', 'read'), (2, 'write_users', 'users', 'write'),
             (3, 'delete_users', 'users', 'delete'), (4, 'read_posts', 'posts', 'read'),
             (5, 'write_posts', 'posts', 'write'), (6, 'delete_posts', 'posts', 'delete')) s(i, n, r, a)
WHERE NOT EXISTS (SELECT 1 FROM permissions)
"""

RESOLVE_GRANTS_SQL = """
WITH p AS (SELECT DISTINCT role_nom, permission_nom FROM grant_names),
r AS (SELECT nom, min(id) AS id FROM roles GROUP BY nom),
q AS (SELECT nom, min(id) AS id FROM permissions GROUP BY nom)
SELECT p.role_nom, p.permission_nom, r.id AS role_id, q.id AS permission_id,
  CASE WHEN r.id IS NOT NULL AND q.id IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS status
FROM p LEFT JOIN r ON r.nom = p.role_nom LEFT JOIN q ON q.nom = p.permission_nom
"""
