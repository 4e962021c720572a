"""Connectors and catalog jobs: JDBC round trip, seed fallback, grant resolution, session expiry."""

import pytest
from pyspark.sql import functions as F

from gardien.operators import sessions
from gardien.schemas import SCHEMAS
from gardien.sources import catalog
from gardien.sources.tables import read_tables
from tests.fixtures import AS_OF, small_db


def test_catalog_falls_back_to_seeds_only_when_empty(spark):
    db = small_db(spark)
    empty = {"roles": spark.createDataFrame([], SCHEMAS["roles"]),
             "permissions": spark.createDataFrame([], SCHEMAS["permissions"])}
    seeded = catalog.load_catalog(empty).collect()
    assert sorted((r.kind, r.id, r.nom) for r in seeded if r.kind == "role") == [
        ("role", 1, "admin"), ("role", 2, "moderator"), ("role", 3, "user")]
    assert len([r for r in seeded if r.kind == "permission"]) == 6
    kept = catalog.load_catalog(db).collect()
    assert {(r.kind, r.id) for r in kept} == {("role", i) for i in (1, 2, 3, 4)} | {("permission", i) for i in (1, 2, 3, 4)}


def test_resolved_grants_are_added_once(spark):
    db = small_db(spark)
    names = spark.createDataFrame(
        [("admin", "read_users"), ("user", "write_users"), ("user", "write_users"), ("Admin", "read_users"),
         ("auditor", "nope")],
        "role_nom string, permission_nom string",
    )
    resolved = {(r.role_nom, r.permission_nom): (r.role_id, r.permission_id, r.status)
                for r in catalog.resolve_grants(db, names).collect()}
    assert resolved == {("admin", "read_users"): (1, 1, "resolved"), ("user", "write_users"): (3, 2, "resolved"),
                        ("Admin", "read_users"): (None, 1, "rejected"), ("auditor", "nope"): (4, None, "rejected")}
    grants = catalog.add_resolved_grants(db, catalog.resolve_grants(db, names))
    assert grants.where(F.col("role_id").isNull() | F.col("permission_id").isNull()).count() == 0
    assert grants.count() == db["role_permissions"].count() + 1


def test_expiring_sessions_keeps_token_validity(spark):
    db = small_db(spark)
    tokens = db["sessions"].select("token")
    before = {r.token: r.valid for r in sessions.token_validity(db, tokens, AS_OF).collect()}
    expired = sessions.expire_sessions(db, AS_OF)
    closed = {r.id for r in expired.where("closed").collect()}
    assert closed == {12, 16}
    after_db = {**db, "sessions": expired.drop("closed")}
    assert {r.token: r.valid for r in sessions.token_validity(after_db, tokens, AS_OF).collect()} == before
