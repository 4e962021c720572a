"""Command batches on hand-built tables: registrations, logins, logouts, updates and deletions.

Accounts, emails, passwords and tokens in these tests are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from gardien.operators import commands, sessions
from gardien.sources.requests import commands_of_kind, parse_api_requests
from tests.fixtures import AS_OF, requests, small_db


def outcomes(result):
    return {r.seq: tuple(r)[1:] for r in result.outcomes.collect()}


def parsed(spark, rows, kind):
    return commands_of_kind(parse_api_requests(requests(spark, rows)), kind)


def test_register_without_default_role(spark):
    db = dict(small_db(spark))
    db["roles"] = db["roles"].where(F.col("nom") != "user")
    batch = parsed(spark, [(1, "POST", "/api/auth/register", None, '{"email": "n@x.fr", "password": "p"}')], "register")
    result = commands.register_users(db, batch, AS_OF)
    assert outcomes(result)[1][0] == "created"
    assert result.table("utilisateur_roles").count() == db["utilisateur_roles"].count()


def test_login_batch(spark):
    db = small_db(spark)
    batch = parsed(spark, [
        (1, "POST", "/api/auth/login", None, '{"email": "a@x.fr", "password": "pw1"}'),
        (2, "POST", "/api/auth/login", None, '{"email": "a@x.fr", "password": "nope"}'),
        (3, "POST", "/api/auth/login", None, '{"email": "b@x.fr", "password": "nope"}'),
        (4, "POST", "/api/auth/login", None, '{"email": "c@x.fr", "password": "pw3"}'),
        (5, "POST", "/api/auth/login", None, '{"email": "nobody@x.fr", "password": "x"}'),
        (6, "POST", "/api/auth/login", None, '{"email": "A@x.fr", "password": "x"}'),
        (7, "POST", "/api/auth/login", None, '{"email": "a@x.fr", "password": ""}'),
        (8, "POST", "/api/auth/login", None, "{oops"),
        (9, "POST", "/api/auth/login", None, '{"email": "' + "e" * 256 + '", "password": "x"}'),
        (10, "POST", "/api/auth/login", None, '{"email": " a@x.fr", "password": "pw1"}'),
    ], "login")
    result = commands.process_logins(db, batch, AS_OF)
    assert outcomes(result) == {
        1: ("success", 1), 2: ("wrong_password", 1), 3: ("disabled", 2), 4: ("disabled", 3),
        5: ("unknown_email", None), 6: ("unsupported_hash", 4), 7: ("missing_fields", None),
        8: ("bad_request", None), 9: ("constraint_violation", None), 10: ("unknown_email", None),
    }
    new_sessions = result.table("sessions").where(F.col("id") > 16).collect()
    assert len(new_sessions) == 1
    s = new_sessions[0]
    assert s.utilisateur_id == 1 and s.actif and s.date_expiration - s.date_creation == dt.timedelta(hours=24)
    assert len(s.token) == 36
    logs = result.table("logs_connexion").where(F.col("id") > 104).collect()
    assert sorted((r.message, r.succes, r.utilisateur_id) for r in logs) == sorted([
        ("Connexion réussie", True, 1), ("Mot de passe incorrect", False, 1), ("Compte désactivé", False, 2),
        ("Compte désactivé", False, 3), ("Email inexistant", False, None), ("Email inexistant", False, None),
    ])
    assert all(r.date_heure == AS_OF for r in logs)


def test_logout_batch(spark):
    db = small_db(spark)
    batch = parsed(spark, [
        (1, "POST", "/api/auth/logout", "tok-f", None),
        (2, "POST", "/api/auth/logout", "tok-f", None),
        (3, "POST", "/api/auth/logout", "", None),
        (4, "POST", "/api/auth/logout", "tok-b", None),
        (5, "POST", "/api/auth/logout", "Bearer tok-g", None),
    ], "logout")
    result = commands.process_logouts(db, batch, AS_OF)
    assert outcomes(result) == {1: ("logged_out", 5), 2: ("invalid_token", None), 3: ("missing_token", None),
                                4: ("invalid_token", None), 5: ("invalid_token", None)}
    after = {**db, "sessions": result.table("sessions")}
    tokens = spark.createDataFrame([("tok-f",), ("tok-g",)], "token string")
    valid = {r.token: r.valid for r in sessions.token_validity(after, tokens, AS_OF).collect()}
    assert valid == {"tok-f": False, "tok-g": True}
    added = result.table("logs_connexion").where(F.col("id") > 104).collect()
    assert [(r.utilisateur_id, r.email_tentative, r.succes, r.message) for r in added] == [
        (5, "e@x.fr", True, "Déconnexion")]


def test_update_batch(spark):
    db = small_db(spark)
    batch = parsed(spark, [
        (1, "PUT", "/api/users/5", "tok-a", '{"nom": "Only"}'),
        (2, "PUT", "/api/users/4", "tok-a", '{"nom": "First", "prenom": "F", "actif": true}'),
        (3, "PUT", "/api/users/4", "tok-a", '{"nom": "Second", "prenom": "S", "actif": false}'),
        (4, "PUT", "/api/users/5", "tok-e", '{"nom": "X"}'),
        (5, "PUT", "/api/users/77", "tok-a", '{"nom": "X"}'),
        (6, "PUT", "/api/users/4", "tok-a", '{"nom": "' + "n" * 101 + '"}'),
        (7, "PUT", "/api/users/4", "tok-a", "{bad"),
    ], "update")
    result = commands.update_users(db, batch, AS_OF)
    assert outcomes(result) == {
        1: ("updated", 5, "Only", None, None), 2: ("updated", 4, "First", "F", True),
        3: ("updated", 4, "Second", "S", False), 4: ("not_authorized", 5, None, None, None),
        5: ("not_found", 77, None, None, None), 6: ("constraint_violation", 4, None, None, None),
        7: ("bad_request", 4, None, None, None),
    }
    users = {r.id: r for r in result.table("utilisateurs").collect()}
    assert (users[5].nom, users[5].prenom, users[5].actif, users[5].date_modification) == ("Only", None, None, AS_OF)
    assert (users[4].nom, users[4].actif) == ("Second", False)
    assert users[1].date_modification != AS_OF


def test_delete_batch(spark):
    db = small_db(spark)
    batch = parsed(spark, [
        (1, "DELETE", "/api/users/1", "tok-a", None),
        (2, "DELETE", "/api/users/2", "tok-a", None),
        (3, "DELETE", "/api/users/2", "tok-a", None),
        (4, "DELETE", "/api/users/1", "tok-e", None),
        (5, "DELETE", "/api/users/abc", "tok-a", None),
    ], "delete")
    result = commands.delete_users(db, batch, AS_OF)
    assert outcomes(result) == {1: ("self_delete", 1, None), 2: ("deleted", 2, "b@x.fr"), 3: ("not_found", 2, None),
                                4: ("not_authorized", 1, None), 5: ("not_found", None, None)}
    t = {name: result.table(name) for name in ("utilisateurs", "utilisateur_roles", "sessions", "logs_connexion")}
    assert 2 not in {r.id for r in t["utilisateurs"].collect()}
    assert 2 not in {r.utilisateur_id for r in t["utilisateur_roles"].collect()}
    assert 2 not in {r.utilisateur_id for r in t["sessions"].collect()}
    detached = t["logs_connexion"].where(F.col("id") == 104).collect()
    assert [(r.utilisateur_id, r.email_tentative) for r in detached] == [(None, "b@x.fr")]
    assert t["logs_connexion"].count() == db["logs_connexion"].count()


def test_jobs_chain_through_written_snapshots(spark, data_root, monkeypatch):
    from gardien.plans import jobs
    from gardien.sources.tables import snapshot_manifest

    written = []
    real = jobs.new_run_dir
    monkeypatch.setattr(jobs, "new_run_dir", lambda s, job: written.append(real(s, job)) or written[-1])
    base = str(data_root / "sf0.001")
    logins = {r.outcome: r["count"] for r in jobs.process_logins(spark, base).groupBy("outcome").count().collect()}
    snap = written[-1]
    assert set(snapshot_manifest(spark, snap)) >= {"utilisateurs", "sessions", "logs_connexion", "api_requests"}
    before = jobs.read_tables(spark, base, ["logs_connexion"])["logs_connexion"].count()
    logged = sum(logins.get(k, 0) for k in ("unknown_email", "disabled", "wrong_password", "success"))
    assert jobs._db(spark, snap, ["logs_connexion"])["logs_connexion"].count() == before + logged
    assert jobs.token_validity(spark, snap).count() > 0
    # The inherited log has no day partitions; its failures still count.
    failures = {r.jour: r.tentatives_echouees for r in jobs.failed_logins_per_day(spark, base).collect()}
    later = {r.jour: r.tentatives_echouees for r in jobs.failed_logins_per_day(spark, snap).collect()}
    assert failures
    assert all(later[day] >= n for day, n in failures.items())


def test_deleted_highest_id_is_not_reused(spark, tmp_path):
    from gardien.plans import jobs
    from gardien.sources.tables import read_snapshot, write_snapshot

    db = small_db(spark)
    delete = parsed(spark, [(1, "DELETE", "/api/users/5", "tok-a", None)], "delete")
    result = commands.delete_users(db, delete, AS_OF)
    assert outcomes(result)[1][0] == "deleted"
    write_snapshot(spark, result.tables, str(tmp_path / "after"), inherited={
        "roles": [], "permissions": [], "role_permissions": []}, high_water=jobs._high_water(result))
    after = read_snapshot(spark, str(tmp_path / "after"), ["utilisateurs", "utilisateur_roles"])
    after["roles"] = db["roles"]
    signup = parsed(spark, [(7, "POST", "/api/auth/register", None, '{"email": "z@x.fr", "password": "p"}')],
                    "register")
    created = commands.register_users(after, signup, AS_OF).appended["utilisateurs"].collect()
    assert [u.id for u in created] == [6]
