"""Edge cases of the access rules on small hand-built tables.

Accounts, emails, passwords and tokens in these tests are made up for the tests.
"""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from gardien.functions.text import canonical_spellings, email_is_valid, nfc_equals
from gardien.operators import accounts, audit, rbac, sessions
from gardien.sources.requests import parse_api_requests
from tests.fixtures import AS_OF, requests, small_db


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_canonical_spellings_are_exactly_the_nfc_equivalents():
    target = "Compte désactivé"
    spellings = set(canonical_spellings(target))
    assert all(unicodedata.normalize("NFC", s) == target for s in spellings)
    assert "Compte désactivé" in spellings
    assert "Compte désactivé" in spellings
    assert len(spellings) == 9


def test_nfc_equals_column(spark):
    df = spark.createDataFrame(
        [("Connexion réussie",), ("Connexion réussie",), ("connexion réussie",), ("Connexion réussie ",), (None,)],
        "m string",
    )
    got = [r[0] for r in df.select(nfc_equals("m", "Connexion réussie")).collect()]
    assert got == [True, True, False, False, None]


@pytest.mark.parametrize("email,ok", [
    ("a@b.co", True), ("A.b+c@D-e.ORG", True), ("a@b", False), ("a@b.c", False), ("é@b.fr", False),
    (" a@b.co", False), ("a@b.co\n", False), ("a@@b.co", False), ("a @b.co", False), ("@b.co", False),
])
def test_email_format(spark, email, ok):
    assert spark.createDataFrame([(email,)], "e string").select(email_is_valid("e")).first()[0] is ok


def test_inactive_admin_lists_permissions_but_is_refused(spark):
    db = small_db(spark)
    listed = {(r.utilisateur_id, r.permission) for r in rbac.effective_permissions(db).collect()}
    assert {(2, "read_users"), (2, "write_users"), (2, "delete_users"), (2, "read_posts")} <= listed
    assert all(u != 9 for u, _ in listed)
    checks = spark.createDataFrame(
        [(1, 2, "users", "write"), (2, 1, "users", "write"), (3, 1, "Users", "write"), (4, None, "users", "read"),
         (5, 5, "users", "read"), (6, 5, "users", "write"), (7, 3, "users", "read"), (8, 1, None, "read")],
        "seq long, utilisateur_id long, ressource string, action string",
    )
    got = collect_map(rbac.has_permission(db, checks), "seq", "a_permission")
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}


def test_roles_and_profiles(spark):
    db = small_db(spark)
    profiles = collect_map(rbac.user_profiles(db), "id", "roles")
    assert profiles == {1: ["admin", "user"], 2: ["admin"], 3: [], 4: ["user"], 5: ["user"]}
    per_role = {r.role: (r.nombre_utilisateurs, r.position) for r in rbac.users_per_role(db).collect()}
    assert per_role == {"user": (4, 1), "admin": (2, 2), "auditor": (0, 3), "moderator": (0, 4)}
    both = rbac.users_with_all_roles(db, ["user", "admin", "admin"]).collect()
    assert [(r.id, r.roles) for r in both] == [(1, ["admin", "user"])]
    assert rbac.users_with_all_roles(db, []).count() == 0
    details = collect_map(rbac.permission_details(db), "utilisateur_id", "permissions")
    assert details[3] == []
    assert [p.nom for p in details[1]] == ["read_posts", "delete_users", "read_users", "write_users"]


def test_token_validity_rules(spark):
    db = small_db(spark)
    tokens = spark.createDataFrame(
        [("tok-a",), ("tok-b",), ("tok-d",), ("tok-e",), ("Bearer tok-a",), ("",), ("tok-c",), (None,)], "token string",
    )
    got = collect_map(sessions.token_validity(db, tokens, AS_OF), "token", "valid")
    assert got == {"tok-a": True, "tok-b": False, "tok-d": False, "tok-e": True, "Bearer tok-a": False,
                   "": False, "tok-c": False}
    resolved = {(r.token, r.utilisateur_id) for r in sessions.resolve_sessions(db, tokens, AS_OF).collect()}
    assert resolved == {("tok-a", 1), ("tok-e", 4)}


def test_parse_requests_fields(spark):
    raw = requests(spark, [
        (1, "PUT", "/api/users/12", "t", '{"nom": "N", "actif": "true"}'),
        (2, "PUT", "/api/users/x1", "t", '{"nom": 5, "prenom": null, "actif": false}'),
        (3, "GET", "/api/users?page=-2&limit=abc", "t", None),
        (4, "POST", "/api/auth/login", None, '{"email": "a@x.fr", "pass'),
        (5, "POST", "/api/auth/login", None, '[1, 2]'),
        (6, "GET", "/api/users/3/permissions?x=1", "t", None),
        (7, "PATCH", "/api/users/3", "t", None),
    ])
    got = {r.seq: r for r in parse_api_requests(raw).collect()}
    assert (got[1].kind, got[1].target_id, got[1].nom, got[1].actif) == ("update", 12, "N", None)
    assert (got[2].kind, got[2].target_id, got[2].nom, got[2].prenom, got[2].actif) == ("update", None, None, None, False)
    assert (got[3].kind, got[3].page, got[3].page_size) == ("list", -2, None)
    assert got[4].parse_error and got[5].parse_error and not got[1].parse_error
    assert got[6].kind == "permissions" and got[7].kind == "other"


def test_failed_logins_window_boundary_and_copies(spark):
    db = small_db(spark)
    got = collect_map(audit.failed_logins_per_day(db, AS_OF), "jour", "tentatives_echouees")
    assert got == {dt.date(2024, 3, 21): 1, dt.date(2024, 3, 22): 1}


def test_login_history_ties_and_copies(spark):
    rows = [(i, 7, "u@x.fr", dt.datetime(2024, 1, 5), None, None, True, "Connexion réussie") for i in range(1, 52)]
    rows += [(30, 7, "u@x.fr", dt.datetime(2024, 1, 5), None, None, True, "Connexion réussie")]
    rows += [(99, None, "z@x.fr", dt.datetime(2024, 1, 6), None, None, False, "Email inexistant")]
    db = {"logs_connexion": spark.createDataFrame(rows, small_db(spark)["logs_connexion"].schema)}
    hist = audit.login_history(db, 50).collect()
    assert sorted(r.id for r in hist) == list(range(2, 52))
    assert {r.id: r.position for r in hist}[51] == 1


def test_paging(spark):
    db = small_db(spark)
    lists = spark.createDataFrame(
        [(1, 0, None), (2, 3, 2), (3, -1, 5), (4, 1, 0)], "seq long, page long, page_size long",
    )
    got = {r.seq: (r.page, r.page_size, r.total, r.total_pages, r.error) for r in accounts.page_summary(db, lists).collect()}
    assert got == {1: (1, 10, 5, 1, False), 2: (3, 2, 5, 3, False), 3: (None, None, None, None, True),
                   4: (1, 10, 5, 1, False)}
    assert [r.id for r in accounts.list_users_page(db, 2, 2).orderBy("position").collect()] == [3, 4]
    assert accounts.list_users_page(db, 4, 2).count() == 0
    with pytest.raises(ValueError):
        accounts.list_users_page(db, -1, 2)


def test_deep_pages_partition_the_profiles(spark, monkeypatch):
    db = small_db(spark)
    monkeypatch.setattr(accounts, "TOP_K_PAGE_LIMIT", 0)
    ids = []
    for page in (1, 2, 3):
        rows = accounts.list_users_page(db, page, 2).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        ids += [r.id for r in rows]
    assert ids == [1, 2, 3, 4, 5]


def test_concurrent_peak_against_brute_force(spark):
    t = dt.datetime(2024, 2, 1)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 1, "a", t, t + 3 * h, True), (2, 1, "b", t + h, t + 2 * h, False), (3, 1, "c", t + 2 * h, t + 4 * h, True),
        (4, 1, "d", t + 2 * h, t + 2 * h, True), (5, 2, "e", t, None, True), (6, 2, "f", t, t + 30 * h, True),
        (7, 2, "g", t + 29 * h, t + 31 * h, True), (8, 1, "h", t + 3 * h, t + 5 * h, True),
    ]
    db = {"sessions": spark.createDataFrame(rows, small_db(spark)["sessions"].schema)}
    got = {r.utilisateur_id: (r.peak, r.peak_at) for r in sessions.concurrent_sessions_peak(db).collect()}

    def brute(uid):
        spans = [(s, e) for _, u, _, s, e, _ in rows if u == uid and e is not None and e > s]
        best = max((sum(1 for s, e in spans if s <= c < e), c) for c, _ in spans)
        peak = best[0]
        return peak, min(c for c, _ in spans if sum(1 for s, e in spans if s <= c < e) == peak)

    assert got == {1: brute(1), 2: brute(2)}


def test_trimmed_length_forgives_only_final_spaces(spark):
    from gardien.functions.text import trimmed_length

    df = spark.createDataFrame([("ab  ",), ("ab  \n",), (" ab",), ("e\u0301",), (None,)], "v string")
    assert [r[0] for r in df.select(trimmed_length("v")).collect()] == [2, 5, 3, 2, None]


@pytest.mark.parametrize("page,size", [(3, 7), (40, 50), (1, 5000)])
def test_deep_pages_over_many_partitions_match_sql(spark, data_root, monkeypatch, page, size):
    from gardien.sources.tables import read_tables
    from tests.sql_compare import duck

    base = data_root / "sf0.01"
    db = read_tables(spark, str(base), ["utilisateurs", "utilisateur_roles", "roles"])
    monkeypatch.setattr(accounts, "TOP_K_PAGE_LIMIT", 0)
    got = [(r.position, r.id) for r in accounts.list_users_page(db, page, size).orderBy("position").collect()]
    first = (page - 1) * size
    want = duck(base).execute(
        f"SELECT CAST(rn - {first} AS INTEGER), id FROM (SELECT id, row_number() OVER (ORDER BY id) AS rn "
        f"FROM utilisateurs) WHERE rn > {first} AND rn <= {first + size} ORDER BY rn"
    ).fetchall()
    assert got == want
