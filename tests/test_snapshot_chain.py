"""Jobs run one after another on the snapshots that earlier ones wrote."""

import datetime as dt

from gardien.operators import accounts, fraud, sessions, upkeep
from tests.fixtures import AS_OF, T0, sha, small_db, table


def test_stale_tokens_respect_the_order_of_events(spark):
    def at(hour):
        return T0 + dt.timedelta(hours=hour)

    # Invented tokens: one session from hour 10, logged out at hour 12, and one that expires at hour 20.
    db = {"sessions": table(spark, "sessions", [(1, 1, "out", at(10), at(34), False), (2, 2, "old", at(10), at(20), True)])}
    presented = spark.createDataFrame([
        (1, "list", "out", at(9)), (2, "list", "out", at(11)), (3, "logout", "out", at(12)), (4, "list", "out", at(13)),
        (5, "list", "old", at(19)), (6, "list", "old", at(20)),
    ], "seq bigint, kind string, token string, received_at timestamp_ntz")
    got = {(r.utilisateur_id, r.presentations, r.first_seen) for r in sessions.stale_token_presentations(db, presented).collect()}
    assert got == {(1, 1, at(13)), (2, 1, at(20))}


def test_new_address_counts_only_after_a_burst_of_failures(spark):
    login, wrong = "Connexion réussie", "Mot de passe incorrect"
    burst = [T0 + dt.timedelta(hours=10, minutes=35, seconds=s) for s in range(3)]

    def log(user, minutes):
        rows = [(user, t, False, wrong) for t in burst]
        return [*rows, (user, burst[0] + dt.timedelta(minutes=minutes), True, login)]

    events = [*log(1, -35), *log(2, 10), *log(3, 70), *log(4, 0)]
    late = [(5, AS_OF + dt.timedelta(hours=1, seconds=s), s == 9, login if s == 9 else wrong) for s in range(10)]
    rows = [(i, u, f"u{u}@x.fr", t, "10.0.0.1" if ok else None, None, ok, m) for i, (u, t, ok, m) in enumerate(events + late)]
    db = {
        "logs_connexion": table(spark, "logs_connexion", rows), "sessions": table(spark, "sessions", []),
        "utilisateurs": table(spark, "utilisateurs", [
            (u, f"u{u}@x.fr", sha("s", "p"), None, None, True, T0, T0) for u in range(1, 6)]),
    }
    scores = {r.utilisateur_id: r for r in fraud.account_takeover_scores(db, AS_OF).collect()}
    assert {u: r.new_ip_after_burst for u, r in scores.items()} == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}
    assert scores[5].attempts == 0 and scores[5].score == 0


def test_collisions_of_letters_with_a_special_lower_case(spark):
    emails = ["ΑΣ@x.fr", "ασ@x.fr", "İa@x.fr", "ia@x.fr"]
    users = table(spark, "utilisateurs", [(i, e, "h", None, None, True, T0, T0) for i, e in enumerate(emails)])
    groups = {tuple(r.ids) for r in accounts.email_case_collisions({"utilisateurs": users}).collect()}
    assert groups == {(0, 1), (2, 3)}


def test_pseudonyms_are_stable_and_keep_counts(spark):
    db = small_db(spark)
    logs, users = upkeep.pseudonymize_login_audit(db, "a secret made up for this test")
    again, _ = upkeep.pseudonymize_login_audit(db, "a secret made up for this test")
    other, _ = upkeep.pseudonymize_login_audit(db, "another one")
    assert sorted(logs.collect()) == sorted(again.collect())
    stored = {r.id: r for r in db["logs_connexion"].collect()}
    got = {r.id: r for r in logs.collect()}
    assert set(got) == set(stored) and len(got) == logs.count()
    for mine, theirs in (("compte", "utilisateur_id"), ("email", "email_tentative"), ("adresse_ip", "adresse_ip")):
        pairs = {(getattr(got[i], mine), getattr(stored[i], theirs)) for i in got}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) for a, b in pairs)
        assert not {getattr(r, mine) for r in other.collect()} & {a for a, _ in pairs if a}
    known = {r.compte: r.email for r in users.collect()}
    assert got[100].email == known[got[100].compte]
    plan = logs._jdf.queryExecution().toString()
    assert "a secret" not in plan and "5c5c" not in plan.lower()
