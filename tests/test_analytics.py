"""Approximate statistics, clusters, the failure model, snapshots and exports against exact answers."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gardien.operators import approx, fraud, model
from gardien.operators.audit import is_login
from gardien.sources import export, ingest
from gardien.sources.tables import read_snapshot, read_tables
from gardien.schemas import CORE_TABLES


@pytest.fixture(scope="module")
def logs_db(spark, data_root):
    return read_tables(spark, str(data_root / "sf0.01"), ["logs_connexion", "utilisateurs", "sessions"])


def test_approx_distinct_within_five_percent(logs_db):
    logs = logs_db["logs_connexion"].toPandas()
    got = {r.utilisateur_id: r.distinct_ips for r in approx.approx_distinct_ips_per_user(logs_db).collect()}
    exact = logs[logs.utilisateur_id.notna()].groupby("utilisateur_id").adresse_ip.nunique()
    assert set(got) == set(int(u) for u in exact.index)
    for uid, n in exact.items():
        assert (got[int(uid)] == 0) if n == 0 else abs(got[int(uid)] - n) <= 0.05 * n


def test_daily_active_users_within_five_percent(spark, logs_db):
    got = {r.jour: r.active_users for r in approx.approx_daily_active_users(logs_db).collect()}
    exact = (
        logs_db["logs_connexion"].where(F.col("utilisateur_id").isNotNull() & is_login("message"))
        .groupBy(F.to_date("date_heure").alias("jour")).agg(F.count_distinct("utilisateur_id").alias("n")).collect()
    )
    assert set(got) == {r.jour for r in exact}
    assert all(abs(got[r.jour] - r.n) <= 0.05 * r.n for r in exact)


def test_quantiles_within_rank_error(logs_db):
    logs = logs_db["logs_connexion"].toPandas().drop_duplicates("id")
    counts = sorted(logs[logs.utilisateur_id.notna()].groupby("utilisateur_id").size().tolist())
    n = len(counts)
    for r in approx.approx_login_count_quantiles(logs_db).collect():
        ranks = [i for i, c in enumerate(counts, 1) if c == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_against_exact_counts(logs_db):
    logs = logs_db["logs_connexion"].select("email_tentative").toPandas()
    total = len(logs)
    exact = Counter(logs.email_tentative)
    got = {r.email_tentative: r.rows_estimate for r in approx.approx_heavy_hitter_emails(logs_db, 0.005).collect()}
    must = {e for e, c in exact.items() if c > 0.005 * total}
    assert must <= set(got)
    assert all(exact[e] >= 0.8 * 0.005 * total and abs(c - exact[e]) <= 0.001 * total for e, c in got.items())


def test_shared_ip_clusters_against_union_find(logs_db):
    logs = logs_db["logs_connexion"].where(
        F.col("utilisateur_id").isNotNull() & F.col("adresse_ip").isNotNull() & is_login("message")
    ).select("utilisateur_id", "adresse_ip").distinct().toPandas()
    by_ip = logs.groupby("adresse_ip").utilisateur_id.apply(lambda s: sorted(set(int(x) for x in s)))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for users in by_ip:
        if 2 <= len(users) <= 50:
            for u in users[1:]:
                a, b = find(users[0]), find(u)
                parent[max(a, b)] = min(a, b)
    comps = {}
    for u in list(parent):
        comps.setdefault(find(u), []).append(u)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r.utilisateur_id: (r.cluster_id, r.cluster_size) for r in fraud.shared_ip_account_clusters(logs_db).collect()}
    assert got == want


def test_connected_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "u long, v long")
    got = {r.node: r.component for r in fraud.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_failure_model_auc(logs_db):
    scored = model.login_failure_model(logs_db)
    labels = model.attempt_features(logs_db).select("id", "label")
    assert scored.where((F.col("p_failure") < 0) | (F.col("p_failure") > 1)).count() == 0
    assert model.roc_auc(scored, labels) >= 0.80


def test_takeover_scores_are_probabilities(logs_db):
    scores = fraud.account_takeover_scores(logs_db)
    assert scores.count() == logs_db["utilisateurs"].count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_behaviour_clusters_cover_every_active_account(logs_db):
    clusters = fraud.login_behaviour_clusters(logs_db, k=4)
    n = logs_db["logs_connexion"].where(F.col("utilisateur_id").isNotNull()).select("utilisateur_id").distinct().count()
    assert clusters.count() == n
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_snapshot_laws(spark, data_root, tmp_path, folder):
    db = read_tables(spark, str(data_root / folder), CORE_TABLES)
    counts = {r.table: r for r in ingest.ingest_identity_snapshot(spark, db, str(tmp_path / "a")).collect()}
    for t in CORE_TABLES:
        copies = db[t].count() - db[t].distinct().count()
        r = counts[t]
        assert r.rows_read == r.rows_written + r.rows_quarantined + copies
    clean = read_snapshot(spark, str(tmp_path / "a"))
    again = ingest.ingest_identity_snapshot(spark, clean, str(tmp_path / "b")).collect()
    assert {r.table: r.rows_quarantined for r in again} == dict.fromkeys(CORE_TABLES, 0)


def test_export_documents(spark, data_root, tmp_path):
    db = read_tables(spark, str(data_root / "odd"), ["utilisateurs", "utilisateur_roles", "roles"])
    docs = export.export_user_profiles_json(db)
    export.write_json_lines(docs, str(tmp_path / "json"))
    users = {r.id: r for r in db["utilisateurs"].collect()}
    written = [json.loads(line) for line in spark.read.text(str(tmp_path / "json")).toPandas().value]
    assert len(written) == len(users)
    for doc in written:
        assert set(doc) == {"id", "email", "nom", "prenom", "actif", "date_creation", "roles"}
        u = users[doc["id"]]
        assert (doc["email"], doc["nom"], doc["prenom"], doc["actif"]) == (u.email, u.nom, u.prenom, u.actif)
        assert doc["date_creation"] is None or doc["date_creation"] == u.date_creation.isoformat(timespec="microseconds")
        assert doc["roles"] == sorted(doc["roles"])
