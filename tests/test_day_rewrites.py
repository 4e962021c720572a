"""Jobs that change audit rows write only the days these rows belong to."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gardien.operators import audit
from gardien.plans import jobs
from gardien.schemas import SCHEMAS
from gardien.sources.tables import DAILY_FAILURES, read_snapshot, snapshot_manifest, split_dataset, write_snapshot
from tests.fixtures import requests, small_db, written

COUNTS = ["rows_before", "rows_after", "failures_before", "failures_after"]


@pytest.fixture
def stored(spark, tmp_path):
    """A snapshot of a few accounts whose audit rows lie on four days, with requests that delete account 2."""
    db = small_db(spark)
    path = str(tmp_path / "stored")
    return write_snapshot(spark, {**db, "api_requests": requests(spark, [(1, "DELETE", "/api/users/2", "tok-a", None)])}, path)


def logs_of(spark, path):
    return sorted((tuple(r)[:8] for r in read_snapshot(spark, path, ["logs_connexion"])["logs_connexion"].distinct().collect()), key=repr)


def days_written(spark, path):
    """The days in the newest dataset of the audit log, and those it replaces in the older one."""
    older, newest = snapshot_manifest(spark, path)["logs_connexion"][-2:]
    return {str(r.jour) for r in spark.read.parquet(split_dataset(newest)[0]).select("jour").distinct().collect()}, older["without"]


def test_a_batch_that_deletes_nothing_writes_no_day(spark, stored):
    jobs.delete_users(spark, stored)
    again = written(spark, "delete_users")
    jobs.delete_users(spark, again)
    assert snapshot_manifest(spark, written(spark, "delete_users"))["logs_connexion"] == snapshot_manifest(spark, again)["logs_connexion"]


def test_deliveries_move_change_and_add_rows(spark, stored, tmp_path):
    old = {r.id: r for r in read_snapshot(spark, stored, ["logs_connexion"])["logs_connexion"].drop("jour").collect()}
    day = dt.datetime(2024, 3, 24, 1)
    delivery = [tuple(old[102]), (*old[103][:3], day, *old[103][4:]), (105, 1, "a@x.fr", day, None, None, False, None)]
    spark.createDataFrame([*delivery, delivery[2]], SCHEMAS["logs_connexion"]).write.parquet(str(tmp_path / "delivery"))
    marker = f"{stored}/_SNAPSHOT_READY"
    manifest = {**snapshot_manifest(spark, stored), "logs_connexion_suite": [str(tmp_path / "delivery")]}
    spark.createDataFrame([(json.dumps(manifest),)], "tables string").coalesce(1).write.mode("overwrite").text(marker)
    report = {str(r.jour): tuple(r[name] for name in COUNTS) for r in jobs.merge_audit_delivery(spark, stored).collect()}
    assert report == {"2024-03-22": (2, 1, 1, 0), "2024-03-24": (0, 2, 0, 2)}
    merged = written(spark, "merge_audit_delivery")
    assert days_written(spark, merged) == ({"2024-03-22", "2024-03-24"}, ["2024-03-22", "2024-03-24"])
    assert jobs.merge_audit_delivery(spark, merged).count() == 0
    assert snapshot_manifest(spark, merged)["_high_water"]["logs_connexion"] == 105


def test_counted_days_are_not_read_again(spark, data_root):
    base = str(data_root / "sf0.001")
    jobs.merge_audit_delivery(spark, base)
    merged = written(spark, "merge_audit_delivery")
    db = read_snapshot(spark, merged, ["logs_connexion"])
    counts = {r.jour: r.tentatives_echouees for r in db[DAILY_FAILURES].collect()}
    assert len(counts) == db[DAILY_FAILURES].count() == db["logs_connexion"].select("jour").distinct().count()
    assert counts == {r.jour: r.n for r in db["logs_connexion"].groupBy("jour").agg(
        F.count_distinct(F.when(~F.col("succes"), F.col("id"))).alias("n")).collect()}

    def report(db):
        return {r.jour: r.tentatives_echouees for r in audit.failed_logins_per_day(db).collect()}

    recounted = report({"logs_connexion": db["logs_connexion"]})
    assert report(db) == recounted
    assert report({**db, "logs_connexion": db["logs_connexion"].limit(0)}) == recounted

    jobs.process_logins(spark, merged)
    later = read_snapshot(spark, written(spark, "process_logins"), ["logs_connexion"])
    assert later[DAILY_FAILURES].count() == len(counts) - 1
    assert report(later) == report({"logs_connexion": later["logs_connexion"]}) != recounted


def test_merged_accounts_own_everything_once(spark, data_root):
    base = str(data_root / "odd")
    gone = {r.id: r.kept_id for r in jobs.merge_duplicate_accounts(spark, base).collect()}
    after = written(spark, "merge_duplicate_accounts")
    assert gone and jobs.merge_duplicate_accounts(spark, after).count() == 0
    assert jobs.check_unique(spark, after).where("table = 'utilisateurs' and rule = 'unique:email'").count() == 0
    for name in ("sessions", "logs_connexion"):
        rows = jobs._table(spark, after, name)
        assert rows.count() == jobs._table(spark, base, name).count()
        assert not {r[0] for r in rows.select("utilisateur_id").distinct().collect()} & set(gone)


def test_erased_data_is_gone_and_reports_stay(spark, data_root):
    base = str(data_root / "odd")
    assert jobs.erase_deleted_account_data(spark, base).where("erased").count() > 0
    after = written(spark, "erase_deleted_account_data")
    assert sorted(jobs.login_outcomes_per_day(spark, after).collect()) == sorted(jobs.login_outcomes_per_day(spark, base).collect())
    assert jobs.deleted_account_traces(spark, after).where("email_tentative != ''").count() == 0
    jobs.erase_deleted_account_data(spark, after)
    assert logs_of(spark, written(spark, "erase_deleted_account_data")) == logs_of(spark, after)


def test_contained_sessions_are_closed(spark, data_root):
    base = str(data_root / "sf0.01")
    hit = {r.id: r for r in jobs.contain_brute_force(spark, base).collect()}
    after = {r.id: r.actif for r in jobs._table(spark, written(spark, "contain_brute_force"), "sessions").collect()}
    before = {r.id: r.actif for r in jobs._table(spark, base, "sessions").collect()}
    assert hit and after == {i: False if i in hit else actif for i, actif in before.items()}
    resets = [r.id for r in spark.read.parquet(written(spark, "password_resets")).collect()]
    assert sorted(resets) == sorted({r.utilisateur_id for r in hit.values() if r.email is not None})


def test_a_lookup_of_few_accounts_reads_few_days(spark, tmp_path):
    # Made-up log: account 1 is busy every day, account 2 only on the last three days, account 3 once.
    start, rows = dt.datetime(2024, 1, 1, 12), []
    for day in range(40):
        rows += [(len(rows) + i, 1, "a", start + dt.timedelta(days=day, hours=i), None, None, True, "m") for i in range(3)]
        if day >= 37:
            rows += [(len(rows) + i, 2, "b", start + dt.timedelta(days=day, minutes=i), None, None, False, "m") for i in range(2)]
    rows.append((len(rows), 3, "c", start, None, None, True, "m"))
    logs = spark.createDataFrame([*rows, *rows[-9:]], SCHEMAS["logs_connexion"])
    path = write_snapshot(spark, {"logs_connexion": logs}, str(tmp_path / "log"))
    db = read_snapshot(spark, path, ["logs_connexion"])

    def history(ids, db=db):
        return sorted(audit.login_history(db, 5, spark.createDataFrame([(i,) for i in ids], "id long")).collect())

    whole = audit.login_history({"logs_connexion": logs}, 5)
    everyone = sorted(whole.collect())
    assert history([1, 2, 3, 4]) == everyone
    # Damaged files of older days do no harm as long as they are not read.
    for part in range(1, 32):
        for file in (tmp_path / "log" / "logs_connexion.parquet" / f"jour=2024-01-{part:02}").glob("*.parquet"):
            file.write_bytes(b"damaged")
    assert history([1, 2]) == [r for r in everyone if r.utilisateur_id < 3]
