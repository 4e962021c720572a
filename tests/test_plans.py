"""Physical plans: catalogs broadcast, filters reach the scan, top-k cut before the shuffle,
no Python in the hot path."""

import pytest

from gardien.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.01")


def test_catalog_joins_are_broadcast(spark, base):
    plan = plan_of(jobs.effective_permissions(spark, base))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_failed_logins_filter_reaches_the_scan(spark, base):
    df = jobs.failed_logins_per_day(spark, base)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_heure" in scan
    assert "user_agent" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_login_history_limits_each_group_before_the_shuffle(spark, base):
    df = jobs.login_history(spark, base)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 1


@pytest.mark.parametrize("name", [
    "effective_permissions", "has_permission", "authorize_requests", "token_validity", "user_login_stats",
    "login_outcomes_per_day", "process_logins", "verify_passwords", "integrity_violations",
])
def test_hot_path_stays_in_the_jvm(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_unpartitioned_window_over_the_audit_log(spark, base):
    for name in ("login_history", "concurrent_sessions_peak", "effective_permissions"):
        plan = jobs.__dict__[name](spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_failed_logins_prune_days_of_a_snapshot(spark, data_root, tmp_path):
    from gardien.operators import audit
    from gardien.sources.tables import read_snapshot, read_tables, write_snapshot

    db = read_tables(spark, str(data_root / "sf0.01"), ["logs_connexion"])
    write_snapshot(spark, db, str(tmp_path / "snap"))
    snap = read_snapshot(spark, str(tmp_path / "snap"), ["logs_connexion"])
    df = audit.failed_logins_per_day(snap)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(jour" in plan and "jour" in plan
    want = {r.jour: r.tentatives_echouees for r in audit.failed_logins_per_day(db).collect()}
    assert {r.jour: r.tentatives_echouees for r in df.collect()} == want
