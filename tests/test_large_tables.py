"""Steps that keep large tables in place: rows move only where they must, and tasks stay small."""

import datetime as dt

from pyspark.ml import Pipeline

from gardien.functions.plan import distinct_rows
from gardien.operators import model
from gardien.operators.constraints import row_violations
from gardien.plans import jobs
from gardien.sources.requests import parse_api_requests
from tests.fixtures import T0, requests, small_db, table


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_with_repeated_keys_are_compared(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d"), (None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string")
    kept = distinct_rows(df, ["id"])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows), key=str)
    assert "rightHint=(strategy=broadcast)" in optimized(kept)


def test_rows_are_judged_where_they_are(spark):
    judged = row_violations(small_db(spark), "utilisateur_roles")
    rules = {(r.utilisateur_id, r.role_id): r._rules for r in judged.collect()}
    assert rules[9, 3] == ["foreign_key:utilisateur_id"] and rules[5, 7] == ["foreign_key:role_id"] and rules[1, 1] == []
    joins = [line for line in optimized(judged).splitlines() if "Join " in line]
    assert len(joins) == 3 and all("rightHint=(strategy=broadcast)" in line for line in joins)


def test_fitting_tasks_are_cut_by_rows(spark, monkeypatch):
    """The login attempts are made up for the test."""
    start = dt.datetime(2024, 2, 10)
    logs = [(i, 1 + i % 5, "a@x.fr", start + dt.timedelta(hours=i % 700), None, None, i % 3 > 0, "m") for i in range(3000)]
    db = {**small_db(spark), "logs_connexion": table(spark, "logs_connexion", logs)}
    sizes, fit = [], Pipeline.fit

    def watched(self, df):
        sizes.extend(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())
        return fit(self, df)

    monkeypatch.setattr(Pipeline, "fit", watched)
    monkeypatch.setattr(model, "FIT_ROWS", 100, raising=False)
    model.login_failure_model(db, max_iter=1)
    assert sum(sizes) > 1000 and max(sizes) < 200


def test_requests_keep_their_time_without_a_join(spark):
    dated = jobs._dated_commands(requests(spark, [(1, "GET", "/api/users/2", "tok-a", None)]))
    assert [(r.kind, r.received_at) for r in dated.collect()] == [("get", T0)]
    assert "Join" not in optimized(dated)
