"""Fraud review over the audit log: shared-address clusters, habit clusters and takeover scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.graph import connected_components
from gardien.functions.plan import drop_copies, materialize
from gardien.functions.time import ts_literal
from gardien.operators.audit import failed, is_login, is_logout

Tables = Mapping[str, DataFrame]


def shared_ip_account_clusters(db: Tables, max_accounts: int = 50) -> DataFrame:
    """Accounts linked by successful logins from a common address, as connected clusters.

    Addresses reached by more than ``max_accounts`` accounts (carrier gateways, office
    proxies) are ignored. Each kept address links its accounts as a star around its
    smallest account, never as all pairs.
    """
    pairs = (
        db["logs_connexion"]
        .where(F.col("utilisateur_id").isNotNull() & F.col("adresse_ip").isNotNull() & is_login("message"))
        .select("adresse_ip", "utilisateur_id").distinct()
    )
    per_ip = pairs.groupBy("adresse_ip").agg(F.count("*").alias("n"), F.min("utilisateur_id").alias("hub"))
    kept = per_ip.where((F.col("n") >= 2) & (F.col("n") <= max_accounts)).select("adresse_ip", "hub")
    edges = pairs.join(kept, "adresse_ip").where(F.col("utilisateur_id") != F.col("hub")).select(
        F.col("utilisateur_id").alias("u"), F.col("hub").alias("v"),
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("utilisateur_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


# Precision of the counts of addresses and agents, about 1.6 %.
SKETCH_BITS = 12


def login_habit_features(db: Tables) -> DataFrame:
    """Per account: share of activity by time of day, address and agent variety, failure rate."""
    logs = drop_copies(
        db["logs_connexion"].where(F.col("utilisateur_id").isNotNull())
        .select("id", "utilisateur_id", "date_heure", "adresse_ip", "user_agent", "succes", "message")
    )
    hour = F.hour("date_heure")
    n = F.count("*")
    feats = logs.groupBy("utilisateur_id").agg(
        n.alias("events"),
        (F.count(F.when(hour < 6, 1)) / n).alias("night_share"),
        (F.count(F.when((hour >= 6) & (hour < 12), 1)) / n).alias("morning_share"),
        (F.count(F.when((hour >= 12) & (hour < 18), 1)) / n).alias("afternoon_share"),
        (F.count(F.when(hour >= 18, 1)) / n).alias("evening_share"),
        # These sketches stay small for the many accounts with few addresses.
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("adresse_ip", SKETCH_BITS)), F.lit(0)).alias("distinct_ips"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_agent", SKETCH_BITS)), F.lit(0)).alias("distinct_agents"),
        (F.count(F.when(failed("succes"), 1)) / n).alias("failure_rate"),
        (F.count(F.when(F.col("adresse_ip").isNull(), 1)) / n).alias("no_ip_share"),
    )
    return feats.withColumns({
        "log_events": F.log1p("events"),
        "log_ips": F.log1p("distinct_ips"),
        "log_agents": F.log1p("distinct_agents"),
    })


HABIT_FEATURES = (
    "log_events", "night_share", "morning_share", "afternoon_share", "evening_share",
    "log_ips", "log_agents", "failure_rate", "no_ip_share",
)


def login_behaviour_clusters(db: Tables, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster accounts by login habits with k-means on standardized per-account features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Every iteration reads the features again.
    feats = materialize(login_habit_features(db))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(HABIT_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "utilisateur_id", F.col("cluster").cast("int").alias("cluster"),
        "events", "night_share", "morning_share", "afternoon_share", "evening_share",
        "distinct_ips", "distinct_agents", "failure_rate",
    )


def account_takeover_scores(db: Tables, as_of=None, burst: int = 3) -> DataFrame:
    """Score every account for signs of takeover, in [0, 1].

    Signals: successful logins from an address the account had never succeeded from,
    especially with ``burst`` or more failures in the hour before; hours with such
    failure bursts; and live sessions of an account that is disabled. Audit rows after
    ``as_of`` do not count. Failures are first counted per account and second, so a busy
    account contributes at most 3,600 rows an hour to the join.
    """
    logs = drop_copies(
        db["logs_connexion"].where(F.col("utilisateur_id").isNotNull() & (F.col("date_heure") <= ts_literal(as_of)))
        .select("id", "utilisateur_id", "date_heure", "adresse_ip", "succes", "message")
    )
    hourly = logs.where(failed("succes")).groupBy(
        "utilisateur_id", F.date_trunc("hour", "date_heure").alias("hour"),
    ).agg(F.count("*").alias("fails"))
    bursts = hourly.where(F.col("fails") >= burst)
    first_success = logs.where(is_login("message") & F.col("adresse_ip").isNotNull()).groupBy(
        "utilisateur_id", "adresse_ip",
    ).agg(F.min("date_heure").alias("t"))
    probes = first_success.select(
        "utilisateur_id", "adresse_ip", "t",
        F.explode(F.array(F.date_trunc("hour", "t"), F.date_trunc("hour", "t") - F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    failures = logs.where(failed("succes")).groupBy(
        "utilisateur_id", F.date_trunc("second", "date_heure").alias("second"),
    ).agg(F.count("*").alias("fails")).withColumn("hour", F.date_trunc("hour", "second"))
    after_burst = (
        probes.join(failures, ["utilisateur_id", "hour"])
        .where((F.col("second") < F.date_trunc("second", "t")) & (F.col("second") >= F.col("t") - F.expr("INTERVAL 1 HOUR")))
        .groupBy("utilisateur_id", "adresse_ip").agg(F.sum("fails").alias("fails")).where(F.col("fails") >= burst)
    )
    new_ips = first_success.groupBy("utilisateur_id").agg(F.count("*").alias("new_ips"))
    risky = after_burst.groupBy("utilisateur_id").agg(F.count("*").alias("new_ip_after_burst"))
    burst_hours = bursts.groupBy("utilisateur_id").agg(F.count("*").alias("failure_bursts"))
    totals = logs.groupBy("utilisateur_id").agg(
        F.count(F.when(failed("succes"), 1)).alias("failures"),
        F.count(F.when(~is_logout("message"), 1)).alias("attempts"),
    )
    live = db["sessions"].where(
        (F.col("actif") == F.lit(True)) & (F.col("date_expiration") > ts_literal(as_of))
    ).groupBy("utilisateur_id").agg(F.count("*").alias("live_sessions"))
    users = db["utilisateurs"].select(F.col("id").alias("utilisateur_id"), "email", "actif")
    out = (
        users.join(totals, "utilisateur_id", "left").join(new_ips, "utilisateur_id", "left")
        .join(risky, "utilisateur_id", "left").join(burst_hours, "utilisateur_id", "left")
        .join(live, "utilisateur_id", "left")
        .na.fill(0, ["failures", "attempts", "new_ips", "new_ip_after_burst", "failure_bursts", "live_sessions"])
    )
    disabled_live = F.when(~F.coalesce(F.col("actif"), F.lit(False)) & (F.col("live_sessions") > 0), 1.0).otherwise(0.0)
    fail_rate = F.when(F.col("attempts") > 0, F.col("failures") / F.col("attempts")).otherwise(0.0)
    risk = (
        1.5 * F.col("new_ip_after_burst")
        + 0.3 * F.log1p("failure_bursts")
        + 0.5 * fail_rate
        + 0.1 * F.log1p(F.greatest(F.col("new_ips") - 1, F.lit(0)))
        + 1.0 * disabled_live
    )
    return out.select(
        "utilisateur_id", "email", "attempts", "failures", "failure_bursts", "new_ips", "new_ip_after_burst",
        "live_sessions", (1 - F.exp(-risk)).alias("score"),
    )
