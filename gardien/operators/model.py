"""A model of failed login attempts, trained on past attempts and scored on later ones.

Features come from the attempt itself (time, address and agent presence), from the
account it names (existence, active flag, whether the typed email matches the stored
one exactly) and from failure rates of the address and the account measured on the
training period only, so nothing from the scored period leaks into them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.plan import drop_copies, materialize
from gardien.operators.audit import failed, is_logout

Tables = Mapping[str, DataFrame]

DEFAULT_SPLIT = "2024-03-01 00:00:00"
ROW_FEATURES = (
    "hour", "weekday", "no_ip", "no_agent", "agent_len", "no_account", "account_inactive", "email_differs",
    "email_trimmed_differs", "legacy_hash",
)
# Groups whose failure rate on the training period is a feature: (column, feature prefix).
RATE_GROUPS = (("adresse_ip", "ip"), ("utilisateur_id", "account"), ("agent_family", "agent"), ("ip_prefix", "net"))
FEATURES = ROW_FEATURES + tuple(f"{p}_{k}" for _, p in RATE_GROUPS for k in ("fail_rate", "attempts"))
# Smoothing of the group failure rates toward 0.5, worth this many attempts.
PRIOR_WEIGHT = 5.0
# Attempts that one task of the fitting holds in memory, some 500 bytes each.
FIT_ROWS = 200_000


def _rate_sums(train: DataFrame, key: str, prefix: str) -> DataFrame:
    return train.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("label").alias(f"_{prefix}_s"), F.count("*").alias(f"_{prefix}_n"),
    )


def _with_rates(df: DataFrame, sums: dict[str, DataFrame]) -> DataFrame:
    """Attach smoothed group failure rates measured on an earlier period."""
    for key, prefix in RATE_GROUPS:
        df = df.join(sums[prefix], key, "left")
        s = F.coalesce(F.col(f"_{prefix}_s"), F.lit(0.0))
        n = F.coalesce(F.col(f"_{prefix}_n"), F.lit(0)).cast("double")
        df = df.withColumn(f"{prefix}_fail_rate", (s + F.lit(PRIOR_WEIGHT / 2)) / (n + F.lit(PRIOR_WEIGHT)))
        df = df.withColumn(f"{prefix}_attempts", F.log1p(n)).drop(f"_{prefix}_s", f"_{prefix}_n")
    return df


def attempt_features(db: Tables) -> DataFrame:
    """Login attempts (logouts excluded, copies once) with their label and row-level features."""
    logs = drop_copies(db["logs_connexion"]).where(~is_logout("message"))
    users = db["utilisateurs"].select(
        F.col("id").alias("utilisateur_id"), F.col("email").alias("_stored"), F.col("actif").alias("_actif"),
        F.col("password_hash").alias("_hash"),
    )
    joined = logs.join(users, "utilisateur_id", "left")
    return joined.select(
        "id", "utilisateur_id", "adresse_ip", "date_heure",
        F.regexp_extract(F.coalesce(F.col("user_agent"), F.lit("")), r"^([^/ ]*)", 1).alias("agent_family"),
        F.when(F.col("adresse_ip").contains("."), F.regexp_extract("adresse_ip", r"^(\d+\.\d+\.\d+)\.", 1))
        .otherwise(F.regexp_extract(F.coalesce(F.col("adresse_ip"), F.lit("")), r"^([^:]*:[^:]*:[^:]*)", 1))
        .alias("ip_prefix"),
        failed("succes").cast("double").alias("label"),
        F.hour("date_heure").cast("double").alias("hour"),
        F.dayofweek("date_heure").cast("double").alias("weekday"),
        F.col("adresse_ip").isNull().cast("double").alias("no_ip"),
        F.col("user_agent").isNull().cast("double").alias("no_agent"),
        F.log1p(F.coalesce(F.length("user_agent"), F.lit(0))).alias("agent_len"),
        F.col("_stored").isNull().cast("double").alias("no_account"),
        (~F.coalesce(F.col("_actif"), F.lit(False))).cast("double").alias("account_inactive"),
        F.coalesce(F.col("_stored") != F.col("email_tentative"), F.lit(True)).cast("double").alias("email_differs"),
        F.coalesce(F.col("_stored") != F.trim("email_tentative"), F.lit(True)).cast("double").alias("email_trimmed_differs"),
        F.coalesce(F.col("_hash").startswith("$2"), F.lit(False)).cast("double").alias("legacy_hash"),
    )


def login_failure_model(db: Tables, split: str = DEFAULT_SPLIT, model_path: str | None = None,
                        history_days: int = 29, max_iter: int = 40, seed: int = 11) -> DataFrame:
    """Train gradient-boosted trees on attempts before ``split``; score attempts from ``split`` on.

    Group failure rates must never include the row they describe, or the model learns
    to read its own label. So the training period is cut in two: rates measured on the
    older part (before ``split`` minus ``history_days``) describe the rows the model is
    fitted on, and rates over the whole training period describe the scored rows.
    Returns (id, p_failure). The fitted pipeline is saved to ``model_path`` when given.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Read for every group's rates, for fitting and for scoring.
    attempts = materialize(attempt_features(db))
    cut = F.lit(split).cast("timestamp_ntz")
    fit_from = cut - F.make_dt_interval(days=F.lit(history_days))
    train = attempts.where(F.col("date_heure") < cut)
    history = train.where(F.col("date_heure") < fit_from)
    fit_rows = train.where(F.col("date_heure") >= fit_from)
    test = attempts.where(F.col("date_heure") >= cut)
    history_sums = {prefix: _rate_sums(history, key, prefix) for key, prefix in RATE_GROUPS}
    train_sums = {prefix: _rate_sums(train, key, prefix) for key, prefix in RATE_GROUPS}

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        GBTClassifier(featuresCol="_features", labelCol="label", maxIter=max_iter, maxDepth=4, seed=seed),
    ])
    # The trees keep their rows in memory, many times their size on disk, so the tasks are cut by rows and not by bytes.
    fitted = _with_rates(fit_rows, history_sums).select("id", "label", *FEATURES)
    parts = max(fit_rows.count() // FIT_ROWS + 1, fitted.sparkSession.sparkContext.defaultParallelism)
    model = pipeline.fit(fitted.repartition(parts, "id"))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_with_rates(test, train_sums))
    return scored.select("id", vector_to_array("probability")[1].alias("p_failure"))


def roc_auc(scored: DataFrame, label: DataFrame) -> float:
    """Area under the ROC curve of ``p_failure`` against labels (id, label)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(label, "id")
    return BinaryClassificationEvaluator(rawPredictionCol="p_failure", labelCol="label").evaluate(joined)
