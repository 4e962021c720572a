"""Approximate audit statistics: sketches that stay small whatever the size of the log.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use the
Greenwald-Khanna summary behind ``percentile_approx`` and heavy hitters use Spark's
frequent-items sketch followed by an exact recount of the few candidates it returns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.operators.audit import is_login

Tables = Mapping[str, DataFrame]

# Relative standard deviation of the distinct-count sketches: a 5% bound is five
# standard deviations away.
DISTINCT_RSD = 0.01
# Size of the per-account address sketch: 2^14 registers once full, a standard error of 0.8%.
ADDRESS_SKETCH_BITS = 14
# Below this share the frequent-items sketch would hold more than it saves.
MIN_SKETCH_SUPPORT = 1e-4
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_daily_active_users(db: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date, an estimate of the distinct accounts that logged in successfully."""
    logs = db["logs_connexion"].where(F.col("utilisateur_id").isNotNull() & is_login("message"))
    return logs.groupBy(F.to_date("date_heure").alias("jour")).agg(
        F.approx_count_distinct("utilisateur_id", rsd).alias("active_users"),
    )


def approx_distinct_ips_per_user(db: Tables) -> DataFrame:
    """Per account, an estimate of its distinct source addresses (0 when it has none).

    The sketch starts as a short list, so accounts with few addresses cost little and are exact.
    """
    logs = db["logs_connexion"].where(F.col("utilisateur_id").isNotNull())
    sketch = F.hll_sketch_agg("adresse_ip", ADDRESS_SKETCH_BITS)
    return logs.groupBy("utilisateur_id").agg(F.hll_sketch_estimate(sketch).alias("distinct_ips"))


def approx_login_count_quantiles(
    db: Tables, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quantiles of the number of distinct audit rows per account, from a mergeable summary."""
    logs = db["logs_connexion"].where(F.col("utilisateur_id").isNotNull())
    per_account = logs.groupBy("utilisateur_id").agg(F.count_distinct("id").alias("c"))
    qs = [float(q) for q in quantiles]
    summary = per_account.agg(F.percentile_approx("c", qs, accuracy).alias("values"))
    return summary.select(
        F.posexplode("values").alias("i", "value"),
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def approx_heavy_hitter_emails(db: Tables, share: float = 0.005) -> DataFrame:
    """Typed emails holding more than ``share`` of all audit rows, with their row counts.

    The frequent-items sketch returns a superset of the emails above the share, at
    most ``1 / share`` of them, so the candidate list has a proven size bound and is
    broadcast into an exact recount; the recount drops the false positives. For shares too
    small for a sketch all emails are counted.
    """
    logs = db["logs_connexion"].select("email_tentative")
    support = min(share * 0.8, 1.0)
    if support < MIN_SKETCH_SUPPORT:
        counts = logs.where(F.col("email_tentative").isNotNull()).groupBy("email_tentative").agg(F.count("*").alias("rows_estimate"))
        return counts.where(F.col("rows_estimate") > F.lit(share) * logs.select(F.count("*")).scalar())
    candidates = logs.stat.freqItems(["email_tentative"], support).first()[0]
    spark = logs.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], "email_tentative string")
    total = logs.select(F.count("*")).scalar()
    counts = logs.join(F.broadcast(cand), "email_tentative").groupBy("email_tentative").agg(
        F.count("*").alias("rows_estimate"),
    )
    return counts.where(F.col("rows_estimate") > F.lit(share) * total)
