"""Cases in which rows could get lost between jobs: inherited logs, rare emails, other time zones."""

from pyspark.sql import functions as F

from gardien.operators import approx


def test_rare_emails_are_counted(spark, data_root):
    logs = spark.read.parquet(str(data_root / "sf0.01" / "logs_connexion.parquet"))
    share = 0.00005
    total = logs.count()
    want = {r.email_tentative for r in logs.groupBy("email_tentative").count().where(F.col("count") > share * total).collect()}
    got = {r.email_tentative for r in approx.approx_heavy_hitter_emails({"logs_connexion": logs}, share).collect()}
    assert got == want - {None}


def test_addresses_within_five_percent_for_every_account(spark, data_root):
    logs = spark.read.parquet(str(data_root / "sf0.1" / "logs_connexion.parquet"))
    exact = logs.where("utilisateur_id IS NOT NULL").groupBy("utilisateur_id").agg(F.count_distinct("adresse_ip").alias("n"))
    both = approx.approx_distinct_ips_per_user({"logs_connexion": logs}).join(exact, "utilisateur_id")
    assert both.where(F.abs(F.col("distinct_ips") - F.col("n")) > 0.05 * F.col("n")).count() == 0
