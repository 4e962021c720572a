"""Validated snapshots: read the seven tables, drop copies, quarantine violations, write the rest."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.plan import distinct_rows, materialize, written_keys
from gardien.operators.constraints import row_violations
from gardien.schemas import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from gardien.sources.tables import AUDIT_DAY, write_snapshot

Tables = Mapping[str, DataFrame]

QUARANTINE = "_quarantine"


def _with_parents_rules(rows: DataFrame, table: str, flagged: Mapping[str, DataFrame]) -> DataFrame:
    """Add a rule to the rows whose parent row is itself quarantined, so that the snapshot stays closed."""
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child == table:
            bad = flagged[parent].where(F.size("_rules") > 0).select(F.col(parent_col).alias(col), F.lit(True).alias("_bad_parent")).distinct()
            rows = rows.join(written_keys(bad), col, "left").withColumn(
                "_rules", F.when(F.col("_bad_parent"), F.array_union("_rules", F.array(F.lit(f"foreign_key:{col}"))))
                .otherwise(F.col("_rules")),
            ).drop("_bad_parent")
    return rows


def ingest_identity_snapshot(
    spark: SparkSession, db: Tables, out_path: str,
    inherited: Mapping[str, Iterable[str]] | None = None, high_water: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write a clean snapshot of the seven tables to ``out_path`` plus a quarantine of bad rows.

    Exact copies are dropped first. A row is quarantined when any integrity check would
    report it for its table, judged on the de-duplicated input, or when its parent row is
    quarantined. Each table is judged once and written with its rules to the shared
    scratch folder; snapshot, quarantine and counts are read from there. ``inherited``
    and ``high_water`` go into the snapshot as in :func:`write_snapshot`. Returns one row
    per table: (table, rows_read, rows_written, rows_quarantined).
    """
    deduped = {t: distinct_rows(db[t].select(*[c for c in db[t].columns if c != AUDIT_DAY]), PRIMARY_KEYS[t]) for t in CORE_TABLES}
    children = {child for child, *_ in FOREIGN_KEYS}
    flagged: dict[str, DataFrame] = {}
    # Parents first: no table is both a parent and a child.
    for t in sorted(CORE_TABLES, key=lambda name: name in children):
        judged = _with_parents_rules(row_violations(deduped, t), t, flagged)
        flagged[t] = materialize(judged.select(*deduped[t].columns, "_rules"))

    bad = [
        df.where(F.size("_rules") > 0).select(
            F.lit(t).alias("table"), F.col("_rules").alias("rules"),
            F.to_json(F.struct(*deduped[t].columns)).alias("row"),
        )
        for t, df in flagged.items()
    ]
    quarantine = bad[0]
    for part in bad[1:]:
        quarantine = quarantine.unionByName(part)
    quarantine.write.mode("errorifexists").partitionBy("table").parquet(f"{out_path.rstrip('/')}/{QUARANTINE}")
    clean = {t: df.where(F.size("_rules") == 0).drop("_rules") for t, df in flagged.items()}
    write_snapshot(spark, clean, out_path, inherited=inherited, high_water=high_water)

    rows = []
    for t in CORE_TABLES:
        kept, dropped = flagged[t].select(
            F.count_if(F.size("_rules") == 0), F.count_if(F.size("_rules") > 0),
        ).first()
        rows.append((t, db[t].count(), kept, dropped))
    return spark.createDataFrame(rows, "table string, rows_read bigint, rows_written bigint, rows_quarantined bigint")
