"""Integrity checks: the constraints the schema declares, audited over whole tables.

Each check returns violations as (table, rule, key, rows). The same rules also flag
individual rows (:func:`row_violations`) so that a snapshot writer can quarantine them.
Keys, limits and references all come from :mod:`gardien.schemas`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.plan import written_keys
from gardien.functions.text import email_is_valid, trimmed_length
from gardien.schemas import CORE_TABLES, FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, UNIQUE_KEYS

Tables = Mapping[str, DataFrame]

def pk_text(table: str) -> Column:
    """The row's primary key as decimal text, parts joined by commas, a NULL part as ''."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PRIMARY_KEYS[table]]
    return parts[0] if len(parts) == 1 else F.concat_ws(",", *parts)


def _key_text(cols: Iterable[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _grouped(table: str, flagged: DataFrame) -> DataFrame:
    """Count exploded (rule, key) violations per key."""
    return flagged.groupBy("rule", "key").agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table"), "rule", "key", "rows",
    )


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table string, rule string, key string, rows bigint")


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return _empty(spark)
    return reduce(DataFrame.unionByName, frames)


def _row_rules(table: str) -> list[tuple[Column, Column, Column]]:
    """(failed?, rule, key) triples of the per-row rules of ``table``: not-null, length, email."""
    rules = []
    for col in NOT_NULL.get(table, ()):
        rules.append((F.col(col).isNull(), F.lit(f"not_null:{col}"), pk_text(table)))
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((F.coalesce(trimmed_length(col) > limit, F.lit(False)), F.lit(f"max_length:{col}"), pk_text(table)))
    if table == "utilisateurs":
        rules.append((F.coalesce(~email_is_valid("email"), F.lit(False)), F.lit("email_format"), F.col("email")))
    return rules


def _exploded(df: DataFrame, rules: list[tuple[Column, Column, Column]]) -> DataFrame:
    items = [F.when(cond, F.struct(rule.alias("rule"), key.alias("key"))) for cond, rule, key in rules]
    return df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")).select("v.rule", "v.key")


def _session(db: Tables) -> SparkSession:
    """The session of the tables; a written snapshot holds other entries besides them."""
    return next(df.sparkSession for df in db.values() if isinstance(df, DataFrame))


def check_email_format(db: Tables) -> DataFrame:
    """Distinct account emails that break the declared format, with how many accounts hold each."""
    users = db["utilisateurs"].where(F.col("email").isNotNull() & ~email_is_valid("email"))
    return users.groupBy(F.col("email").alias("key")).agg(F.count("*").alias("rows")).select(
        F.lit("utilisateurs").alias("table"), F.lit("email_format").alias("rule"), "key", "rows",
    )


def check_not_null(db: Tables) -> DataFrame:
    """Rows with a NULL in a required column, per (table, column, primary key)."""
    spark = _session(db)
    frames = []
    for table in CORE_TABLES:
        rules = [(F.col(c).isNull(), F.lit(f"not_null:{c}"), pk_text(table)) for c in NOT_NULL[table]]
        cond = reduce(lambda a, b: a | b, [r[0] for r in rules])
        frames.append(_grouped(table, _exploded(db[table].where(cond), rules)))
    return _union(frames, spark)


def check_max_length(db: Tables) -> DataFrame:
    """Text values over their declared length (trailing spaces forgiven), per primary key."""
    spark = _session(db)
    frames = []
    for table, limits in MAX_LENGTHS.items():
        rules = [
            (F.coalesce(trimmed_length(c) > n, F.lit(False)), F.lit(f"max_length:{c}"), pk_text(table))
            for c, n in limits.items()
        ]
        cond = reduce(lambda a, b: a | b, [r[0] for r in rules])
        frames.append(_grouped(table, _exploded(db[table].where(cond), rules)))
    return _union(frames, spark)


def _all_keys(table: str) -> list[tuple[str, ...]]:
    return [PRIMARY_KEYS[table], *UNIQUE_KEYS.get(table, ())]


def check_unique(db: Tables) -> DataFrame:
    """Values of primary and unique keys held by more than one row; NULL keys are skipped."""
    spark = _session(db)
    frames = []
    for table in CORE_TABLES:
        for key in _all_keys(table):
            cols = list(key)
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            held = db[table].where(present).groupBy(*cols).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
            frames.append(held.select(
                F.lit(table).alias("table"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                _key_text(cols).alias("key"), "rows",
            ))
    return _union(frames, spark)


def _orphan_flag(db: Tables, child: DataFrame, col: str, parent: str, parent_col: str) -> DataFrame:
    parents = db[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")


def check_foreign_keys(db: Tables) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    spark = _session(db)
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        orphans = _orphan_flag(db, db[child], col, parent, parent_col)
        frames.append(
            orphans.groupBy(pk_text(child).alias("key")).agg(F.count("*").alias("rows")).select(
                F.lit(child).alias("table"), F.lit(f"foreign_key:{col}").alias("rule"), "key", "rows",
            )
        )
    return _union(frames, spark)


def integrity_violations(db: Tables) -> DataFrame:
    """Every violation of every declared constraint across the seven tables.

    The per-row rules of a table (required columns, lengths, email format) are checked
    in one pass over it, so the audit log is read once for all of them; keys and
    references add one aggregation or anti-join each.
    """
    spark = _session(db)
    frames = []
    for table in CORE_TABLES:
        rules = _row_rules(table)
        cond = reduce(lambda a, b: a | b, [r[0] for r in rules])
        frames.append(_grouped(table, _exploded(db[table].where(cond), rules)))
    frames += [check_unique(db), check_foreign_keys(db)]
    return _union(frames, spark).dropDuplicates(["table", "rule", "key"])


def row_violations(db: Tables, table: str) -> DataFrame:
    """The rows of ``table`` with ``_rules``: the array of rule names each row breaks (maybe empty).

    Row rules are evaluated in place; unique keys and references need the whole table,
    so their violating key values are aggregated first and written. They are few as a rule,
    and then the rows are looked up in them without being moved.
    """
    df = db[table]
    flags: list[Column] = [F.when(cond, rule) for cond, rule, _ in _row_rules(table)]
    for i, key in enumerate(_all_keys(table)):
        cols = list(key)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = (
            df.where(present).groupBy(*cols).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
            .select(*cols, F.lit(True).alias(f"_dup{i}"))
        )
        df = df.join(written_keys(dup), cols, "left")
        flags.append(F.when(F.col(f"_dup{i}").isNotNull(), F.lit("unique:" + ",".join(cols))))
    for j, (child, col, parent, parent_col) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        orphans = _orphan_flag(db, db[table].select(col).distinct(), col, parent, parent_col).withColumn(f"_orphan{j}", F.lit(True))
        df = df.join(written_keys(orphans), col, "left")
        flags.append(F.when(F.col(f"_orphan{j}").isNotNull(), F.lit(f"foreign_key:{col}")))
    rules = F.filter(F.array(*flags), lambda x: x.isNotNull())
    base_cols = db[table].columns
    return df.select(*base_cols, rules.alias("_rules"))


# Expected results as DuckDB SQL over views named like the tables, built from the same declarations.
def _sql_pk(table: str) -> str:
    parts = [f"coalesce(CAST({c} AS VARCHAR), '')" for c in PRIMARY_KEYS[table]]
    return parts[0] if len(parts) == 1 else " || ',' || ".join(parts)


CHECK_EMAIL_FORMAT_SQL = """
SELECT 'utilisateurs' AS "table", 'email_format' AS rule, email AS "key", count(*) AS "rows"
FROM utilisateurs
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')
GROUP BY email
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", 'not_null:{c}' AS rule, {_sql_pk(t)} AS \"key\", count(*) AS \"rows\" "
    f"FROM {t} WHERE {c} IS NULL GROUP BY 3"
    for t in CORE_TABLES for c in NOT_NULL[t]
)

CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", 'max_length:{c}' AS rule, {_sql_pk(t)} AS \"key\", count(*) AS \"rows\" "
    f"FROM {t} WHERE length(rtrim({c}, ' ')) > {n} GROUP BY 3"
    for t, limits in MAX_LENGTHS.items() for c, n in limits.items()
)

_SQL_COMMA = " || ',' || "

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", 'unique:{','.join(k)}' AS rule, "
    f"{_SQL_COMMA.join(f'CAST({c} AS VARCHAR)' for c in k)} AS \"key\", count(*) AS \"rows\" "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t in CORE_TABLES for k in [PRIMARY_KEYS[t], *UNIQUE_KEYS.get(t, ())]
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS \"table\", 'foreign_key:{col}' AS rule, {_sql_pk(child)} AS \"key\", count(*) AS \"rows\" "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY 3"
    for child, col, parent, pcol in FOREIGN_KEYS
)

INTEGRITY_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (CHECK_EMAIL_FORMAT_SQL, CHECK_NOT_NULL_SQL, CHECK_MAX_LENGTH_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL)
)
