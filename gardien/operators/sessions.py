"""Session tokens: validity at an instant, the accounts they authenticate, expiry and overlap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gardien.functions.plan import active
from gardien.functions.time import ts_literal

Tables = Mapping[str, DataFrame]


def active_accounts(db: Tables) -> DataFrame:
    """Existing accounts whose ``actif`` is true, with their profile columns."""
    return db["utilisateurs"].where(F.col("id").isNotNull() & active("actif"))


def valid_sessions(db: Tables, as_of=None) -> DataFrame:
    """Sessions that authenticate at ``as_of``: open, expiring strictly later, account active.

    Creation time is not tested. Columns: id, utilisateur_id, token.
    """
    live = db["sessions"].where(
        (F.col("actif") == F.lit(True))
        & (F.col("date_expiration") > ts_literal(as_of))
        & F.col("token").isNotNull()
    ).select("id", "utilisateur_id", "token")
    users = active_accounts(db).select(F.col("id").alias("utilisateur_id"))
    return live.join(users, "utilisateur_id", "left_semi")


def session_of_token(db: Tables, as_of=None) -> DataFrame:
    """For each token with a valid session, the account of its smallest valid session id."""
    return valid_sessions(db, as_of).groupBy("token").agg(
        F.min_by("utilisateur_id", "id").alias("utilisateur_id"),
        F.min("id").alias("session_id"),
    )


def token_validity(db: Tables, tokens: DataFrame, as_of=None) -> DataFrame:
    """Per distinct non-NULL presented token: whether a valid session holds it (never NULL).

    Tokens compare exactly: no ``Bearer`` stripping, trimming or case folding.
    """
    presented = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    valid = valid_sessions(db, as_of).select("token").distinct().withColumn("_valid", F.lit(True))
    return presented.join(valid, "token", "left").select(
        "token", F.coalesce(F.col("_valid"), F.lit(False)).alias("valid"),
    )


def resolve_sessions(db: Tables, tokens: DataFrame, as_of=None) -> DataFrame:
    """Each valid presented token with every distinct account a valid session of it reaches."""
    presented = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    pairs = (
        valid_sessions(db, as_of).select("token", "utilisateur_id").distinct()
        .join(presented, "token", "left_semi")
    )
    users = active_accounts(db).select(
        F.col("id").alias("utilisateur_id"), "email", "nom", "prenom", "actif",
    )
    return pairs.join(users, "utilisateur_id").select(
        "token", "utilisateur_id", "email", "nom", "prenom", "actif",
    )


def expire_sessions(db: Tables, as_of=None) -> DataFrame:
    """Close sessions expired at ``as_of`` (or with no expiry) and flag the ones closed now."""
    s = db["sessions"]
    expired = F.col("date_expiration").isNull() | (F.col("date_expiration") <= ts_literal(as_of))
    new_actif = F.when(expired, F.lit(False)).otherwise(F.col("actif"))
    closed = F.coalesce(F.col("actif") == F.lit(True), F.lit(False)) & expired
    return s.select(
        "id", "utilisateur_id", "token", "date_creation", "date_expiration",
        new_actif.alias("actif"), closed.alias("closed"),
    )


def inactive_users_with_live_sessions(db: Tables, as_of=None) -> DataFrame:
    """Open, unexpired sessions of existing accounts whose ``actif`` is false or NULL."""
    live = db["sessions"].where(
        (F.col("actif") == F.lit(True)) & (F.col("date_expiration") > ts_literal(as_of))
    ).select("id", "utilisateur_id", "date_expiration")
    disabled = db["utilisateurs"].where(F.col("id").isNotNull() & ~active("actif")).select(
        F.col("id").alias("utilisateur_id"), "email",
    )
    return live.join(disabled, "utilisateur_id").select("id", "utilisateur_id", "email", "date_expiration")


def concurrent_sessions_peak(db: Tables) -> DataFrame:
    """Per account, the most sessions open at one instant and the earliest instant it is reached.

    A session is open over [date_creation, date_expiration). The sweep line runs as a
    running sum of +1/-1 events. To keep a busy account (a monitoring probe may own a
    tenth of all sessions) from landing in one task, events are split into hourly
    buckets: each bucket computes its own running sum, and the per-account prefix of
    the bucket totals, a short series per account, is added back.
    """
    s = db["sessions"].where(
        F.col("utilisateur_id").isNotNull()
        & F.col("date_creation").isNotNull()
        & F.col("date_expiration").isNotNull()
        & (F.col("date_expiration") > F.col("date_creation"))
    )
    events = s.select(
        "utilisateur_id",
        F.explode(F.array(
            F.struct(F.col("date_creation").alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col("date_expiration").alias("t"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select("utilisateur_id", "e.t", "e.delta").withColumn("bucket", F.date_trunc("hour", F.col("t")))

    totals = events.groupBy("utilisateur_id", "bucket").agg(F.sum("delta").alias("bucket_total"))
    before = Window.partitionBy("utilisateur_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "utilisateur_id", "bucket", F.coalesce(F.sum("bucket_total").over(before), F.lit(0)).alias("offset"),
    )

    # Ends sort before starts at the same instant, so touching sessions never overlap.
    inside = Window.partitionBy("utilisateur_id", "bucket").orderBy("t", "delta").rowsBetween(
        Window.unboundedPreceding, Window.currentRow,
    )
    levels = (
        events.withColumn("running", F.sum("delta").over(inside))
        .join(offsets, ["utilisateur_id", "bucket"])
        .select("utilisateur_id", "t", (F.col("running") + F.col("offset")).alias("level"))
    )
    return levels.groupBy("utilisateur_id").agg(
        F.max("level").cast("bigint").alias("peak"),
        F.min_by("t", F.struct(-F.col("level"), F.col("t"))).alias("peak_at"),
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
_VALID_SQL = """
  SELECT s.id, s.utilisateur_id, s.token FROM sessions s JOIN utilisateurs u ON u.id = s.utilisateur_id
  WHERE s.actif = true AND s.date_expiration > TIMESTAMP '2024-03-28 12:00:00' AND coalesce(u.actif, false)
"""

TOKEN_VALIDITY_SQL = f"""
WITH v AS ({_VALID_SQL})
SELECT t.token, EXISTS (SELECT 1 FROM v WHERE v.token = t.token) AS valid
FROM (SELECT DISTINCT "authorization" AS token FROM api_requests WHERE "authorization" IS NOT NULL) t
"""

RESOLVE_SESSIONS_SQL = f"""
WITH v AS ({_VALID_SQL}),
p AS (SELECT DISTINCT v.token, v.utilisateur_id FROM v
      WHERE v.token IN (SELECT "authorization" FROM api_requests WHERE "authorization" IS NOT NULL))
SELECT p.token, p.utilisateur_id, u.email, u.nom, u.prenom, u.actif FROM p JOIN utilisateurs u ON u.id = p.utilisateur_id
"""

EXPIRE_SESSIONS_SQL = """
SELECT id, utilisateur_id, token, date_creation, date_expiration,
  CASE WHEN date_expiration IS NULL OR date_expiration <= TIMESTAMP '2024-03-28 12:00:00' THEN false ELSE actif END AS actif,
  (coalesce(actif = true, false) AND (date_expiration IS NULL OR date_expiration <= TIMESTAMP '2024-03-28 12:00:00')) AS closed
FROM sessions
"""

INACTIVE_USERS_WITH_LIVE_SESSIONS_SQL = """
SELECT s.id, s.utilisateur_id, u.email, s.date_expiration
FROM sessions s JOIN utilisateurs u ON u.id = s.utilisateur_id
WHERE s.actif = true AND s.date_expiration > TIMESTAMP '2024-03-28 12:00:00' AND NOT coalesce(u.actif, false)
"""

CONCURRENT_SESSIONS_PEAK_SQL = """
WITH e AS (
  SELECT utilisateur_id, date_creation AS t, 1 AS delta FROM sessions
  WHERE utilisateur_id IS NOT NULL AND date_creation IS NOT NULL AND date_expiration > date_creation
  UNION ALL
  SELECT utilisateur_id, date_expiration AS t, -1 AS delta FROM sessions
  WHERE utilisateur_id IS NOT NULL AND date_creation IS NOT NULL AND date_expiration > date_creation
),
l AS (
  SELECT utilisateur_id, t, sum(delta) OVER (PARTITION BY utilisateur_id ORDER BY t, delta
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM e
)
SELECT utilisateur_id, CAST(max(level) AS BIGINT) AS peak, arg_min(t, (-level, t)) AS peak_at FROM l GROUP BY utilisateur_id
"""


def stale_token_presentations(db: Tables, presented: DataFrame) -> DataFrame:
    """Requests presenting a token after all its sessions had ended.

    A token that keeps coming back after logout or expiry points at a copied or stolen
    token. ``presented`` holds (seq, kind, token, received_at). A session ends when it
    expires or at the first logout request with its token, whichever comes first; that
    request itself is not stale, nor is any that arrived before the session began.
    Returns, per account and arrival date: presentations, distinct tokens and the first
    and last arrival. A token held by sessions of several accounts counts for the
    smallest account id.
    """
    sessions = db["sessions"].where(F.col("token").isNotNull() & F.col("utilisateur_id").isNotNull()).select(
        F.col("id").alias("_session"), "token", "utilisateur_id", "date_creation",
        F.coalesce("date_expiration", "date_creation").alias("_expiry"),
    )
    logouts = presented.where(F.col("kind") == "logout").select("token", F.col("received_at").alias("_logout"))
    ends = sessions.join(logouts, "token").where(F.col("_logout") >= F.col("date_creation")).groupBy("token", "_session").agg(
        F.min("_logout").alias("_logout"),
    )
    sessions = sessions.join(ends, ["token", "_session"], "left")
    open_then = (F.col("received_at") < F.col("_expiry")) & (
        F.col("_logout").isNull() | (F.col("received_at") <= F.col("_logout"))
    )
    reqs = presented.select("seq", "token", "received_at")
    stale = reqs.join(sessions, "token").where(F.col("received_at") >= F.col("date_creation")).groupBy(
        "token", "seq", "received_at",
    ).agg(F.min("utilisateur_id").alias("utilisateur_id"), F.max(open_then).alias("_open")).where(~F.col("_open"))
    return stale.groupBy("utilisateur_id", F.to_date("received_at").alias("jour")).agg(
        F.count("*").alias("presentations"),
        F.count_distinct("token").alias("distinct_tokens"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


STALE_TOKEN_PRESENTATIONS_SQL = """
WITH o AS (SELECT "authorization" AS token, received_at FROM api_requests
           WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/auth/logout'),
s AS (
  SELECT token, utilisateur_id, date_creation, coalesce(date_expiration, date_creation) AS expiry,
    (SELECT min(o.received_at) FROM o WHERE o.token = sessions.token AND o.received_at >= date_creation) AS logout
  FROM sessions WHERE utilisateur_id IS NOT NULL
),
x AS (
  SELECT r.seq, r."authorization" AS token, r.received_at, min(s.utilisateur_id) AS uid
  FROM api_requests r JOIN s ON s.token = r."authorization" AND r.received_at >= s.date_creation
  GROUP BY ALL
  HAVING NOT bool_or(r.received_at < s.expiry AND r.received_at <= coalesce(s.logout, r.received_at))
)
SELECT uid AS utilisateur_id, CAST(received_at AS DATE) AS jour, count(*) AS presentations,
  count(DISTINCT token) AS distinct_tokens, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM x GROUP BY 1, 2
"""
