"""Full answers to the read requests of the API log, each decided by the access rules first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.functions.ids import global_positions
from gardien.operators import rbac
from gardien.operators.access import AUTHORIZE_REQUESTS_SQL, authorize_requests
from gardien.operators.accounts import PAGE_SUMMARY_SQL, USER_DETAILS_SQL, page_summary, user_details
from gardien.operators.audit import LOGIN_HISTORY_SQL, login_history
from gardien.schemas import DEFAULT_HISTORY, SCHEMAS
from gardien.sources.requests import PARSED_REQUESTS_SQL, commands_of_kind

Tables = Mapping[str, DataFrame]

# Positions of a page that are expanded at once, so that a page of any size stays out of memory.
_PAGE_BLOCK = 10_000


def _decided(db: Tables, commands: DataFrame, kind: str, as_of=None) -> DataFrame:
    return authorize_requests(db, commands_of_kind(commands, kind), as_of).select("seq", "decision", "utilisateur_id")


def answer_profile_requests(db: Tables, commands: DataFrame, as_of=None) -> DataFrame:
    """Each own-profile request with its decision and, if allowed, the caller's profile and roles."""
    asked = _decided(db, commands, "profile", as_of).select(
        "seq", "decision", F.when(F.col("decision") == "allowed", F.col("utilisateur_id")).alias("id"),
    )
    return asked.join(rbac.user_profiles(db, asked.select("id")), "id", "left").select(
        "seq", "decision", *rbac.PROFILE_COLUMNS, "roles",
    )


def answer_get_requests(db: Tables, commands: DataFrame, as_of=None) -> DataFrame:
    """Each get-user request with its decision and, if allowed, the asked account's details and roles.

    ``found`` is false for a target that is no number or names no account. A refused caller learns nothing.
    """
    asked = commands_of_kind(commands, "get")
    decided = _decided(db, commands, "get", as_of).select("seq", "decision", (F.col("decision") == "allowed").alias("_allowed"))
    details = user_details(db, asked.join(decided.where("_allowed"), "seq", "left_semi"))
    answer = [name for name in details.columns if name not in ("seq", "target_id")]
    return asked.select("seq", "target_id").join(decided, "seq").join(details.select("seq", *answer), "seq", "left").select(
        "seq", "decision", "target_id", *answer,
    )


def answer_permission_requests(db: Tables, commands: DataFrame, as_of=None) -> DataFrame:
    """Each permissions request with its decision and, if allowed, the target's sorted permissions.

    A target without permissions, or one that does not exist, gets an empty array.
    """
    targets = commands_of_kind(commands, "permissions").select("seq", "target_id")
    asked = _decided(db, commands, "permissions", as_of).select("seq", "decision").join(targets, "seq")
    held = rbac.permission_details(db, asked.select("target_id")).withColumnRenamed("utilisateur_id", "target_id")
    empty = F.array().cast(held.schema["permissions"].dataType)
    answered = (F.col("decision") == "allowed") & F.col("target_id").isNotNull()
    return asked.join(held, "target_id", "left").select(
        "seq", "decision", "target_id",
        F.when(answered, F.coalesce(F.col("permissions"), empty)).alias("permissions"),
    )


def answer_history_requests(db: Tables, commands: DataFrame, as_of=None, k: int = DEFAULT_HISTORY) -> DataFrame:
    """The caller's ``k`` newest audit rows for each allowed history request."""
    asked = _decided(db, commands, "history", as_of).where(F.col("decision") == "allowed").select("seq", "utilisateur_id")
    history = login_history(db, k, asked.select("utilisateur_id"))
    return asked.join(history, "utilisateur_id").select("seq", "position", *SCHEMAS["logs_connexion"].fieldNames())


def answer_list_requests(db: Tables, commands: DataFrame, as_of=None) -> DataFrame:
    """The account profiles on the page that each allowed list request asks for.

    Accounts are numbered once in id order. Each distinct page becomes the positions it
    covers, which are joined with the numbered accounts, so the work grows with the
    rows returned and not with accounts times requests.
    """
    lists = commands_of_kind(commands, "list")
    allowed = _decided(db, commands, "list", as_of).where(F.col("decision") == "allowed").select("seq")
    asked = page_summary(db, lists).where(~F.col("error")).join(allowed, "seq", "left_semi")
    # A page number too large to multiply lies past the end in any case.
    first = F.try_multiply(F.col("page") - 1, F.col("page_size"))
    pages = asked.select("page", "page_size", "total", first.alias("_first")).distinct().where(F.col("_first") < F.col("total"))
    last = F.col("_first") + F.least("page_size", F.col("total") - F.col("_first"))
    blocks = pages.select(
        "page", "page_size", "_first", last.alias("_last"),
        F.explode(F.sequence(F.col("_first") + 1, last, F.lit(_PAGE_BLOCK).cast("bigint"))).alias("_from"),
    )
    covered = blocks.select("page", "page_size", "_first", F.explode(
        F.sequence("_from", F.least(F.col("_from") + _PAGE_BLOCK - 1, F.col("_last"))),
    ).alias("_pos"))
    numbered = global_positions(db["utilisateurs"].select("id"), "id")
    on_page = covered.join(numbered, "_pos").select(
        "page", "page_size", (F.col("_pos") - F.col("_first")).alias("position"), "id",
    )
    profiles = on_page.join(rbac.user_profiles(db, on_page.select("id")), "id")
    return asked.select("seq", "page", "page_size").join(profiles, ["page", "page_size"]).select(
        "seq", "position", *rbac.PROFILE_COLUMNS, "roles",
    )


# Expected results as DuckDB SQL over views named like the tables, used to test the jobs above.
ANSWER_PROFILE_REQUESTS_SQL = f"""
WITH d AS ({AUTHORIZE_REQUESTS_SQL}), n AS ({rbac.USER_PROFILES_SQL})
SELECT d.seq, d.decision, n.* FROM d LEFT JOIN n ON n.id = d.utilisateur_id AND d.decision = 'allowed'
WHERE d.kind = 'profile'
"""

ANSWER_GET_REQUESTS_SQL = f"""
WITH d AS ({AUTHORIZE_REQUESTS_SQL}), c AS ({PARSED_REQUESTS_SQL}), n AS ({USER_DETAILS_SQL})
SELECT d.seq, d.decision, c.target_id, n.* EXCLUDE (seq, target_id)
FROM d JOIN c ON c.seq = d.seq LEFT JOIN n ON n.seq = d.seq AND d.decision = 'allowed'
WHERE d.kind = 'get'
"""

ANSWER_PERMISSION_REQUESTS_SQL = f"""
WITH d AS ({AUTHORIZE_REQUESTS_SQL}), c AS ({PARSED_REQUESTS_SQL}), p AS ({rbac.PERMISSION_DETAILS_SQL})
SELECT d.seq, d.decision, c.target_id,
  CASE WHEN d.decision = 'allowed' AND c.target_id IS NOT NULL THEN coalesce(p.permissions, []) END AS permissions
FROM d JOIN c ON c.seq = d.seq LEFT JOIN p ON p.utilisateur_id = c.target_id
WHERE d.kind = 'permissions'
"""

ANSWER_HISTORY_REQUESTS_SQL = f"""
WITH d AS ({AUTHORIZE_REQUESTS_SQL}), h AS ({LOGIN_HISTORY_SQL})
SELECT d.seq, h.* FROM d JOIN h ON h.utilisateur_id = d.utilisateur_id
WHERE d.kind = 'history' AND d.decision = 'allowed'
"""

ANSWER_LIST_REQUESTS_SQL = f"""
WITH d AS ({AUTHORIZE_REQUESTS_SQL}), s AS ({PAGE_SUMMARY_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY id) AS rn FROM ({rbac.USER_PROFILES_SQL}) u)
SELECT d.seq, rn - (CAST(s.page AS HUGEINT) - 1) * s.page_size AS position, n.* EXCLUDE (rn)
FROM d JOIN s ON s.seq = d.seq
JOIN n ON rn > (CAST(s.page AS HUGEINT) - 1) * s.page_size AND rn <= CAST(s.page AS HUGEINT) * s.page_size
WHERE d.decision = 'allowed' AND NOT s.error
"""
