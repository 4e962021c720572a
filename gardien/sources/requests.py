"""Typed command rows from the raw API request log.

Each request is classified by method and path, its query string and JSON body are
read with Spark's own JSON support (``try_parse_json`` into a VARIANT), and the
fields are taken only when they have the expected JSON type. Nothing is trimmed or
re-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request kinds by method and path (query string removed); <n> is one path segment.
ROUTES = (
    ("POST", r"/api/auth/register", "register"),
    ("POST", r"/api/auth/login", "login"),
    ("POST", r"/api/auth/logout", "logout"),
    ("GET", r"/api/auth/profile", "profile"),
    ("GET", r"/api/auth/logs", "history"),
    ("GET", r"/api/users", "list"),
    ("GET", r"/api/users/[^/]+", "get"),
    ("PUT", r"/api/users/[^/]+", "update"),
    ("DELETE", r"/api/users/[^/]+", "delete"),
    ("GET", r"/api/users/[^/]+/permissions", "permissions"),
)

COMMAND_COLUMNS = (
    "seq", "kind", "token", "target_id", "page", "page_size",
    "email", "password", "nom", "prenom", "actif", "parse_error",
)


def _route(path: Column) -> Column:
    kind = F.lit("other")
    for method, pattern, name in reversed(ROUTES):
        kind = F.when((F.col("method") == method) & path.rlike(r"\A" + pattern + r"\z"), F.lit(name)).otherwise(kind)
    return kind


def _query_int(query: Column, name: str) -> Column:
    raw = F.regexp_extract(query, r"(?:^|&)" + name + r"=([^&]*)", 1)
    has = query.rlike(r"(?:^|&)" + name + r"=")
    return F.when(has & raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast("bigint"))


def _field(body: Column, name: str, kind: str) -> Column:
    value = F.expr(f"variant_get(_body, '$.{name}')")
    typed = F.expr(f"try_variant_get(_body, '$.{name}', '{kind}')")
    return F.when(F.schema_of_variant(value) == F.lit(kind.upper()), typed)


def parse_api_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed command row per request; see ``COMMAND_COLUMNS``. Columns to ``keep`` follow as they are.

    ``parse_error`` is true when a body is present and is not a JSON object; such rows
    keep NULL fields.
    """
    parts = F.split(F.col("path"), r"\?", 2)
    path = F.get(parts, 0)
    query = F.coalesce(F.get(parts, 1), F.lit(""))
    segment = F.regexp_extract(path, r"\A/api/users/([^/]+)", 1)
    parsed = requests.select(
        "seq", "method", "path", "authorization", "body", *keep,
        F.expr("try_parse_json(body)").alias("_parsed"),
    )
    is_object = F.coalesce(F.schema_of_variant(F.col("_parsed")).startswith("OBJECT"), F.lit(False))
    staged = parsed.select(
        "*",
        _route(path).alias("kind"),
        F.when(segment.rlike(r"\A[0-9]+\z"), segment.try_cast("bigint")).alias("target_id"),
        _query_int(query, "page").alias("page"),
        _query_int(query, "limit").alias("page_size"),
        (F.col("body").isNotNull() & ~is_object).alias("parse_error"),
        F.when(is_object, F.col("_parsed")).alias("_body"),
    )
    return staged.select(
        "seq", "kind", F.col("authorization").alias("token"), "target_id", "page", "page_size",
        _field(F.col("_body"), "email", "string").alias("email"),
        _field(F.col("_body"), "password", "string").alias("password"),
        _field(F.col("_body"), "nom", "string").alias("nom"),
        _field(F.col("_body"), "prenom", "string").alias("prenom"),
        _field(F.col("_body"), "actif", "boolean").alias("actif"),
        "parse_error", *keep,
    )


def unparsed_bodies(requests: DataFrame) -> DataFrame:
    """Requests whose body is present but is not a JSON object: (seq, body), for quarantine."""
    parsed = F.expr("try_parse_json(body)")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return requests.where(F.col("body").isNotNull() & ~is_object).select("seq", "body")


def commands_of_kind(commands: DataFrame, *kinds: str) -> DataFrame:
    return commands.where(F.col("kind").isin(*kinds))


# Expected results as DuckDB SQL for the parsed command rows, over a view named api_requests.
PARSED_REQUESTS_SQL = r"""
SELECT seq,
  CASE
    WHEN method = 'POST' AND p = '/api/auth/register' THEN 'register'
    WHEN method = 'POST' AND p = '/api/auth/login' THEN 'login'
    WHEN method = 'POST' AND p = '/api/auth/logout' THEN 'logout'
    WHEN method = 'GET' AND p = '/api/auth/profile' THEN 'profile'
    WHEN method = 'GET' AND p = '/api/auth/logs' THEN 'history'
    WHEN method = 'GET' AND p = '/api/users' THEN 'list'
    WHEN method = 'GET' AND regexp_full_match(p, '/api/users/[^/]+') THEN 'get'
    WHEN method = 'PUT' AND regexp_full_match(p, '/api/users/[^/]+') THEN 'update'
    WHEN method = 'DELETE' AND regexp_full_match(p, '/api/users/[^/]+') THEN 'delete'
    WHEN method = 'GET' AND regexp_full_match(p, '/api/users/[^/]+/permissions') THEN 'permissions'
    ELSE 'other' END AS kind,
  "authorization" AS token,
  CASE WHEN regexp_full_match(seg, '[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS target_id,
  CASE WHEN regexp_matches(q, '(^|&)page=') AND regexp_full_match(regexp_extract(q, '(^|&)page=([^&]*)', 2), '-?[0-9]+')
       THEN TRY_CAST(regexp_extract(q, '(^|&)page=([^&]*)', 2) AS BIGINT) END AS page,
  CASE WHEN regexp_matches(q, '(^|&)limit=') AND regexp_full_match(regexp_extract(q, '(^|&)limit=([^&]*)', 2), '-?[0-9]+')
       THEN TRY_CAST(regexp_extract(q, '(^|&)limit=([^&]*)', 2) AS BIGINT) END AS page_size,
  CASE WHEN json_type(b, '$.email') = 'VARCHAR' THEN json_extract_string(b, '$.email') END AS email,
  CASE WHEN json_type(b, '$.password') = 'VARCHAR' THEN json_extract_string(b, '$.password') END AS password,
  CASE WHEN json_type(b, '$.nom') = 'VARCHAR' THEN json_extract_string(b, '$.nom') END AS nom,
  CASE WHEN json_type(b, '$.prenom') = 'VARCHAR' THEN json_extract_string(b, '$.prenom') END AS prenom,
  CASE WHEN json_type(b, '$.actif') = 'BOOLEAN' THEN CAST(json_extract(b, '$.actif') AS BOOLEAN) END AS actif,
  (body IS NOT NULL AND NOT obj) AS parse_error
FROM (
  SELECT *,
    split_part(path, '?', 1) AS p,
    CASE WHEN strpos(path, '?') > 0 THEN substr(path, strpos(path, '?') + 1) ELSE '' END AS q,
    regexp_extract(split_part(path, '?', 1), '^/api/users/([^/]+)', 1) AS seg,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS obj,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN body END AS b
  FROM api_requests
) r
"""
