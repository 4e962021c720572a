"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, base)``, where ``base`` is a folder of ``<table>.parquet``
datasets, plus keyword parameters with the service's defaults. Jobs that change
tables write the new versions to a fresh snapshot folder under the session's shared
scratch folder (``spark.checkpoint.dir``) and return the per-request outcomes.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.operators import (
    access, accounts, answers, approx, audit, commands, constraints, credentials, deliveries, fraud, grant_changes,
    incidents, model, rbac, replay, sessions, upkeep,
)
from gardien.schemas import CORE_TABLES, DEFAULT_HISTORY, DEFAULT_PAGE, DEFAULT_PAGE_SIZE, SCHEMAS
from gardien.functions.ids import HIGH_WATER, table_high_water
from gardien.session import new_run_dir
from gardien.sources import catalog, export, ingest, jdbc
from gardien.sources.requests import commands_of_kind, parse_api_requests as parse_requests, unparsed_bodies
from gardien.sources.tables import (
    dataset_paths, read_snapshot, read_tables, snapshot_manifest, write_snapshot,
)

RBAC_TABLES = ("utilisateurs", "utilisateur_roles", "roles", "role_permissions", "permissions")
ACCESS_TABLES = RBAC_TABLES + ("sessions",)


def _db(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Tables of a folder, or of a snapshot a command job wrote (then its manifest is followed)."""
    if snapshot_manifest(spark, base) is not None:
        return read_snapshot(spark, base, names)
    return read_tables(spark, base, names)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return _db(spark, base, [name])[name]


def _commands(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    return commands_of_kind(parse_requests(_table(spark, base, "api_requests")), *kinds)


def _dated_commands(raw: DataFrame) -> DataFrame:
    """The commands of a request log with their time of arrival."""
    return parse_requests(raw, keep=["received_at"])


def _high_water(result: commands.CommandResult, drawn: int = 0) -> dict[str, int]:
    """Largest id ever handed out per numbered table, carried into the next snapshot.

    ``drawn`` counts ids that the job may have drawn without appending their rows.
    """
    marks = {}
    for name in ("utilisateurs", "sessions", "logs_connexion"):
        if name not in result.base:
            continue
        cols = [table_high_water(result.base, name) + F.lit(drawn)]
        if name in result.appended:
            cols.append(result.appended[name].select(F.coalesce(F.max("id"), F.lit(0))).scalar())
        spark = result.base[name].sparkSession
        marks[name] = spark.range(1).select(F.greatest(*cols) if len(cols) > 1 else cols[0]).first()[0]
    return marks


def _apply(spark: SparkSession, base: str, job: str, result: commands.CommandResult, drawn: int = 0,
           daily_failures: DataFrame | None = None) -> DataFrame:
    """Write what a job changed as a snapshot that lists every other table where it was before."""
    write_snapshot(spark, result.tables, new_run_dir(spark, job), appended=result.appended,
                   inherited=dataset_paths(spark, base, SCHEMAS), high_water=_marks(spark, base, result, drawn),
                   audit_days=result.audit_days, daily_failures=daily_failures)
    return result.outcomes


def _marks(spark: SparkSession, base: str, result: commands.CommandResult, drawn: int = 0) -> dict[str, int]:
    """The marks of the folder a job read, raised by the ids it handed out."""
    return {**(snapshot_manifest(spark, base) or {}).get(HIGH_WATER, {}), **_high_water(result, drawn)}


# Integrity checks -----------------------------------------------------------------

def integrity_violations(spark: SparkSession, base: str) -> DataFrame:
    """All constraint violations of the seven core tables."""
    return constraints.integrity_violations(_db(spark, base, CORE_TABLES))


def check_email_format(spark: SparkSession, base: str) -> DataFrame:
    """Account emails that break the format rule."""
    return constraints.check_email_format(_db(spark, base, ["utilisateurs"]))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in required columns."""
    return constraints.check_not_null(_db(spark, base, CORE_TABLES))


def check_max_length(spark: SparkSession, base: str) -> DataFrame:
    """Text over its declared length."""
    return constraints.check_max_length(_db(spark, base, CORE_TABLES))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Primary and unique key values held twice or more."""
    return constraints.check_unique(_db(spark, base, CORE_TABLES))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """References to missing parent rows."""
    return constraints.check_foreign_keys(_db(spark, base, CORE_TABLES))


# Sources and sinks ----------------------------------------------------------------

def load_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Roles and permissions as one list, seeds standing in for an empty table."""
    return catalog.load_catalog(_db(spark, base, ["roles", "permissions"]))


def resolve_grants(spark: SparkSession, base: str) -> DataFrame:
    """Grants typed by name, resolved to ids; the resolved ones are added to a new grant table."""
    db = _db(spark, base, ["roles", "permissions", "role_permissions", "grant_names"])
    resolved = catalog.resolve_grants(db, db["grant_names"])
    return _apply(spark, base, "resolve_grants", commands.CommandResult(
        resolved, {"role_permissions": catalog.add_resolved_grants(db, resolved)},
    ))


def jdbc_table_io(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Load the seven tables into a relational database and read them back.

    Without ``url`` the tables go to an embedded Derby database in a fresh scratch
    folder; embedded Derby lives inside the driver's JVM, so that default only serves
    single-machine runs. A cluster passes the URL of a shared database server.
    """
    db = _db(spark, base, CORE_TABLES)
    props = {}
    if url is None:
        url = f"jdbc:derby:{new_run_dir(spark, 'jdbc_table_io')}/db;create=true"
        props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return jdbc.jdbc_table_io(spark, db, url, properties=props)


def export_user_profiles_json(spark: SparkSession, base: str) -> DataFrame:
    """Account profiles as JSON documents, also written as JSON lines to a new folder."""
    docs = export.export_user_profiles_json(_db(spark, base, ["utilisateurs", "utilisateur_roles", "roles"]))
    export.write_json_lines(docs, new_run_dir(spark, "export_user_profiles_json"))
    return docs


def ingest_identity_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Validated snapshot of the seven tables with a quarantine; per-table counts."""
    db = _db(spark, base, CORE_TABLES)
    return ingest.ingest_identity_snapshot(
        spark, db, new_run_dir(spark, "ingest_identity_snapshot"), inherited=dataset_paths(spark, base, SCHEMAS),
        high_water=_marks(spark, base, commands.CommandResult(db["roles"], base=db)),
    )


def parse_api_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed command rows of the request log; unparsable bodies are also written aside."""
    raw = _table(spark, base, "api_requests")
    unparsed_bodies(raw).write.parquet(new_run_dir(spark, "parse_api_requests_quarantine"))
    return parse_requests(raw)


# Commands -------------------------------------------------------------------------

def register_users(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Apply the registration requests of the log."""
    db = _db(spark, base, ["utilisateurs", "roles", "utilisateur_roles"])
    return _apply(spark, base, "register_users", commands.register_users(db, _commands(spark, base, "register"), as_of))


def process_logins(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Apply the login requests of the log."""
    db = _db(spark, base, ["utilisateurs", "sessions", "logs_connexion"])
    return _apply(spark, base, "process_logins", commands.process_logins(db, _commands(spark, base, "login"), as_of))


def process_logouts(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Apply the logout requests of the log."""
    db = _db(spark, base, ["utilisateurs", "sessions", "logs_connexion"])
    return _apply(spark, base, "process_logouts", commands.process_logouts(db, _commands(spark, base, "logout"), as_of))


def update_users(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Apply the account update requests of the log."""
    db = _db(spark, base, ACCESS_TABLES)
    return _apply(spark, base, "update_users", commands.update_users(db, _commands(spark, base, "update"), as_of))


def delete_users(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Apply the account deletion requests of the log."""
    db = _db(spark, base, ACCESS_TABLES + ("logs_connexion",))
    return _apply(spark, base, "delete_users", commands.delete_users(db, _commands(spark, base, "delete"), as_of))


def authorize_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Access decisions for every token-bearing request of the log."""
    return access.authorize_requests(_db(spark, base, ACCESS_TABLES), _commands(spark, base, *access.POLICY), as_of)


def expire_sessions(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Sessions with the expired ones closed; the new sessions table is written."""
    out = sessions.expire_sessions(_db(spark, base, ["sessions"]), as_of)
    return _apply(spark, base, "expire_sessions", commands.CommandResult(out, {"sessions": out.drop("closed")}))


# Lookups and RBAC -----------------------------------------------------------------

def find_users_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Accounts named by the emails of login requests, exactly as typed."""
    return accounts.find_users_by_email(_db(spark, base, ["utilisateurs"]), _commands(spark, base, "login"))


def require_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Registration and login requests missing an email or password."""
    return credentials.require_credentials(_commands(spark, base, "register", "login"))


def effective_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Every permission of every account through its roles."""
    return rbac.effective_permissions(_db(spark, base, RBAC_TABLES))


def permission_details(spark: SparkSession, base: str) -> DataFrame:
    """Each account's sorted permission list."""
    return rbac.permission_details(_db(spark, base, RBAC_TABLES))


def has_permission(spark: SparkSession, base: str) -> DataFrame:
    """Answers to the batch of permission checks."""
    return rbac.has_permission(_db(spark, base, RBAC_TABLES), _table(spark, base, "access_checks"))


def token_validity(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Validity of every token presented to the API."""
    tokens = _table(spark, base, "api_requests").select(F.col("authorization").alias("token"))
    return sessions.token_validity(_db(spark, base, ["sessions", "utilisateurs"]), tokens, as_of)


def resolve_sessions(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The accounts that valid presented tokens authenticate."""
    tokens = _table(spark, base, "api_requests").select(F.col("authorization").alias("token"))
    return sessions.resolve_sessions(_db(spark, base, ["sessions", "utilisateurs"]), tokens, as_of)


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every account with its sorted role names."""
    return rbac.user_profiles(_db(spark, base, ["utilisateurs", "utilisateur_roles", "roles"]))


def user_details(spark: SparkSession, base: str) -> DataFrame:
    """Answers to get-user requests."""
    db = _db(spark, base, ["utilisateurs", "utilisateur_roles", "roles"])
    return accounts.user_details(db, _commands(spark, base, "get"))


def users_per_role(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per role, largest first."""
    return rbac.users_per_role(_db(spark, base, ["roles", "utilisateur_roles"]))


def users_with_all_roles(spark: SparkSession, base: str, names: Sequence[str] = ("admin", "moderator")) -> DataFrame:
    """Accounts holding every named role."""
    return rbac.users_with_all_roles(_db(spark, base, ["utilisateurs", "utilisateur_roles", "roles"]), names)


def role_permission_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Every role against every permission."""
    return rbac.role_permission_matrix(_db(spark, base, ["roles", "permissions", "role_permissions"]))


def users_per_permission(spark: SparkSession, base: str) -> DataFrame:
    """Holders of each permission, active and in total."""
    return rbac.users_per_permission(_db(spark, base, RBAC_TABLES))


def permission_usage(spark: SparkSession, base: str) -> DataFrame:
    """Permission checks by the resource and action asked."""
    return access.permission_usage(_db(spark, base, RBAC_TABLES), _table(spark, base, "access_checks"))


# Paging ---------------------------------------------------------------------------

def page_summary(spark: SparkSession, base: str) -> DataFrame:
    """Paging totals for each list request."""
    return accounts.page_summary(_db(spark, base, ["utilisateurs"]), _commands(spark, base, "list"))


def list_users_page(spark: SparkSession, base: str, page: int = DEFAULT_PAGE, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of account profiles."""
    return accounts.list_users_page(_db(spark, base, ["utilisateurs", "utilisateur_roles", "roles"]), page, page_size)


# Credentials ----------------------------------------------------------------------

def hash_passwords(spark: SparkSession, base: str) -> DataFrame:
    """Slow salted hashes of registration passwords."""
    return credentials.hash_passwords(_commands(spark, base, "register"))


def verify_passwords(spark: SparkSession, base: str) -> DataFrame:
    """Login passwords checked against stored hashes."""
    return credentials.verify_passwords(_table(spark, base, "utilisateurs"), _commands(spark, base, "login"))


# Audit reports --------------------------------------------------------------------

def failed_logins_per_day(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Failed logins per day over the last week and later."""
    return audit.failed_logins_per_day(_db(spark, base, ["logs_connexion"]), as_of)


def login_history(spark: SparkSession, base: str, k: int = DEFAULT_HISTORY) -> DataFrame:
    """Each account's newest audit rows."""
    return audit.login_history(_db(spark, base, ["logs_connexion"]), k)


def login_outcomes_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows per day by outcome."""
    return audit.login_outcomes_per_day(_db(spark, base, ["logs_connexion"]))


def user_login_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-account login activity summary."""
    return audit.user_login_stats(_db(spark, base, ["logs_connexion"]))


def password_spraying_ips(spark: SparkSession, base: str, min_emails: int = 20) -> DataFrame:
    """Addresses whose failures target many emails."""
    return audit.password_spraying_ips(_db(spark, base, ["logs_connexion"]), min_emails)


def credential_stuffing_targets(spark: SparkSession, base: str, min_failures: int = 100) -> DataFrame:
    """Typed emails with many failures."""
    return audit.credential_stuffing_targets(_db(spark, base, ["logs_connexion"]), min_failures)


def deleted_account_traces(spark: SparkSession, base: str) -> DataFrame:
    """Emails of deleted accounts still in the audit log."""
    return audit.deleted_account_traces(_db(spark, base, ["logs_connexion", "utilisateurs"]))


def registration_followup(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """New accounts per day and how many logged in within ``days`` days."""
    return audit.registration_followup(_db(spark, base, ["utilisateurs", "logs_connexion"]), days)


def access_review(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Privileged accounts with roles, permissions, last login and live sessions."""
    return accounts.access_review(_db(spark, base, ACCESS_TABLES + ("logs_connexion",)), as_of)


def dormant_privileged_accounts(spark: SparkSession, base: str, as_of=None, days: int = 30) -> DataFrame:
    """Active privileged accounts without a recent successful login."""
    db = _db(spark, base, ["utilisateurs", "utilisateur_roles", "roles", "logs_connexion"])
    return accounts.dormant_privileged_accounts(db, as_of, days)


def inactive_users_with_live_sessions(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Live sessions of disabled accounts."""
    return sessions.inactive_users_with_live_sessions(_db(spark, base, ["sessions", "utilisateurs"]), as_of)


def email_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose emails differ only by case."""
    return accounts.email_case_collisions(_db(spark, base, ["utilisateurs"]))


def concurrent_sessions_peak(spark: SparkSession, base: str) -> DataFrame:
    """Most sessions open at once per account."""
    return sessions.concurrent_sessions_peak(_db(spark, base, ["sessions"]))


# Approximate statistics ------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct accounts logging in per day."""
    return approx.approx_daily_active_users(_db(spark, base, ["logs_connexion"]))


def approx_distinct_ips_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct source addresses per account."""
    return approx.approx_distinct_ips_per_user(_db(spark, base, ["logs_connexion"]))


def approx_login_count_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of audit rows per account."""
    return approx.approx_login_count_quantiles(_db(spark, base, ["logs_connexion"]))


def approx_heavy_hitter_emails(spark: SparkSession, base: str, share: float = 0.005) -> DataFrame:
    """Typed emails holding a large share of the audit log."""
    return approx.approx_heavy_hitter_emails(_db(spark, base, ["logs_connexion"]), share)


# Fraud review and models -----------------------------------------------------------

def shared_ip_account_clusters(spark: SparkSession, base: str, max_accounts: int = 50) -> DataFrame:
    """Accounts clustered by shared login addresses."""
    return fraud.shared_ip_account_clusters(_db(spark, base, ["logs_connexion"]), max_accounts)


def login_behaviour_clusters(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Accounts clustered by login habits."""
    return fraud.login_behaviour_clusters(_db(spark, base, ["logs_connexion"]), k)


def account_takeover_scores(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Takeover risk score per account."""
    return fraud.account_takeover_scores(_db(spark, base, ["logs_connexion", "utilisateurs", "sessions"]), as_of)


def login_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Failure probabilities of attempts from March 2024 on, from a model trained on earlier ones."""
    db = _db(spark, base, ["logs_connexion", "utilisateurs"])
    return model.login_failure_model(db, model_path=new_run_dir(spark, "login_failure_model"))


def apply_request_log(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The whole request log replayed in seq order, each request seeing earlier changes.

    Writes the final tables to a new snapshot and returns one outcome row per request.
    """
    db = _db(spark, base, ACCESS_TABLES + ("logs_connexion",))
    raw = _table(spark, base, "api_requests")
    outcomes, tables = replay.apply_request_log(db, _dated_commands(raw), as_of)
    span = raw.select(F.coalesce(F.max("seq") - F.min("seq") + 1, F.lit(0))).first()[0]
    return _apply(spark, base, "apply_request_log", commands.CommandResult(outcomes, tables, base=db), drawn=span)


def apply_request_log_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How each request of the log ends when all are applied in seq order; no table is written."""
    outcomes = replay.replay_request_log(
        _db(spark, base, ACCESS_TABLES), _dated_commands(_table(spark, base, "api_requests")), reachable=False,
    )
    return outcomes.select(
        "seq", "kind", F.when(F.col("kind") != "other", F.col("outcome")).alias("outcome"),
        F.when(~F.col("kind").isin("register", "other"), F.col("utilisateur_id")).alias("utilisateur_id"),
    )


def account_change_trail(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that the console's requests create, change or delete, by whom and with their values before."""
    return replay.account_change_trail(
        _db(spark, base, ACCESS_TABLES), _dated_commands(_table(spark, base, "api_requests_gestion")),
    )


def stale_token_presentations(spark: SparkSession, base: str) -> DataFrame:
    """Tokens presented after their sessions were logged out or expired, per account and day."""
    raw = _table(spark, base, "api_requests")
    presented = parse_requests(raw).select("seq", "kind", "token").join(raw.select("seq", "received_at"), "seq")
    return sessions.stale_token_presentations(_db(spark, base, ["sessions"]), presented)


# Answers to read requests -----------------------------------------------------------

def answer_profile_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The caller's own profile for each profile request."""
    return answers.answer_profile_requests(
        _db(spark, base, ACCESS_TABLES), parse_requests(_table(spark, base, "api_requests")), as_of)


def answer_get_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The asked account's details for each get-user request."""
    return answers.answer_get_requests(
        _db(spark, base, ACCESS_TABLES), parse_requests(_table(spark, base, "api_requests")), as_of)


def answer_permission_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The target account's permissions for each permissions request."""
    return answers.answer_permission_requests(
        _db(spark, base, ACCESS_TABLES), parse_requests(_table(spark, base, "api_requests")), as_of)


def answer_history_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The caller's newest audit rows for each history request."""
    return answers.answer_history_requests(
        _db(spark, base, ACCESS_TABLES + ("logs_connexion",)), parse_requests(_table(spark, base, "api_requests")), as_of)


def answer_list_requests(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The account profiles on the page each list request asks for."""
    return answers.answer_list_requests(
        _db(spark, base, ACCESS_TABLES), parse_requests(_table(spark, base, "api_requests")), as_of)


# Grant reviews and upkeep -----------------------------------------------------------

GRANT_SNAPSHOTS = ("role_permissions", "role_permissions_avant", "utilisateur_roles", "utilisateur_roles_avant")


def role_grant_changes(spark: SparkSession, base: str) -> DataFrame:
    """Grants and assignments added or removed since the earlier snapshot."""
    return grant_changes.role_grant_changes(_db(spark, base, GRANT_SNAPSHOTS + ("roles", "permissions")))


def access_gained_and_lost(spark: SparkSession, base: str) -> DataFrame:
    """Permissions that accounts gained or lost since the earlier snapshot."""
    return grant_changes.access_gained_and_lost(_db(spark, base, GRANT_SNAPSHOTS + ("permissions",)))


def role_grant_usage(spark: SparkSession, base: str) -> DataFrame:
    """How many members use each role grant and how many would miss it."""
    return grant_changes.role_grant_usage(_db(spark, base, RBAC_TABLES), _table(spark, base, "access_checks"))


def delete_roles_and_permissions(
    spark: SparkSession, base: str, roles: Sequence[str] = ("support",), permissions: Sequence[str] = ("read_reports",),
) -> DataFrame:
    """Delete roles and permissions by name with what depends on them; the deleted keys."""
    db = _db(spark, base, ["roles", "permissions", "utilisateur_roles", "role_permissions"])
    deleted, tables = upkeep.delete_roles_and_permissions(db, roles, permissions)
    return _apply(spark, base, "delete_roles_and_permissions", commands.CommandResult(deleted, tables))


def repair_references(spark: SparkSession, base: str) -> DataFrame:
    """Write the tables without repeated keys and dangling references; per-table counts."""
    db = _db(spark, base, CORE_TABLES)
    report, tables = upkeep.repair_references(db)
    return _apply(spark, base, "repair_references", commands.CommandResult(report, tables, base=db))


def pseudonymize_login_audit(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """A copy of the audit log and the accounts for analysts, under pseudonyms.

    Without ``secret`` a random one is drawn and forgotten, so no later copy can be linked with this one.
    """
    logs, users = upkeep.pseudonymize_login_audit(
        _db(spark, base, ["logs_connexion", "utilisateurs"]), secret or secrets.token_hex(32),
    )
    target = new_run_dir(spark, "pseudonymize_login_audit")
    users.write.parquet(f"{target}/utilisateurs.parquet")
    logs.write.parquet(f"{target}/logs_connexion.parquet")
    return spark.read.schema(logs.schema).parquet(f"{target}/logs_connexion.parquet")


def erase_deleted_account_data(spark: SparkSession, base: str) -> DataFrame:
    """The audit log without the emails, addresses and agents of deleted accounts; it is also written."""
    db = _db(spark, base, ["logs_connexion", "utilisateurs"])
    return _apply(spark, base, "erase_deleted_account_data", upkeep.erase_deleted_account_data(db))


def merge_duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Merge accounts that share one email; the accounts merged away and what named them."""
    db = _db(spark, base, ["utilisateurs", "utilisateur_roles", "sessions", "logs_connexion"])
    return _apply(spark, base, "merge_duplicate_accounts", upkeep.merge_duplicate_accounts(db))


# Audit deliveries and attacks --------------------------------------------------------

def merge_audit_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Merge the later delivery into the audit log; rows and failures of each changed day, before and after."""
    db = _db(spark, base, ["logs_connexion", "logs_connexion_suite"])
    delivered = db["logs_connexion_suite"].select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    mark = spark.range(1).select(F.greatest(table_high_water(db, "logs_connexion"), delivered)).first()[0]
    result, failures = deliveries.merge_audit_delivery(db)
    result.base = {**db, HIGH_WATER: {**db.get(HIGH_WATER, {}), "logs_connexion": mark}}
    return _apply(spark, base, "merge_audit_delivery", result, daily_failures=failures)


def contain_brute_force(spark: SparkSession, base: str, as_of=None, threshold: int = incidents.ATTACK_THRESHOLD) -> DataFrame:
    """Close the sessions opened from attacking addresses; accounts that need a new password are written aside."""
    db = _db(spark, base, ["logs_connexion", "logs_connexion_suite", "sessions", "sessions_origine", "utilisateurs"])
    result, resets = incidents.contain_brute_force(db, as_of, threshold)
    resets.write.parquet(new_run_dir(spark, "password_resets"))
    return _apply(spark, base, "contain_brute_force", result)
