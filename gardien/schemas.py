"""Table schemas, declared keys, limits and the seed catalog of the identity store.

Everything the integrity checks, the snapshot writer and the command jobs need to
know about the tables is declared here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "utilisateurs": _schema(
        ("id", LONG), ("email", STR), ("password_hash", STR), ("nom", STR), ("prenom", STR),
        ("actif", BOOL), ("date_creation", TS), ("date_modification", TS),
    ),
    "roles": _schema(("id", LONG), ("nom", STR), ("description", STR), ("date_creation", TS)),
    "permissions": _schema(
        ("id", LONG), ("nom", STR), ("ressource", STR), ("action", STR), ("description", STR),
    ),
    "utilisateur_roles": _schema(("utilisateur_id", LONG), ("role_id", LONG), ("date_assignation", TS)),
    "role_permissions": _schema(("role_id", LONG), ("permission_id", LONG)),
    "sessions": _schema(
        ("id", LONG), ("utilisateur_id", LONG), ("token", STR), ("date_creation", TS),
        ("date_expiration", TS), ("actif", BOOL),
    ),
    "logs_connexion": _schema(
        ("id", LONG), ("utilisateur_id", LONG), ("email_tentative", STR), ("date_heure", TS),
        ("adresse_ip", STR), ("user_agent", STR), ("succes", BOOL), ("message", STR),
    ),
    "api_requests": _schema(
        ("seq", LONG), ("received_at", TS), ("method", STR), ("path", STR),
        ("authorization", STR), ("body", STR),
    ),
    # Requests of the administration console, and the address each session was opened from.
    "api_requests_gestion": _schema(
        ("seq", LONG), ("received_at", TS), ("method", STR), ("path", STR),
        ("authorization", STR), ("body", STR),
    ),
    "sessions_origine": _schema(("session_id", LONG), ("adresse_ip", STR), ("user_agent", STR)),
    "access_checks": _schema(("seq", LONG), ("utilisateur_id", LONG), ("ressource", STR), ("action", STR)),
    # Grants and assignments as an earlier snapshot held them.
    "role_permissions_avant": _schema(("role_id", LONG), ("permission_id", LONG)),
    "utilisateur_roles_avant": _schema(("utilisateur_id", LONG), ("role_id", LONG), ("date_assignation", TS)),
    "grant_names": _schema(("role_nom", STR), ("permission_nom", STR)),
}
# A later delivery of audit rows, to be merged into the log.
SCHEMAS["logs_connexion_suite"] = SCHEMAS["logs_connexion"]

# The seven tables that make up one snapshot of the identity store.
CORE_TABLES = (
    "utilisateurs", "roles", "permissions", "utilisateur_roles", "role_permissions", "sessions", "logs_connexion",
)

# Primary key of each core table. Bridge tables are keyed by both ids.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "utilisateurs": ("id",),
    "roles": ("id",),
    "permissions": ("id",),
    "utilisateur_roles": ("utilisateur_id", "role_id"),
    "role_permissions": ("role_id", "permission_id"),
    "sessions": ("id",),
    "logs_connexion": ("id",),
}

# Unique keys besides the primary keys.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "utilisateurs": (("email",),),
    "roles": (("nom",),),
    "permissions": (("nom",), ("ressource", "action")),
    "sessions": (("token",),),
}

# Required (NOT NULL) columns; primary key columns are always required.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "utilisateurs": ("id", "email", "password_hash"),
    "roles": ("id", "nom"),
    "permissions": ("id", "nom", "ressource", "action"),
    "utilisateur_roles": ("utilisateur_id", "role_id"),
    "role_permissions": ("role_id", "permission_id"),
    "sessions": ("id", "utilisateur_id", "token", "date_expiration"),
    "logs_connexion": ("id", "email_tentative", "succes"),
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "utilisateurs": {"email": 255, "password_hash": 255, "nom": 100, "prenom": 100},
    "roles": {"nom": 100},
    "permissions": {"nom": 100, "ressource": 100, "action": 100},
    "sessions": {"token": 255},
    "logs_connexion": {"email_tentative": 255, "adresse_ip": 45},
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("utilisateur_roles", "utilisateur_id", "utilisateurs", "id"),
    ("utilisateur_roles", "role_id", "roles", "id"),
    ("role_permissions", "role_id", "roles", "id"),
    ("role_permissions", "permission_id", "permissions", "id"),
    ("sessions", "utilisateur_id", "utilisateurs", "id"),
    ("logs_connexion", "utilisateur_id", "utilisateurs", "id"),
)

# Account email format: local part, @, domain, a dot and a suffix of two or more letters.
# The check is case-insensitive and applies to the whole string (\A and \z, so a
# trailing newline fails as well).
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Seed catalog loaded when a catalog table is empty: roles (id, nom) and
# permissions (id, nom, ressource, action).
SEED_ROLES = ((1, "admin"), (2, "moderator"), (3, "user"))
SEED_PERMISSIONS = (
    (1, "read_users", "users", "read"),
    (2, "write_users", "users", "write"),
    (3, "delete_users", "users", "delete"),
    (4, "read_posts", "posts", "read"),
    (5, "write_posts", "posts", "write"),
    (6, "delete_posts", "posts", "delete"),
)

# Role given to every newly registered account.
DEFAULT_ROLE = "user"

# Audit log messages written by the service, one per login outcome.
MSG_LOGIN = "Connexion réussie"
MSG_LOGOUT = "Déconnexion"
MSG_WRONG_PASSWORD = "Mot de passe incorrect"
MSG_DISABLED = "Compte désactivé"
MSG_UNKNOWN_EMAIL = "Email inexistant"

# Session lifetime and the default as-of instant of the batch jobs.
SESSION_HOURS = 24
DEFAULT_AS_OF = "2024-03-28 12:00:00"

# Paging defaults of the list endpoint.
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10

# Default length of a login history.
DEFAULT_HISTORY = 50
