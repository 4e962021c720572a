"""Small hand-built identity tables for edge-case tests.

Every account, token, password and hash here is made up for the tests.
"""

import datetime as dt
import hashlib

from gardien.schemas import SCHEMAS
from gardien.session import scratch_root

AS_OF = dt.datetime(2024, 3, 28, 12, 0, 0)
T0 = dt.datetime(2024, 1, 1)


def sha(salt: str, password: str) -> str:
    return f"sha256${salt}${hashlib.sha256((salt + password).encode('utf-8')).hexdigest()}"


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def small_db(spark):
    later = AS_OF + dt.timedelta(hours=5)
    users = [
        (1, "a@x.fr", sha("s1", "pw1"), "Alpha", "Ann", True, T0, T0),
        (2, "b@x.fr", sha("s2", "pw2"), "Beta", "Bob", False, T0, T0),
        (3, "c@x.fr", sha("s3", "pw3"), "Gamma", None, None, T0, T0),
        (4, "A@x.fr", "$2b$10$abcdefghijklmnopqrstuv", "Delta", "Dan", True, T0, T0),
        (5, "e@x.fr", sha("s5", "pw5"), "Eps", "Eve", True, T0, T0),
    ]
    roles = [(1, "admin", None, T0), (2, "moderator", None, T0), (3, "user", None, T0), (4, "auditor", None, T0)]
    perms = [
        (1, "read_users", "users", "read", "read users"),
        (2, "write_users", "users", "write", None),
        (3, "delete_users", "users", "delete", "delete users"),
        (4, "read_posts", "posts", "read", "read posts"),
    ]
    grants = [(1, 1), (1, 2), (1, 3), (1, 4), (3, 1), (3, 4), (3, 4), (2, 42)]
    assignments = [(1, 1, T0), (1, 3, T0), (2, 1, T0), (4, 3, T0), (5, 3, T0), (9, 3, T0), (5, 7, T0)]
    sessions = [
        (10, 1, "tok-a", T0, later, True),
        (11, 2, "tok-b", T0, later, True),
        (12, 4, "tok-d", T0, AS_OF, True),
        (13, 4, "tok-e", T0, later, True),
        (14, 5, "tok-f", T0, later, True),
        (15, 5, "tok-g", T0, later, True),
        (16, 3, "tok-c", T0, None, True),
    ]
    logs = [
        (100, 1, "a@x.fr", dt.datetime(2024, 3, 20, 23, 59, 59, 999999), None, None, False, "Mot de passe incorrect"),
        (101, 1, "a@x.fr", dt.datetime(2024, 3, 21, 0, 0, 0), None, None, False, "Mot de passe incorrect"),
        (101, 1, "a@x.fr", dt.datetime(2024, 3, 21, 0, 0, 0), None, None, False, "Mot de passe incorrect"),
        (102, 1, "a@x.fr", dt.datetime(2024, 3, 22, 8, 0, 0), "10.0.0.1", None, True, "Connexion réussie"),
        (103, None, "ghost@x.fr", dt.datetime(2024, 3, 22, 9, 0, 0), "10.0.0.9", None, False, "Email inexistant"),
        (104, 2, "b@x.fr", dt.datetime(2024, 3, 23, 9, 0, 0), "10.0.0.2", None, True, "Déconnexion"),
    ]
    return {
        "utilisateurs": table(spark, "utilisateurs", users),
        "roles": table(spark, "roles", roles),
        "permissions": table(spark, "permissions", perms),
        "role_permissions": table(spark, "role_permissions", grants),
        "utilisateur_roles": table(spark, "utilisateur_roles", assignments),
        "sessions": table(spark, "sessions", sessions),
        "logs_connexion": table(spark, "logs_connexion", logs),
    }


def requests(spark, rows):
    """Raw API request rows (seq, method, path, authorization, body)."""
    full = [(seq, T0, method, path, auth, body) for seq, method, path, auth, body in rows]
    return table(spark, "api_requests", full)


def written(spark, job):
    """The newest snapshot that ``job`` wrote."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch_root(spark)}/{job}")
    runs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return max(runs, key=lambda r: r.getModificationTime()).getPath().toString()
