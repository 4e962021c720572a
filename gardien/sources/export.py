"""JSON documents out: one document per account, explicit nulls, no password hash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.operators.rbac import user_profiles

Tables = Mapping[str, DataFrame]

# Zone-less ISO 8601 with microseconds, so a document reads back to the same instant.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json_documents(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, document) with the given fields as one JSON object per row."""
    return df.select(key, F.to_json(F.struct(*fields), JSON_OPTIONS).alias("document"))


def export_user_profiles_json(db: Tables) -> DataFrame:
    """(id, document): each account's profile and sorted role names as JSON."""
    profiles = user_profiles(db)
    return to_json_documents(profiles, "id", ["id", "email", "nom", "prenom", "actif", "date_creation", "roles"])


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write one JSON document per line into a new folder."""
    documents.select("document").write.mode("errorifexists").text(path)
