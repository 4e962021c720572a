"""Zone-less timestamp literals for the as-of instant ``as_of``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gardien.schemas import DEFAULT_AS_OF


def ts_literal(value: str | dt.datetime | None = None) -> Column:
    """A TIMESTAMP_NTZ literal; ``None`` means the library's default as-of instant."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def as_of_date(value: str | dt.datetime | None = None) -> Column:
    """The calendar date of the as-of instant."""
    return F.to_date(ts_literal(value))
