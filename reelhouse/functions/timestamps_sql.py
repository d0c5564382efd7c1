"""Shared helper for reference SQL: timestamps read from Parquet as UTC instants are
returned as plain UTC timestamps, the form Spark hands back for its timestamp type."""

from __future__ import annotations


def naive_timestamps(sql: str, columns: list[str]) -> str:
    """Wraps ``sql`` so that the named timestamp columns come back as plain UTC timestamps."""
    casts = ", ".join(f"CAST(timezone('UTC', {c}) AS TIMESTAMP) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({casts}) FROM ({sql})"
