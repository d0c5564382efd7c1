"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a DataFrame as Parquet to the shared folder and reads it back.

    This cuts the lineage: what is computed twice from it is not made twice, and a
    lost executor does not send the job back to the start.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
