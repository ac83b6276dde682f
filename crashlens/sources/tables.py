"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A raw table lacks columns that a job needs; raised before any output is written."""


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail before any output when a required column is missing; returns the frame unchanged."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; optionally check required columns by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    if required is not None:
        require_columns(df, required, name)
    return df
