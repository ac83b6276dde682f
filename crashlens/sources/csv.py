"""Landed CSV files: header by name, every field as text, missing tokens nulled."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.parsing import null_if_token
from crashlens.sources.tables import require_columns


def csv_scan(
    spark: SparkSession,
    path: str,
    required: Iterable[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a UTF-8 CSV with a header; every column stays text, missing tokens become null.

    Doubled quotes inside a quoted field are an escaped quote (``"x ""y"", z"`` is
    ``x "y", z``). Multi-line records are opt-in because they stop Spark from
    splitting one large file across tasks. Numbers are typed later by the same
    parsing as the Parquet inputs, so both sources give identical tables.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    if required is not None:
        require_columns(df, required, path)
    return df.select(*[null_if_token(df[c]).alias(c) for c in df.columns])
