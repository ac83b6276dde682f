"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crashlens.session import checkpoint_root


def settled(frame: DataFrame) -> DataFrame:
    """Writes a frame as a table and reads it again.

    Cuts the lineage as a checkpoint does, and gives the planner the table's true
    size; a checkpoint keeps the size guessed for its plan, which joins in a loop
    multiply without end. The table goes when the session ends.
    """
    spark = frame.sparkSession
    folder = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(folder)
