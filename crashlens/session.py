"""Session helpers: where jobs keep checkpoints and write their result tables.

Jobs never pick a machine-local folder of their own. Checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir`` (or the one set on the
SparkContext, else one under the warehouse directory), and result tables go to
``crashlens.output.dir`` when set, else to a ``crashlens`` folder inside the
checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "crashlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``, then the folder set on the SparkContext.
    When neither is set, uses a ``crashlens_checkpoints`` folder under the
    session's warehouse directory (``spark.sql.warehouse.dir``), which a
    cluster points at shared storage. The chosen folder is set on the
    SparkContext so ``DataFrame.checkpoint`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/crashlens_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that receives the written result tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/crashlens"


def compile_long_projections(spark: SparkSession) -> None:
    """Sets for the session that Spark generates a long projection as several methods.

    The JVM only interprets methods of more than 8,000 bytes, which took most of the
    time of typing wide text tables. Results stay the same.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def input_tag(*parts: str) -> str:
    """Short stable tag for a set of inputs, so outputs of different inputs never mix."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:12]


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one input folder."""
    return f"{output_root(spark)}/{job}/{input_tag(data_dir)}"
