"""Streaming ingest and running aggregates with exactly-once restarts.

Every job reads its raw table with ``readStream`` and a fixed schema, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted at any point:

- ``ingest_reports`` types each report and appends it to a Parquet table
  through the file sink, whose commit log makes each micro-batch land exactly
  once. Repeated report numbers are dropped across batches by streaming
  deduplication on ``report_id``. There is no watermark: a report arriving
  years after its crash year is kept, so the deduplication state holds one
  key per report, held on local disk by the RocksDB state store.
- ``running_yearly_trend`` and ``running_road_severity`` deduplicate the same
  way and keep a grouped aggregate in the state store; after each batch the
  whole (small) result table is rewritten, which is idempotent if a batch is
  replayed after a failure.

``availableNow`` triggers process everything present and then stop, so the
same code serves scheduled catch-up runs and tests; a long-running
deployment passes another trigger.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crashlens.operators.rates import in_domain, rate
from crashlens.plans.domains import RAW_SCHEMAS, REPORT_REQUIRED, RIDER_CATEGORIES, SEVERE
from crashlens.plans.reports import REPORT_COLUMNS, type_reports
from crashlens.plans.riders import RIDER_COLUMNS, type_riders
from crashlens.session import job_folder
from crashlens.sources.tables import read_table, table_path


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jvm_path).isDirectory())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str], max_files: int | None = None
) -> DataFrame:
    """A streaming read of ``<data_dir>/<name>.parquet`` with the table's declared raw schema.

    A table folder is streamed file by file as files land in it; a single
    file is streamed from its parent folder through a file-name filter. The
    columns that the landed files have are checked first: under a declared
    schema, a missing one would only read as null.
    """
    path = table_path(data_dir, name)
    read_table(spark, data_dir, name, required)
    reader: DataStreamReader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(spark: SparkSession, writer, trigger: dict | None) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def ingest_reports(
    spark: SparkSession,
    data_dir: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> str:
    """Stream raw collision reports into a typed table, each report number once."""
    raw = stream_table(spark, data_dir, "crash_reports", REPORT_REQUIRED)
    typed = type_reports(raw).dropDuplicates(["report_id"]).select(*REPORT_COLUMNS)
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    _run(spark, writer, trigger)
    return target


def _overwrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def running_yearly_trend(
    spark: SparkSession,
    data_dir: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> str:
    """Keep the motorcycle yearly crashes, deaths and death rate current as reports arrive."""
    raw = stream_table(spark, data_dir, "crash_reports", REPORT_REQUIRED)
    typed = type_reports(raw).dropDuplicates(["report_id"])
    trend = (
        typed.where(F.col("is_motorcycle") & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count("intensity").alias("crashes"), F.count_if(F.col("is_death")).alias("deaths"))
        .withColumn("death_rate", rate(F.col("deaths"), F.col("crashes")))
    )
    writer = (
        trend.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    _run(spark, writer, trigger)
    return target


def running_road_severity(
    spark: SparkSession,
    data_dir: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> str:
    """Keep the severe-accident rate per road type current as rider records arrive."""
    raw = stream_table(spark, data_dir, "rider_crashes", RIDER_COLUMNS)
    riders = type_riders(raw.select(*RIDER_COLUMNS)).dropDuplicates(["record_id"])
    road = in_domain(F.col("Road_Type"), RIDER_CATEGORIES["Road_Type"])
    rates = (
        riders.where(road.isNotNull())
        .groupBy("Road_Type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("Accident_Severity") == F.lit(SEVERE), F.lit(False))).alias("severe"),
        )
        .withColumn("severe_rate", rate(F.col("severe"), F.col("rows")))
    )
    writer = (
        rates.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    _run(spark, writer, trigger)
    return target


def _folders(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    root = job_folder(spark, job, data_dir)
    return root + "/table", root + "/checkpoint"


def stream_crash_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reports ingested as a stream, one row per report number."""
    target, checkpoint = _folders(spark, "stream_report_ingest", data_dir)
    return spark.read.parquet(ingest_reports(spark, data_dir, target, checkpoint))


def stream_yearly_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly motorcycle trend kept current by a streaming job."""
    target, checkpoint = _folders(spark, "stream_yearly_trend", data_dir)
    return spark.read.parquet(running_yearly_trend(spark, data_dir, target, checkpoint))


def stream_rider_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severe rate per road type kept current by a streaming job."""
    target, checkpoint = _folders(spark, "stream_road_severity", data_dir)
    return spark.read.parquet(running_road_severity(spark, data_dir, target, checkpoint))
