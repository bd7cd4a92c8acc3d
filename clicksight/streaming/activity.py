"""Cumulative cutoff features and slices while the click log arrives as a stream.

Late rows always count (there is no watermark: a row of any day updates
the cutoffs it belongs to however late it arrives). Progress and state live
in a checkpoint folder, so a stopped query resumes where it left off.

* :func:`start_daily_activity` keeps per-(entity, day) click totals as
  streaming state. Each micro-batch writes its updated totals under a
  folder named after the batch id, overwriting it; a batch replayed after
  a failure rewrites the same folder, so nothing is counted twice. The
  current state of a key is its row from the latest batch.
* :func:`start_cutoff_slices` appends enriched rows, tagged with the first
  cutoff that includes them, through the exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.operators.features import CUTOFFS, ENTITY_KEYS, LOG_COLUMNS, enrich_log
from clicksight.sources.sinks import first_cutoff
from clicksight.sources.tables import SITE_VISITS_SCHEMA

KEYS = list(ENTITY_KEYS)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log as a stream of Parquet files arriving under ``path``.

    ``path`` is normally a folder that new files land in; a single file is
    read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SITE_VISITS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def start_daily_activity(
    log_stream: DataFrame, state_dir: str, cutoffs: Sequence[int] = CUTOFFS, available_now: bool = True
):
    """Start the stateful per-(entity, day) aggregation; returns the StreamingQuery."""
    last = max(cutoffs)
    daily = (
        log_stream.where(F.col("date") <= last)
        .groupBy(*KEYS, "date")
        .agg(F.sum(F.coalesce(F.col("sum_click"), F.lit(0))).alias("clicks"), F.count(F.lit(1)).alias("rows"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch_id={batch_id}")

    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def current_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest state of every (entity, day): its row from the newest batch."""
    updates = spark.read.schema(UPDATES_SCHEMA).parquet(f"{state_dir}/updates")
    latest = F.max_by(F.struct("clicks", "rows"), F.col("batch_id"))
    return updates.groupBy(*KEYS, "date").agg(latest.alias("__s")).select(*KEYS, "date", "__s.clicks", "__s.rows")


def cumulative_from_daily(daily: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """One row per entity and cutoff with a counted row: total clicks and active days."""
    cutoffs = sorted(cutoffs)
    agg = daily.groupBy(*KEYS).agg(
        *[F.sum(F.when(F.col("date") <= c, F.col("clicks")).otherwise(0)).alias(f"t{c}") for c in cutoffs],
        *[F.count_if(F.col("date") <= c).alias(f"d{c}") for c in cutoffs],
    )
    long = agg.select(
        *KEYS,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).cast("int").alias("cutoff"),
                        F.col(f"t{c}").cast("bigint").alias("total_clicks"),
                        F.col(f"d{c}").cast("bigint").alias("active_days"),
                    )
                    for c in cutoffs
                ]
            )
        ),
    )
    return long.where(F.col("active_days") > 0)


def start_cutoff_slices(
    log_stream: DataFrame, sites: DataFrame, slices_dir: str, cutoffs: Sequence[int] = CUTOFFS, available_now: bool = True
):
    """Append enriched rows, tagged with their first cutoff, to the slice table."""
    enriched = enrich_log(log_stream, sites)
    tagged = enriched.withColumn("first_cutoff", first_cutoff(F.col("date"), cutoffs)).where(F.col("first_cutoff").isNotNull())
    writer = (
        tagged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{slices_dir}/slices")
        .option("checkpointLocation", f"{slices_dir}/checkpoint")
        .partitionBy("first_cutoff")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SLICE_SCHEMA = T.StructType(
    [T.StructField(c, SITE_VISITS_SCHEMA[c].dataType) for c in LOG_COLUMNS]
    + [T.StructField("activity_type", T.StringType()), T.StructField("first_cutoff", T.IntegerType())]
)


def slice_sizes_from_table(spark: SparkSession, slices_dir: str, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Per cutoff: rows, clicks and untyped rows of the stored cumulative slices."""
    cutoffs = sorted(cutoffs)
    stored = spark.read.schema(SLICE_SCHEMA).parquet(f"{slices_dir}/slices")
    row = stored.agg(
        *[F.count_if(F.col("first_cutoff") <= c).alias(f"r{c}") for c in cutoffs],
        *[F.sum(F.when(F.col("first_cutoff") <= c, F.col("sum_click"))).alias(f"c{c}") for c in cutoffs],
        *[F.count_if((F.col("first_cutoff") <= c) & F.col("activity_type").isNull()).alias(f"u{c}") for c in cutoffs],
    )
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).cast("int").alias("cutoff"),
                        F.col(f"r{c}").cast("bigint").alias("slice_rows"),
                        F.coalesce(F.col(f"c{c}"), F.lit(0)).cast("bigint").alias("slice_clicks"),
                        F.col(f"u{c}").cast("bigint").alias("untyped_rows"),
                    )
                    for c in cutoffs
                ]
            )
        )
    )
