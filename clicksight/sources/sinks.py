"""Table sinks: whole-table overwrite and the cumulative cutoff layout."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "written bigint, folder string, schema string, slice_rows map<string, bigint>"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Overwrite ``path`` with ``df``; CSV output carries a header."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def first_cutoff(day: F.Column, cutoffs: Sequence[int]) -> F.Column:
    """Smallest cutoff ``c`` with ``day <= c``; NULL when the day is after all of them."""
    expr = F.lit(None).cast("int")
    for c in sorted(cutoffs, reverse=True):
        expr = F.when(day <= F.lit(c), F.lit(c)).otherwise(expr)
    return expr


def write_cutoff_slices(enriched: DataFrame, path: str, cutoffs: Sequence[int], day_col: str = "date") -> dict[int, int]:
    """Store every log row once, tagged with the first cutoff that includes it; return each slice's size.

    The slice of cutoff ``c`` is then ``first_cutoff <= c``, which partition
    pruning answers without rereading rows of later cutoffs. Rows after the
    last cutoff are not stored.

    Each run writes a folder of its own and enters it in the manifest when it is
    complete, with its schema and sizes, which are counted while the rows are
    written. Readers see the last entry: a run replaces the one before in one step,
    and a run that fails changes nothing. Older folders stay until their owner
    deletes them.
    """
    tagged = enriched.withColumn("first_cutoff", first_cutoff(F.col(day_col), cutoffs)).where(
        F.col("first_cutoff").isNotNull()
    )
    sizes, folder = Observation(), f"rows-{uuid.uuid4().hex}"
    counts = [F.count_if(F.col("first_cutoff") <= c).alias(str(c)) for c in cutoffs]
    tagged.observe(sizes, *counts).write.partitionBy("first_cutoff").parquet(f"{path}/{folder}")
    found = {int(c): n for c, n in sizes.get.items()}
    entry = [(time.time_ns(), folder, tagged.schema.json(), sizes.get)]
    enriched.sparkSession.createDataFrame(entry, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/manifest")
    return found


def read_cutoff_slice(spark: SparkSession, path: str, cutoff: int) -> DataFrame:
    """The cumulative slice of one cutoff from :func:`write_cutoff_slices` output."""
    return read_tagged_rows(spark, path).where(F.col("first_cutoff") <= cutoff).drop("first_cutoff")


def read_tagged_rows(spark: SparkSession, path: str) -> DataFrame:
    """All stored log rows with their ``first_cutoff``; also an empty table has its columns."""
    last = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest").orderBy(F.desc("written")).first()
    return spark.read.schema(T.StructType.fromJson(json.loads(last["schema"]))).parquet(f"{path}/{last['folder']}")
