"""Text exports of the click log: writing them, and reading them back with nothing lost.

An export is delimited text with a header. Codes may hold delimiters, quotes, line
breaks and outer white space, and come back exactly. Ids and days are strict: a value
that is no whole number rejects its record. Clicks are lenient: an unreadable value
becomes null and the record stays. Rejected records go to a quarantine table as they
were received, with the column that failed, so every record is accounted for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.functions.columns import strip_unicode

CODES = ("code_module", "code_presentation")
STRICT = {"id_student": "bigint", "id_site": "bigint", "date": "int"}
LENIENT = {"sum_click": "bigint"}
COLUMNS = (*CODES, *STRICT, *LENIENT)
MALFORMED = "_malformed"
# What the reader puts in place of a field with nothing in it, as opposed to a quoted empty text.
ABSENT = "\0absent\0"
TEXT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text_export(log: DataFrame, path: str) -> None:
    """Write ``log`` as delimited text with a header; nulls are empty fields."""
    log.write.options(**TEXT_OPTIONS).csv(path)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """All columns of an export as text, and ``_malformed``: a record with too few or too many fields, as it stands.

    The header is checked first; a missing column raises before any record is read.
    """
    reader = spark.read.options(**TEXT_OPTIONS | {"emptyValue": "", "nullValue": ABSENT}).option("multiLine", True)
    header = reader.csv(path).columns
    missing = [name for name in COLUMNS if name not in header]
    if missing:
        raise ValueError(f"export {path}: columns missing from the header: {', '.join(missing)}")
    schema = ", ".join(f"`{name}` string" for name in (*header, MALFORMED))
    return reader.option("columnNameOfCorruptRecord", MALFORMED).schema(schema).csv(path).select(*COLUMNS, MALFORMED)


def whole_number(text: str, kind: str) -> Column:
    """The number in a text column, outer white space ignored; null if it is none or does not fit."""
    return F.regexp_extract(strip_unicode(text), r"\A([+-]?[0-9]+)\z", 1).try_cast(kind)


def parsed(received: DataFrame) -> DataFrame:
    """``received`` with a struct ``typed`` and ``failed``: the first column that rejects the record, or null."""
    typed = F.struct(*CODES, *(whole_number(name, kind).alias(name) for name, kind in (STRICT | LENIENT).items()))
    failed = F.when(F.col(MALFORMED).isNotNull(), F.lit("(fields)"))
    rows = received.withColumn("typed", typed)
    return rows.withColumn("failed", F.coalesce(failed, *(F.when(F.col(f"typed.{name}").isNull(), F.lit(name)) for name in STRICT)))


def ingest_log_export(spark: SparkSession, path: str, output_dir: str, strict: bool = False) -> DataFrame:
    """Turn the export at ``path`` into a typed table and account for every record.

    Writes ``site_visits.parquet`` (accepted records), ``rejected.parquet`` (rejected ones
    with the failing column) and the returned report, one row per pair of codes, under
    ``output_dir``. With ``strict``, a rejected record raises before anything is written.
    """
    records = parsed(read_text_export(spark, path)).persist(StorageLevel.DISK_ONLY)
    try:
        bad = records.where("failed is not null")
        if strict and (first := bad.first()):
            raise ValueError(f"export {path}: record rejected for column {first['failed']}: {first[first['failed']] if first['failed'] in COLUMNS else first[MALFORMED]!r}")
        records.where("failed is null").select("typed.*").write.parquet(f"{output_dir}/site_visits.parquet")
        bad.drop("typed").write.parquet(f"{output_dir}/rejected.parquet")
        good, day = F.col("failed").isNull(), F.when(F.col("failed").isNull(), F.col("typed.date"))
        clicks = F.when(good, F.col("typed.sum_click"))
        records.groupBy(*CODES).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(good).alias("accepted"),
            F.count_if(~good).alias("rejected"),
            F.count_if(good & (F.length("sum_click") > 0) & F.col("typed.sum_click").isNull()).alias("unreadable_clicks"),
            F.coalesce(F.sum(clicks), F.lit(0)).cast("bigint").alias("clicks"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        ).write.parquet(f"{output_dir}/report.parquet")
    finally:
        records.unpersist()
    return spark.read.parquet(f"{output_dir}/report.parquet")
