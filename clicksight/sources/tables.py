"""Declared schemas and readers for the input tables.

Every source is read with a declared schema, so a type drift in the files
fails the scan instead of silently changing the features. Readers select
only what callers ask for; Catalyst prunes the Parquet columns and pushes
filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENROLMENTS_SCHEMA = T.StructType(
    [
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("highest_education", T.StringType()),
        T.StructField("imd_band", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("num_of_prev_attempts", T.LongType()),
        T.StructField("studied_credits", T.LongType()),
        T.StructField("disability", T.StringType()),
        T.StructField("final_result", T.StringType()),
    ]
)

SITE_VISITS_SCHEMA = T.StructType(
    [
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("id_site", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("sum_click", T.LongType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("id_site", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("week_from", T.IntegerType()),
        T.StructField("week_to", T.IntegerType()),
    ]
)

FEATURE_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("leakage_note", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_stored_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise if a declared column is absent or neither of its type nor, like it, a whole number."""
    types = {field.name: field.dataType for field in stored}
    wrong = [
        field.name
        for field in declared
        if types.get(field.name) != field.dataType
        and not (isinstance(field.dataType, T.IntegralType) and isinstance(types.get(field.name), T.IntegralType))
    ]
    if wrong:
        raise ValueError(f"table {name}: columns missing or of another type: {', '.join(wrong)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with a declared schema when given.

    Spark fills a declared column that the files lack with nulls, so the stored
    schema is compared first; a missing or differently typed column raises.
    """
    reader = spark.read
    if schema is not None:
        check_stored_schema(name, spark.read.parquet(table_path(data_dir, name)).schema, schema)
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrolments", ENROLMENTS_SCHEMA)


def read_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_visits", SITE_VISITS_SCHEMA)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites", SITES_SCHEMA)


def read_feature_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_notes", FEATURE_NOTES_SCHEMA)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Headed CSV scan: inferred types, or a declared schema checked by header name."""
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    df = reader.csv(path)
    if columns is not None:
        df = df.select(*columns)
    return df
