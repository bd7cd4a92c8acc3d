"""Feature, slice, check and profile jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that persist results write under ``output_dir`` (default:
a fresh folder under the cluster's shared checkpoint root).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators import features as feat
from clicksight.operators import profile, quality
from clicksight.plans.inputs import features_of, load_inputs
from clicksight.session import new_output_dir
from clicksight.sources.sinks import read_tagged_rows, write_cutoff_slices, write_table
from clicksight.sources.tables import read_feature_notes


def cutoff_features_job(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = feat.CUTOFFS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flagship: build, validate and write the labelled feature table of every cutoff.

    Writes ``features`` (partitioned by cutoff), ``checks``, ``catalogue`` and
    ``summary`` under ``output_dir`` and returns the written feature table.
    In strict mode a failed check raises before anything is written.
    """
    out = output_dir or new_output_dir(spark, "cutoff_features")
    i = load_inputs(spark, data_dir)
    # The log is scanned once: the per-(entity, day) aggregate feeds the
    # features, the leakage check and the earliest day of the bound check.
    enriched = feat.enrich_log(i.site_visits.where(F.col("date") <= max(cutoffs)), i.sites)
    daily = feat.daily_activity(enriched).persist()
    features = feat.features_from_daily(feat.labelled_entities(i.enrolments), daily, cutoffs).persist()
    leak = quality.check_leakage(quality.tag_first_cutoff(daily, cutoffs), cutoffs, rows="rows", untyped="untyped_rows")
    leak_report = leak.select(
        F.lit("no_late_rows").alias("check"), F.col("cutoff").cast("string").alias("scope"), F.col("late_rows").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)
    report = quality.union_reports(leak_report, quality.feature_checks(spark, features, daily, cutoffs))
    if strict:
        report = report.persist()
        quality.raise_on_failure(report)
    write_table(report, f"{out}/checks")
    write_table(features, f"{out}/features", partition_by=["cutoff"])
    written = spark.read.parquet(f"{out}/features")
    write_table(profile.feature_catalog(written, read_feature_notes(spark, data_dir)), f"{out}/catalogue")
    write_table(profile.cutoff_summary(written), f"{out}/summary")
    features.unpersist()
    daily.unpersist()
    report.unpersist()
    return written.select(*feat.FEATURE_TABLE_COLUMNS)


def cutoff_slices_job(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = feat.CUTOFFS,
    expected_counts: Mapping[int, int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich the whole log and write one cumulative slice per cutoff; return slice sizes.

    Schema checks run first and fail the job; duplicate lookup keys and the
    join's row and click preservation are checked and written as a report.
    Each row is stored once, under the first cutoff that includes it.
    """
    out = output_dir or new_output_dir(spark, "cutoff_slices")
    i = load_inputs(spark, data_dir)
    schema_report = quality.check_schema(spark, {"site_visits": i.site_visits, "sites": i.sites})
    quality.raise_on_failure(schema_report.where(F.col("scope").rlike("^(site_visits|sites)\\.")))
    report = quality.union_reports(
        quality.check_unique_keys({"sites": (i.sites, feat.SITE_KEYS)}),
        quality.check_join(i.site_visits, i.sites),
        quality.check_counts(spark, i.site_visits, expected_counts),
    )
    write_table(report, f"{out}/checks")
    enriched = feat.enrich_log(i.site_visits, i.sites)
    write_cutoff_slices(enriched, f"{out}/slices", cutoffs)
    per = read_tagged_rows(spark, f"{out}/slices").groupBy("first_cutoff").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sum_click").alias("clicks"),
        F.count_if(F.col("activity_type").isNull()).alias("untyped"),
    )
    cs = sorted(cutoffs)
    row = per.agg(
        *[F.sum(F.when(F.col("first_cutoff") <= c, F.col("rows")).otherwise(0)).alias(f"r{c}") for c in cs],
        *[F.sum(F.when(F.col("first_cutoff") <= c, F.col("clicks")).otherwise(0)).alias(f"c{c}") for c in cs],
        *[F.sum(F.when(F.col("first_cutoff") <= c, F.col("untyped")).otherwise(0)).alias(f"u{c}") for c in cs],
    )
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).cast("int").alias("cutoff"),
                        F.coalesce(F.col(f"r{c}"), F.lit(0)).cast("bigint").alias("slice_rows"),
                        F.coalesce(F.col(f"c{c}"), F.lit(0)).cast("bigint").alias("slice_clicks"),
                        F.coalesce(F.col(f"u{c}"), F.lit(0)).cast("bigint").alias("untyped_rows"),
                    )
                    for c in cs
                ]
            )
        )
    )


def wide_features_job(spark: SparkSession, data_dir: str, cutoff: int = 27) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return feat.wide_features(i.enrolments, i.site_visits, i.sites, cutoff)


def enrich_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return feat.enrich_log(i.site_visits, i.sites)


def labelled_enrolments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.labelled_entities(load_inputs(spark, data_dir).enrolments)


def outcome_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.outcome_flags(load_inputs(spark, data_dir).enrolments)


def activity_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return feat.activity_domain(spark, i.site_visits, i.sites)


def engagement_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return feat.engagement_by_type(spark, i.enrolments, i.site_visits, i.sites)


def feature_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_groups(spark, features_of(spark, data_dir))


# Checks -------------------------------------------------------------------

def check_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs_raw(spark, data_dir)
    return quality.check_schema(spark, i)


def load_inputs_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The inputs as stored, without declared schemas, for schema checks."""
    base = data_dir.rstrip("/")
    return {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("site_visits", "sites", "enrolments")}


def check_unique_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.check_unique_keys({"sites": (i.sites, feat.SITE_KEYS), "enrolments": (i.enrolments, feat.ENTITY_KEYS)})


def check_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return quality.check_join(i.site_visits, i.sites)


def check_counts_job(spark: SparkSession, data_dir: str, expected: Mapping[int, int] | None = None, skip: bool | None = None) -> DataFrame:
    return quality.check_counts(spark, load_inputs(spark, data_dir).site_visits, expected, skip)


def check_leakage_job(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = feat.CUTOFFS) -> DataFrame:
    i = load_inputs(spark, data_dir)
    tagged = quality.tag_first_cutoff(feat.enrich_log(i.site_visits, i.sites), cutoffs)
    return quality.check_leakage(tagged, cutoffs)


def check_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_features(features_of(spark, data_dir))


def check_day_bound_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    first = quality.earliest_day(i.site_visits)
    return quality.check_day_bound(features_of(spark, data_dir), first if first is not None else 0)


def check_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_population(features_of(spark, data_dir))


def check_monotonic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_monotonic(spark, features_of(spark, data_dir))


def validation_report_job(spark: SparkSession, data_dir: str, strict: bool = False, output_dir: str | None = None) -> DataFrame:
    """Every input and feature check in one report; strict mode raises before writing."""
    raw = load_inputs_raw(spark, data_dir)
    i = load_inputs(spark, data_dir)
    features = features_of(spark, data_dir).persist()
    report = quality.union_reports(
        quality.check_schema(spark, raw),
        quality.check_unique_keys({"sites": (i.sites, feat.SITE_KEYS), "enrolments": (i.enrolments, feat.ENTITY_KEYS)}),
        quality.check_join(i.site_visits, i.sites),
        quality.feature_checks(spark, features, i.site_visits),
    )
    out = output_dir or new_output_dir(spark, "validation_report")
    report = report.persist()
    if strict:
        quality.raise_on_failure(report)
    write_table(report, f"{out}/report")
    features.unpersist()
    report.unpersist()
    return spark.read.parquet(f"{out}/report")


# Profiles -----------------------------------------------------------------

def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_profile(features_of(spark, data_dir))


def iqr_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_outliers(features_of(spark, data_dir))


def approx_iqr_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_iqr_outliers(features_of(spark, data_dir))


def approx_cutoff_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_cutoff_summary(features_of(spark, data_dir))


def feature_catalog_job(spark: SparkSession, data_dir: str, cutoff: int = 27, output_dir: str | None = None) -> DataFrame:
    cat = profile.feature_catalog(features_of(spark, data_dir, cutoffs=(cutoff,)), read_feature_notes(spark, data_dir), cutoff)
    out = output_dir or new_output_dir(spark, "feature_catalog")
    write_table(cat, f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


def cutoff_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    summary = profile.cutoff_summary(features_of(spark, data_dir))
    out = output_dir or new_output_dir(spark, "cutoff_summary")
    write_table(summary, f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(features_of(spark, data_dir))


def engagement_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.engagement_trend(features_of(spark, data_dir))


def label_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_correlation(features_of(spark, data_dir))


def outcome_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_rate(feat.labelled_entities(load_inputs(spark, data_dir).enrolments))
