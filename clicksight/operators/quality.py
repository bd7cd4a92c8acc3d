"""Data-quality checks. Each returns rows of (check, scope, violations, passed).

Checks are aggregates over the checked tables: a whole rule set is one
grouped pass, and nothing is collected except single-row totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.operators.features import (
    ACTIVITY_TYPES,
    CATEGORICALS,
    CUTOFFS,
    ENTITY_KEYS,
    SITE_KEYS,
    enrich_log,
)
from clicksight.sources.sinks import first_cutoff

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

TEXT = "text"
INTEGER = "integer"

# Required columns and their kind, per input table.
REQUIRED_COLUMNS = {
    "site_visits": (
        ("code_module", TEXT), ("code_presentation", TEXT), ("id_student", INTEGER),
        ("id_site", INTEGER), ("date", INTEGER), ("sum_click", INTEGER),
    ),
    "sites": (("id_site", INTEGER), ("code_module", TEXT), ("code_presentation", TEXT), ("activity_type", TEXT)),
    "enrolments": (
        ("code_module", TEXT), ("code_presentation", TEXT), ("id_student", INTEGER),
        ("num_of_prev_attempts", INTEGER), ("studied_credits", INTEGER), ("final_result", TEXT),
    ) + tuple((c, TEXT) for c in CATEGORICALS),
}


class ValidationError(RuntimeError):
    """Raised in strict mode when any check fails."""


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("check").cast("string"),
        F.col("scope").cast("string"),
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def _report_rows(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame([(c, s, int(v), int(v) == 0) for c, s, v in rows], REPORT_SCHEMA)


def _kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.StringType):
        return TEXT
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    return None


def check_schema(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[tuple[str, str]]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row per table and required column: 1 violation if absent or of another kind.

    Reads only the schemas, so it runs before any job touches the data.
    """
    rows = []
    for table, cols in required.items():
        fields = {f.name: f.dataType for f in tables[table].schema.fields} if table in tables else {}
        for name, kind in cols:
            ok = name in fields and _kind(fields[name]) == kind
            rows.append(("column_typed", f"{table}.{name}", 0 if ok else 1))
    return _report_rows(spark, rows)


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows beyond the first for each key (identical copies count)."""
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))


def check_unique_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One 'unique_key' row per table: rows minus distinct keys."""
    parts = [
        duplicate_key_count(df, keys).select(F.lit("unique_key").alias("check"), F.lit(scope).alias("scope"), "violations")
        for scope, (df, keys) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish(out)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Merge single-row aggregates with disjoint columns into one row, without a join."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def _unpivot_checks(row: DataFrame, checks: Sequence[tuple[str, str, F.Column]]) -> DataFrame:
    return _finish(
        row.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("check"), F.lit(s).alias("scope"), v.cast("bigint").alias("violations"))
                        for c, s, v in checks
                    ]
                )
            )
        )
    )


def check_join(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Enrichment keeps every row and click, and every row finds its site."""
    before = log.agg(F.count(F.lit(1)).alias("rows_before"), F.sum("sum_click").alias("clicks_before"))
    after = enrich_log(log, sites).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sum("sum_click").alias("clicks_after"),
        F.count_if(F.col("activity_type").isNull()).alias("unmatched"),
    )
    row = _one_row(before, after)
    return _unpivot_checks(
        row,
        [
            ("rows_kept", "site_visits", F.abs(F.col("rows_before") - F.col("rows_after"))),
            (
                "clicks_kept",
                "site_visits",
                F.abs(F.coalesce(F.col("clicks_before"), F.lit(0)) - F.coalesce(F.col("clicks_after"), F.lit(0))),
            ),
            ("all_matched", "site_visits", F.col("unmatched")),
        ],
    )


def check_counts(spark: SparkSession, log: DataFrame, expected: Mapping[int, int] | None = None, skip: bool | None = None) -> DataFrame:
    """Rows with ``date <= c`` against caller-given expected counts; skipped by default."""
    if skip is None:
        skip = not expected
    if skip or not expected:
        return spark.createDataFrame([], REPORT_SCHEMA)
    cutoffs = sorted(expected)
    row = log.agg(*[F.count_if(F.col("date") <= c).alias(f"n__{c}") for c in cutoffs])
    return _unpivot_checks(
        row, [("slice_rows", str(c), F.abs(F.col(f"n__{c}") - F.lit(int(expected[c])))) for c in cutoffs]
    )


def check_leakage(tagged: DataFrame, cutoffs: Sequence[int] = CUTOFFS, rows: str | None = None, untyped: str | None = None) -> DataFrame:
    """Per cumulative slice: latest day, rows after the cutoff, untyped rows and share.

    ``tagged`` holds slice rows with their ``first_cutoff`` (the smallest
    slice they belong to), as stored by the cutoff sink; the slice of ``c`` is
    ``first_cutoff <= c``. One grouped pass over the rows, then a tiny
    per-cutoff roll-up. Pre-aggregated input names its row-count and
    untyped-count columns in ``rows`` and ``untyped``.
    """
    cutoffs = sorted(int(c) for c in cutoffs)
    n = F.col(rows) if rows else F.lit(1)
    u = F.col(untyped) if untyped else F.col("activity_type").isNull().cast("long")
    per_tag = tagged.groupBy("first_cutoff").agg(
        F.sum(n).alias("rows"),
        F.max("date").alias("max_date"),
        F.sum(u).alias("untyped"),
        *[F.sum(F.when(F.col("date") > c, n).otherwise(0)).alias(f"late__{c}") for c in cutoffs],
    )
    aggs = []
    for c in cutoffs:
        inside = F.col("first_cutoff") <= c
        aggs += [
            F.sum(F.when(inside, F.col("rows")).otherwise(0)).alias(f"rows__{c}"),
            F.max(F.when(inside, F.col("max_date"))).alias(f"max__{c}"),
            F.sum(F.when(inside, F.col(f"late__{c}")).otherwise(0)).alias(f"late__{c}"),
            F.sum(F.when(inside, F.col("untyped")).otherwise(0)).alias(f"untyped__{c}"),
        ]
    row = per_tag.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).cast("int").alias("cutoff"),
                        F.col(f"max__{c}").cast("int").alias("max_date"),
                        F.coalesce(F.col(f"late__{c}"), F.lit(0)).cast("bigint").alias("late_rows"),
                        F.coalesce(F.col(f"untyped__{c}"), F.lit(0)).cast("bigint").alias("untyped_rows"),
                        F.when(F.coalesce(F.col(f"rows__{c}"), F.lit(0)) == 0, F.lit(0.0))
                        .otherwise(F.col(f"untyped__{c}").cast("double") / F.col(f"rows__{c}").cast("double"))
                        .alias("untyped_share"),
                    )
                    for c in cutoffs
                ]
            )
        )
    )


def tag_first_cutoff(enriched: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Enriched log rows tagged with the first cutoff that includes them."""
    return enriched.withColumn("first_cutoff", first_cutoff(F.col("date"), cutoffs)).where(
        F.col("first_cutoff").isNotNull()
    )


def check_features(features: DataFrame, types: Sequence[str] = ACTIVITY_TYPES) -> DataFrame:
    """Feature-table rules per cutoff in one grouped pass.

    activity_nulls, negative_values and type_over_total count cells;
    label_set is 0 when the labels are exactly {0, 1}.
    """
    activity = ["total_clicks", "active_days"] + [f"{t}_clicks" for t in types]
    activity = [c for c in activity if c in features.columns]
    type_cols = [f"{t}_clicks" for t in types if f"{t}_clicks" in features.columns]

    def total(exprs):
        out = F.lit(0).cast("bigint")
        for e in exprs:
            out = out + e
        return out

    per = features.groupBy("cutoff").agg(
        total([F.count_if(F.col(c).isNull()) for c in activity]).alias("activity_nulls"),
        total([F.count_if(F.col(c) < 0) for c in activity]).alias("negative_values"),
        total([F.count_if(F.col(c) > F.col("total_clicks")) for c in type_cols]).alias("type_over_total"),
        (
            (F.count_if(F.col("label") == 0) == 0)
            | (F.count_if(F.col("label") == 1) == 0)
            | (F.count_if(F.col("label").isNull() | ~F.col("label").isin(0, 1)) > 0)
        ).cast("bigint").alias("label_set"),
    )
    rules = ["activity_nulls", "negative_values", "type_over_total", "label_set"]
    return _finish(
        per.select(
            F.col("cutoff").cast("string").alias("scope"),
            F.inline(F.array(*[F.struct(F.lit(r).alias("check"), F.col(r).alias("violations")) for r in rules])),
        )
    )


def check_day_bound(features: DataFrame, earliest_day: int) -> DataFrame:
    """Rows whose active days exceed the days between the earliest log day and the cutoff."""
    bound = F.col("cutoff") - F.lit(int(earliest_day)) + 1
    per = features.groupBy("cutoff").agg(F.count_if(F.col("active_days") > bound).alias("violations"))
    return _finish(per.select(F.lit("day_bound").alias("check"), F.col("cutoff").cast("string").alias("scope"), "violations"))


def earliest_day(log: DataFrame) -> int | None:
    """Smallest log day (one aggregate value)."""
    return log.agg(F.min("date")).first()[0]


def check_population(features: DataFrame) -> DataFrame:
    """Each cutoff's row count against the first cutoff's."""
    counts = features.groupBy("cutoff").count()
    # The window runs over one row per cutoff, not over feature rows.
    first = F.first("count").over(Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0))
    return _finish(
        counts.select(
            F.lit("same_population").alias("check"),
            F.col("cutoff").cast("string").alias("scope"),
            F.abs(F.col("count") - first).alias("violations"),
        )
    )


def check_monotonic(spark: SparkSession, features: DataFrame, cutoffs: Sequence[int] = CUTOFFS, keys: Sequence[str] = ENTITY_KEYS) -> DataFrame:
    """Entities whose total clicks fall between consecutive cutoffs.

    A lag per entity key (the table is already partitioned by the key, so
    the window adds no shuffle) pairs each cutoff with the previous one.
    """
    cutoffs = sorted(int(c) for c in cutoffs)
    prev_of = F.create_map(*[x for a, b in zip(cutoffs[1:], cutoffs[:-1]) for x in (F.lit(a), F.lit(b))])
    w = Window.partitionBy(*keys).orderBy("cutoff")
    paired = (
        features.select(*keys, "cutoff", "total_clicks")
        .withColumn("prev_cutoff", F.lag("cutoff").over(w))
        .withColumn("prev_total", F.lag("total_clicks").over(w))
        .where(F.col("prev_cutoff") == F.try_element_at(prev_of, F.col("cutoff")))
    )
    per = paired.groupBy("prev_cutoff", "cutoff").agg(
        F.count_if(F.col("total_clicks") < F.col("prev_total")).alias("violations")
    )
    pairs = spark.createDataFrame(
        [(a, b, f"{a}-{b}") for a, b in zip(cutoffs[:-1], cutoffs[1:])],
        "prev_cutoff int, cutoff int, scope string",
    )
    return _finish(
        pairs.join(per, ["prev_cutoff", "cutoff"], "left").select(
            F.lit("monotonic_total").alias("check"), "scope", F.coalesce(F.col("violations"), F.lit(0)).alias("violations")
        )
    )


def union_reports(*reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def raise_on_failure(report: DataFrame) -> None:
    """Strict mode: raise when any check failed (one small aggregate)."""
    failed = report.where(~F.col("passed")).select("check", "scope", "violations").limit(20).collect()
    if failed:
        detail = ", ".join(f"{r['check']}[{r['scope']}]={r['violations']}" for r in failed)
        raise ValidationError(f"validation failed: {detail}")


def input_checks(spark: SparkSession, enrolments: DataFrame, log: DataFrame, sites: DataFrame) -> DataFrame:
    """Schema, key-uniqueness and join checks of the raw inputs."""
    return union_reports(
        check_schema(spark, {"site_visits": log, "sites": sites, "enrolments": enrolments}),
        check_unique_keys({"sites": (sites, SITE_KEYS), "enrolments": (enrolments, ENTITY_KEYS)}),
        check_join(log, sites),
    )


def feature_checks(spark: SparkSession, features: DataFrame, log: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Rules, day bound, population and monotonicity of a long feature table.

    ``log`` only supplies the earliest day; any table with a ``date`` column
    holding the log's earliest day will do.
    """
    first_day = earliest_day(log)
    return union_reports(
        check_features(features),
        check_day_bound(features, first_day if first_day is not None else 0),
        check_population(features),
        check_monotonic(spark, features, cutoffs),
    )

