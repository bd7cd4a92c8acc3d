"""Profiling of long feature tables (one row per entity and cutoff).

Per-column statistics are computed as one grouped aggregate per cutoff and
unpivoted afterwards, so each profile is a single pass over the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksight.functions.columns import round_half_even
from clicksight.operators.joins import bounded_broadcast
from clicksight.operators.features import (
    CATEGORICALS,
    ENTITY_KEYS,
    NUMERIC_FEATURES,
    WEEK_OF_CUTOFF,
)


def _long(per: DataFrame, group: str, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Unpivot ``<field>__<name>`` columns into rows keyed by (group, name)."""
    return per.select(
        group,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("name"), *[F.col(f"{f}__{n}").alias(f) for f in fields])
                    for n in names
                ]
            )
        ),
    )


def missing_profile(features: DataFrame, top: int = 15, group: str = "cutoff") -> DataFrame:
    """Per cutoff: NULL count and percentage of every column, top ``top`` above zero."""
    cols = [c for c in features.columns if c != group]
    per = features.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in cols]
    )
    long = per.select(
        group,
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("missing_count")) for c in cols])),
    ).where(F.col("missing_count") > 0)
    # At most (columns) rows per cutoff: the ranking window is tiny.
    w = Window.partitionBy(group).orderBy(F.col("missing_count").desc(), F.col("column_name"))
    return (
        long.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") <= top)
        .select(
            F.col(group).cast("int").alias(group),
            "column_name",
            F.col("missing_count").cast("bigint"),
            (F.lit(100.0) * F.col("missing_count") / F.col("__rows")).alias("missing_pct"),
        )
    )


def _attach_fences(features: DataFrame, quart: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """Count values strictly outside the 1.5-IQR fences, per group and column."""
    # ``quart`` has one row per group value, bounded by the number of cutoffs.
    joined = features.select(group, *cols).join(F.broadcast(quart), group, "inner")
    per = joined.groupBy(group).agg(
        *[
            F.count_if(
                (F.col(c) < F.col(f"q1__{c}") - 1.5 * (F.col(f"q3__{c}") - F.col(f"q1__{c}")))
                | (F.col(c) > F.col(f"q3__{c}") + 1.5 * (F.col(f"q3__{c}") - F.col(f"q1__{c}")))
            ).alias(f"outliers__{c}")
            for c in cols
        ],
        *[F.first(f"q1__{c}").alias(f"q1__{c}") for c in cols],
        *[F.first(f"q3__{c}").alias(f"q3__{c}") for c in cols],
    )
    out = _long(per, group, cols, ["q1", "q3", "outliers"])
    return out.select(
        F.col(group).cast("int").alias(group),
        F.col("name").alias("feature"),
        F.col("q1").cast("double"),
        F.col("q3").cast("double"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def iqr_outliers(features: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, group: str = "cutoff") -> DataFrame:
    """Exact quartiles (linear interpolation at p(n-1)) and outlier counts.

    Exact percentiles keep each distinct value of a group in memory, which
    suits count-valued features; see :func:`approx_iqr_outliers` otherwise.
    """
    quart = features.groupBy(group).agg(
        *[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"__p__{c}") for c in cols]
    )
    quart = quart.select(
        group,
        *[F.col(f"__p__{c}")[0].alias(f"q1__{c}") for c in cols],
        *[F.col(f"__p__{c}")[1].alias(f"q3__{c}") for c in cols],
    )
    return _attach_fences(features, quart, cols, group)


def approx_iqr_outliers(
    features: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, group: str = "cutoff", accuracy: int = 10_000
) -> DataFrame:
    """Outlier counts against fences from approximate quartiles (bounded memory).

    ``percentile_approx`` returns column values whose rank error is at most
    ``1 / accuracy`` of the count; the counts are exact for those fences.
    """
    quart = features.groupBy(group).agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"__p__{c}")
            for c in cols
        ]
    )
    quart = quart.select(
        group,
        *[F.col(f"__p__{c}")[0].alias(f"q1__{c}") for c in cols],
        *[F.col(f"__p__{c}")[1].alias(f"q3__{c}") for c in cols],
    )
    return _attach_fences(features, quart, cols, group)


def approx_cutoff_summary(
    features: DataFrame, cols: Sequence[str] = ("total_clicks", "active_days"), group: str = "cutoff", accuracy: int = 10_000
) -> DataFrame:
    """Per cutoff and column: exact rows and approximate quartiles and median."""
    per = features.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"p__{c}") for c in cols],
    )
    return per.select(
        F.col(group).cast("int").alias(group),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col("__rows").cast("bigint").alias("rows"),
                        F.col(f"p__{c}")[0].cast("double").alias("p25"),
                        F.col(f"p__{c}")[1].cast("double").alias("p50"),
                        F.col(f"p__{c}")[2].cast("double").alias("p75"),
                    )
                    for c in cols
                ]
            )
        ),
    )


def cutoff_summary(features: DataFrame, n_features: int = 18, group: str = "cutoff") -> DataFrame:
    """Per cutoff: dataset name, rows, feature count, class counts, imbalance, median total."""
    names = F.create_map(*[x for c, w in WEEK_OF_CUTOFF.items() for x in (F.lit(c), F.lit(f"week{w}"))])
    per = features.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.percentile(F.col("total_clicks").cast("double"), 0.5).alias("median_total"),
    )
    return per.select(
        F.coalesce(F.try_element_at(names, F.col(group)), F.concat(F.lit("cutoff"), F.col(group).cast("string"))).alias("dataset"),
        F.col(group).cast("int").alias(group),
        F.col("rows").cast("bigint"),
        F.lit(int(n_features)).alias("features"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        round_half_even(F.lit(100.0) * F.col("negatives") / F.col("rows"), 1).alias("imbalance_pct"),
        F.col("median_total").cast("double"),
    )


def class_balance(features: DataFrame, group: str = "cutoff") -> DataFrame:
    """Per cutoff and label (0 and 1 always present): count and share."""
    per = features.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col("label") == 0).alias("n0"),
        F.count_if(F.col("label") == 1).alias("n1"),
    )
    return per.select(
        F.col(group).cast("int").alias(group),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("label"),
                        F.col(f"n{k}").cast("bigint").alias("entities"),
                        (F.col(f"n{k}") / F.col("__rows")).cast("double").alias("share"),
                    )
                    for k in (0, 1)
                ]
            )
        ),
    )


def engagement_trend(features: DataFrame, group: str = "cutoff") -> DataFrame:
    """Per cutoff: entities, mean total clicks and mean active days (zeros included)."""
    return features.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.avg(F.col("total_clicks").cast("double")).alias("mean_total_clicks"),
        F.avg(F.col("active_days").cast("double")).alias("mean_active_days"),
    ).select(F.col(group).cast("int").alias(group), "entities", "mean_total_clicks", "mean_active_days")


def label_correlation(features: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, top: int = 15, group: str = "cutoff") -> DataFrame:
    """Pearson correlation of each numeric feature with the label, strongest ``top``.

    Computed from population moments over rows where the feature is present; features that
    are constant there (or have undefined correlation) are left out.
    """
    y = F.col("label").cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        ok = x.isNotNull() & y.isNotNull()
        aggs += [
            F.var_pop(F.when(ok, x)).alias(f"vx__{c}"),
            F.var_pop(F.when(ok, y)).alias(f"vy__{c}"),
            F.covar_pop(F.when(ok, x), F.when(ok, y)).alias(f"cxy__{c}"),
        ]
    per = features.groupBy(group).agg(*aggs)
    long = _long(per, group, cols, ["vx", "vy", "cxy"])
    corr = long.where((F.col("vx") > 0) & (F.col("vy") > 0)).select(
        group, F.col("name").alias("feature"), (F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation")
    ).where(F.col("correlation").isNotNull() & ~F.isnan("correlation"))
    # At most len(cols) rows per cutoff: the ranking window is tiny.
    w = Window.partitionBy(group).orderBy(F.abs("correlation").desc(), F.col("feature"))
    return (
        corr.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(F.col(group).cast("int").alias(group), "feature", "correlation", F.col("rank").cast("int"))
    )


def outcome_rate(entities: DataFrame, attributes: Sequence[str] = CATEGORICALS) -> DataFrame:
    """Favourable-outcome percentage per attribute value (NULL values left out)."""
    long = entities.select(
        "label",
        F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])),
    ).where(F.col("value").isNotNull())
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        (F.lit(100.0) * F.avg(F.col("label").cast("double"))).alias("positive_pct"),
    )


def feature_catalog(
    features: DataFrame,
    notes: DataFrame,
    cutoff: int = 27,
    categoricals: Sequence[str] = CATEGORICALS,
    numerics: Sequence[str] = NUMERIC_FEATURES,
    keys: Sequence[str] = ENTITY_KEYS,
) -> DataFrame:
    """One row per feature: caller notes, kind, missing, outlier and duplicate-key counts."""
    at = features.where(F.col("cutoff") == cutoff)
    missing = at.agg(*[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in list(categoricals) + list(numerics)])
    dup = at.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_keys"))
    outliers = iqr_outliers(at, numerics).select(F.col("feature"), F.col("outliers").alias("outlier_count"))

    # ``missing`` and ``dup`` are single rows; merge them without a join.
    one = missing.unionByName(dup, allowMissingColumns=True)
    one = one.agg(*[F.max(c).alias(c) for c in one.columns])
    prof = one.select(
        F.col("duplicate_keys"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("data_type"), F.col(f"m__{c}").alias("missing_count")) for c in categoricals],
                *[F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("data_type"), F.col(f"m__{c}").alias("missing_count")) for c in numerics],
            )
        ),
    )
    note_cols = notes.select("feature", "source_table", "definition", "availability", "leakage_note")
    return (
        prof.join(outliers, "feature", "left")
        .join(bounded_broadcast(note_cols.dropDuplicates(["feature"])), "feature", "left")
        .select(
            "feature", "source_table", "definition", "availability", "leakage_note", "data_type",
            F.col("missing_count").cast("bigint"),
            F.col("outlier_count").cast("bigint"),
            F.col("duplicate_keys").cast("bigint"),
        )
    )
