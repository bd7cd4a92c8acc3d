"""Feature building: enrichment, labelling, cumulative cutoff features.

The central question: for every entity, what activity was visible at each
cutoff day, and what was its outcome? Everything is one lazy plan per
table: the log is scanned once with the largest cutoff pushed into the scan,
enriched by a broadcast lookup join, shuffled by entity, aggregated per day and
per entity with one conditional aggregate per cutoff, and joined
once to the entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.functions.columns import clean_category, outcome_flag, outcome_label
from clicksight.operators.joins import bounded_broadcast

# Entity key, lookup key and log columns of the enrolment data model.
ENTITY_KEYS = ("code_module", "code_presentation", "id_student")
SITE_KEYS = ("id_site", "code_module", "code_presentation")
LOG_COLUMNS = ("code_module", "code_presentation", "id_student", "id_site", "date", "sum_click")

# Inclusive day cutoffs of weeks 2, 4, 6 and 8 (7 * week - 1).
CUTOFFS = (13, 27, 41, 55)
WEEK_OF_CUTOFF = {13: 2, 27: 4, 41: 6, 55: 8}

# Activity types counted by the main recipe, in feature order.
ACTIVITY_TYPES = ("oucontent", "quiz", "resource", "homepage", "subpage", "glossary", "oucollaborate", "forumng")

# Activity types the wide recipe always names, in column order.
WIDE_TYPES = ("forumng", "homepage", "oucontent", "quiz", "resource", "subpage", "url", "page")

# Entity attributes used as features.
CATEGORICALS = ("gender", "region", "highest_education", "imd_band", "age_band", "disability")
NUMERIC_ATTRIBUTES = ("num_of_prev_attempts", "studied_credits")

ACTIVITY_COLUMNS = ("total_clicks", "active_days") + tuple(f"{t}_clicks" for t in ACTIVITY_TYPES)
NUMERIC_FEATURES = NUMERIC_ATTRIBUTES + ACTIVITY_COLUMNS
FEATURES = CATEGORICALS + NUMERIC_FEATURES
FEATURE_TABLE_COLUMNS = (
    ENTITY_KEYS + ("cutoff",) + CATEGORICALS + NUMERIC_ATTRIBUTES + ACTIVITY_COLUMNS + ("label",)
)


def site_lookup(sites: DataFrame) -> DataFrame:
    """Site key to activity type, identical rows once."""
    return sites.select(*SITE_KEYS, "activity_type").dropDuplicates()


def enrich_log(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``activity_type`` to every log row (NULL when no site matches).

    A many-to-one left join against the deduplicated lookup, broadcast after
    a size check: a shuffle join on the site key would send the busiest
    site's rows, a large share of the log, to a single task.
    """
    lookup = bounded_broadcast(site_lookup(sites))
    return log.select(*LOG_COLUMNS).join(lookup, list(SITE_KEYS), "left").select(*LOG_COLUMNS, "activity_type")


def distinct_entities(enrolments: DataFrame) -> DataFrame:
    """Identical rows once, hash-partitioned by the entity key.

    Partitioning by the key first serves both the deduplication and the
    later join on the key, so the entity table is shuffled once.
    """
    return enrolments.repartition(*ENTITY_KEYS).dropDuplicates()


def labelled_entities(enrolments: DataFrame) -> DataFrame:
    """Entities with a 0/1 label and cleaned categoricals.

    Identical rows count once; outcomes other than the four known ones drop
    the row. Categoricals lose outer Unicode white space and the sentinels
    ``""`` and ``"?"``; nothing is imputed.
    """
    return (
        distinct_entities(enrolments)
        .select(
            *ENTITY_KEYS,
            *[clean_category(c).alias(c) for c in CATEGORICALS],
            *NUMERIC_ATTRIBUTES,
            outcome_label("final_result").alias("label"),
        )
        .where(F.col("label").isNotNull())
    )


def outcome_flags(enrolments: DataFrame) -> DataFrame:
    """One row per enrolment with a 0/1 target; unknown outcomes count as 0."""
    return distinct_entities(enrolments).select(
        *ENTITY_KEYS, "final_result", outcome_flag("final_result").alias("target")
    )


def daily_activity(enriched: DataFrame, types: Sequence[str] = ACTIVITY_TYPES, max_day: int | None = None) -> DataFrame:
    """One row per (entity, day): total clicks and clicks of each listed type.

    NULL clicks add 0, but the row still makes the day active. Log rows are
    shuffled by entity while they are narrow, so a later grouping by entity or
    by entity and day needs no second shuffle of the wide daily rows.
    """
    df = enriched
    if max_day is not None:
        df = df.where(F.col("date") <= max_day)
    df = df.select(*ENTITY_KEYS, "date", "activity_type", "sum_click").repartition(*ENTITY_KEYS)
    clicks = F.coalesce(F.col("sum_click"), F.lit(0))
    return df.groupBy(*ENTITY_KEYS, "date").agg(
        F.sum(clicks).alias("clicks"),
        *[F.sum(F.when(F.col("activity_type") == t, clicks).otherwise(0)).alias(f"{t}_clicks") for t in types],
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("activity_type").isNull()).alias("untyped_rows"),
    )


def cumulative_activity(daily: DataFrame, cutoffs: Sequence[int], types: Sequence[str] = ACTIVITY_TYPES) -> DataFrame:
    """Per entity, one column per cutoff and measure: ``<measure>__<cutoff>``."""
    aggs = []
    for c in cutoffs:
        seen = F.col("date") <= c
        aggs.append(F.sum(F.when(seen, F.col("clicks")).otherwise(0)).alias(f"total_clicks__{c}"))
        aggs.append(F.count_if(seen).alias(f"active_days__{c}"))
        for t in types:
            aggs.append(F.sum(F.when(seen, F.col(f"{t}_clicks")).otherwise(0)).alias(f"{t}_clicks__{c}"))
    return daily.groupBy(*ENTITY_KEYS).agg(*aggs)


def cutoff_features(
    enrolments: DataFrame,
    log: DataFrame,
    sites: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    types: Sequence[str] = ACTIVITY_TYPES,
) -> DataFrame:
    """One labelled feature row per entity and cutoff (long layout).

    Activity features count log rows with ``date <= cutoff``; entities with
    no such rows get zeros. Log rows of no entity are ignored.
    """
    cutoffs = sorted(int(c) for c in cutoffs)
    enriched = enrich_log(log.where(F.col("date") <= cutoffs[-1]), sites)
    return features_from_daily(labelled_entities(enrolments), daily_activity(enriched, types), cutoffs, types)


def features_from_daily(
    entities: DataFrame, daily: DataFrame, cutoffs: Sequence[int] = CUTOFFS, types: Sequence[str] = ACTIVITY_TYPES
) -> DataFrame:
    """Long feature table from labelled entities and per-(entity, day) activity."""
    cutoffs = sorted(int(c) for c in cutoffs)
    wide = cumulative_activity(daily, cutoffs, types)
    joined = entities.join(wide, list(ENTITY_KEYS), "left")

    measures = ["total_clicks", "active_days"] + [f"{t}_clicks" for t in types]
    per_cutoff = F.array(
        *[
            F.struct(
                F.lit(c).cast("int").alias("cutoff"),
                *[F.coalesce(F.col(f"{m}__{c}"), F.lit(0)).cast("bigint").alias(m) for m in measures],
            )
            for c in cutoffs
        ]
    )
    exploded = joined.select(*ENTITY_KEYS, *CATEGORICALS, *NUMERIC_ATTRIBUTES, "label", F.inline(per_cutoff))
    return exploded.select(*ENTITY_KEYS, "cutoff", *CATEGORICALS, *NUMERIC_ATTRIBUTES, *measures, "label")


def feature_table_for(features: DataFrame, cutoff: int) -> DataFrame:
    """Rows of one cutoff, with activity columns suffixed ``_week<N>``."""
    week = WEEK_OF_CUTOFF.get(cutoff, cutoff)
    df = features.where(F.col("cutoff") == cutoff).drop("cutoff")
    return df.withColumnsRenamed({c: f"{c}_week{week}" for c in ACTIVITY_COLUMNS if c in df.columns})


def observed_types(enriched: DataFrame) -> list[str]:
    """Distinct non-NULL activity types of ``enriched``, sorted.

    The result is bounded by the lookup's type domain, not by the log.
    """
    rows = enriched.where(F.col("activity_type").isNotNull()).select("activity_type").distinct().collect()
    return sorted(r[0] for r in rows)


def wide_features(
    enrolments: DataFrame,
    log: DataFrame,
    sites: DataFrame,
    cutoff: int = 27,
    named_types: Sequence[str] = WIDE_TYPES,
    suffix: str = "_w4",
) -> DataFrame:
    """Second recipe: raw entities with a 0/1 target and pivoted activity.

    Every observed type gets a clicks column: the named types as
    ``<type>_clicks<suffix>`` (0 when unseen), any other type under its raw
    name. Entities without counted rows keep NULL activity columns.
    """
    entities = distinct_entities(enrolments).withColumn("target", outcome_flag("final_result"))
    enriched = enrich_log(log.where(F.col("date") <= cutoff), sites)
    seen = observed_types(enriched)
    extra = [t for t in seen if t not in named_types]
    clicks = F.coalesce(F.col("sum_click"), F.lit(0))
    aggs = [
        F.sum(clicks).alias(f"total_clicks{suffix}"),
        F.count_distinct("date").alias(f"active_days{suffix}"),
        F.count_distinct("id_site").alias(f"unique_sites{suffix}"),
    ]
    aggs += [F.sum(F.when(F.col("activity_type") == t, clicks).otherwise(0)).alias(f"{t}_clicks{suffix}") for t in named_types]
    aggs += [F.sum(F.when(F.col("activity_type") == t, clicks).otherwise(0)).alias(t) for t in extra]
    activity = enriched.groupBy(*ENTITY_KEYS).agg(*aggs).withColumn(
        f"clicks_per_active_day{suffix}",
        F.col(f"total_clicks{suffix}").cast("double") / F.col(f"active_days{suffix}").cast("double"),
    )
    base_cols = [*ENTITY_KEYS, *CATEGORICALS, *NUMERIC_ATTRIBUTES]
    base_cols += [c for c in entities.columns if c not in (*base_cols, "target")] + ["target"]
    activity_cols = (
        [f"total_clicks{suffix}", f"active_days{suffix}", f"unique_sites{suffix}"]
        + [f"{t}_clicks{suffix}" for t in named_types]
        + [f"clicks_per_active_day{suffix}"]
        + extra
    )
    return entities.select(*base_cols).join(activity, list(ENTITY_KEYS), "left").select(*base_cols, *activity_cols)


def activity_domain(
    spark: SparkSession,
    log: DataFrame,
    sites: DataFrame,
    last_cutoff: int = CUTOFFS[-1],
    configured: Sequence[str] = ACTIVITY_TYPES,
) -> DataFrame:
    """Configured versus observed activity types up to the last cutoff.

    ``observed`` marks types seen in the enriched log; ``list_position`` is the
    1-based position in the configured list (NULL when not configured).
    """
    observed = (
        enrich_log(log.where(F.col("date") <= last_cutoff), sites)
        .where(F.col("activity_type").isNotNull())
        .select("activity_type")
        .distinct()
        .withColumn("observed", F.lit(True))
    )
    conf = spark.createDataFrame(
        [(t, i + 1) for i, t in enumerate(configured)],
        T.StructType([T.StructField("activity_type", T.StringType()), T.StructField("list_position", T.IntegerType())]),
    )
    return (
        conf.join(observed, "activity_type", "full")
        .select(
            "activity_type",
            F.col("list_position").cast("int"),
            F.coalesce(F.col("observed"), F.lit(False)).alias("observed"),
        )
    )


def engagement_by_type(
    spark: SparkSession,
    enrolments: DataFrame,
    log: DataFrame,
    sites: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    types: Sequence[str] = ACTIVITY_TYPES,
) -> DataFrame:
    """Per cutoff and configured type: clicks, engaged entities, share of all clicks.

    Only log rows of labelled entities count. One grouping per (entity, type)
    keeps the first day and the cumulative clicks at each cutoff; a second,
    tiny grouping per type turns them into totals and entity counts.
    """
    cutoffs = sorted(int(c) for c in cutoffs)
    entities = labelled_entities(enrolments).select(*ENTITY_KEYS)
    enriched = enrich_log(log.where(F.col("date") <= cutoffs[-1]), sites).join(entities, list(ENTITY_KEYS), "left_semi")
    clicks = F.coalesce(F.col("sum_click"), F.lit(0))
    per_entity = enriched.groupBy(*ENTITY_KEYS, "activity_type").agg(
        F.min("date").alias("first_day"),
        *[F.sum(F.when(F.col("date") <= c, clicks).otherwise(0)).alias(f"clicks__{c}") for c in cutoffs],
    )
    per_type = per_entity.groupBy("activity_type").agg(
        *[F.sum(f"clicks__{c}").alias(f"clicks__{c}") for c in cutoffs],
        *[F.count_if(F.col("first_day") <= c).alias(f"entities__{c}") for c in cutoffs],
    )
    long = per_type.select(
        "activity_type",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("cutoff"),
                        F.col(f"clicks__{c}").alias("clicks"),
                        F.col(f"entities__{c}").alias("entities"),
                    )
                    for c in cutoffs
                ]
            )
        ),
    )
    totals = long.groupBy("cutoff").agg(F.sum("clicks").alias("all_clicks"))
    grid = spark.createDataFrame(
        [(c, t) for c in cutoffs for t in types],
        T.StructType([T.StructField("cutoff", T.IntegerType()), T.StructField("activity_type", T.StringType())]),
    )
    return (
        grid.join(long.where(F.col("activity_type").isNotNull()), ["cutoff", "activity_type"], "left")
        .join(totals, "cutoff", "left")
        .select(
            F.col("cutoff").cast("int"),
            "activity_type",
            F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"),
            F.when(F.coalesce(F.col("all_clicks"), F.lit(0)) == 0, F.lit(0.0))
            .otherwise(F.coalesce(F.col("clicks"), F.lit(0)).cast("double") / F.col("all_clicks").cast("double"))
            .alias("share_of_total"),
        )
    )


def slice_sizes(enriched: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Per cutoff: rows, clicks and untyped rows of the cumulative slice ``date <= cutoff``."""
    cutoffs = sorted(int(c) for c in cutoffs)
    aggs = []
    for c in cutoffs:
        seen = F.col("date") <= c
        aggs += [
            F.count_if(seen).alias(f"rows__{c}"),
            F.sum(F.when(seen, F.col("sum_click"))).alias(f"clicks__{c}"),
            F.count_if(seen & F.col("activity_type").isNull()).alias(f"untyped__{c}"),
        ]
    agg = enriched.agg(*aggs)
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).cast("int").alias("cutoff"),
                        F.col(f"rows__{c}").cast("bigint").alias("slice_rows"),
                        F.coalesce(F.col(f"clicks__{c}"), F.lit(0)).cast("bigint").alias("slice_clicks"),
                        F.col(f"untyped__{c}").cast("bigint").alias("untyped_rows"),
                    )
                    for c in cutoffs
                ]
            )
        )
    )


# Named feature groups used by experiments, members in order.
FEATURE_GROUPS = {
    "base": (
        "total_clicks", "active_days", "forumng_clicks", "resource_clicks",
        "num_of_prev_attempts", "gender", "region", "highest_education",
    ),
    "alt": ("total_clicks", "active_days", "forumng_clicks", "studied_credits", "num_of_prev_attempts", "imd_band"),
    "engagement": ACTIVITY_COLUMNS,
    "demographics": CATEGORICALS + NUMERIC_ATTRIBUTES,
    "totals": ("total_clicks", "active_days"),
    "per_type": tuple(f"{t}_clicks" for t in ACTIVITY_TYPES),
}


def feature_group(name: str, columns: Sequence[str]) -> list[str]:
    """Members of group ``name`` present in ``columns``, in group order."""
    present = set(columns)
    return [c for c in FEATURE_GROUPS[name] if c in present]


def feature_groups(spark: SparkSession, features: DataFrame) -> DataFrame:
    """One row per group and present member: group_name, position, column_name."""
    rows = []
    for g in FEATURE_GROUPS:
        for i, c in enumerate(feature_group(g, features.columns)):
            rows.append((g, i + 1, c))
    schema = "group_name string, position int, column_name string"
    return spark.createDataFrame(rows, schema)


def select_features(features: DataFrame, keep_course: bool = False, keys: Sequence[str] = ENTITY_KEYS) -> list[str]:
    """Feature columns of a feature table: everything but keys, cutoff and
    label. With ``keep_course`` the module and presentation stay as features."""
    course = ("code_module", "code_presentation") if keep_course else ()
    drop = set(keys) | {"cutoff", "label", "target"}
    return [c for c in features.columns if c not in drop or c in course]


def column_roles(df: DataFrame, columns: Sequence[str], categorical: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and categorical by type; names in
    ``categorical`` are categorical whatever their type (booleans too)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric, cats = [], []
    for c in columns:
        t = types[c]
        if c in categorical or isinstance(t, (T.StringType, T.BooleanType)):
            cats.append(c)
        elif isinstance(t, T.NumericType):
            numeric.append(c)
    return numeric, cats
