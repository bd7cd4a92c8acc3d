"""Tables that explain engagement: its rhythm, its history, its sites and its drift.

All of them follow the feature tables' rule: at a cutoff only log rows up to
that day count, so none of them leaks later activity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksight.operators.features import (
    CATEGORICALS,
    CUTOFFS,
    ENTITY_KEYS,
    NUMERIC_FEATURES,
    SITE_KEYS,
    distinct_entities,
    labelled_entities,
    site_lookup,
)
from clicksight.operators.joins import bounded_broadcast
from clicksight.session import materialize

COURSE_KEYS = ("code_module", "code_presentation")


def each_cutoff(cutoffs: Sequence[int], since: str | None = None) -> Column:
    """One row per cutoff; with ``since``, only cutoffs on or after that day."""
    days = F.array(*(F.lit(int(c)) for c in sorted(cutoffs)))
    return F.explode(days if since is None else F.filter(days, lambda c: c >= F.col(since))).alias("cutoff")


def daily_clicks(log: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Clicks per (entity, active day) up to the last cutoff; NULL clicks add 0."""
    clicks = F.sum(F.coalesce("sum_click", F.lit(0))).alias("clicks")
    return log.where(F.col("date") <= max(cutoffs)).groupBy(*ENTITY_KEYS, "date").agg(clicks)


def activity_rhythm(enrolments: DataFrame, log: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """When and how steadily each entity was active, per cutoff.

    ``longest_break`` is the most days without activity between two active
    days. Weeks start at day 0, also backwards. Entities without activity have
    NULL days and zero counts.
    """
    before = F.lag("date").over(Window.partitionBy(*ENTITY_KEYS).orderBy("date"))
    days = daily_clicks(log, cutoffs).withColumn("before", before)
    new_week = F.col("before").isNull() | (F.floor(F.col("date") / 7) != F.floor(F.col("before") / 7))
    rhythm = (
        days.select("*", new_week.alias("new_week"), each_cutoff(cutoffs, since="date"))
        .groupBy(*ENTITY_KEYS, "cutoff")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.coalesce(F.max(F.col("date") - F.col("before") - 1), F.lit(0)).alias("longest_break"),
            F.count_if("new_week").alias("active_weeks"),
            F.sum(F.when(F.col("date") > F.col("cutoff") - 7, F.col("clicks")).otherwise(0)).alias("recent_clicks"),
        )
    )
    entities = distinct_entities(enrolments).select(*ENTITY_KEYS, each_cutoff(cutoffs))
    return entities.join(rhythm, [*ENTITY_KEYS, "cutoff"], "left").select(
        *ENTITY_KEYS,
        "cutoff",
        "first_day",
        "last_day",
        (F.col("cutoff") - F.col("last_day")).alias("days_idle"),
        "longest_break",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("active_weeks", "recent_clicks")),
    )


def planned_site_visits(enrolments: DataFrame, log: DataFrame, sites: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """How far each entity keeps up with the sites that its course plans, per cutoff.

    A site is due once its last planned week is over; week 1 starts at day 0. Each
    due site counts once: visited in its planned weeks, else before them, else after
    them up to the cutoff, else missed. Sites without a whole plan are left out.
    """
    planned = (
        sites.dropDuplicates()
        .where(F.col("week_from") <= F.col("week_to"))
        .withColumns({"opens": 7 * (F.col("week_from") - 1), "closes": 7 * F.col("week_to") - 1})
    )
    day, opens, closes = F.col("date"), F.col("opens"), F.col("closes")
    # The lookup is broadcast where small, so that a busy site's rows shrink to one per entity before the shuffle.
    visits = (
        log.where(day <= max(cutoffs))
        .join(bounded_broadcast(planned.where(closes <= max(cutoffs))), list(SITE_KEYS))
        .groupBy(*ENTITY_KEYS, *(c for c in planned.columns if c not in ENTITY_KEYS))
        .agg(F.max(day.between(opens, closes)).alias("in_time"), F.max(day < opens).alias("before"), F.min(F.when(day > closes, day)).alias("after"))
        .select("*", each_cutoff(cutoffs, since="closes"))
    )
    early = ~F.col("in_time") & F.col("before")
    late = ~F.col("in_time") & ~F.col("before") & (F.col("after") <= F.col("cutoff"))
    visited = visits.groupBy(*ENTITY_KEYS, "cutoff").agg(
        F.count_if("in_time").alias("on_time"), F.count_if(early).alias("early"), F.count_if(late).alias("late")
    )
    due = planned.select(*COURSE_KEYS, each_cutoff(cutoffs, since="closes")).groupBy(*COURSE_KEYS, "cutoff").agg(F.count(F.lit(1)).alias("due_sites"))
    entities = distinct_entities(enrolments).select(*ENTITY_KEYS, each_cutoff(cutoffs))
    counts = entities.join(visited, [*ENTITY_KEYS, "cutoff"], "left").join(due, [*COURSE_KEYS, "cutoff"], "left")
    missed = F.col("due_sites") - F.col("on_time") - F.col("early") - F.col("late")
    return counts.fillna(0, ["due_sites", "on_time", "early", "late"]).select(
        *ENTITY_KEYS, "cutoff", "due_sites", "on_time", "early", "late", missed.alias("missed")
    )


def entity_history(enrolments: DataFrame, log: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Activity of the same student in earlier presentations, per entity and cutoff.

    Earlier presentations sort before the entity's own. Of them, too, only
    days up to the cutoff count, so that all entities see equally long
    histories. The log is first reduced to one row per course and cutoff of a
    student, of which there are few.
    """
    courses = (
        daily_clicks(log, cutoffs)
        .select("*", each_cutoff(cutoffs, since="date"))
        .groupBy(
            F.col("id_student").alias("student"),
            F.col("cutoff").alias("until"),
            F.col("code_module").alias("module"),
            F.col("code_presentation").alias("presentation"),
        )
        .agg(F.sum("clicks").alias("clicks"), F.count("date").alias("days"))
    )
    entities = distinct_entities(enrolments).select(*ENTITY_KEYS, "num_of_prev_attempts", each_cutoff(cutoffs))
    earlier = (F.col("id_student") == F.col("student")) & (F.col("cutoff") == F.col("until")) & (F.col("presentation") < F.col("code_presentation"))
    keys = (*ENTITY_KEYS, "cutoff", "num_of_prev_attempts")
    history = (
        entities.join(courses, earlier, "left")
        .groupBy(*keys, "presentation")
        .agg(
            F.count_if(F.col("module") == F.col("code_module")).alias("attempts"),
            F.count("module").alias("courses"),
            F.sum("clicks").alias("clicks"),
            F.sum("days").alias("days"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("attempts").alias("earlier_attempts"),
            F.sum("courses").alias("earlier_courses"),
            F.coalesce(F.sum("clicks"), F.lit(0)).alias("earlier_clicks"),
            F.coalesce(F.sum("days"), F.lit(0)).alias("earlier_active_days"),
            F.max(F.struct("presentation", "clicks")).alias("last"),
        )
    )
    return history.select(
        *keys,
        "earlier_attempts",
        "earlier_courses",
        "earlier_clicks",
        "earlier_active_days",
        F.col("last.presentation").alias("last_presentation"),
        F.coalesce("last.clicks", F.lit(0)).alias("last_clicks"),
    )


def site_outcomes(enrolments: DataFrame, log: DataFrame, sites: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Reach of each site and outcomes of its visitors and non-visitors, per cutoff.

    The log is reduced to one row per (site, entity) before it meets the
    labels, so a busy site's rows never gather in one task.
    """
    clicks = F.coalesce("sum_click", F.lit(0))
    visits = (
        log.where(F.col("date") <= max(cutoffs))
        .groupBy("id_site", *ENTITY_KEYS)
        .agg(F.min("date").alias("first_day"), *(F.sum(F.when(F.col("date") <= c, clicks).otherwise(0)).alias(f"clicks_{c}") for c in cutoffs))
    )
    entities = labelled_entities(enrolments).select(*ENTITY_KEYS, "label")
    reach = visits.join(entities, list(ENTITY_KEYS)).groupBy(*SITE_KEYS).agg(
        *(F.count_if(F.col("first_day") <= c).alias(f"visitors_{c}") for c in cutoffs),
        *(F.count_if((F.col("first_day") <= c) & (F.col("label") == 1)).alias(f"positive_{c}") for c in cutoffs),
        *(F.sum(f"clicks_{c}").alias(f"clicks_{c}") for c in cutoffs),
    )
    courses = entities.groupBy(*COURSE_KEYS).agg(F.count("label").alias("entities"), F.sum("label").alias("positives"))
    per_cutoff = F.array(
        *(
            F.struct(F.lit(int(c)).alias("cutoff"), *(F.coalesce(f"{m}_{c}", F.lit(0)).alias(m) for m in ("visitors", "positive", "clicks")))
            for c in sorted(cutoffs)
        )
    )
    known = site_lookup(sites).join(reach, list(SITE_KEYS), "left").join(courses, list(COURSE_KEYS), "left").na.fill(0, ["entities", "positives"])
    return known.select("id_site", *COURSE_KEYS, "activity_type", "entities", "positives", F.inline(per_cutoff)).select(
        "id_site",
        "cutoff",
        *COURSE_KEYS,
        "activity_type",
        "entities",
        "visitors",
        "clicks",
        F.try_divide(100.0 * F.col("positive"), F.col("visitors")).alias("visitor_positive_pct"),
        F.try_divide(100.0 * (F.col("positives") - F.col("positive")), F.col("entities") - F.col("visitors")).alias("other_positive_pct"),
    )


def feature_drift(features: DataFrame, fit_prefix: str) -> DataFrame:
    """How far each feature has moved from the presentations that models are fitted on.

    Compares every later presentation with all fit rows of the same cutoff: the
    largest gap between the cumulative shares of a number, or half the summed
    differences of the shares of a category. Rows are first counted per
    distinct value, so what is sorted grows with the values, not the rows.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("category")) for c in NUMERIC_FEATURES]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("category")) for c in CATEGORICALS]
    later = F.when(~F.startswith("code_presentation", F.lit(fit_prefix)), F.col("code_presentation"))
    counts = materialize(
        features.select("cutoff", later.alias("code_presentation"), F.inline(F.array(*values)))
        .groupBy("cutoff", "code_presentation", "feature", "number", "category")
        .count()
    )
    scored = counts.where(F.col("code_presentation").isNotNull())
    fit = counts.where(F.col("code_presentation").isNull()).drop("code_presentation")
    fit = fit.join(scored.select("cutoff", "code_presentation").distinct(), "cutoff")
    group = ("cutoff", "code_presentation", "feature")
    sides = scored.withColumn("fit", F.lit(0)).withColumnRenamed("count", "scored")
    sides = sides.unionByName(fit.withColumn("scored", F.lit(0)).withColumnRenamed("count", "fit"))
    per_value = sides.groupBy(*group, "number", "category").agg(F.sum("fit").alias("fit"), F.sum("scored").alias("scored"))

    missing = F.col("number").isNull() & F.col("category").isNull()
    everything, up_to = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("number")

    def share(side: str) -> Column:
        known = F.when(missing, 0).otherwise(F.col(side))
        part = F.when(F.col("number").isNotNull(), F.sum(known).over(up_to)).otherwise(known)
        return F.try_divide(part, F.sum(known).over(everything))

    gaps = per_value.withColumn("gap", F.when(~missing, F.abs(share("fit") - share("scored"))))
    return gaps.groupBy(*group).agg(
        F.sum("fit").alias("fit_rows"),
        F.sum("scored").alias("scored_rows"),
        F.try_divide(F.sum(F.when(missing, F.col("fit")).otherwise(0)), F.sum("fit")).alias("fit_missing"),
        F.try_divide(F.sum(F.when(missing, F.col("scored")).otherwise(0)), F.sum("scored")).alias("scored_missing"),
        F.when(F.col("feature").isin(*CATEGORICALS), F.sum("gap") / 2).otherwise(F.max("gap")).alias("shift"),
    )
