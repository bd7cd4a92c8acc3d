"""Jobs for people who act on engagement: rhythm, history, sites, drift and the watchlist."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksight.operators import insights
from clicksight.operators import models as M
from clicksight.operators import preprocess as P
from clicksight.operators.features import CUTOFFS, ENTITY_KEYS
from clicksight.plans.inputs import features_of, load_inputs
from clicksight.plans.model_jobs import FIT_PREFIX, design
from clicksight.session import materialize, new_output_dir
from clicksight.sources.sinks import write_table


def activity_rhythm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, breaks, active weeks and recent clicks of every enrolment at each cutoff."""
    i = load_inputs(spark, data_dir)
    return insights.activity_rhythm(i.enrolments, i.site_visits)


def planned_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned learning sites that each enrolment visited on time, early, late or not at all."""
    i = load_inputs(spark, data_dir)
    return insights.planned_site_visits(i.enrolments, i.site_visits, i.sites)


def entity_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the log shows of each enrolment's student in earlier presentations."""
    i = load_inputs(spark, data_dir)
    return insights.entity_history(i.enrolments, i.site_visits)


def site_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of every learning site, and outcomes of those who visit it and those who do not."""
    i = load_inputs(spark, data_dir)
    return insights.site_outcomes(i.enrolments, i.site_visits, i.sites)


def cutoff_drift_job(spark: SparkSession, data_dir: str, fit_prefix: str = FIT_PREFIX) -> DataFrame:
    """Shift of every feature since the presentations that models are fitted on."""
    return insights.feature_drift(features_of(spark, data_dir), fit_prefix)


def risk_scores(rows: DataFrame) -> DataFrame:
    """Modelled probability of an unfavourable outcome for the rows that are not ``fit_row``.

    NULL for all if the fit rows do not show both outcomes.
    """
    keys = (*ENTITY_KEYS, "cutoff")
    if rows.where("fit_row").select("label").distinct().count() < 2:
        return rows.where("not fit_row").select(*keys, F.lit(None).cast("double").alias("risk"))
    _, designed = design(rows)
    designed = materialize(P.with_balanced_weight(designed, "fit_row"))
    model = M.logistic(designed.where("fit_row"), penalty="l2", C=1.0, weight="weight")
    return M.probability_of_one(model, designed.where("not fit_row")).select(*keys, (1 - F.col("score")).alias("risk"))


def at_risk_watchlist_job(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS, fit_prefix: str = FIT_PREFIX, output_dir: str | None = None
) -> DataFrame:
    """Who is at risk at each cutoff, and what changed since the one before.

    A model per cutoff learns from the presentations that start with
    ``fit_prefix`` and scores all others. The watchlist is written under
    ``output_dir``, one partition per cutoff.
    """
    fit_row = F.startswith("code_presentation", F.lit(fit_prefix))
    rows = materialize(features_of(spark, data_dir, cutoffs).withColumn("fit_row", fit_row))
    risks = reduce(DataFrame.unionByName, (risk_scores(rows.where(F.col("cutoff") == c)) for c in sorted(cutoffs)))
    now = F.col("at_risk")
    before = F.coalesce(F.lag("at_risk").over(Window.partitionBy(*ENTITY_KEYS).orderBy("cutoff")), F.lit(False))
    change = F.when(now & before, "continued").when(now, "new").when(~now & before, "recovered").when(~now, "none")
    watchlist = risks.withColumn("at_risk", F.col("risk") > 0.5).withColumn("change", change)
    path = f"{output_dir or new_output_dir(spark, 'at_risk_watchlist')}/watchlist"
    write_table(watchlist, path, partition_by=["cutoff"])
    return spark.read.schema(watchlist.schema).parquet(path).select(*watchlist.columns)
