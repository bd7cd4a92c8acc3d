"""Shared job inputs: the three source tables and the long feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicksight.operators.features import ACTIVITY_TYPES, CUTOFFS, cutoff_features
from clicksight.session import materialize
from clicksight.sources.tables import read_enrolments, read_site_visits, read_sites


@dataclass
class Inputs:
    enrolments: DataFrame
    site_visits: DataFrame
    sites: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(read_enrolments(spark, data_dir), read_site_visits(spark, data_dir), read_sites(spark, data_dir))


def features_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS, types: Sequence[str] = ACTIVITY_TYPES
) -> DataFrame:
    """The long feature table (one row per entity and cutoff) of ``data_dir``."""
    i = load_inputs(spark, data_dir)
    return cutoff_features(i.enrolments, i.site_visits, i.sites, cutoffs, types)


def stored_features(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """The long feature table computed once, for jobs that read it more than once, as every split does."""
    return materialize(features_of(spark, data_dir, cutoffs))
