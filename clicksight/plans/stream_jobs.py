"""Streaming jobs run to completion over the log files present at start."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clicksight.session import new_output_dir
from clicksight.sources.tables import read_sites, table_path
from clicksight.streaming import activity as S


def streaming_activity_features_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Stream the log into checkpointed per-day state; return cumulative features.

    Re-running with the same ``state_dir`` resumes from its checkpoint.
    """
    state_dir = state_dir or new_output_dir(spark, "streaming_activity_features")
    q = S.start_daily_activity(S.read_log_stream(spark, table_path(data_dir, "site_visits"), max_files_per_trigger), state_dir)
    q.awaitTermination()
    return S.cumulative_from_daily(S.current_daily(spark, state_dir))


def streaming_cutoff_slices_job(spark: SparkSession, data_dir: str, slices_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Stream enriched log rows into the cumulative slice table; return slice sizes."""
    slices_dir = slices_dir or new_output_dir(spark, "streaming_cutoff_slices")
    q = S.start_cutoff_slices(
        S.read_log_stream(spark, table_path(data_dir, "site_visits"), max_files_per_trigger), read_sites(spark, data_dir), slices_dir
    )
    q.awaitTermination()
    return S.slice_sizes_from_table(spark, slices_dir)
