"""A registry of stored models: every kind fitted on past presentations, saved and scored again from storage."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators import evaluation as ev
from clicksight.operators import models as M
from clicksight.operators import preprocess as P
from clicksight.operators.features import CATEGORICALS, ENTITY_KEYS, FEATURE_GROUPS
from clicksight.plans.model_jobs import (
    CUTOFF,
    calibrated_forests,
    categorical_boosting_rows,
    design,
    modelling_rows,
    tree_rows,
    weighted_logistic_bundle,
)
from clicksight.session import materialize, new_output_dir


def _fit(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("fit_row"))


def register_models(spark: SparkSession, kinds: dict[str, Callable[[], Bundle]], scored: DataFrame, path: str) -> DataFrame:
    """Fit and save each kind under ``path``, reload it and score ``scored`` with the reloaded bundle.

    Scores are written per row under ``path``/scores. One row per model tells what is
    stored and how far scores moved on the way through storage.
    """

    def register(name: str) -> None:
        before = kinds[name]()
        first = before.score(scored).select(*ENTITY_KEYS, F.col("score").alias("before"))
        about = [
        ]

    with ThreadPoolExecutor(M.fit_parallelism(spark)) as pool:
        list(pool.map(register, kinds))
    scores = spark.read.parquet(f"{path}/scores")
    stored = scores.groupBy("model", "n_features", "threshold", "cutoff").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.max(F.abs(F.col("score") - F.col("before"))).alias("score_gap")
    )
    auc = ev.roc_auc(scores, ["model"]).select("model", "auc")
    return stored.join(auc, "model", "left").select("model", "n_features", "threshold", "cutoff", "scored_rows", "score_gap", "auc")
