"""Preprocessing and model jobs on one cutoff's feature rows.

Rows are the feature table at one cutoff (27 by default). Fit rows are the
enrolments of earlier presentations (``code_presentation`` starting with
``fit_prefix``); every other row is scored, as a model trained on past
presentations would score a new one. All fitted state comes from fit rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators import models as M
from clicksight.operators import preprocess as P
from clicksight.operators.features import (
    CATEGORICALS,
    ENTITY_KEYS,
    FEATURE_GROUPS,
    NUMERIC_ATTRIBUTES,
    NUMERIC_FEATURES,
)
from clicksight.operators.splits import stratified_folds, stratified_parts
from clicksight.operators.symmetric_boosting import symmetric_boosting
from clicksight.plans.bundles import Bundle, load_bundle, save_bundle
from clicksight.plans.inputs import features_of
from clicksight.session import materialize, new_output_dir

FIT_PREFIX = "2031"
CUTOFF = 27
SCORE_COLUMNS = (*ENTITY_KEYS, "label", "score")


def modelling_rows(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, fit_prefix: str = FIT_PREFIX) -> DataFrame:
    """Feature rows at ``cutoff`` with a ``fit_row`` flag, computed once."""
    f = features_of(spark, data_dir, cutoffs=(cutoff,))
    return materialize(f.withColumn("fit_row", F.col("code_presentation").startswith(fit_prefix)))


def design(rows: DataFrame, **kw) -> tuple[P.PreprocessState, DataFrame]:
    """Fit the preprocessing on fit rows and add every row's design vector."""
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), **kw)
    return state, state.transform(rows)


def _scored(df: DataFrame) -> DataFrame:
    return df.where(~F.col("fit_row")).select(*SCORE_COLUMNS)


# Preprocessing ------------------------------------------------------------

def impute_median_job(spark, data_dir, cutoff: int = CUTOFF):
    rows = modelling_rows(spark, data_dir, cutoff)
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=NUMERIC_ATTRIBUTES, categorical=(), scale=False, encoding="none")
    return rows.select(*ENTITY_KEYS, *[state.numeric_filled(c).alias(c) for c in NUMERIC_ATTRIBUTES])


def impute_mode_job(spark, data_dir, cutoff: int = CUTOFF):
    rows = modelling_rows(spark, data_dir, cutoff)
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=(), categorical=CATEGORICALS, scale=False, encoding="none")
    return rows.select(*ENTITY_KEYS, *[state.category_filled(c).alias(c) for c in CATEGORICALS])


def impute_constant_job(spark, data_dir):
    return P.impute_constant(features_of(spark, data_dir))


def standardize_job(spark, data_dir, cutoff: int = CUTOFF):
    rows = modelling_rows(spark, data_dir, cutoff)
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=NUMERIC_FEATURES, categorical=(), encoding="none")
    return rows.select(
        *ENTITY_KEYS,
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), state.numeric_value(c).alias("value")) for c in NUMERIC_FEATURES])),
    )


def one_hot_job(spark, data_dir, cutoff: int = CUTOFF):
    rows = modelling_rows(spark, data_dir, cutoff)
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=(), categorical=CATEGORICALS, scale=False, encoding="onehot")
    return rows.select(
        *ENTITY_KEYS,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.array(*[x.cast("int") for x in state.one_hot(c)]).cast("array<int>").alias("vector"))
                    for c in CATEGORICALS
                ]
            )
        ),
    )


def ordinal_encode_job(spark, data_dir, cutoff: int = CUTOFF):
    rows = modelling_rows(spark, data_dir, cutoff)
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=(), categorical=CATEGORICALS, scale=False, encoding="ordinal")
    return rows.select(
        *ENTITY_KEYS,
        F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), state.ordinal(c).alias("code")) for c in CATEGORICALS])),
    )


def target_encode_job(spark, data_dir, cutoff: int = CUTOFF):
    return P.target_encode(modelling_rows(spark, data_dir, cutoff))


def ordered_target_stats_job(spark, data_dir, cutoff: int = CUTOFF):
    return P.ordered_target_stats(modelling_rows(spark, data_dir, cutoff))


def class_weights_job(spark, data_dir):
    return P.class_weights(features_of(spark, data_dir))


def preprocess_job(spark, data_dir, cutoff: int = CUTOFF):
    _, rows = design(modelling_rows(spark, data_dir, cutoff))
    return rows.select(*ENTITY_KEYS, "features")


# Models -------------------------------------------------------------------

def _linear(spark, data_dir, cutoff=CUTOFF, **kw) -> DataFrame:
    _, rows = design(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(rows)
    if kw.pop("balanced", False):
        rows = P.with_balanced_weight(rows, "fit_row")
        kw["weight"] = "weight"
    model = M.logistic(rows.where(F.col("fit_row")), **kw)
    return _scored(M.probability_of_one(model, rows))


def logistic_l2_job(spark, data_dir, cutoff: int = CUTOFF, C: float = 1.0):
    return _linear(spark, data_dir, cutoff, penalty="l2", C=C)


def logistic_l1_job(spark, data_dir, cutoff: int = CUTOFF, C: float = 1.0):
    return _linear(spark, data_dir, cutoff, penalty="l1", C=C)


def logistic_weighted_job(spark, data_dir, cutoff: int = CUTOFF, C: float = 1.0):
    return _linear(spark, data_dir, cutoff, penalty="l2", C=C, balanced=True)


def logistic_alpha_job(spark, data_dir, cutoff: int = CUTOFF, alpha: float = 1e-4):
    return _linear(spark, data_dir, cutoff, alpha=alpha)


def bagged_logistic_job(spark, data_dir, cutoff: int = CUTOFF, n_models: int = 10, seed: int = 42):
    _, rows = design(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(rows)
    scored = M.bagged_logistic(rows.where(F.col("fit_row")), rows.where(~F.col("fit_row")), n_models, seed=seed)
    return scored.select(*SCORE_COLUMNS)


def gaussian_nb_job(spark, data_dir, cutoff: int = CUTOFF):
    _, rows = design(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(rows)
    model = M.gaussian_nb(rows.where(F.col("fit_row")))
    return _scored(M.probability_of_one(model, rows))


def knn_scores_job(spark, data_dir, cutoff: int = CUTOFF, k: int = 15, metric: str = "euclidean", weights: str = "uniform"):
    _, rows = design(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(rows)
    scored = M.knn_scores(rows.where(F.col("fit_row")), rows.where(~F.col("fit_row")), k, metric, weights)
    return scored.select(*SCORE_COLUMNS)


def tree_rows(rows: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICALS):
    """Median-imputed numbers and ordinal-coded categories, fitted on fit rows."""
    state = P.fit_preprocessor(rows.where(F.col("fit_row")), numeric=numeric, categorical=categorical, scale=False, encoding="ordinal")
    return state, state.transform(rows)


def random_forest_job(spark, data_dir, cutoff: int = CUTOFF, num_trees: int = 300, max_depth: int = 12, min_leaf: int = 2, seed: int = 42):
    _, rows = tree_rows(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(P.with_balanced_weight(rows, "fit_row"))
    model = M.random_forest(rows.where(F.col("fit_row")), num_trees, max_depth, min_leaf, seed=seed)
    return _scored(M.probability_of_one(model, rows))


def gradient_boosting_job(
    spark, data_dir, cutoff: int = CUTOFF, rounds: int = 250, learning_rate: float = 0.05, max_depth: int = 3, subsample: float = 0.8, seed: int = 42
):
    _, rows = tree_rows(modelling_rows(spark, data_dir, cutoff))
    rows = materialize(rows)
    model = M.gradient_boosting(rows.where(F.col("fit_row")), rounds, learning_rate, max_depth, subsample, seed=seed)
    return _scored(M.probability_of_one(model, rows))


def boosting_subsampled_job(
    spark, data_dir, cutoff: int = CUTOFF, rounds: int = 300, max_depth: int = 4, learning_rate: float = 0.05,
    subsample: float = 0.8, feature_fraction: float = 0.8, seed: int = 42,
):
    alt = FEATURE_GROUPS["alt"]
    _, rows = tree_rows(
        modelling_rows(spark, data_dir, cutoff),
        numeric=[c for c in alt if c not in CATEGORICALS],
        categorical=[c for c in alt if c in CATEGORICALS],
    )
    rows = materialize(rows)
    model = symmetric_boosting(rows.where(F.col("fit_row")), rounds, max_depth, learning_rate, 1.0, subsample, feature_fraction, seed=seed)
    return _scored(model.score(rows))


def categorical_boosting_rows(rows: DataFrame, prior: float = 0.5, seed: int = 42) -> DataFrame:
    """All 18 features: NULL numbers 0, categories by ordered target statistics, balanced weights."""
    enc = P.wide_encodings(P.ordered_target_stats(rows, prior=prior, seed=seed))
    filled = rows.select(*ENTITY_KEYS, "fit_row", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES])
    joined = filled.join(enc, list(ENTITY_KEYS), "inner")
    cols = [F.col(c) for c in NUMERIC_FEATURES] + [F.col(f"{c}_enc") for c in CATEGORICALS]
    return P.with_balanced_weight(joined.withColumn("features", F.array(*cols)), "fit_row")


def boosting_categorical_job(
    spark, data_dir, cutoff: int = CUTOFF, rounds: int = 500, max_depth: int = 6, learning_rate: float = 0.05, leaf_l2: float = 3.0, seed: int = 42
):
    """Symmetric trees over all 18 features, categories encoded by ordered target statistics."""
    rows = materialize(categorical_boosting_rows(modelling_rows(spark, data_dir, cutoff), seed=seed))
    model = symmetric_boosting(rows.where(F.col("fit_row")), rounds, max_depth, learning_rate, leaf_l2, weight="weight", seed=seed)
    return _scored(model.score(rows))


def calibrated_forests(fit: DataFrame, folds: int = 3, num_trees: int = 300, seed: int = 42) -> tuple[list, list]:
    """Per fold a forest on the other folds, and the sigmoid (a, b) of its scores on this fold."""
    fit = materialize(stratified_folds(fit, folds, group=(), seed=seed))

    def fit_fold(f: int) -> tuple:
        model = M.random_forest(fit.where(F.col("fold") != f), num_trees, 12, 2, seed=seed)
        # Scored once: the sigmoid's fit reads the scores many times.
        scores = materialize(M.probability_of_one(model, fit.where(F.col("fold") == f)).select("label", "score"))
        return model, M.platt_fit(scores, smoothed=False)

    with ThreadPoolExecutor(M.fit_parallelism(fit.sparkSession)) as pool:
        models, sigmoids = zip(*pool.map(fit_fold, range(folds)))
    return list(models), list(sigmoids)


def calibrate_cv_job(spark, data_dir, cutoff: int = CUTOFF, folds: int = 3, num_trees: int = 300, seed: int = 42):
    """Mean of the calibrated scores of one forest per fold."""
    rows = modelling_rows(spark, data_dir, cutoff)
    state, designed = tree_rows(rows)
    models, calibrations = calibrated_forests(P.with_balanced_weight(designed, "fit_row").where(F.col("fit_row")), folds, num_trees, seed)
    return _scored(Bundle(models, state, 0.5, {}, state.feature_names(), cutoff, calibrations).score(rows))


def calibrate_prefit_job(spark, data_dir, cutoff: int = CUTOFF, rounds: int = 500, max_depth: int = 6, seed: int = 42):
    """Boosting on 80% of fit rows, Platt scaling with smoothed targets on the other 20%."""
    known = modelling_rows(spark, data_dir, cutoff)
    parts = stratified_parts(spark, known.where(F.col("fit_row")), (("calibration", 0.2),), "core", group=(), seed=seed)
    parts = materialize(parts.unionByName(known.where(~F.col("fit_row")).withColumn("split", F.lit("scored"))))
    # Encodings and weights are learnt after the split, from core rows only.
    encoded = categorical_boosting_rows(parts.withColumn("fit_row", F.col("split") == "core").drop("split"), seed=seed)
    rows = materialize(encoded.join(parts.select(*ENTITY_KEYS, "split"), list(ENTITY_KEYS)))
    model = symmetric_boosting(rows.where(F.col("fit_row")), rounds, max_depth, weight="weight", seed=seed)
    a, b = M.platt_fit(model.score(rows.where(F.col("split") == "calibration")))
    return M.apply_platt(model.score(rows.where(F.col("split") == "scored")), a, b).select(*SCORE_COLUMNS)


# Bundles ------------------------------------------------------------------

def weighted_logistic_bundle(rows: DataFrame, cutoff: int, C: float = 1.0, threshold: float = 0.5) -> Bundle:
    state, designed = design(rows)
    designed = P.with_balanced_weight(designed, "fit_row")
    model = M.logistic(designed.where(F.col("fit_row")), "l2", C, weight="weight")
    params = {"C": C, "class_weight": "balanced", "penalty": "l2"}
    return Bundle([model], state, threshold, params, state.feature_names(), cutoff)


def model_store_job(spark, data_dir, cutoff: int = CUTOFF, output_dir: str | None = None):
    """Save a weighted logistic bundle, reload it and score with both."""
    rows = modelling_rows(spark, data_dir, cutoff)
    bundle = weighted_logistic_bundle(rows, cutoff)
    path = save_bundle(spark, bundle, output_dir or new_output_dir(spark, "model_store"))
    loaded = load_bundle(spark, path)
    scored = rows.where(~F.col("fit_row"))
    before = bundle.score(scored).select(*ENTITY_KEYS, F.col("score").alias("score_before"))
    after = loaded.score(scored).select(*ENTITY_KEYS, F.col("score").alias("score_after"))
    return before.join(after, list(ENTITY_KEYS), "inner").select(
        *ENTITY_KEYS, "score_before", "score_after", F.lit(float(loaded.threshold)).alias("threshold"), F.lit(int(loaded.cutoff)).alias("cutoff")
    )


def batch_scoring_job(spark, data_dir, bundle_path: str | None = None, output_dir: str | None = None):
    """Score a whole cutoff's feature table with a saved bundle and its threshold.

    Without ``bundle_path`` a weighted logistic bundle is trained and saved
    first, so the job always scores with a bundle read back from storage.
    """
    if bundle_path is None:
        rows = modelling_rows(spark, data_dir, CUTOFF)
        bundle_path = save_bundle(spark, weighted_logistic_bundle(rows, CUTOFF), new_output_dir(spark, "bundle"))
    bundle = load_bundle(spark, bundle_path)
    table = features_of(spark, data_dir, cutoffs=(bundle.cutoff,))
    scored = bundle.score(table).select(
        *ENTITY_KEYS, "label", "score", F.lit(float(bundle.threshold)).alias("threshold"),
    ).withColumn("prediction", (F.col("score") >= F.col("threshold")).cast("int"))
    out = output_dir or new_output_dir(spark, "batch_scoring")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# Splits -------------------------------------------------------------------

def _split_view(df: DataFrame, col: str) -> DataFrame:
    return df.select(*ENTITY_KEYS, "cutoff", "label", col)


def stratified_split_job(spark, data_dir, test_fraction: float = 0.2, seed: int = 42):
    f = features_of(spark, data_dir)
    return _split_view(stratified_parts(spark, f, (("test", test_fraction),), "train", ["cutoff"], seed=seed), "split")


def nested_split_job(spark, data_dir, seed: int = 42):
    f = features_of(spark, data_dir)
    return _split_view(stratified_parts(spark, f, (("test", 0.2), ("validation", 0.25)), "train", ["cutoff"], seed=seed), "split")


def stratified_folds_job(spark, data_dir, k: int = 5, seed: int = 42):
    return _split_view(stratified_folds(features_of(spark, data_dir), k, ["cutoff"], seed=seed), "fold")
