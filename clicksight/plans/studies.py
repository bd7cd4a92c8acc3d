"""Studies of many models: tuning, refits, error analysis, comparisons and ablations.

Each study prepares its splits once, fits all its models in one or two Spark
jobs (see :mod:`clicksight.plans.many_fits`) and chooses all thresholds in one
grouped pass. Jobs that build on the tuned benchmark take the folder of an
earlier run as ``tuned_dir``; without one they tune first.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators import evaluation as ev
from clicksight.operators import reports
from clicksight.operators.features import ACTIVITY_COLUMNS, CATEGORICALS, ENTITY_KEYS, FEATURE_GROUPS, FEATURES, NUMERIC_ATTRIBUTES
from clicksight.plans.experiments import FIVE_METRICS, draw_candidates, nested_split
from clicksight.plans.inputs import stored_features
from clicksight.plans.many_fits import fit_all, fold_parts, score_all, tuned_fold_parts
from clicksight.plans.recipes import GRIDS, Recipe, baseline_recipes, tuned_recipes
from clicksight.session import materialize, new_output_dir
from clicksight.sources.sinks import write_table

KEYS = list(ENTITY_KEYS)
RUN = ["cutoff", "model"]


def nested_parts(spark: SparkSession, features: DataFrame, seed: int = 42) -> DataFrame:
    """The 60/20/20 split as parts ``fit``, ``validation`` and ``test`` of context 0."""
    split = nested_split(spark, features, seed)
    return materialize(split.withColumn("context", F.lit(0)).replace("train", "fit", ["split"]))


def with_best_threshold(scores: DataFrame, tune: str, test: str = "test") -> DataFrame:
    """Rows of split ``test`` with the threshold that is best on ``tune``, per model and context."""
    group = [*RUN, "context"]
    chosen = ev.best_threshold(scores.where(F.col("split") == tune), group).select(*group, "threshold")
    return materialize(scores.where(F.col("split") == test).join(chosen, group))


# Tuned benchmark and what builds on it ---------------------------------------

def tune(
    spark: SparkSession, features: DataFrame, out: str, recipes: Sequence[Recipe] | None = None, grids: dict | None = None, n_iter: int = 4, seed: int = 42,
) -> None:
    """Search on train, threshold on validation, metrics on test, 3-fold metrics on both first parts.

    Writes ``results``, ``leaderboard``, ``test_scores`` and the fitted
    ``models`` under ``out``.
    """
    recipes, grids = {r.name: r for r in recipes or tuned_recipes()}, grids or GRIDS
    split = nested_parts(spark, features, seed)
    cutoffs = [row.cutoff for row in split.select("cutoff").distinct().sort("cutoff").collect()]
    candidates = {f"{name}/{i}": (name, point) for name in recipes for i, point in enumerate(draw_candidates(grids[name], n_iter, seed))}

    search = materialize(fold_parts(split.where("split = 'fit'").drop("split", "context"), 3, seed))
    fits = [(c, fold, key, recipes[name].with_params(**point)) for c in cutoffs for fold in range(3) for key, (name, point) in candidates.items()]
    auc = ev.roc_auc(score_all(search, fit_all(search, fits)), [*RUN, "context"]).groupBy(*RUN).agg(F.avg("auc").alias("auc"))
    found = {(row.cutoff, row.model): row.auc for row in auc.collect()}
    chosen = {}
    for cutoff in cutoffs:
        for name in recipes:
            own = [key for key in candidates if candidates[key][0] == name]
            # The first of equally good candidates wins.
            chosen[cutoff, name] = candidates[max(own, key=lambda key: found.get((cutoff, key)) or 0.0)][1]

    folds = fold_parts(split.where("split <> 'test'").drop("split", "context"), 3, seed, first=1)
    parts = materialize(split.unionByName(folds))
    fits = [(c, context, name, recipes[name].with_params(**point)) for (c, name), point in chosen.items() for context in range(4)]
    models = fit_all(parts, fits)
    scores = score_all(parts, models, ("validation", "test"))
    test = with_best_threshold(scores.where("context = 0"), "validation")
    crossed = ev.fold_metrics(scores.where("context > 0"), [*RUN, "context"]).groupBy(*RUN).agg(*(F.avg(m).alias(f"cv_{m}") for m in FIVE_METRICS))
    tested = ev.fold_metrics(test, RUN, None).withColumnsRenamed({m: f"test_{m}" for m in FIVE_METRICS})
    points = [(c, name, json.dumps(point, sort_keys=True)) for (c, name), point in chosen.items()]
    results = (
        spark.createDataFrame(points, "cutoff int, model string, params string")
        .join(test.select(*RUN, "threshold").distinct(), RUN)
        .join(tested, RUN)
        .join(crossed, RUN)
        .select(*RUN, "params", "threshold", *(f"test_{m}" for m in FIVE_METRICS), *(f"cv_{m}" for m in FIVE_METRICS))
    )
    write_table(results, f"{out}/results")
    write_table(reports.leaderboard(spark.read.parquet(f"{out}/results"), order=("test_auc", "test_f1")), f"{out}/leaderboard")
    write_table(test, f"{out}/test_scores")
    write_table(models.where("context = 0").join(test.select(*RUN, "threshold").distinct(), RUN), f"{out}/models")


def tuned(spark: SparkSession, features: DataFrame) -> str:
    """Tune on ``features``; the folder of the results."""
    out = new_output_dir(spark, "tuned_benchmark")
    tune(spark, features, out)
    return out


def tuned_benchmark_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seven tuned classifiers at every cutoff; see :func:`tune` for what is written."""
    out = output_dir or new_output_dir(spark, "tuned_benchmark")
    tune(spark, stored_features(spark, data_dir), out)
    return spark.read.parquet(f"{out}/results")


def refit(parts: DataFrame, results: DataFrame) -> DataFrame:
    """The models of ``results`` fitted again on train plus validation, with their thresholds."""
    recipes = {r.name: r for r in tuned_recipes()}
    rows = results.select(*RUN, "params", "threshold")
    fits = [(row.cutoff, 0, row.model, recipes[row.model].with_params(**json.loads(row.params))) for row in rows.collect()]
    return fit_all(parts, fits, ("fit", "validation")).join(rows.drop("params"), RUN)


def refit_final_job(spark: SparkSession, data_dir: str, tuned_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Refit every tuned model on train plus validation and store it, ready for ``score_all``."""
    features = stored_features(spark, data_dir)
    results = spark.read.parquet(f"{tuned_dir or tuned(spark, features)}/results")
    out = output_dir or new_output_dir(spark, "refit_final")
    write_table(refit(nested_parts(spark, features), results), f"{out}/models")
    return spark.read.parquet(f"{out}/models").select(*RUN, "n_fit", "threshold", F.lit("train+validation").alias("fitted_on"))


def error_analysis_job(
    spark: SparkSession, data_dir: str, tuned_dir: str | None = None, output_dir: str | None = None, subgroup: str = "highest_education"
) -> DataFrame:
    """Test errors of each cutoff's best tuned model, refitted on train plus validation."""
    features = stored_features(spark, data_dir)
    results = spark.read.parquet(f"{tuned_dir or tuned(spark, features)}/results")
    parts = nested_parts(spark, features)
    models = refit(parts, reports.best_per_group(results, order=("test_auc",)))
    scores = score_all(parts, models).join(models.select(*RUN, "threshold"), RUN).drop("context", "split", "label")
    tagged = ev.tag_errors(parts.join(scores, [*KEYS, "cutoff"]).withColumn("fitted_on", F.lit("train+validation")), "threshold")
    out = output_dir or new_output_dir(spark, "error_analysis")
    write_table(tagged, f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    write_table(ev.error_summary(tagged), f"{out}/error_summary")
    write_table(ev.subgroup_errors(tagged, subgroup), f"{out}/subgroup_errors")
    write_table(ev.mistake_profile(tagged), f"{out}/mistake_profile")
    return tagged.select("cutoff", *KEYS, "model", "fitted_on", "label", "score", "threshold", "error_type", "distance_from_threshold")


def compare_models(scores: DataFrame) -> DataFrame:
    """Per model: metrics at its threshold, AUC, rank and ROC points."""
    metrics = ev.fold_metrics(scores, ["model"], None).select("model", "accuracy", "f1", "auc")
    points = F.array_sort(F.collect_list(F.struct("point", "fpr", "tpr")))
    curves = ev.roc_curve(scores, ["model"]).groupBy("model").agg(points.alias("points"))
    roc = F.transform("points", lambda p: F.struct(p["fpr"].alias("fpr"), p["tpr"].alias("tpr"))).alias("roc")
    ranked = reports.leaderboard(metrics.withColumn("all_models", F.lit(0)), group="all_models", order=("auc",))
    return ranked.join(curves, "model", "left").select("model", "accuracy", "f1", "auc", F.col("rank").cast("int"), roc).orderBy("rank")


def compare_models_job(spark: SparkSession, data_dir: str, tuned_dir: str | None = None, cutoff: int = 55) -> DataFrame:
    """The tuned models of one cutoff compared on their stored test scores."""
    out = tuned_dir or tuned(spark, stored_features(spark, data_dir, (cutoff,)))
    return compare_models(spark.read.parquet(f"{out}/test_scores").where(F.col("cutoff") == cutoff))


# Comparisons with fold-tuned thresholds ---------------------------------------

def compare_recipes(features: DataFrame, recipes: Sequence[Recipe], k: int = 5, seed: int = 42) -> DataFrame:
    """Mean and deviation over folds of five metrics and the threshold, per cutoff and recipe.

    Each outer fold is scored at the threshold that is best on a part of its
    training rows that the model has not seen.
    """
    parts = tuned_fold_parts(features, k, seed)
    cutoffs = [row.cutoff for row in parts.select("cutoff").distinct().collect()]
    models = fit_all(parts, [(c, fold, r.name, r) for c in cutoffs for fold in range(k) for r in recipes])
    test = with_best_threshold(score_all(parts, models, ("tune", "test")), "tune")
    group = [*RUN, "context"]
    per_fold = ev.fold_metrics(test, group, None).join(test.select(*group, "threshold").distinct(), group)
    return ev.summarize_folds(per_fold, RUN, (*FIVE_METRICS, "threshold"))


# Fixed settings per kind of model, compared with the baselines.
PRESETS = {
    "calibrated_forest": {"calibrated_forest": {"num_trees": 100, "max_depth": 10, "min_leaf": 2, "cv": 5, "balanced": True}},
    "categorical_boosting": {"boosting_categorical": {"rounds": 300, "max_depth": 6, "learning_rate": 0.05, "balanced": True}},
    "forest": {f"forest_{trees}_trees": {"num_trees": trees, "max_depth": 30, "min_leaf": 1, "balanced": True} for trees in (100, 200)},
    "gbt": {
        f"boosting_depth_{depth}": {"rounds": rounds, "learning_rate": rate, "max_depth": depth}
        for depth, rounds, rate in ((3, 200, 0.1), (5, 100, 0.1), (6, 200, 0.3))
    },
    "knn": {"nearest_5": {"k": 5}},
    "logistic": {"logistic_balanced": {"penalty": "l2", "balanced": True}},
}
PREPARATION = {
    "categorical_boosting": "constant imputation, ordered target statistics",
    "knn": "median/mode imputation, one-hot encoding, standard scaling",
    "logistic": "median/mode imputation, one-hot encoding, standard scaling",
}


def preset_recipes() -> list[Recipe]:
    """One recipe per preset; trees take ordinal codes unless stated otherwise."""
    usual = "median imputation, ordinal encoding"
    return [Recipe(name, kind, settings, description=PREPARATION.get(kind, usual)) for kind, presets in PRESETS.items() for name, settings in presets.items()]


def cv_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six baselines and nine presets at every cutoff, with a description of each recipe."""
    recipes = baseline_recipes() + preset_recipes()
    described = spark.createDataFrame([(r.name, r.description) for r in recipes], "model string, recipe string")
    return compare_recipes(stored_features(spark, data_dir), recipes).join(described, "model")


def recipe_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated comparison with encoding, scaling and imputation read from each description."""
    return reports.recipe_comparison(cv_comparison_job(spark, data_dir))


# Ablations ----------------------------------------------------------------------

def without_features() -> dict[str, tuple[str, ...]]:
    """What each ablation leaves out: nothing, a family of features, or one attribute."""
    attributes = (*CATEGORICALS, *NUMERIC_ATTRIBUTES)
    per_type = tuple(FEATURE_GROUPS["per_type"])
    totals = tuple(c for c in ACTIVITY_COLUMNS if c not in per_type)
    families = {"attributes": attributes, "all_activity": totals + per_type, "activity_by_type": per_type, "activity_totals": totals}
    return {"baseline": ()} | {f"no_{name}": left_out for name, left_out in (families | {a: (a,) for a in attributes}).items()}


FOREST = {"num_trees": 200, "max_depth": 30, "min_leaf": 1, "balanced": True}


def feature_drop_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a forest loses without each family of features, as differences from the baseline."""
    recipes = [Recipe(name, "forest", FOREST, tuple(c for c in FEATURES if c not in out)) for name, out in without_features().items()]
    summary = materialize(compare_recipes(stored_features(spark, data_dir), recipes).withColumnRenamed("model", "configuration"))
    means = summary.select("cutoff", "configuration", *(F.col(f"{m}_mean").alias(m) for m in FIVE_METRICS))
    return summary.join(reports.baseline_delta(means, FIVE_METRICS), ["cutoff", "configuration"])


def encoding_ablation_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ordinal, one-hot and target encoding under weighted logistic regression and a forest."""
    kinds = {"logistic_weighted": ("logistic", {"balanced": True}), "random_forest": ("forest", {**FOREST, "scale": True})}
    recipes = [Recipe(f"{encoding}/{name}", kind, params, encoding=encoding) for encoding in ("ordinal", "onehot", "target") for name, (kind, params) in kinds.items()]
    found = compare_recipes(stored_features(spark, data_dir), recipes)
    name = F.split("model", "/")
    out = output_dir or new_output_dir(spark, "encoding_ablation")
    statistics = [f"{m}_{s}" for m in (*FIVE_METRICS, "threshold") for s in ("mean", "std")]
    write_table(found.select("cutoff", name[0].alias("encoding"), name[1].alias("model"), *statistics), f"{out}/results")
    return spark.read.parquet(f"{out}/results")


FEATURE_SETS = {"demographics": (*CATEGORICALS, *NUMERIC_ATTRIBUTES), "engagement": tuple(ACTIVITY_COLUMNS), "all": tuple(FEATURES)}


def feature_set_ablation_job(spark: SparkSession, data_dir: str, tuned_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Tuned categorical boosting on attributes only, activity only and both."""
    features = stored_features(spark, data_dir)
    recipe = next(r for r in tuned_recipes() if r.kind == "categorical_boosting")
    if tuned_dir is None:
        tuned_dir = new_output_dir(spark, "tuned_boosting")
        tune(spark, features, tuned_dir, [recipe])
    rows = spark.read.parquet(f"{tuned_dir}/results").where(F.col("model") == recipe.name).collect()
    parts = nested_parts(spark, features)
    fits = [
        (row.cutoff, 0, name, Recipe(name, recipe.kind, recipe.params | json.loads(row.params), columns)) for row in rows for name, columns in FEATURE_SETS.items()
    ]
    test = with_best_threshold(score_all(parts, fit_all(parts, fits), ("validation", "test")), "validation")
    sizes = F.create_map(*(F.lit(v) for name, columns in FEATURE_SETS.items() for v in (name, len(columns))))
    found = ev.fold_metrics(test, RUN, None).join(test.select(*RUN, "threshold").distinct(), RUN)
    out = output_dir or new_output_dir(spark, "feature_set_ablation")
    write_table(found.select("cutoff", F.col("model").alias("feature_set"), sizes[F.col("model")].alias("n_features"), "threshold", *FIVE_METRICS), f"{out}/results")
    return spark.read.parquet(f"{out}/results")
