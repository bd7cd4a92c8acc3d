"""Experiment workflows on all rows: cross-validation, search and the baseline benchmark.

The driver program loops over experiment specifications (cutoffs, recipes,
folds, candidates); every fit is a distributed Spark job, and independent
fits run concurrently from a thread pool, as MLlib's ``CrossValidator``
does with ``parallelism``. All scores go into one long prediction table per
workflow, which the evaluation operators aggregate in a single pass.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators import evaluation as ev
from clicksight.operators.features import (
    ENTITY_KEYS,
    FEATURES,
)
from clicksight.operators.models import fit_parallelism
from clicksight.operators.splits import stratified_folds, stratified_parts
from clicksight.plans.recipes import (
    Recipe,
    baseline_recipes,
    fit_recipe,
    grid_points,
)
from clicksight.session import materialize

KEYS = list(ENTITY_KEYS)
FIVE_METRICS = ("accuracy", "precision", "recall", "f1", "auc")


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int | None = None) -> list:
    """Run independent Spark fits concurrently (as many as the driver heap
    allows); results keep task order."""
    workers = workers or fit_parallelism()
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (cutoffs, folds)."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _features(recipe: Recipe) -> list[str]:
    return [c for c in recipe.features]


def _cols(df: DataFrame, recipe: Recipe) -> DataFrame:
    return df.select(*KEYS, "label", *_features(recipe))


def best_threshold_value(scores: DataFrame, default: float = 0.5) -> float:
    """Highest-F1 threshold of one score table (lowest wins ties)."""
    g = scores.withColumn("__g", F.lit(0))
    row = ev.best_threshold(g, ["__g"], default=default).first()
    return float(row["threshold"]) if row is not None else default


# Cross-validation ---------------------------------------------------------

def cross_validate(
    features: DataFrame, recipe: Recipe, k: int = 3, threshold: float = 0.5, seed: int = 42, group: str = "cutoff"
) -> DataFrame:
    """Refit the whole recipe in each stratified fold; mean and population
    deviation of five metrics at ``threshold``, per group."""
    folded = materialize(stratified_folds(features, k, [group], seed=seed))
    groups = _values(folded, group)

    def task(g, f):
        def run():
            part = folded.where(F.col(group) == g)
            fitted = fit_recipe(recipe, _cols(part.where(F.col("fold") != f), recipe))
            test = _cols(part.where(F.col("fold") == f), recipe)
            return fitted.score(test).select(*KEYS, "label", "score").withColumns({group: F.lit(g), "fold": F.lit(f)})
        return run

    pred = materialize(_union(run_parallel([task(g, f) for g in groups for f in range(k)])))
    per = ev.fold_metrics(pred, [group, "fold"], threshold)
    return ev.summarize_folds(per, [group], FIVE_METRICS)


def threshold_cv(
    spark: SparkSession,
    features: DataFrame,
    recipe: Recipe,
    k: int = 5,
    seed: int = 42,
    tune_fraction: float = 0.2,
    group: str = "cutoff",
) -> DataFrame:
    """Per outer fold: fit on most of the training part, choose the threshold
    on the rest, score the held-out fold at it. Mean and population deviation
    of five metrics and the threshold, per group."""
    folded = materialize(stratified_folds(features, k, [group], seed=seed))
    groups = _values(folded, group)

    def task(g, f):
        def run():
            part = folded.where(F.col(group) == g)
            train = stratified_parts(spark, _cols(part.where(F.col("fold") != f), recipe), (("tune", tune_fraction),), "fit", group=(), seed=seed)
            train = materialize(train)
            fitted = fit_recipe(recipe, train.where(F.col("split") == "fit").drop("split"))
            t = best_threshold_value(fitted.score(train.where(F.col("split") == "tune").drop("split")))
            test = _cols(part.where(F.col("fold") == f), recipe)
            return fitted.score(test).select(*KEYS, "label", "score").withColumns(
                {group: F.lit(g), "fold": F.lit(f), "threshold": F.lit(t)}
            )
        return run

    pred = materialize(_union(run_parallel([task(g, f) for g in groups for f in range(k)])))
    per = ev.fold_metrics(pred, [group, "fold"], None).join(
        pred.groupBy(group, "fold").agg(F.first("threshold").alias("threshold")), [group, "fold"]
    )
    return ev.summarize_folds(per, [group], FIVE_METRICS + ("threshold",))


# Search -------------------------------------------------------------------

def draw_candidates(grid: dict, n: int = 4, seed: int = 42) -> list[dict]:
    """``min(n, grid size)`` distinct grid points, drawn with ``seed``."""
    points = grid_points(grid)
    idx = random.Random(seed).sample(range(len(points)), min(n, len(points)))
    return [points[i] for i in idx]


def random_search(
    spark: SparkSession, train: DataFrame, recipe: Recipe, grid: dict, n_iter: int = 4, folds: int = 3, seed: int = 42
):
    """Score up to ``n_iter`` drawn candidates by mean ``folds``-fold AUC on
    ``train`` and refit the best (ties to the earlier draw) on all of it.

    Returns (candidate table, refitted recipe, chosen point).
    """
    import json

    cands = draw_candidates(grid, n_iter, seed)
    folded = materialize(stratified_folds(_cols(train, recipe), folds, group=(), seed=seed))

    def task(i, f):
        def run():
            fitted = fit_recipe(recipe.with_params(**cands[i]), folded.where(F.col("fold") != f).drop("fold"))
            return fitted.score(folded.where(F.col("fold") == f).drop("fold")).select("label", "score").withColumns(
                {"cand": F.lit(i), "fold": F.lit(f)}
            )
        return run

    pred = _union(run_parallel([task(i, f) for i in range(len(cands)) for f in range(folds)]))
    auc = ev.roc_auc(pred, ["cand", "fold"]).groupBy("cand").agg(F.avg("auc").alias("mean_cv_auc")).collect()
    means = {r["cand"]: r["mean_cv_auc"] for r in auc}
    best = max(range(len(cands)), key=lambda i: (means.get(i) if means.get(i) is not None else -1.0, -i))
    rows = [(json.dumps(c, sort_keys=True), means.get(i), i == best) for i, c in enumerate(cands)]
    table = spark.createDataFrame(rows, "params string, mean_cv_auc double, chosen boolean")
    chosen = recipe.with_params(**cands[best])
    return table, fit_recipe(chosen, _cols(train, recipe)), cands[best]


# Benchmarks ---------------------------------------------------------------

def _metric_table(pred: DataFrame, group: Sequence[str], threshold: float | None = 0.5) -> DataFrame:
    """Counts, five metrics and specificity, AUC and log loss per group."""
    if threshold is None:
        y, p = F.col("label"), (F.col("score") >= F.col("threshold")).cast("int")
        counts = pred.groupBy(*group).agg(
            F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        )
    else:
        counts = ev.confusion_matrix(pred, group, threshold)
    m = ev.metrics_from_counts(counts)
    return m.join(ev.roc_auc(pred, group), list(group), "left").join(ev.log_loss(pred, group), list(group), "left")


def baseline_benchmark(
    spark: SparkSession, features: DataFrame, recipes: Sequence[Recipe] | None = None, seed: int = 42, threshold: float = 0.5
) -> DataFrame:
    """Every cutoff by every baseline recipe on a seeded stratified 80/20 split."""
    recipes = list(recipes or baseline_recipes())
    split = materialize(stratified_parts(spark, features, (("test", 0.2),), "train", ["cutoff"], seed=seed))
    cutoffs = _values(split, "cutoff")

    def task(c, r):
        def run():
            part = split.where(F.col("cutoff") == c)
            fitted = fit_recipe(r, _cols(part.where(F.col("split") == "train"), r))
            return fitted.score(_cols(part.where(F.col("split") == "test"), r)).select(*KEYS, "label", "score").withColumns(
                {"cutoff": F.lit(c), "model": F.lit(r.name)}
            )
        return run

    pred = materialize(_union(run_parallel([task(c, r) for c in cutoffs for r in recipes])))
    sizes = split.groupBy("cutoff").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    res = _metric_table(pred, ["cutoff", "model"], threshold).join(sizes, "cutoff")
    return res.select(
        "cutoff", "model", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), F.lit(len(FEATURES)).alias("n_features"),
        *[F.col(c).cast("bigint") for c in ("tn", "fp", "fn", "tp")],
        "accuracy", "precision", "recall", "specificity", "f1", "auc", "log_loss",
    )


def nested_split(spark: SparkSession, features: DataFrame, seed: int = 42) -> DataFrame:
    """60/20/20 train/validation/test per cutoff, stratified and seeded."""
    return stratified_parts(spark, features, (("test", 0.2), ("validation", 0.25)), "train", ["cutoff"], seed=seed)
