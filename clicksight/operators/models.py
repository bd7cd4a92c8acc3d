"""Binary classifiers on Spark MLlib, plus exact kNN and bagging.

Design vectors arrive as ``array<double>`` columns (see
:mod:`clicksight.operators.preprocess`) and are converted to MLlib vectors
at fit time. Every fit is a distributed MLlib job; nothing collects the
training table to the driver.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegressionModel,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.operators.features import ENTITY_KEYS
from clicksight.operators.logistic import fit_logistics
from clicksight.operators.neighbours import nearest

VECTOR_COL = "__vec"

# Largest number of independent fits run at once (each is its own Spark job).
PARALLEL_FITS = 8

# Driver heap per concurrent fit: each fit keeps its own cached data,
# broadcasts and job bookkeeping on the driver.
HEAP_PER_FIT = 512 * 1024 * 1024


def fit_parallelism(spark=None) -> int:
    """Concurrent fits the driver's heap allows, at most ``PARALLEL_FITS``."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return 1
    heap = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return max(1, min(PARALLEL_FITS, int(heap // HEAP_PER_FIT)))


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VECTOR_COL, array_to_vector(F.col(features)))


def training_partitions(n: int, rows_per_partition: int = 200_000, least_rows: int = 2_500, usual: int = 24) -> int:
    """Partitions for ``n`` training rows: up to ``usual`` ones of at least
    ``least_rows``, so that many cores share a fit, and more beyond ``rows_per_partition``."""
    return max(1, min(usual, n // least_rows), math.ceil(n / rows_per_partition))


def training_frame(df: DataFrame, rows_per_partition: int = 200_000, usual: int = 24) -> DataFrame:
    """Size the partitions of a training table to its row count.

    Iterative learners run one Spark stage per step, so tiny partitions
    cost scheduling time and huge ones cost memory. Learners that sample do so
    by row position, so rows are placed and sorted by their plain columns: the
    same rows and seed then give the same model under any partitioning before.
    """
    parts = training_partitions(df.count(), rows_per_partition, usual=usual)
    plain = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.IntegralType, T.BooleanType))]
    order = [F.xxhash64(*plain), *plain] if plain else [F.xxhash64(*df.columns)]
    return df.repartition(parts, *order).sortWithinPartitions(*order)


def probability_of_one(model, df: DataFrame, out: str = "score") -> DataFrame:
    """Score rows with a fitted MLlib classifier: P(label = 1)."""
    keep = df.columns
    scored = model.transform(df if VECTOR_COL in df.columns else as_vectors(df))
    return scored.select(*[c for c in keep if c != VECTOR_COL], vector_to_array("probability")[1].alias(out))


def without_summary(model, spark: SparkSession):
    """The fitted model without its training summary.

    The summary refers to the session, which cannot be sent to executors once
    any query has observed metrics; scoring then fails with "Task not serializable".
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _logistic_models(train: DataFrame, weights: F.Column, label: str, **penalties) -> list[LogisticRegressionModel]:
    spark = train.sparkSession
    found = fit_logistics(training_frame(train), weights, label=label, **penalties)
    kind = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    models = []
    for own in found:
        coefficients = _py2java(spark.sparkContext, Vectors.dense(own[:-1]))
        models.append(LogisticRegressionModel(kind(f"logistic_{uuid.uuid4().hex}", coefficients, float(own[-1]))).setFeaturesCol(VECTOR_COL))
    return models


def logistic(train: DataFrame, penalty: str = "l2", C: float = 1.0, alpha: float | None = None, weight: str | None = None, label: str = "label") -> LogisticRegressionModel:
    """Penalised logistic regression with an unpenalised intercept.

    ``C`` weighs the summed log loss: sum(w_i loss_i) + R(w) / C, with
    R = ||w||^2 / 2 (l2) or ||w||_1 (l1). ``alpha`` instead gives the weighted
    mean loss + alpha ||w||^2 / 2.
    """
    penalties = {"alpha": float(alpha)} if alpha is not None else {penalty: 1 / C}
    own = F.array((F.col(weight) if weight else F.lit(1.0)).cast("double"))
    return _logistic_models(train, own, label, **penalties)[0]


def poisson_one_weight(keys: Sequence[str], seed: int, replicate: int, terms: int = 16) -> F.Column:
    """A Poisson(1) draw per row from a seeded hash: a bootstrap multiplicity
    that does not depend on partitioning."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(replicate)), F.lit("bootstrap"), *[F.col(k) for k in keys])
    u = (F.abs(h % F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    cdf, p = 0.0, math.exp(-1.0)
    expr = F.lit(terms)
    bounds = []
    for k in range(terms):
        cdf += p
        bounds.append((k, cdf))
        p /= k + 1
    for k, c in reversed(bounds):
        expr = F.when(u <= F.lit(c), F.lit(k)).otherwise(expr)
    return expr.cast("double")


def bagged_logistic_fit(train: DataFrame, n_models: int = 10, C: float = 1.0, seed: int = 42, keys: Sequence[str] = ENTITY_KEYS, label: str = "label") -> list:
    """``n_models`` L2 logistic fits, each on a seeded Poisson(1) bootstrap of ``train``."""
    return _logistic_models(train, F.array(*(poisson_one_weight(keys, seed, i) for i in range(n_models))), label, l2=1 / C)


def bagged_logistic_score(models: list, score: DataFrame, out: str = "score", features: str = "features") -> DataFrame:
    """Mean probability of the bagged models, as one column over ``score``."""
    coefficients = np.column_stack([m.coefficients.toArray() for m in models])
    intercepts = np.array([m.intercept for m in models])

    @F.arrow_udf(T.DoubleType())
    def mean_probability(vectors: pa.Array) -> pa.Array:
        margins = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) @ coefficients + intercepts
        return pa.array((1 / (1 + np.exp(-np.clip(margins, -700, 700)))).mean(axis=1))

    return score.withColumn(out, mean_probability(features))


def bagged_logistic(
    train: DataFrame,
    score: DataFrame,
    n_models: int = 10,
    C: float = 1.0,
    seed: int = 42,
    keys: Sequence[str] = ENTITY_KEYS,
    label: str = "label",
    out: str = "score",
) -> DataFrame:
    """Mean probability of ``n_models`` L2 logistic fits on bootstrap samples."""
    return bagged_logistic_score(bagged_logistic_fit(train, n_models, C, seed, keys, label), score, out)


def gaussian_nb(train: DataFrame, label: str = "label"):
    """Gaussian naive Bayes: class priors, means and variances (variance
    smoothing of 1e-9 times the largest feature variance)."""
    nb = NaiveBayes(featuresCol=VECTOR_COL, labelCol=label, modelType="gaussian")
    return nb.fit(as_vectors(train).withColumn(label, F.col(label).cast("double")))


def random_forest(
    train: DataFrame,
    num_trees: int = 300,
    max_depth: int = 12,
    min_leaf: int = 2,
    feature_subset: str = "sqrt",
    weight: str | None = "weight",
    seed: int = 42,
    label: str = "label",
    max_bins: int = 64,
):
    """Random forest; unlimited depth is capped at 30, MLlib's maximum."""
    rf = RandomForestClassifier(
        featuresCol=VECTOR_COL, labelCol=label, numTrees=num_trees, maxDepth=min(max_depth, 30),
        minInstancesPerNode=min_leaf, featureSubsetStrategy=feature_subset, seed=seed, maxBins=max_bins,
        maxMemoryInMB=512, cacheNodeIds=max_depth >= 8,
    )
    if weight is not None:
        rf = rf.setWeightCol(weight)
    data = training_frame(as_vectors(train)).withColumn(label, F.col(label).cast("double"))
    return without_summary(rf.fit(data), train.sparkSession)


def gradient_boosting(
    train: DataFrame,
    rounds: int = 250,
    learning_rate: float = 0.05,
    max_depth: int = 3,
    subsample: float = 0.8,
    feature_subset: str = "all",
    weight: str | None = None,
    seed: int = 42,
    label: str = "label",
    max_bins: int = 64,
):
    """Log-loss gradient-boosted trees with row (and optional feature) sampling."""
    gbt = GBTClassifier(
        featuresCol=VECTOR_COL, labelCol=label, maxIter=rounds, stepSize=learning_rate, maxDepth=max_depth,
        subsamplingRate=subsample, featureSubsetStrategy=feature_subset, seed=seed, maxBins=max_bins,
        lossType="logistic", cacheNodeIds=max_depth >= 8,
    )
    if weight is not None:
        gbt = gbt.setWeightCol(weight)
    data = training_frame(as_vectors(train)).withColumn(label, F.col(label).cast("double")).cache()
    try:
        return gbt.fit(data)
    finally:
        data.unpersist()


def platt_fit(scores: DataFrame, score: str = "score", label: str = "label", smoothed: bool = True) -> tuple[float, float]:
    """Fit p = 1 / (1 + exp(a s + b)) by maximum likelihood.

    With ``smoothed`` the targets are (P + 1) / (P + 2) for label 1 and
    1 / (N + 2) for label 0, and an unpenalised one-feature logistic regression
    fits them. The scores are computed once.
    """
    c = scores.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")).first()
    P, N = c["P"], c["N"]
    t1 = (P + 1.0) / (P + 2.0) if smoothed else 1.0
    t0 = 1.0 / (N + 2.0) if smoothed else 0.0
    t = F.when(F.col(label) == 1, F.lit(t1)).otherwise(F.lit(t0))
    rows = scores.select(F.array(F.col(score).cast("double")).alias("features"), t.alias("target"))
    # p = sigmoid(c s + d) = 1 / (1 + exp(-c s - d)): a = -c, b = -d.
    slope, intercept = fit_logistics(rows, F.array(F.lit(1.0)), label="target")[0]
    return -float(slope), -float(intercept)


def apply_platt(df: DataFrame, a: float, b: float, score: str = "score", out: str = "score") -> DataFrame:
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col(score) + F.lit(b))))


# Exact k nearest neighbours ------------------------------------------------

def _vectors(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), -1)


def knn_scores(
    fit: DataFrame,
    score: DataFrame,
    k: int = 15,
    metric: str = "euclidean",
    weights: str = "uniform",
    keys: Sequence[str] = ENTITY_KEYS,
    label: str = "label",
    features: str = "features",
    block_rows: int = 16_384,
    out: str = "score",
) -> DataFrame:
    """Share of label 1 among each scored row's ``k`` nearest fit rows (exact).

    Both sides are cut into hash blocks of about ``block_rows`` rows. Each
    pair of blocks meets in one task, which finds the ``k`` nearest fit rows of
    each scored row; the overall ``k`` are chosen among these. Every scored row is
    compared with every fit row, but at most ``k`` candidates per block pair leave a
    task. Ties in distance go to the smaller key.
    """
    tb = max(1, math.ceil(fit.count() / block_rows))
    sb = max(1, math.ceil(score.count() / block_rows))
    keys = list(keys)
    key_h = F.xxhash64(*keys)
    f_side = fit.select(*keys, F.col(label).cast("int").alias("n_label"), features).withColumn(
        "tb", F.pmod(key_h, F.lit(tb)).cast("int")
    ).withColumn("sb", F.explode(F.sequence(F.lit(0), F.lit(sb - 1))))
    s_side = score.select(*keys, features).withColumn("sb", F.pmod(key_h, F.lit(sb)).cast("int")).withColumn(
        "tb", F.explode(F.sequence(F.lit(0), F.lit(tb - 1)))
    )
    kinds = {f.name: f.dataType.simpleString() for f in fit.select(*keys).schema}
    near = ", ".join(["dist: double", *(f"n_{c}: {kinds[c]}" for c in keys), "n_label: int"])
    own_kinds = dict(score.select(*keys).dtypes)
    schema = ", ".join([*(f"{c} {own_kinds[c]}" for c in keys), f"near array<struct<{near}>>"])

    def block_nearest(known: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(known) or not len(asked):
            known, asked = known.slice(0, 0), asked.slice(0, 0)
            found = []
        else:
            # In key order, so that equal distances go to the smaller key.
            known = known.sort_by([(c, "ascending") for c in keys])
            found = list(nearest(_vectors(asked, features), _vectors(known, features), k, metric))
        place = np.concatenate([np.zeros(0, int), *(p.ravel() for p, _ in found)])
        distance = np.concatenate([np.zeros(0), *(d.ravel() for _, d in found)])
        taken = known.select([*keys, "n_label"]).take(pa.array(place))
        columns = [pa.array(distance), *(column.combine_chunks() for column in taken.columns)]
        structs = pa.StructArray.from_arrays(columns, ["dist", *(f"n_{c}" for c in keys), "n_label"])
        ends = pa.array(np.arange(len(asked) + 1) * min(k, len(known)), pa.int32())
        return pa.table([*(asked.column(c) for c in keys), pa.ListArray.from_arrays(ends, structs)], [*keys, "near"])

    # One task per pair of blocks: their number, not their size in bytes, decides the work.
    by = ["tb", "sb"]
    tasks = min(tb * sb, 2_000)
    pairs = f_side.repartition(tasks, *by).groupBy(*by).cogroup(s_side.repartition(tasks, *by).groupBy(*by))
    found = pairs.applyInArrow(block_nearest, schema)
    # At most k candidates per fit block and scored row are merged here.
    merged = found.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))

    def total(value) -> F.Column:
        return F.aggregate(F.transform("near", value), F.lit(0.0), lambda a, b: a + b)

    if weights == "distance":
        exact = F.exists("near", lambda n: n["dist"] == 0)

        def weight(n) -> F.Column:
            return F.when(exact, (n["dist"] == 0).cast("double")).otherwise(F.try_divide(F.lit(1.0), n["dist"]))

        share = total(lambda n: weight(n) * n["n_label"]) / total(weight)
    else:
        share = total(lambda n: n["n_label"].cast("double")) / F.size("near")
    return score.join(merged.select(*keys, share.alias(out)), keys, "left")
