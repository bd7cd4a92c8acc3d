import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clicksight.operators import models as M
from clicksight.operators import preprocess as P

N, D = 240, 4


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(N, D))
    y = (X @ np.array([1.0, -0.7, 0.4, 0.0]) + rng.normal(size=N) > 0).astype(int)
    df = spark.createDataFrame(
        [("M", "P", i, int(y[i]), X[i].tolist()) for i in range(N)],
        "code_module string, code_presentation string, id_student long, label int, features array<double>",
    ).cache()
    return X, y, df


def _newton(X, y, w, lam, mean=False):
    Xa = np.hstack([X, np.ones((len(X), 1))])
    b = np.zeros(Xa.shape[1])
    W = w / w.sum() if mean else w
    R = np.eye(len(b)) * lam
    R[-1, -1] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xa @ b))
        g = Xa.T @ (W * (p - y)) + R @ b
        H = Xa.T @ (Xa * (W * p * (1 - p))[:, None]) + R
        b -= np.linalg.solve(H, g)
    return b


def test_logistic_l2_matches_newton(data):
    X, y, df = data
    m = M.logistic(df, "l2", C=1.0)
    got = np.r_[m.coefficients.toArray(), m.intercept]
    assert np.abs(got - _newton(X, y, np.ones(N), 1.0)).max() < 1e-5


def test_logistic_alpha_matches_newton(data):
    X, y, df = data
    m = M.logistic(df, alpha=1e-4)
    got = np.r_[m.coefficients.toArray(), m.intercept]
    assert np.abs(got - _newton(X, y, np.ones(N), 1e-4, mean=True)).max() < 1e-5


def observed(df):
    """Metrics observed anywhere in the session, after which it cannot be sent to executors."""
    seen = Observation()
    df.observe(seen, F.count("*").alias("n")).collect()
    return seen.get["n"]


def test_logistic_scores_after_observed_metrics(data):
    df = data[2]
    assert observed(df) == N
    assert M.probability_of_one(M.logistic(df, "l1"), df).where("score between 0 and 1").count() == N


def test_forest_scores_after_observed_metrics(data):
    df = data[2]
    assert observed(df) == N
    forest = M.random_forest(df, 3, 3, weight=None)
    assert M.probability_of_one(forest, df).where("score between 0 and 1").count() == N


def test_many_cores_share_a_fit():
    assert [M.training_partitions(n) for n in (0, 240, 20_930, 209_300, 10_000_000)] == [1, 1, 8, 24, 50]


def test_gaussian_nb_matches_numpy(data):
    X, y, df = data
    s = np.array([r.score for r in M.probability_of_one(M.gaussian_nb(df), df).orderBy("id_student").collect()])
    eps = 1e-9 * X.var(axis=0).max()
    lp = []
    for k in (0, 1):
        Xk = X[y == k]
        var = Xk.var(0) + eps
        lp.append(np.log(len(Xk) / N) - 0.5 * np.log(2 * np.pi * var).sum() - 0.5 * (((X - Xk.mean(0)) ** 2) / var).sum(1))
    assert np.abs(s - 1 / (1 + np.exp(lp[0] - lp[1]))).max() < 1e-9


def test_knn_matches_brute_force(data):
    X, y, df = data
    fit = df.where(F.col("id_student") < 160)
    score = df.where(F.col("id_student") >= 160)
    got = {r.id_student: r.score for r in M.knn_scores(fit, score, k=7, block_rows=50).collect()}
    for i in range(160, N):
        d = np.sqrt(((X[:160] - X[i]) ** 2).sum(1))
        nn = np.lexsort((np.arange(160), d))[:7]
        assert got[i] == pytest.approx(y[nn].mean())


def test_sigmoid_fit_computes_each_score_once(spark):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        asked.add(1)
        return (i * 37 % 100) / 100

    rows = spark.range(200, numPartitions=2).select((F.col("id") * 13 % 100 < F.col("id") * 37 % 100).cast("int").alias("label"), score("id").alias("score"))
    a, b = M.platt_fit(rows)
    assert asked.value == 200
    i = np.arange(200)
    y, s = i * 13 % 100 < i * 37 % 100, (i * 37 % 100) / 100
    gap = 1 / (1 + np.exp(a * s + b)) - np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    # At the optimum the loss has no slope.
    assert a < 0 and abs(gap.sum()) < 1e-6 and abs(gap @ s) < 1e-6


def test_bootstrap_weights_are_poisson_like(spark):
    df = spark.range(20000).select(F.lit("M").alias("a"), F.lit("P").alias("b"), F.col("id").alias("c"))
    w = df.select(M.poisson_one_weight(["a", "b", "c"], 42, 0).alias("w")).agg(F.avg("w"), F.avg((F.col("w") == 0).cast("int"))).first()
    assert w[0] == pytest.approx(1.0, abs=0.03) and w[1] == pytest.approx(np.exp(-1), abs=0.02)


def plain_symmetric_boosting(X, y, w, rounds, depth, rate, l2):
    """Margins of boosted symmetric trees, trying every value of every feature as a threshold."""
    margin = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h, leaf = w * (y - p), w * p * (1 - p), np.zeros(len(y), int)
        for level in range(depth):
            best = None
            for j in range(X.shape[1]):
                for t in np.unique(X[:, j])[:-1]:
                    new = leaf + (X[:, j] > t) * (1 << level)
                    gain = (np.bincount(new, g) ** 2 / (np.bincount(new, h) + l2)).sum()
                    if best is None or gain > best[0] + 1e-6:
                        best = gain, new
            leaf = best[1]
        margin = margin + rate * (np.bincount(leaf, g) / (np.bincount(leaf, h) + l2))[leaf]
    return margin


@pytest.fixture(scope="module")
def students(spark):
    """Invented feature rows of two presentations."""
    regions = ["North", "South", "Isle", None]
    rows = spark.range(160).select(
        F.lit("M").alias("code_module"),
        F.when(F.col("id") < 100, "2031A").otherwise("2032A").alias("code_presentation"),
        F.col("id").alias("id_student"),
        (F.xxhash64("id") % 2 == 0).cast("int").alias("label"),
        *[F.when(F.col("id") % 17 != i, F.abs(F.xxhash64("id", F.lit(c))) % 50 + F.when(F.xxhash64("id") % 2 == 0, 15).otherwise(0)).cast("long").alias(c) for i, c in enumerate(P.NUMERIC_FEATURES)],
        *[F.element_at(F.array(*map(F.lit, regions)), (F.abs(F.xxhash64("id", F.lit(c))) % 4 + 1).cast("int")).alias(c) for c in P.CATEGORICALS],
    )
    return rows.withColumn("fit_row", F.col("id_student") < 100).cache()


def test_stored_target_statistics_equal_those_of_rows_outside_the_fit(students):
    wide = P.wide_encodings(P.ordered_target_stats(students))
    direct = {r.id_student: [r[f"{c}_enc"] for c in P.CATEGORICALS] for r in wide.collect()}
    state = P.fit_target_stats(students.where("fit_row"))
    for row in state.transform(students.where("not fit_row")).collect():
        assert row.features[-len(P.CATEGORICALS) :] == direct[row.id_student]
