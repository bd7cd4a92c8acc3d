import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksight.operators import models as M

N, WIDTH = 300, 5


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(N, WIDTH))
    y = (x @ np.array([1.5, -1.0, 0.02, 0.0, 0.0]) + rng.normal(size=N) > 0.3).astype(int)
    schema = "code_module string, code_presentation string, id_student long, label int, features array<double>"
    return x, y, spark.createDataFrame([("M", "P", i, int(y[i]), x[i].tolist()) for i in range(N)], schema).cache()


def test_no_small_change_improves_an_l1_model(data):
    x, y, df = data
    model = M.logistic(df, "l1", C=0.1)
    w = model.coefficients.toArray()
    slope = x.T @ (1 / (1 + np.exp(-x @ w - model.intercept)) - y)
    assert (w == 0).any() and (w != 0).any()
    assert np.abs(slope[w != 0] + 10 * np.sign(w[w != 0])).max() < 1e-5
    assert np.abs(slope[w == 0]).max() <= 10


def test_bagged_models_share_their_passes_over_the_rows(spark, data):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "bagged")
    try:
        models = M.bagged_logistic_fit(data[2], 10)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len({m.intercept for m in models}) == 10
    assert 0 < len(context.statusTracker().getJobIdsForGroup("bagged")) < 40


def test_rows_of_one_class_get_that_class(data):
    ones = data[2].where("label = 1")
    assert M.probability_of_one(M.logistic(ones), ones).agg(F.min("score")).first()[0] == 1
