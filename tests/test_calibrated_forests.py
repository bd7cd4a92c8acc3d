from threading import Barrier

from clicksight.operators import models as M
from clicksight.plans import model_jobs


def test_forests_of_the_folds_are_fitted_side_by_side(spark, monkeypatch):
    rows = [("M", "P", i, i % 2, [float(i % 7 + i % 2), float(i % 5)], 1.0) for i in range(90)]
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, label int, features array<double>, weight double")
    together, forest = Barrier(3, timeout=60), M.random_forest

    def waiting(*args, **kw):
        together.wait()
        return forest(*args, **kw)

    monkeypatch.setattr(M, "random_forest", waiting)
    monkeypatch.setattr(M, "fit_parallelism", lambda spark=None: 3)
    models, sigmoids = model_jobs.calibrated_forests(df, num_trees=2)
    assert [m.getNumTrees for m in models] == [2, 2, 2]
    assert len(sigmoids) == 3
