import pytest
from pyspark.sql import functions as F

from clicksight.operators import preprocess as P


def test_mode_vocabulary_and_unseen(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    st = P.fit_preprocessor(fit, numeric=[], categorical=["c"], scale=False, encoding="onehot")
    assert st.modes["c"] == "a" and st.vocab["c"] == ["a", "b"]
    new = spark.createDataFrame([("c",), (None,), ("b",)], "c string")
    rows = new.select(st.ordinal("c").alias("o"), F.array(*st.one_hot("c")).alias("v")).collect()
    assert [(r.o, r.v) for r in rows] == [(-1, [0.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0])]


def test_standardize_population_deviation(spark):
    fit = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    st = P.fit_preprocessor(fit, numeric=["x"], categorical=[], encoding="none")
    assert st.medians["x"] == 2.0 and st.means["x"] == pytest.approx(2.0)
    assert st.scales["x"] == pytest.approx((2 / 3) ** 0.5)
    vals = [r[0] for r in fit.select(st.numeric_value("x")).collect()]
    assert sum(vals) == pytest.approx(0.0)


def _rows(spark):
    # Made-up rows for this test: keys, a category and labels.
    data = [("M", "P", i, i < 12, int(i % 3 == 0), "abc"[i % 3] if i % 7 else None) for i in range(20)]
    return spark.createDataFrame(data, "code_module string, code_presentation string, id_student long, fit_row boolean, label int, c string")


def test_ordered_target_stats_matches_a_plain_loop(spark):
    rows = _rows(spark)
    enc = {r.id_student: (r.fit_row, r.encoding) for r in P.ordered_target_stats(rows, categorical=["c"], seed=7).collect()}
    order = (
        rows.where("fit_row")
        .withColumn("h", F.xxhash64(F.lit(7), F.lit("ordered"), "code_module", "code_presentation", "id_student"))
        .orderBy("h", "code_module", "code_presentation", "id_student")
        .collect()
    )
    seen = {}
    for r in order:
        cat = r.c if r.c is not None else P.MISSING_TEXT
        n, s = seen.get(cat, (0, 0))
        assert enc[r.id_student] == (True, pytest.approx((s + 0.5) / (n + 1)))
        seen[cat] = (n + 1, s + r.label)
    for r in rows.where("not fit_row").collect():
        cat = r.c if r.c is not None else P.MISSING_TEXT
        n, s = seen.get(cat, (0, 0))
        assert enc[r.id_student][1] == pytest.approx((s + 0.5) / (n + 1) if n else 0.5)


def test_target_encoding_uses_other_folds_only(spark):
    rows = _rows(spark)
    enc = P.target_encode(rows, categorical=["c"], k=3, seed=1)
    assert enc.count() == 20
    fit_vals = {r.id_student: r.encoding for r in enc.where("fit_row").collect()}
    changed = rows.withColumn("label", F.when(~F.col("fit_row"), 1 - F.col("label")).otherwise(F.col("label")))
    again = {r.id_student: r.encoding for r in P.target_encode(changed, categorical=["c"], k=3, seed=1).where("fit_row").collect()}
    assert fit_vals == again
    assert all(0.0 <= v <= 1.0 for v in fit_vals.values())


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, 0), (1, 0)], "cutoff int, label int")
    w = {r.label: r for r in P.class_weights(df).collect()}
    assert w[1].weight * w[1].rows == pytest.approx(w[0].weight * w[0].rows)
    assert w[1].weight_largest == 3.0 and w[0].weight_largest == 1.0
