import pytest
from pyspark.sql import functions as F

from clicksight.operators import evaluation as ev
from clicksight.operators import profile
from clicksight.operators.ordered import prefix_sums

LABELS = [1, 1, 0, 1, 0, 0, 1, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.3, 0.1]


@pytest.fixture(scope="module")
def pred(spark):
    return spark.createDataFrame([(1, i, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))], "cutoff int, id int, label int, score double")


def test_auc_log_loss_and_best_threshold(pred):
    assert ev.roc_auc(pred).first().auc == pytest.approx(0.75)
    assert ev.log_loss(pred).first().log_loss == pytest.approx(0.600990, abs=1e-6)
    b = ev.best_threshold(pred).first()
    assert b.threshold == pytest.approx(0.6) and b.f1 == pytest.approx(0.75)


def test_staged_auc_equals_auc_of_each_stage(spark):
    rows = spark.range(500).select(
        F.when(F.col("id") % 11 > 0, (F.col("id") % 3 == 0).cast("int")).alias("label"),
        F.array(*((F.col("id") * k % 17 / 4.0 - 2).cast("double") for k in (1, 5, 7)), F.lit(0.0), (F.col("id") % 3).cast("double") * 40).alias("scores"),
    )
    exploded = rows.select("label", F.posexplode("scores").alias("stage", "score"))
    expected = {r.stage + 1: r.auc for r in ev.roc_auc(exploded, ["stage"]).collect()}
    assert {r.stage: r.auc for r in ev.staged_roc_auc(rows.repartition(3), "scores").collect()} == expected
    assert [r.auc for r in ev.staged_roc_auc(rows.where("label = 1"), "scores").collect()] == [None] * 5


def test_threshold_sweep_table(pred):
    got = {round(r.threshold, 1): (r.tp, r.fp, r.fn, round(r.f1, 6)) for r in ev.threshold_sweep(pred).collect()}
    assert got == {
        0.9: (1, 0, 3, 0.4), 0.8: (2, 1, 2, 0.571429), 0.6: (3, 1, 1, 0.75),
        0.5: (3, 2, 1, 0.666667), 0.3: (4, 3, 0, 0.727273), 0.1: (4, 4, 0, 0.666667),
    }


def test_lowest_threshold_wins_tie(spark):
    p = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.7), (1, 0, 0.5), (1, 1, 0.2)], "cutoff int, label int, score double")
    assert ev.best_threshold(p).first().threshold == pytest.approx(0.2)


def test_no_candidate_gives_default(spark):
    p = spark.createDataFrame([(1, 1, None)], "cutoff int, label int, score double")
    r = ev.best_threshold(p).first()
    assert r.threshold == 0.5 and r.f1 is None


def test_metrics_from_published_counts(spark):
    c = spark.createDataFrame([(2625, 817, 1187, 1890)], "tn long, fp long, fn long, tp long")
    r = ev.metrics_from_counts(c).first()
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.specificity, 6), round(r.f1, 6)) == (
        0.692591, 0.698190, 0.614235, 0.762638, 0.653527,
    )


def test_roc_curve_drops_collinear_points(spark):
    p = spark.createDataFrame([(1, 1, 0.9), (1, 1, 0.8), (1, 1, 0.7), (1, 0, 0.2)], "cutoff int, label int, score double")
    pts = [(r.point, r.fpr, r.tpr) for r in ev.roc_curve(p).orderBy("point").collect()]
    assert pts[0] == (0, 0.0, 0.0)
    assert [(round(f, 3), round(t, 3)) for _, f, t in pts[1:]] == [(0.0, 0.333), (0.0, 1.0), (1.0, 1.0)]


def test_tag_errors_and_summary(pred):
    tagged = ev.tag_errors(pred, 0.5)
    counts = {r.error_type: r["count"] for r in tagged.groupBy("error_type").count().collect()}
    assert counts == {"TP": 3, "FP": 2, "FN": 1, "TN": 2}
    s = ev.error_summary(tagged).first()
    assert s.fp_share == pytest.approx(2 / 8)


def test_prefix_sums_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 3).alias("g"), F.lit(1).alias("one"))
    a = {(r.g, r.id): r.one_cum for r in prefix_sums(df, ["g"], ["id"], ["one"], n_buckets=16).collect()}
    b = {(r.g, r.id): r.one_cum for r in prefix_sums(df.repartition(7), ["g"], ["id"], ["one"], n_buckets=5).collect()}
    assert a == b
    assert a[(0, 0)] == 1 and a[(2, 4997)] == 1666


def test_iqr_outlier_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "cutoff int, x double")
    r = profile.iqr_outliers(df, ["x"]).first()
    assert (r.q1, r.q3, r.outliers) == (2.75, 6.25, 1)


def test_fold_summary_uses_population_deviation(spark):
    per = spark.createDataFrame([(1, 0.5), (1, 1.0)], "cutoff int, auc double")
    r = ev.summarize_folds(per, ["cutoff"], ["auc"]).first()
    assert r.auc_mean == pytest.approx(0.75) and r.auc_std == pytest.approx(0.25)


def test_hash_buckets_give_the_same_running_sums(spark):
    df = spark.range(0, 3000).select(F.xxhash64(F.lit(5), "id").alias("h"), (F.col("id") % 2).alias("g"), F.lit(1).alias("one"))
    a = {r.h: r.one_cum for r in prefix_sums(df, ["g"], ["h"], ["one"], n_buckets=8).collect()}
    b = {r.h: r.one_cum for r in prefix_sums(df, ["g"], ["h"], ["one"], n_buckets=8, uniform_hash=True).collect()}
    assert a == b
