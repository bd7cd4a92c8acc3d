from pyspark.sql import functions as F

from clicksight.operators.splits import class_quotas, stratified_folds, stratified_parts


def test_quota_sizes_match_published_counts():
    q = class_quotas({1: 15385, 0: 17208}, 0.2)
    assert q == {1: 3077, 0: 3442}
    rest = {1: 15385 - 3077, 0: 17208 - 3442}
    v = class_quotas(rest, 0.25)
    assert sum(v.values()) == 6519 and sum(rest.values()) - sum(v.values()) == 19555


def _frame(spark, n=1003):
    # Made-up keys and labels for this test.
    return spark.range(n).select(
        F.lit("M").alias("code_module"), F.lit("P").alias("code_presentation"), F.col("id").alias("id_student"),
        (F.col("id") % 3 == 0).cast("int").alias("label"), (F.col("id") % 2).cast("int").alias("cutoff"),
    )


def test_split_sizes_disjoint_and_stable(spark):
    df = _frame(spark)
    a = stratified_parts(spark, df, (("test", 0.2), ("validation", 0.25)), "train", ["cutoff"])
    b = stratified_parts(spark, df.repartition(5), (("test", 0.2), ("validation", 0.25)), "train", ["cutoff"])
    ma = {r.id_student: r.split for r in a.collect()}
    assert ma == {r.id_student: r.split for r in b.collect()}
    assert len(ma) == 1003
    for c in (0, 1):
        part = a.where(F.col("cutoff") == c)
        n = part.count()
        t = part.where(F.col("split") == "test").count()
        assert t == -(-n * 2 // 10)
        m = n - t
        assert part.where(F.col("split") == "validation").count() == -(-m // 4)


def test_folds_balanced_per_class(spark):
    df = _frame(spark)
    f = stratified_folds(df, 5, ["cutoff"])
    for r in f.groupBy("cutoff", "label").agg(F.collect_list("fold").alias("folds")).collect():
        sizes = [r.folds.count(k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
