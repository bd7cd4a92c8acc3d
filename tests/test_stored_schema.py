"""Jobs refuse tables that lack a declared column, and models do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from clicksight.operators.models import probability_of_one, random_forest
from clicksight.plans.feature_jobs import cutoff_features_job, cutoff_slices_job


@pytest.mark.parametrize("job", [cutoff_features_job, cutoff_slices_job])
@pytest.mark.parametrize("change", [lambda log: log.drop("sum_click"), lambda log: log.withColumn("sum_click", F.col("sum_click").cast("string"))])
def test_missing_or_mistyped_column_raises(spark, sf001, tmp_path, job, change):
    for name in ("enrolments", "sites", "feature_notes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    change(spark.read.parquet(f"{sf001}/site_visits.parquet").limit(50)).write.parquet(f"{tmp_path}/site_visits.parquet")
    with pytest.raises(ValueError, match="sum_click"):
        job(spark, str(tmp_path))


def test_forest_scores_do_not_depend_on_partitioning(spark):
    rows = spark.range(400).select(
        F.col("id").alias("id_student"),
        (F.col("id") % 3 == 0).cast("int").alias("label"),
        F.array((F.col("id") % 7).cast("double"), (F.col("id") % 3).cast("double"), F.sqrt("id")).alias("features"),
    )
    scores = []
    for parts in (4, 9):
        moved = rows.repartition(parts, "id_student")
        model = random_forest(moved, 5, 4, 1, weight=None, seed=1)
        scores.append({r.id_student: r.score for r in probability_of_one(model, moved).collect()})
    assert scores[0] == pytest.approx(scores[1])
