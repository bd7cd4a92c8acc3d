import time

from pyspark.sql import functions as F

from clicksight.operators.features import enrich_log
from clicksight.sources.tables import SITE_VISITS_SCHEMA
from clicksight.streaming import activity as S


def test_resume_after_stop_matches_batch(spark, sf001, tmp_path):
    log = spark.read.schema(SITE_VISITS_SCHEMA).parquet(f"{sf001}/site_visits.parquet")
    sites = spark.read.parquet(f"{sf001}/sites.parquet")
    landing = str(tmp_path / "landing")
    parts = log.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.mode("append").parquet(landing)
    state, slices = str(tmp_path / "state"), str(tmp_path / "slices")
    S.start_daily_activity(S.read_log_stream(spark, landing), state).awaitTermination()
    S.start_cutoff_slices(S.read_log_stream(spark, landing), sites, slices).awaitTermination()
    time.sleep(1)
    parts[1].write.mode("append").parquet(landing)
    S.start_daily_activity(S.read_log_stream(spark, landing), state).awaitTermination()
    S.start_cutoff_slices(S.read_log_stream(spark, landing), sites, slices).awaitTermination()

    got = sorted(tuple(r) for r in S.cumulative_from_daily(S.current_daily(spark, state)).collect())
    daily = log.where(F.col("date") <= 55).groupBy("code_module", "code_presentation", "id_student", "date").agg(
        F.sum(F.coalesce("sum_click", F.lit(0))).alias("clicks")
    )
    want = sorted(tuple(r) for r in S.cumulative_from_daily(daily).collect())
    assert got == want

    sizes = {r.cutoff: (r.slice_rows, r.slice_clicks, r.untyped_rows) for r in S.slice_sizes_from_table(spark, slices).collect()}
    e = enrich_log(log, sites)
    for c, (rows, clicks, untyped) in sizes.items():
        s = e.where(F.col("date") <= c)
        assert rows == s.count()
        assert clicks == (s.agg(F.sum("sum_click")).first()[0] or 0)
        assert untyped == s.where(F.col("activity_type").isNull()).count()
