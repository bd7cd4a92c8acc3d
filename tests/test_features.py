import pytest
from pyspark.sql import functions as F

from clicksight.functions.columns import clean_category
from clicksight.operators.features import cumulative_activity, cutoff_features, daily_activity, enrich_log, wide_features
from clicksight.plans import feature_jobs as fj
from clicksight.plans import reference_sql as ref
from tests.helpers import assert_matches_sql

ENROL = (
    "code_module string, code_presentation string, id_student bigint, gender string, region string, "
    "highest_education string, imd_band string, age_band string, num_of_prev_attempts bigint, "
    "studied_credits bigint, disability string, final_result string"
)
LOG = "code_module string, code_presentation string, id_student bigint, id_site bigint, date int, sum_click bigint"
SITES = "id_site bigint, code_module string, code_presentation string, activity_type string, week_from int, week_to int"


def small_inputs(spark):
    # Made-up rows for this test: three enrolments, two sites, a few visits.
    ents = spark.createDataFrame(
        [
            ("AAA", "2031B", 1, " M ", "North", "HE", "10-20%", "16-34", 0, 60, "N", "Pass"),
            ("AAA", "2031B", 2, "F", "?", "HE", None, "16-34", None, 60, "N", "Withdrawn"),
            ("AAA", "2031B", 3, "F", "North", "HE", "0-10%", "35-54", 1, 30, "Y", "Other"),
            ("AAA", "2031B", 1, " M ", "North", "HE", "10-20%", "16-34", 0, 60, "N", "Pass"),
        ],
        ENROL,
    )
    sites = spark.createDataFrame([(1, "AAA", "2031B", "quiz", None, None), (2, "AAA", "2031B", "url", None, None)], SITES)
    log = spark.createDataFrame(
        [
            ("AAA", "2031B", 1, 1, -5, 2), ("AAA", "2031B", 1, 1, 13, 3), ("AAA", "2031B", 1, 1, 13, 3),
            ("AAA", "2031B", 1, 2, 13, 4), ("AAA", "2031B", 1, 2, 14, 5), ("AAA", "2031B", 1, 1, 28, 9),
            ("AAA", "2031B", 9, 1, 1, 7),
        ],
        LOG,
    )
    return ents, log, sites


def test_hand_worked_cutoff_features(spark):
    ents, log, sites = small_inputs(spark)
    f = cutoff_features(ents, log, sites, cutoffs=(13, 27), types=("quiz",))
    got = {(r.id_student, r.cutoff): (r.total_clicks, r.active_days, r.quiz_clicks, r.label) for r in f.collect()}
    assert got == {
        (1, 13): (12, 2, 8, 1),
        (1, 27): (17, 3, 8, 1),
        (2, 13): (0, 0, 0, 0),
        (2, 27): (0, 0, 0, 0),
    }


def test_rows_after_cutoff_never_change_features(spark):
    ents, log, sites = small_inputs(spark)
    base = cutoff_features(ents, log, sites, cutoffs=(13,), types=("quiz",)).collect()
    later = log.unionByName(spark.createDataFrame([("AAA", "2031B", 1, 1, 20, 100)], LOG))
    assert cutoff_features(ents, later, sites, cutoffs=(13,), types=("quiz",)).collect() == base


def test_wide_features_keeps_all_entities(spark):
    ents, log, sites = small_inputs(spark)
    w = {r.id_student: r for r in wide_features(ents, log, sites, cutoff=27).collect()}
    assert set(w) == {1, 2, 3}
    assert w[3].target == 0 and w[3].total_clicks_w4 is None
    assert w[1].total_clicks_w4 == 17 and w[1].quiz_clicks_w4 == 8 and w[1].url_clicks_w4 == 9
    assert w[1].unique_sites_w4 == 2 and w[1].page_clicks_w4 == 0
    assert w[1].clicks_per_active_day_w4 == pytest.approx(17 / 3)


def test_enrich_keeps_every_row(spark):
    ents, log, sites = small_inputs(spark)
    sites2 = sites.unionByName(sites)
    e = enrich_log(log, sites2)
    assert e.count() == log.count()
    assert e.agg(F.sum("sum_click")).first()[0] == log.agg(F.sum("sum_click")).first()[0]


def test_cleaning_examples(spark):
    df = spark.createDataFrame([(" A ",), ("\tA",), ("",), (" ? ",), (None,), ("　B ",), ("x y",)], "v string")
    assert [r[0] for r in df.select(clean_category("v")).collect()] == ["A", "A", None, None, None, "B", "x y"]


CASES = [
    (fj.cutoff_slices_job, ref.CUTOFF_SLICES_SQL),
    (fj.enrich_log_job, ref.ENRICH_LOG_SQL),
    (fj.labelled_enrolments_job, ref.LABELLED_ENROLMENTS_SQL),
    (fj.outcome_flags_job, ref.OUTCOME_FLAGS_SQL),
    (fj.activity_domain_job, ref.ACTIVITY_DOMAIN_SQL),
    (fj.engagement_by_type_job, ref.ENGAGEMENT_BY_TYPE_SQL),
    (fj.check_unique_keys_job, ref.CHECK_UNIQUE_KEYS_SQL),
    (fj.check_join_job, ref.CHECK_JOIN_SQL),
    (fj.check_leakage_job, ref.CHECK_LEAKAGE_SQL),
    (fj.check_features_job, ref.CHECK_FEATURES_SQL),
    (fj.check_day_bound_job, ref.CHECK_DAY_BOUND_SQL),
    (fj.check_population_job, ref.CHECK_POPULATION_SQL),
    (fj.check_monotonic_job, ref.CHECK_MONOTONIC_SQL),
    (fj.missing_profile_job, ref.MISSING_PROFILE_SQL),
    (fj.iqr_outliers_job, ref.IQR_OUTLIERS_SQL),
    (fj.feature_catalog_job, ref.FEATURE_CATALOG_SQL),
    (fj.cutoff_summary_job, ref.CUTOFF_SUMMARY_SQL),
    (fj.class_balance_job, ref.CLASS_BALANCE_SQL),
    (fj.engagement_trend_job, ref.ENGAGEMENT_TREND_SQL),
    (fj.label_correlation_job, ref.LABEL_CORRELATION_SQL),
    (fj.outcome_rate_job, ref.OUTCOME_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_flagship_matches_reference_sql(spark, sf001):
    assert_matches_sql(fj.cutoff_features_job(spark, sf001), ref.CUTOFF_FEATURES_SQL, sf001)


def test_daily_activity_and_later_groupings_share_one_shuffle(spark):
    # Made-up rows for this test.
    log = spark.createDataFrame([("A", "1", 1, 3, 5, "quiz"), ("A", "1", 1, 3, None, None), ("A", "1", 2, 9, 1, "quiz")], "code_module string, code_presentation string, id_student long, date int, sum_click long, activity_type string")
    wide = cumulative_activity(daily_activity(log), (5, 9))
    assert wide._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {r["id_student"]: (r["total_clicks__5"], r["active_days__5"], r["total_clicks__9"], r["active_days__9"]) for r in wide.collect()}
    assert found == {1: (5, 1, 5, 1), 2: (0, 0, 1, 1)}
