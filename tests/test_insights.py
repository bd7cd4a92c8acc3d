import pytest
from pyspark.sql import functions as F

from clicksight.operators import insights
from clicksight.plans import insight_jobs as ij
from clicksight.plans import insight_sql as sql
from tests.helpers import assert_matches_sql
from tests.test_features import ENROL, LOG, small_inputs

CASES = [
    (ij.activity_rhythm_job, sql.ACTIVITY_RHYTHM_SQL),
    (ij.planned_sites_job, sql.PLANNED_SITES_SQL),
    (ij.entity_history_job, sql.ENTITY_HISTORY_SQL),
    (ij.site_outcomes_job, sql.SITE_OUTCOMES_SQL),
    (ij.cutoff_drift_job, sql.CUTOFF_DRIFT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, odd, job, statement):
    assert_matches_sql(job(spark, odd), statement, odd)


def test_hand_worked_rhythm(spark):
    entities, log, _ = small_inputs(spark)
    found = {(r.id_student, r.cutoff): tuple(r)[4:] for r in insights.activity_rhythm(entities, log, (13, 27)).collect()}
    # Student 1 is active on days -5, 13 and 14, which lie in three weeks.
    assert found[1, 13] == (-5, 13, 0, 17, 2, 10)
    assert found[1, 27] == (-5, 14, 13, 17, 3, 0)
    assert found[3, 27] == (None, None, None, None, 0, 0)


def test_each_due_site_counts_once(spark):
    # Made-up plan: sites 1 to 4 in week 2 (days 7 to 13), site 5 without an end.
    entity = spark.createDataFrame([("AAA", "2032B", 1, *["x"] * 5, 2, 60, "N", "Pass")], ENROL)
    sites = spark.createDataFrame([(i, "AAA", "2032B", "quiz", 2, 2 if i < 5 else None) for i in (1, 1, 2, 3, 4, 5)], "id_site long, code_module string, code_presentation string, activity_type string, week_from int, week_to int")
    visits = [("AAA", "2032B", 1, site, day, 1) for site, day in ((1, 6), (1, 13), (2, 6), (2, 20), (3, 14), (5, 8))]
    found = insights.planned_site_visits(entity, spark.createDataFrame(visits, LOG), sites, (12, 13, 27)).orderBy("cutoff").collect()
    assert [tuple(r)[3:] for r in found] == [(12, 0, 0, 0, 0, 0), (13, 4, 1, 1, 0, 2), (27, 4, 1, 1, 1, 1)]


def test_history_ignores_the_same_and_later_presentations(spark):
    # Made-up enrolment and visits of one student in three presentations.
    entity = spark.createDataFrame([("AAA", "2032B", 1, *["x"] * 5, 2, 60, "N", "Pass")], ENROL)
    visits = [("AAA", "2031B", 1, 5, 3, 4), ("BBB", "2031J", 1, 6, 3, None), ("AAA", "2032B", 1, 7, 3, 9), ("AAA", "2032J", 1, 8, 3, 9), ("AAA", "2031B", 1, 5, 20, 5)]
    found = insights.entity_history(entity, spark.createDataFrame(visits, LOG), (13, 27)).orderBy("cutoff").collect()
    assert [tuple(r)[4:] for r in found] == [(2, 1, 2, 4, 2, "2031J", 0), (2, 1, 2, 9, 3, "2031J", 0)]


def test_watchlist_follows_from_risk(spark, sf001):
    found = ij.at_risk_watchlist_job(spark, sf001).toPandas().sort_values("cutoff")
    assert found.risk.between(0, 1).all() and found.at_risk.any() and not found.at_risk.all()
    assert (found.at_risk == (found.risk > 0.5)).all()
    names = {(False, False): "none", (False, True): "new", (True, True): "continued", (True, False): "recovered"}
    for _, own in found.groupby(["code_module", "code_presentation", "id_student"]):
        at_risk = [False, *own.at_risk]
        assert list(own.cutoff) == [13, 27, 41, 55]
        assert list(own.change) == [names[pair] for pair in zip(at_risk, at_risk[1:])]


def test_watchlist_needs_both_outcomes_to_learn_from(spark):
    rows = spark.createDataFrame([("A", "2031B", 1, 13, 1, True), ("A", "2032B", 2, 13, 0, False)], "code_module string, code_presentation string, id_student bigint, cutoff int, label int, fit_row boolean")
    assert ij.risk_scores(rows).select(F.col("risk").isNull()).collect() == [(True,)]
