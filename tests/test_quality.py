from pyspark.sql import functions as F

from clicksight.operators import quality as Q
from clicksight.operators.features import cutoff_features
from tests.test_features import LOG, SITES, small_inputs


def _failed(report):
    return {(r.check, r.scope) for r in report.where(~F.col("passed")).collect()}


def test_schema_check_catches_missing_and_wrong_columns(spark):
    ents, log, sites = small_inputs(spark)
    rep = Q.check_schema(spark, {"site_visits": log.drop("sum_click"), "sites": sites.withColumn("id_site", F.col("id_site").cast("string")), "enrolments": ents})
    assert _failed(rep) == {("column_typed", "site_visits.sum_click"), ("column_typed", "sites.id_site")}


def test_unique_key_counts_copies(spark):
    ents, log, sites = small_inputs(spark)
    rep = Q.check_unique_keys({"sites": (sites.unionByName(sites.limit(1)), ("id_site", "code_module", "code_presentation")), "enrolments": (ents, ("code_module", "code_presentation", "id_student"))})
    got = {r.scope: r.violations for r in rep.collect()}
    assert got == {"sites": 1, "enrolments": 1}


def test_join_check_reports_unknown_site(spark):
    ents, log, sites = small_inputs(spark)
    log2 = log.unionByName(spark.createDataFrame([("AAA", "2031B", 1, 99, 3, 1)], LOG))
    got = {r.check: r.violations for r in Q.check_join(log2, sites).collect()}
    assert got == {"rows_kept": 0, "clicks_kept": 0, "all_matched": 1}


def test_count_check(spark):
    ents, log, sites = small_inputs(spark)
    assert Q.check_counts(spark, log).count() == 0
    got = {r.scope: r.violations for r in Q.check_counts(spark, log, {13: 5, 27: 1}).collect()}
    assert got == {"13": 0, "27": 5}


def test_leakage_check_finds_late_row(spark):
    ents, log, sites = small_inputs(spark)
    tagged = Q.tag_first_cutoff(log.join(sites.select("id_site", "activity_type"), "id_site", "left"), (13, 27))
    bad = tagged.unionByName(tagged.where(F.col("date") == 14).withColumn("first_cutoff", F.lit(13)))
    rows = {r.cutoff: r for r in Q.check_leakage(bad, (13, 27)).collect()}
    assert rows[13].late_rows == 1 and rows[13].max_date == 14


def test_feature_rules_and_population_and_monotonic(spark):
    ents, log, sites = small_inputs(spark)
    f = cutoff_features(ents, log, sites, cutoffs=(13, 27)).cache()
    assert _failed(Q.check_features(f)) == set()
    bad = f.withColumn("total_clicks", F.when((F.col("id_student") == 1) & (F.col("cutoff") == 27), -1).otherwise(F.col("total_clicks")))
    assert ("negative_values", "27") in _failed(Q.check_features(bad))
    assert ("monotonic_total", "13-27") in _failed(Q.check_monotonic(spark, bad, (13, 27)))
    one_class = f.withColumn("label", F.lit(1))
    assert ("label_set", "13") in _failed(Q.check_features(one_class))
    missing = f.where(~((F.col("id_student") == 2) & (F.col("cutoff") == 27)))
    assert _failed(Q.check_population(missing)) == {("same_population", "27")}
    assert _failed(Q.check_day_bound(f, -5)) == set()
    assert ("day_bound", "13") in _failed(Q.check_day_bound(f, 13))


def test_strict_mode_raises(spark):
    ents, log, sites = small_inputs(spark)
    rep = Q.check_join(log.unionByName(spark.createDataFrame([("AAA", "2031B", 1, 99, 3, 1)], LOG)), sites)
    try:
        Q.raise_on_failure(rep)
    except Q.ValidationError as e:
        assert "all_matched" in str(e)
    else:
        raise AssertionError("strict mode did not raise")


def test_sites_schema_constant_is_used(spark):
    assert "activity_type" in SITES
