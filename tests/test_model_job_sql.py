import pytest

from clicksight.plans import model_jobs as mj
from clicksight.plans import reference_sql as ref
from clicksight.plans import stream_jobs as sj
from tests.helpers import assert_matches_sql

CASES = [
    (mj.class_weights_job, ref.CLASS_WEIGHTS_SQL),
    (mj.impute_constant_job, ref.IMPUTE_CONSTANT_SQL),
    (mj.impute_median_job, ref.IMPUTE_MEDIAN_SQL),
    (mj.impute_mode_job, ref.IMPUTE_MODE_SQL),
    (mj.ordinal_encode_job, ref.ORDINAL_ENCODE_SQL),
    (mj.one_hot_job, ref.ONE_HOT_SQL),
    (mj.standardize_job, ref.STANDARDIZE_SQL),
    (sj.streaming_activity_features_job, ref.STREAMING_ACTIVITY_FEATURES_SQL),
    (sj.streaming_cutoff_slices_job, ref.CUTOFF_SLICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_jobs_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
