import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.operators.features import column_roles, select_features
from clicksight.plans.inputs import features_of, stored_features
from clicksight.sources.sinks import read_cutoff_slice, read_tagged_rows, write_cutoff_slices, write_table
from clicksight.sources.tables import read_csv


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, 1.5)], schema)
    path = write_table(df, str(tmp_path / "t.csv"), fmt="csv")
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, path, columns=["id", "x"])
    assert dict(inferred.dtypes)["id"] == "int" and inferred.columns == ["id", "x"]


def test_cutoff_sink_stores_each_row_once_and_replaces(spark, tmp_path):
    log = spark.createDataFrame([(d, 1) for d in (-3, 5, 13, 14, 27, 40, 60)], "date int, sum_click long")
    path = str(tmp_path / "slices")
    write_cutoff_slices(log, path, (13, 27))
    assert write_cutoff_slices(log, path, (13, 27)) == {13: 3, 27: 5}
    assert read_tagged_rows(spark, path).count() == 5
    assert sorted(r.date for r in read_cutoff_slice(spark, path, 13).collect()) == [-3, 5, 13]
    assert read_cutoff_slice(spark, path, 27).agg(F.max("date")).first()[0] == 27


def test_empty_slices_keep_their_columns_and_failed_runs_change_nothing(spark, tmp_path):
    log = spark.createDataFrame([(5, 1), (40, 1)], "date int, sum_click long")
    path = str(tmp_path / "slices")
    assert write_cutoff_slices(log.where("date > 30"), path, (13, 27)) == {13: 0, 27: 0}
    empty = read_cutoff_slice(spark, path, 13)
    assert empty.columns == ["date", "sum_click"] and empty.count() == 0
    write_cutoff_slices(log, path, (13, 27))
    broken = log.withColumn("sum_click", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        write_cutoff_slices(broken, path, (13, 27))
    assert [tuple(r) for r in read_cutoff_slice(spark, path, 27).collect()] == [(5, 1)]


def test_column_roles_and_feature_selection(spark):
    df = spark.createDataFrame([("M", "P", 1, 13, "F", True, 3, 2.0, 1)], "code_module string, code_presentation string, id_student long, cutoff int, gender string, flag boolean, n long, x double, label int")
    cols = select_features(df)
    assert cols == ["gender", "flag", "n", "x"]
    assert select_features(df, keep_course=True)[:2] == ["code_module", "code_presentation"]
    assert column_roles(df, cols) == (["n", "x"], ["gender", "flag"])
    assert column_roles(df, cols, categorical=["n"]) == (["x"], ["gender", "flag", "n"])


def test_stored_features_are_not_computed_again(spark, sf001):
    stored = stored_features(spark, sf001, (13,))
    assert "parquet" not in stored._jdf.queryExecution().executedPlan().toString()
    assert stored.count() == features_of(spark, sf001, (13,)).count()
