"""Text exports with awkward codes and made-up faults."""

import pytest

from clicksight.sources.log_export import COLUMNS, ingest_log_export, read_text_export, write_text_export

TEXT = ", ".join(f"{name} string" for name in COLUMNS)
CODES = ["AB", ' "A,B" ', "line\nbreak", "carriage\r\nreturn", "lone\rreturn", "", '"', "back\\", "tab\t", "é　", "#x", "a\\\"b"]


def test_codes_come_back_exactly(spark, tmp_path):
    rows = [(code, other, "1", "2", "3", None) for code in CODES for other in CODES]
    write_text_export(spark.createDataFrame(rows, TEXT).repartition(3), f"{tmp_path}/export")
    got = read_text_export(spark, f"{tmp_path}/export").collect()
    assert sorted((r[0], r[1]) for r in got) == sorted((r[0], r[1]) for r in rows)
    assert {r["_malformed"] for r in got} == {None}


def test_every_record_is_accounted_for(spark, tmp_path):
    rows = [
        ("A", "1", "5", " 7 ", "-3", "10"),
        ("A", "1", "5", " 7 ", "-3", "10"),
        ("A", "1", "5", "7", " 4\t", "ten"),
        ("A", "1", "5", "7", "9", None),
        ("A", "1", "5", "7", "3d", "1"),
        ("A", "1", "5.5", "7", "3", "1"),
        ("B", "1", "5", None, "3", "1"),
        ("B", "1", "5", "7", "3000000000", "1"),
    ]
    write_text_export(spark.createDataFrame(rows, TEXT), f"{tmp_path}/export")
    report = ingest_log_export(spark, f"{tmp_path}/export", f"{tmp_path}/out")
    assert sorted(map(tuple, report.collect())) == [("A", "1", 6, 4, 2, 1, 20, -3, 9), ("B", "1", 2, 0, 2, 0, 0, None, None)]
    accepted = spark.read.parquet(f"{tmp_path}/out/site_visits.parquet")
    assert sorted(tuple(r)[2:5] for r in accepted.collect()) == [(5, 7, -3), (5, 7, -3), (5, 7, 4), (5, 7, 9)]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected.parquet").collect()
    assert sorted((r.failed, r[r.failed]) for r in rejected if r[r.failed]) == [("date", "3000000000"), ("date", "3d"), ("id_student", "5.5")]
    with pytest.raises(ValueError, match="record rejected"):
        ingest_log_export(spark, f"{tmp_path}/export", f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_header_and_fields_are_checked(spark, tmp_path):
    (tmp_path / "short.csv").write_text("code_module,code_presentation,date\nA,1,2\n")
    with pytest.raises(ValueError, match="id_student, id_site, sum_click"):
        read_text_export(spark, f"{tmp_path}/short.csv")
    (tmp_path / "odd.csv").write_text(",".join(["extra", *COLUMNS]) + "\nx,A,1,2,3,4,5\nx,A,1,2\n")
    report = ingest_log_export(spark, f"{tmp_path}/odd.csv", f"{tmp_path}/odd")
    assert [tuple(r)[:5] for r in report.collect()] == [("A", "1", 2, 1, 1)]
    assert spark.read.parquet(f"{tmp_path}/odd/rejected.parquet").first()["_malformed"] == "x,A,1,2"
