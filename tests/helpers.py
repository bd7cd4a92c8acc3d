import math

import duckdb


def duck_rows(sql, data_dir, tables=("enrolments", "site_visits", "sites", "feature_notes")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql, data_dir):
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols
    got = sorted(rows_of(df), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want)
    assert got == want
