"""Reference SQL (DuckDB dialect) stating what the feature, check and profile
jobs return, over views named after the input tables. The tests compare
each job with its statement."""

# Outer white space as Python's str.isspace() defines it (RE2 syntax).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"


def _clean(c: str) -> str:
    return f"nullif(nullif(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), ''), '?') AS {c}"


_CATS = ("gender", "region", "highest_education", "imd_band", "age_band", "disability")
_TYPES = ("oucontent", "quiz", "resource", "homepage", "subpage", "glossary", "oucollaborate", "forumng")
_NUMS = (
    "num_of_prev_attempts", "studied_credits", "total_clicks", "active_days",
) + tuple(f"{t}_clicks" for t in _TYPES)

LABELLED_ENROLMENTS_SQL = f"""
SELECT code_module, code_presentation, id_student,
       {", ".join(_clean(c) for c in _CATS)},
       num_of_prev_attempts, studied_credits,
       CAST(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1
                 WHEN final_result IN ('Fail', 'Withdrawn') THEN 0 END AS INTEGER) AS label
FROM (SELECT DISTINCT * FROM enrolments)
WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
"""

OUTCOME_FLAGS_SQL = """
SELECT code_module, code_presentation, id_student, final_result,
       CAST(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS target
FROM (SELECT DISTINCT * FROM enrolments)
"""

ENRICH_LOG_SQL = """
SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, v.sum_click, s.activity_type
FROM site_visits v
LEFT JOIN (SELECT DISTINCT id_site, code_module, code_presentation, activity_type FROM sites) s
  ON v.id_site = s.id_site AND v.code_module = s.code_module AND v.code_presentation = s.code_presentation
"""

_TYPE_SUMS = ",\n".join(
    f"CAST(sum(CASE WHEN activity_type = '{t}' THEN coalesce(sum_click, 0) ELSE 0 END) AS BIGINT) AS {t}_clicks"
    for t in _TYPES
)

# Long feature table: one row per labelled entity and cutoff.
FEATURES_CTE = f"""
WITH lab AS ({LABELLED_ENROLMENTS_SQL}),
enr AS ({ENRICH_LOG_SQL}),
cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff)),
agg AS (
  SELECT e.code_module, e.code_presentation, e.id_student, c.cutoff,
         CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS total_clicks,
         CAST(count(DISTINCT date) AS BIGINT) AS active_days,
         {_TYPE_SUMS}
  FROM enr e JOIN cuts c ON e.date <= c.cutoff
  GROUP BY ALL
),
features AS (
  SELECT l.code_module, l.code_presentation, l.id_student, CAST(c.cutoff AS INTEGER) AS cutoff,
         {", ".join("l." + c for c in _CATS)}, l.num_of_prev_attempts, l.studied_credits,
         coalesce(a.total_clicks, 0) AS total_clicks, coalesce(a.active_days, 0) AS active_days,
         {", ".join(f"coalesce(a.{t}_clicks, 0) AS {t}_clicks" for t in _TYPES)},
         l.label
  FROM lab l CROSS JOIN cuts c
  LEFT JOIN agg a ON a.code_module = l.code_module AND a.code_presentation = l.code_presentation
                 AND a.id_student = l.id_student AND a.cutoff = c.cutoff
)
"""

CUTOFF_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM features"

ACTIVITY_DOMAIN_SQL = f"""
WITH enr AS ({ENRICH_LOG_SQL}),
obs AS (SELECT DISTINCT activity_type FROM enr WHERE date <= 55 AND activity_type IS NOT NULL),
conf AS (SELECT * FROM (VALUES {", ".join(f"('{t}', {i + 1})" for i, t in enumerate(_TYPES))}) t(activity_type, list_position))
SELECT coalesce(c.activity_type, o.activity_type) AS activity_type,
       CAST(c.list_position AS INTEGER) AS list_position,
       o.activity_type IS NOT NULL AS observed
FROM conf c FULL OUTER JOIN obs o ON c.activity_type = o.activity_type
"""

ENGAGEMENT_BY_TYPE_SQL = f"""
WITH lab AS ({LABELLED_ENROLMENTS_SQL}),
enr AS ({ENRICH_LOG_SQL}),
cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff)),
types AS (SELECT * FROM (VALUES {", ".join(f"('{t}')" for t in _TYPES)}) t(activity_type)),
rows AS (
  SELECT e.*, c.cutoff FROM enr e
  JOIN cuts c ON e.date <= c.cutoff
  WHERE EXISTS (SELECT 1 FROM lab l WHERE l.code_module = e.code_module
                AND l.code_presentation = e.code_presentation AND l.id_student = e.id_student)
),
per AS (
  SELECT cutoff, activity_type, sum(coalesce(sum_click, 0)) AS clicks,
         count(DISTINCT (code_module, code_presentation, id_student)) AS entities
  FROM rows WHERE activity_type IS NOT NULL GROUP BY ALL
),
tot AS (SELECT cutoff, sum(coalesce(sum_click, 0)) AS all_clicks FROM rows GROUP BY ALL)
SELECT CAST(c.cutoff AS INTEGER) AS cutoff, t.activity_type,
       CAST(coalesce(p.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(p.entities, 0) AS BIGINT) AS entities,
       CASE WHEN coalesce(tot.all_clicks, 0) = 0 THEN 0.0
            ELSE coalesce(p.clicks, 0) / tot.all_clicks END AS share_of_total
FROM cuts c CROSS JOIN types t
LEFT JOIN per p ON p.cutoff = c.cutoff AND p.activity_type = t.activity_type
LEFT JOIN tot ON tot.cutoff = c.cutoff
"""

CUTOFF_SLICES_SQL = f"""
WITH enr AS ({ENRICH_LOG_SQL}),
cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff))
SELECT CAST(c.cutoff AS INTEGER) AS cutoff,
       CAST(count(e.date) AS BIGINT) AS slice_rows,
       CAST(coalesce(sum(e.sum_click), 0) AS BIGINT) AS slice_clicks,
       CAST(count(e.date) FILTER (WHERE e.activity_type IS NULL) AS BIGINT) AS untyped_rows
FROM cuts c LEFT JOIN enr e ON e.date <= c.cutoff
GROUP BY c.cutoff
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'unique_key' AS "check", 'sites' AS scope,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id_site, code_module, code_presentation FROM sites)) AS BIGINT) AS violations,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT id_site, code_module, code_presentation FROM sites)) AS passed
FROM sites
UNION ALL
SELECT 'unique_key', 'enrolments',
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM enrolments)) AS BIGINT),
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM enrolments))
FROM enrolments
"""

CHECK_JOIN_SQL = f"""
WITH enr AS ({ENRICH_LOG_SQL}),
b AS (SELECT count(*) AS n, coalesce(sum(sum_click), 0) AS c FROM site_visits),
a AS (SELECT count(*) AS n, coalesce(sum(sum_click), 0) AS c, count(*) FILTER (WHERE activity_type IS NULL) AS u FROM enr),
r AS (
  SELECT 'rows_kept' AS "check", abs(b.n - a.n) AS v FROM a, b
  UNION ALL SELECT 'clicks_kept', abs(b.c - a.c) FROM a, b
  UNION ALL SELECT 'all_matched', a.u FROM a
)
SELECT "check", 'site_visits' AS scope, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r
"""

CHECK_LEAKAGE_SQL = f"""
WITH enr AS ({ENRICH_LOG_SQL}),
cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff))
SELECT CAST(c.cutoff AS INTEGER) AS cutoff, CAST(max(e.date) AS INTEGER) AS max_date,
       CAST(count(e.date) FILTER (WHERE e.date > c.cutoff) AS BIGINT) AS late_rows,
       CAST(count(e.date) FILTER (WHERE e.activity_type IS NULL) AS BIGINT) AS untyped_rows,
       CASE WHEN count(e.date) = 0 THEN 0.0
            ELSE count(e.date) FILTER (WHERE e.activity_type IS NULL) / count(e.date) END AS untyped_share
FROM cuts c LEFT JOIN enr e ON e.date <= c.cutoff
GROUP BY c.cutoff
"""

_ACT = ("total_clicks", "active_days") + tuple(f"{t}_clicks" for t in _TYPES)

CHECK_FEATURES_SQL = FEATURES_CTE + f"""
, per AS (
  SELECT cutoff,
         {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _ACT)} AS activity_nulls,
         {" + ".join(f"count(*) FILTER (WHERE {c} < 0)" for c in _ACT)} AS negative_values,
         {" + ".join(f"count(*) FILTER (WHERE {t}_clicks > total_clicks)" for t in _TYPES)} AS type_over_total,
         CASE WHEN count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
                   AND count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) = 0 THEN 0 ELSE 1 END AS label_set
  FROM features GROUP BY cutoff
)
SELECT "check", CAST(cutoff AS VARCHAR) AS scope, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM (
  SELECT cutoff, 'activity_nulls' AS "check", activity_nulls AS v FROM per
  UNION ALL SELECT cutoff, 'negative_values', negative_values FROM per
  UNION ALL SELECT cutoff, 'type_over_total', type_over_total FROM per
  UNION ALL SELECT cutoff, 'label_set', label_set FROM per
)
"""

CHECK_DAY_BOUND_SQL = FEATURES_CTE + """
SELECT 'day_bound' AS "check", CAST(cutoff AS VARCHAR) AS scope,
       CAST(count(*) FILTER (WHERE active_days > cutoff - (SELECT min(date) FROM site_visits) + 1) AS BIGINT) AS violations,
       count(*) FILTER (WHERE active_days > cutoff - (SELECT min(date) FROM site_visits) + 1) = 0 AS passed
FROM features GROUP BY cutoff
"""

CHECK_POPULATION_SQL = FEATURES_CTE + """
, n AS (SELECT cutoff, count(*) AS rows FROM features GROUP BY cutoff)
SELECT 'same_population' AS "check", CAST(cutoff AS VARCHAR) AS scope,
       CAST(abs(rows - (SELECT rows FROM n ORDER BY cutoff LIMIT 1)) AS BIGINT) AS violations,
       rows = (SELECT rows FROM n ORDER BY cutoff LIMIT 1) AS passed
FROM n
"""

CHECK_MONOTONIC_SQL = FEATURES_CTE + """
, pairs AS (SELECT * FROM (VALUES (13, 27), (27, 41), (41, 55)) t(early, late))
SELECT 'monotonic_total' AS "check", p.early || '-' || p.late AS scope,
       CAST(count(a.id_student) FILTER (WHERE b.total_clicks < a.total_clicks) AS BIGINT) AS violations,
       count(a.id_student) FILTER (WHERE b.total_clicks < a.total_clicks) = 0 AS passed
FROM pairs p
LEFT JOIN features a ON a.cutoff = p.early
LEFT JOIN features b ON b.cutoff = p.late AND a.code_module = b.code_module
                    AND a.code_presentation = b.code_presentation AND a.id_student = b.id_student
GROUP BY p.early, p.late
"""

_ALL_COLS = ("code_module", "code_presentation", "id_student") + _CATS + _NUMS + ("label",)

MISSING_PROFILE_SQL = FEATURES_CTE + f"""
, m AS (
  SELECT cutoff, column_name, missing_count, rows FROM (
    SELECT cutoff, count(*) AS rows,
           {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _ALL_COLS)}
    FROM features GROUP BY cutoff
  ) UNPIVOT (missing_count FOR column_name IN ({", ".join(_ALL_COLS)}))
)
SELECT CAST(cutoff AS INTEGER) AS cutoff, column_name, CAST(missing_count AS BIGINT) AS missing_count,
       100.0 * missing_count / rows AS missing_pct
FROM m WHERE missing_count > 0
QUALIFY row_number() OVER (PARTITION BY cutoff ORDER BY missing_count DESC, column_name) <= 15
"""

IQR_OUTLIERS_SQL = FEATURES_CTE + f"""
, longf AS (
  SELECT cutoff, feature, CAST(value AS DOUBLE) AS value FROM features
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_NUMS)}))
),
q AS (
  SELECT cutoff, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM longf GROUP BY ALL
)
SELECT CAST(q.cutoff AS INTEGER) AS cutoff, q.feature, q.q1, q.q3,
       CAST(count(l.value) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN longf l USING (cutoff, feature)
GROUP BY ALL
"""

CUTOFF_SUMMARY_SQL = FEATURES_CTE + """
SELECT 'week' || CAST((cutoff + 1) / 7 AS INTEGER) AS dataset, CAST(cutoff AS INTEGER) AS cutoff,
       CAST(count(*) AS BIGINT) AS rows, 18 AS features,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
       round_even(100.0 * count(*) FILTER (WHERE label = 0) / count(*), 1) AS imbalance_pct,
       CAST(median(total_clicks) AS DOUBLE) AS median_total
FROM features GROUP BY cutoff
"""

CLASS_BALANCE_SQL = FEATURES_CTE + """
, l AS (SELECT * FROM (VALUES (0), (1)) t(label))
SELECT CAST(f.cutoff AS INTEGER) AS cutoff, CAST(l.label AS INTEGER) AS label,
       CAST(count(*) FILTER (WHERE f.label = l.label) AS BIGINT) AS entities,
       count(*) FILTER (WHERE f.label = l.label) / count(*) AS share
FROM features f CROSS JOIN l GROUP BY f.cutoff, l.label
"""

ENGAGEMENT_TREND_SQL = FEATURES_CTE + """
SELECT CAST(cutoff AS INTEGER) AS cutoff, CAST(count(*) AS BIGINT) AS entities,
       avg(total_clicks) AS mean_total_clicks, avg(active_days) AS mean_active_days
FROM features GROUP BY cutoff
"""

LABEL_CORRELATION_SQL = FEATURES_CTE + f"""
, longf AS (
  SELECT cutoff, feature, CAST(value AS DOUBLE) AS value, CAST(label AS DOUBLE) AS y FROM features
  UNPIVOT (value FOR feature IN ({", ".join(_NUMS)}))
),
c AS (
  SELECT cutoff, feature, covar_pop(value, y) / sqrt(var_pop(value) * var_pop(y)) AS correlation
  FROM longf GROUP BY ALL HAVING var_pop(value) > 0 AND var_pop(y) > 0
)
SELECT CAST(cutoff AS INTEGER) AS cutoff, feature, correlation,
       CAST(row_number() OVER (PARTITION BY cutoff ORDER BY abs(correlation) DESC, feature) AS INTEGER) AS rank
FROM c WHERE correlation IS NOT NULL AND NOT isnan(correlation)
QUALIFY rank <= 15
"""

OUTCOME_RATE_SQL = f"""
WITH lab AS ({LABELLED_ENROLMENTS_SQL})
SELECT attribute, value, CAST(count(*) AS BIGINT) AS entities, 100.0 * avg(label) AS positive_pct
FROM lab UNPIVOT (value FOR attribute IN ({", ".join(_CATS)}))
GROUP BY ALL
"""

FEATURE_CATALOG_SQL = FEATURES_CTE + f"""
, w4 AS (SELECT * FROM features WHERE cutoff = 27),
miss AS (
  SELECT feature, missing_count FROM (
    SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _CATS + _NUMS)} FROM w4
  ) UNPIVOT (missing_count FOR feature IN ({", ".join(_CATS + _NUMS)}))
),
longf AS (
  SELECT feature, CAST(value AS DOUBLE) AS value FROM w4 UNPIVOT (value FOR feature IN ({", ".join(_NUMS)}))
),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM longf GROUP BY ALL),
o AS (
  SELECT q.feature, count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
  FROM q JOIN longf l USING (feature) GROUP BY ALL
),
d AS (SELECT count(*) - count(DISTINCT (code_module, code_presentation, id_student)) AS duplicate_keys FROM w4)
SELECT m.feature, n.source_table, n.definition, n.availability, n.leakage_note,
       CASE WHEN m.feature IN ({", ".join(f"'{c}'" for c in _CATS)}) THEN 'categorical' ELSE 'numeric' END AS data_type,
       CAST(m.missing_count AS BIGINT) AS missing_count,
       CAST(CASE WHEN m.feature IN ({", ".join(f"'{c}'" for c in _CATS)}) THEN NULL ELSE coalesce(o.outlier_count, 0) END AS BIGINT) AS outlier_count,
       CAST(d.duplicate_keys AS BIGINT) AS duplicate_keys
FROM miss m CROSS JOIN d
LEFT JOIN o ON o.feature = m.feature
LEFT JOIN feature_notes n ON n.feature = m.feature
"""

STREAMING_ACTIVITY_FEATURES_SQL = """
WITH cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff))
SELECT code_module, code_presentation, id_student, CAST(c.cutoff AS INTEGER) AS cutoff,
       CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS total_clicks, CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM site_visits v JOIN cuts c ON v.date <= c.cutoff
GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = FEATURES_CTE + """
, n AS (SELECT cutoff, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
        FROM features GROUP BY cutoff)
SELECT CAST(cutoff AS INTEGER) AS cutoff, 0 AS label, CAST(n0 AS BIGINT) AS rows, n / (2.0 * n0) AS weight,
       greatest(n0, n1) / n0 AS weight_largest FROM n
UNION ALL
SELECT CAST(cutoff AS INTEGER), 1, CAST(n1 AS BIGINT), n / (2.0 * n1), greatest(n0, n1) / n1 FROM n
"""

IMPUTE_CONSTANT_SQL = FEATURES_CTE + f"""
SELECT code_module, code_presentation, id_student, cutoff,
       {", ".join(f"coalesce({c}, 'Missing') AS {c}" for c in _CATS)},
       {", ".join(f"coalesce({c}, 0) AS {c}" for c in _NUMS)}, label
FROM features
"""

_W4 = FEATURES_CTE + """
, w4 AS (SELECT *, starts_with(code_presentation, '2031') AS fit_row FROM features WHERE cutoff = 27)
"""

IMPUTE_MEDIAN_SQL = _W4 + """
, m AS (SELECT median(num_of_prev_attempts) AS a, median(studied_credits) AS b FROM w4 WHERE fit_row)
SELECT code_module, code_presentation, id_student,
       CAST(coalesce(num_of_prev_attempts, m.a) AS DOUBLE) AS num_of_prev_attempts,
       CAST(coalesce(studied_credits, m.b) AS DOUBLE) AS studied_credits
FROM w4, m
"""

_MODES = ", ".join(
    f"(SELECT {c} FROM w4 WHERE fit_row AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in _CATS
)

IMPUTE_MODE_SQL = _W4 + f"""
, m AS (SELECT {_MODES})
SELECT code_module, code_presentation, id_student, {", ".join(f"coalesce(w4.{c}, m.{c}) AS {c}" for c in _CATS)}
FROM w4, m
"""

_FILLED = _W4 + f"""
, m AS (SELECT {_MODES}),
filled AS (
  SELECT code_module, code_presentation, id_student, fit_row, attribute, value FROM (
    SELECT w4.code_module, w4.code_presentation, w4.id_student, w4.fit_row,
           {", ".join(f"coalesce(w4.{c}, m.{c}) AS {c}" for c in _CATS)}
    FROM w4, m
  ) UNPIVOT INCLUDE NULLS (value FOR attribute IN ({", ".join(_CATS)}))
),
vocab AS (SELECT attribute, list_sort(list(DISTINCT value)) AS v FROM filled WHERE fit_row AND value IS NOT NULL GROUP BY attribute)
"""

ORDINAL_ENCODE_SQL = _FILLED + """
SELECT f.code_module, f.code_presentation, f.id_student, f.attribute,
       CAST(coalesce(list_position(v.v, f.value) - 1, -1) AS INTEGER) AS code
FROM filled f LEFT JOIN vocab v USING (attribute)
"""

ONE_HOT_SQL = _FILLED + """
SELECT f.code_module, f.code_presentation, f.id_student, f.attribute,
       CAST(coalesce(list_transform(v.v, lambda x: CAST(coalesce(x = f.value, false) AS INTEGER)), []) AS INTEGER[]) AS vector
FROM filled f LEFT JOIN vocab v USING (attribute)
"""

STANDARDIZE_SQL = _W4 + f"""
, longf AS (
  SELECT code_module, code_presentation, id_student, fit_row, feature, CAST(value AS DOUBLE) AS value
  FROM w4 UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_NUMS)}))
),
med AS (SELECT feature, median(value) AS med FROM longf WHERE fit_row GROUP BY feature),
imp AS (SELECT l.*, coalesce(l.value, med.med) AS x FROM longf l JOIN med USING (feature)),
mom AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM imp WHERE fit_row GROUP BY feature)
SELECT code_module, code_presentation, id_student, feature,
       (x - mu) / CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS value
FROM imp JOIN mom USING (feature)
"""
