"""Reference SQL (DuckDB dialect) stating what the insight jobs return, over
views named after the input tables. The tests compare each job with its
statement."""

from clicksight.operators.features import CATEGORICALS, NUMERIC_FEATURES
from clicksight.plans.reference_sql import FEATURES_CTE, LABELLED_ENROLMENTS_SQL

_CUTS = "cuts AS (SELECT * FROM (VALUES (13), (27), (41), (55)) t(cutoff))"

ACTIVITY_RHYTHM_SQL = f"""
WITH {_CUTS},
ents AS (SELECT DISTINCT code_module, code_presentation, id_student FROM enrolments),
days AS (
  SELECT code_module, code_presentation, id_student, cutoff, date, sum(coalesce(sum_click, 0)) AS clicks
  FROM site_visits JOIN cuts ON date <= cutoff GROUP BY ALL
),
gaps AS (
  SELECT *, date - 1 - lag(date) OVER (PARTITION BY code_module, code_presentation, id_student, cutoff ORDER BY date) AS gap FROM days
),
per AS (
  SELECT code_module, code_presentation, id_student, cutoff, min(date) AS first_day, max(date) AS last_day,
         coalesce(max(gap), 0) AS longest_break, count(DISTINCT floor(date / 7)) AS active_weeks,
         sum(clicks) FILTER (WHERE date BETWEEN cutoff - 6 AND cutoff) AS recent_clicks
  FROM gaps GROUP BY ALL
)
SELECT code_module, code_presentation, id_student, cutoff, first_day, last_day, cutoff - last_day AS days_idle, longest_break,
       coalesce(active_weeks, 0) AS active_weeks, CAST(coalesce(recent_clicks, 0) AS BIGINT) AS recent_clicks
FROM ents CROSS JOIN cuts LEFT JOIN per USING (code_module, code_presentation, id_student, cutoff)
"""

PLANNED_SITES_SQL = f"""
WITH {_CUTS},
ents AS (SELECT row_number() OVER () AS e, * FROM (SELECT DISTINCT * FROM enrolments)),
plans AS (SELECT row_number() OVER () AS s, * FROM (SELECT DISTINCT * FROM sites) WHERE week_from <= week_to),
due AS (
  SELECT e, s, cutoff, id_student, id_site, code_module, code_presentation, 7 * (week_from - 1) AS opens, 7 * week_to - 1 AS closes
  FROM ents JOIN plans USING (code_module, code_presentation) JOIN cuts ON 7 * week_to - 1 <= cutoff
),
seen AS (
  SELECT e, s, d.cutoff,
         CASE WHEN bool_or(date BETWEEN opens AND closes) THEN 'on_time' WHEN bool_or(date < opens) THEN 'early'
              WHEN count(date) > 0 THEN 'late' ELSE 'missed' END AS kind
  FROM due d LEFT JOIN site_visits v ON v.id_student = d.id_student AND v.id_site = d.id_site
    AND v.code_module = d.code_module AND v.code_presentation = d.code_presentation AND v.date <= d.cutoff
  GROUP BY e, s, d.cutoff
)
SELECT code_module, code_presentation, id_student, cutoff, count(kind) AS due_sites,
       count(*) FILTER (WHERE kind = 'on_time') AS on_time, count(*) FILTER (WHERE kind = 'early') AS early,
       count(*) FILTER (WHERE kind = 'late') AS late, count(*) FILTER (WHERE kind = 'missed') AS missed
FROM ents CROSS JOIN cuts LEFT JOIN seen USING (e, cutoff)
GROUP BY e, code_module, code_presentation, id_student, cutoff
"""

ENTITY_HISTORY_SQL = f"""
WITH {_CUTS},
ents AS (SELECT DISTINCT code_module, code_presentation, id_student, num_of_prev_attempts FROM enrolments),
seen AS (
  SELECT e.*, c.cutoff, v.code_module AS m, v.code_presentation AS p, v.date, coalesce(v.sum_click, 0) AS clicks
  FROM ents e CROSS JOIN cuts c
  LEFT JOIN site_visits v ON v.id_student = e.id_student AND v.code_presentation < e.code_presentation AND v.date <= c.cutoff
),
latest AS (SELECT *, max(p) OVER (PARTITION BY code_module, code_presentation, id_student, cutoff) AS last_p FROM seen)
SELECT code_module, code_presentation, id_student, cutoff, num_of_prev_attempts,
       count(DISTINCT p) FILTER (WHERE m = code_module) AS earlier_attempts,
       count(DISTINCT (m, p)) FILTER (WHERE p IS NOT NULL) AS earlier_courses,
       CAST(sum(clicks) AS BIGINT) AS earlier_clicks,
       count(DISTINCT (m, p, date)) FILTER (WHERE p IS NOT NULL) AS earlier_active_days,
       max(p) AS last_presentation,
       CAST(coalesce(sum(clicks) FILTER (WHERE p = last_p), 0) AS BIGINT) AS last_clicks
FROM latest GROUP BY code_module, code_presentation, id_student, cutoff, num_of_prev_attempts
"""

SITE_OUTCOMES_SQL = f"""
WITH {_CUTS}, lab AS ({LABELLED_ENROLMENTS_SQL}),
known AS (SELECT DISTINCT id_site, code_module, code_presentation, activity_type FROM sites),
visits AS (
  SELECT id_site, code_module, code_presentation, id_student, cutoff, sum(coalesce(sum_click, 0)) AS clicks
  FROM site_visits JOIN cuts ON date <= cutoff GROUP BY ALL
)
SELECT s.id_site, c.cutoff, s.code_module, s.code_presentation, s.activity_type,
       count(l.id_student) AS entities, count(v.id_student) AS visitors, CAST(coalesce(sum(v.clicks), 0) AS BIGINT) AS clicks,
       100.0 * avg(l.label) FILTER (WHERE v.id_student IS NOT NULL) AS visitor_positive_pct,
       100.0 * avg(l.label) FILTER (WHERE v.id_student IS NULL) AS other_positive_pct
FROM known s CROSS JOIN cuts c
LEFT JOIN lab l ON l.code_module = s.code_module AND l.code_presentation = s.code_presentation
LEFT JOIN visits v ON v.id_site = s.id_site AND v.cutoff = c.cutoff AND v.code_module = l.code_module
                  AND v.code_presentation = l.code_presentation AND v.id_student = l.id_student
GROUP BY ALL
"""

_GROUP = "cutoff, code_presentation, feature"


def _sides(values: str, columns: tuple[str, ...]) -> str:
    return f"""
{values}_long AS (SELECT cutoff, code_presentation AS p, feature, value FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(columns)}))),
{values} AS (
  SELECT t.cutoff, t.code_presentation, v.feature, v.value, v.p = t.code_presentation AS scored
  FROM terms t JOIN {values}_long v ON v.cutoff = t.cutoff AND (v.p = t.code_presentation OR v.p LIKE '2031%')
)"""


def _summary(values: str) -> str:
    return f"""
SELECT {_GROUP}, count(*) FILTER (WHERE NOT scored) AS fit_rows, count(*) FILTER (WHERE scored) AS scored_rows,
       avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE NOT scored) AS fit_missing,
       avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE scored) AS scored_missing
FROM {values} GROUP BY ALL"""


CUTOFF_DRIFT_SQL = FEATURES_CTE + f"""
, terms AS (SELECT DISTINCT cutoff, code_presentation FROM features WHERE code_presentation NOT LIKE '2031%'),
{_sides("numbers", NUMERIC_FEATURES)},
{_sides("categories", CATEGORICALS)},
curves AS (
  SELECT {_GROUP},
         count(*) FILTER (WHERE scored) OVER below / nullif(count(*) FILTER (WHERE scored) OVER every, 0) AS s,
         count(*) FILTER (WHERE NOT scored) OVER below / nullif(count(*) FILTER (WHERE NOT scored) OVER every, 0) AS f
  FROM numbers WHERE value IS NOT NULL
  WINDOW every AS (PARTITION BY {_GROUP}), below AS (PARTITION BY {_GROUP} ORDER BY value)
),
shares AS (
  SELECT {_GROUP}, value, count(*) FILTER (WHERE scored) AS s, count(*) FILTER (WHERE NOT scored) AS f
  FROM categories WHERE value IS NOT NULL GROUP BY ALL
),
parts AS (SELECT {_GROUP}, s / nullif(sum(s) OVER g, 0) AS s, f / nullif(sum(f) OVER g, 0) AS f FROM shares WINDOW g AS (PARTITION BY {_GROUP})),
shifts AS (
  SELECT {_GROUP}, max(abs(s - f)) AS shift FROM curves GROUP BY ALL
  UNION ALL SELECT {_GROUP}, sum(abs(s - f)) / 2 FROM parts GROUP BY ALL
)
SELECT * FROM ({_summary("numbers")} UNION ALL {_summary("categories")}) LEFT JOIN shifts USING ({_GROUP})
"""
