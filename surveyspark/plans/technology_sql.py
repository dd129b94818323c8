"""Independent SQL for the technology reports, for DuckDB over ``dev_responses``."""

from surveyspark.plans.developer_sql import DEVELOPER_FACT_CTE

TECHNOLOGY_PAIRS_SQL = DEVELOPER_FACT_CTE + """,
numbered AS (SELECT row_number() OVER () AS r, * FROM clean WHERE response_id IS NOT NULL),
answers AS (
    SELECT r, 'language' AS kind, language_have_worked_with AS answer FROM numbered
    UNION ALL SELECT r, 'database', database_have_worked_with FROM numbered
    UNION ALL SELECT r, 'platform', platform_have_worked_with FROM numbered
    UNION ALL SELECT r, 'tool', tools_tech_have_worked_with FROM numbered),
items AS (
    SELECT DISTINCT r, kind, name
    FROM (SELECT r, kind, unnest(string_split(answer, ';')) AS name FROM answers
          WHERE answer <> 'NA')
    WHERE name <> ''),
n AS (SELECT kind, name, count(*) AS n FROM items GROUP BY kind, name),
pairs AS (
    SELECT a.kind AS first_kind, a.name AS first_name, b.kind AS second_kind,
        b.name AS second_name, count(*) AS n_both
    FROM items a JOIN items b ON a.r = b.r AND (a.kind, a.name) < (b.kind, b.name)
    GROUP BY ALL)
SELECT pairs.*, x.n AS n_first, y.n AS n_second,
    n_both::DOUBLE * (SELECT count(DISTINCT r) FROM items) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN n x ON (x.kind, x.name) = (first_kind, first_name)
    JOIN n y ON (y.kind, y.name) = (second_kind, second_name)
"""

WORKFORCE_REPORT_SQL = DEVELOPER_FACT_CTE + """,
numbered AS (SELECT row_number() OVER () AS r, * FROM dev_fact),
answers AS (
    SELECT r, employment_category, 'language' AS kind, languages_used AS answer,
        compensation_yearly_usd AS pay FROM numbered
    UNION ALL SELECT r, employment_category, 'database', databases_used, compensation_yearly_usd
    FROM numbered),
given AS (SELECT * FROM answers WHERE answer <> 'NA'),
totals AS (SELECT employment_category, kind, count(*) AS t FROM given GROUP BY ALL),
items AS (
    SELECT DISTINCT * FROM (
        SELECT r, employment_category, kind, unnest(string_split(answer, ';')) AS technology,
            CASE WHEN regexp_full_match(pay, '[0-9]+') THEN pay::DOUBLE END AS amount FROM given)
    WHERE technology <> ''),
middle AS (
    SELECT employment_category, kind, technology, min(amount) AS median_comp
    FROM (SELECT *, cume_dist() OVER (PARTITION BY employment_category, kind, technology
                                      ORDER BY amount) AS share
          FROM items WHERE amount IS NOT NULL)
    WHERE share >= 0.5 GROUP BY ALL),
counts AS (
    SELECT employment_category, kind, technology, count(*) AS n_respondents,
        count(amount) AS n_with_comp FROM items GROUP BY ALL)
SELECT employment_category, kind, technology, n_respondents,
    ((20000 * n_respondents + t) // (2 * t))::DOUBLE / 100 AS pct_of_answering,
    rank() OVER (PARTITION BY employment_category, kind ORDER BY n_respondents DESC)
        AS popularity_rank,
    n_with_comp, median_comp
FROM counts JOIN totals USING (employment_category, kind)
    LEFT JOIN middle USING (employment_category, kind, technology)
"""
