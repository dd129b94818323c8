"""Independent SQL for the warehouse refresh counts and the declared data tests (DuckDB)."""

from surveyspark.plans.developer_sql import DEVELOPER_FACT_CTE
from surveyspark.plans.health_sql import HEALTH_FACT_CTE, STATE_HEALTH_RANKING_SQL

# Health and developer chains in one WITH clause.
BOTH_CTES = HEALTH_FACT_CTE + "," + DEVELOPER_FACT_CTE.replace("WITH", "", 1)

REFRESH_WAREHOUSE_SQL = BOTH_CTES + """
SELECT 'raw_health' AS stage, CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS BIGINT) AS n_columns
FROM raw
UNION ALL SELECT 'staged_health', count(*), 18 FROM raw
UNION ALL SELECT 'fact_health', count(*), 19 FROM fact
UNION ALL SELECT 'raw_developer', count(*), 33 FROM clean
UNION ALL SELECT 'staged_developer', count(*), 30 FROM clean
UNION ALL SELECT 'fact_developer', count(*), 24 FROM dev_fact
"""

RUN_DATA_TESTS_SQL = BOTH_CTES + """,
checks AS (
    SELECT 'staged_health' AS model, 'state_code' AS column_name, 'not_null' AS check_name,
        CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) AS failures FROM raw
    UNION ALL SELECT 'staged_health', 'interview_year', 'not_null',
        count(*) FILTER (WHERE interview_year IS NULL) FROM raw
    UNION ALL SELECT 'staged_developer', 'response_id', 'not_null',
        count(*) FILTER (WHERE response_id IS NULL) FROM clean
    UNION ALL SELECT 'staged_developer', 'response_id', 'unique',
        (SELECT count(*) FROM (SELECT response_id FROM clean WHERE response_id IS NOT NULL
                               GROUP BY response_id HAVING count(*) > 1))
    UNION ALL SELECT 'health_outcomes', 'state_code', 'not_null',
        count(*) FILTER (WHERE state_code IS NULL) FROM fact
    UNION ALL SELECT 'health_outcomes', 'health_risk_segment', 'not_null',
        count(*) FILTER (WHERE health_risk_segment IS NULL) FROM fact
    UNION ALL SELECT 'health_outcomes', 'health_risk_segment', 'accepted_values',
        count(DISTINCT health_risk_segment) FILTER (WHERE health_risk_segment NOT IN
            ('low_risk', 'medium_risk', 'high_risk', 'unknown')) FROM fact
    UNION ALL SELECT 'survey_responses', 'response_id', 'not_null',
        count(*) FILTER (WHERE response_id IS NULL) FROM dev_fact
    UNION ALL SELECT 'survey_responses', 'response_id', 'unique',
        (SELECT count(*) FROM (SELECT response_id FROM dev_fact WHERE response_id IS NOT NULL
                               GROUP BY response_id HAVING count(*) > 1))
    UNION ALL SELECT 'survey_responses', 'employment_category', 'not_null',
        count(*) FILTER (WHERE employment_category IS NULL) FROM dev_fact
    UNION ALL SELECT 'survey_responses', 'employment_category', 'accepted_values',
        count(DISTINCT employment_category) FILTER (WHERE employment_category NOT IN
            ('full_time', 'part_time', 'freelance', 'other')) FROM dev_fact
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures,
    failures = 0 AS passed
FROM checks
"""

FLAGSHIP_STATE_RANKING_SQL = STATE_HEALTH_RANKING_SQL

PUBLISH_TESTED_RESPONSES_SQL = DEVELOPER_FACT_CTE + """
SELECT * FROM dev_fact
WHERE response_id IN (SELECT response_id FROM dev_fact GROUP BY response_id HAVING count(*) = 1)
"""
