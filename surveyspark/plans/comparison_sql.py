"""Independent SQL for the report over both surveys, for DuckDB."""

from surveyspark.plans.developer_sql import DEVELOPER_FACT_CTE
from surveyspark.plans.health_sql import HEALTH_FACT_CTE

EXPECTED_RISK_BY_DEVELOPER_TYPE_SQL = HEALTH_FACT_CTE + """,
people AS (
    SELECT (health_risk_segment = 'high_risk')::INT AS high,
        CASE WHEN age_group = '01' THEN '18 to 24' WHEN age_group IN ('02', '03') THEN '25 to 34'
             WHEN age_group IN ('04', '05') THEN '35 to 44'
             WHEN age_group IN ('06', '07') THEN '45 to 54'
             WHEN age_group IN ('08', '09') THEN '55 to 64'
             WHEN age_group IN ('10', '11', '12', '13') THEN '65 or over' END AS age
    FROM known),
shares AS (SELECT age, avg(high) AS share FROM people WHERE age IS NOT NULL GROUP BY age),
developers AS (SELECT * FROM (""" + DEVELOPER_FACT_CTE + """ SELECT developer_type, age FROM dev_fact))
SELECT developer_type, count(*) AS n_respondents, 100 * avg(share) AS expected_high_risk_pct,
    avg(share) / (SELECT nullif(avg(high), 0) FROM people WHERE age IS NOT NULL) AS relative_risk
FROM developers JOIN shares USING (age) GROUP BY developer_type
"""
