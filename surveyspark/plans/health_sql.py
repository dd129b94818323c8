"""Independent SQL for the health reports, written for DuckDB over the raw tables.

Each constant is one self-contained statement over ``health_records`` that
restates a report independently of the DataFrame code; the tests run both
and compare. Percentages use integer hundredths, rounded half away from zero.
"""

# Raw rows cut from each line at the layout's positions, the fact and its
# known-segment rows.
HEALTH_FACT_CTE = """
WITH raw AS (
    SELECT line_no,
        trim(substring(line, 1, 2), ' ') AS state_code,
        trim(substring(line, 23, 4), ' ') AS interview_year,
        substring(line, 88, 1) AS sex,
        substring(line, 101, 1) AS general_health,
        substring(line, 102, 2) AS physical_health_days,
        substring(line, 104, 2) AS mental_health_days,
        substring(line, 113, 1) AS exercise,
        substring(line, 138, 1) AS heart_disease,
        substring(line, 141, 1) AS asthma,
        substring(line, 149, 1) AS diabetes,
        substring(line, 187, 1) AS education,
        substring(line, 204, 2) AS income,
        substring(line, 225, 1) AS smoking_status,
        substring(line, 2060, 1) AS race,
        substring(line, 2065, 2) AS age_group,
        substring(line, 2082, 4) AS bmi,
        substring(line, 2086, 1) AS bmi_category
    FROM health_records
),
fact AS (
    SELECT *,
        CASE WHEN general_health IN ('1', '2') THEN 'low_risk'
             WHEN general_health = '3' THEN 'medium_risk'
             WHEN general_health IN ('4', '5') THEN 'high_risk'
             ELSE 'unknown' END AS health_risk_segment
    FROM raw
    WHERE general_health IS NOT NULL AND general_health NOT IN ('7', '9')
),
known AS (SELECT * FROM fact WHERE health_risk_segment <> 'unknown')
"""

STATE_HEALTH_RANKING_SQL = HEALTH_FACT_CTE + """,
s AS (
    SELECT state_code, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr,
        sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) AS ex,
        sum(CASE WHEN smoking_status = '1' THEN 1 ELSE 0 END) AS sm
    FROM known GROUP BY state_code HAVING count(*) > 100
),
h AS (
    SELECT state_code, t,
        (20000 * hr + t) // (2 * t) AS hr_h,
        (20000 * ex + t) // (2 * t) AS ex_h,
        (20000 * sm + t) // (2 * t) AS sm_h
    FROM s
)
SELECT state_code,
    CAST(t AS BIGINT) AS total_respondents,
    hr_h::DOUBLE / 100 AS high_risk_pct,
    ex_h::DOUBLE / 100 AS exercise_pct,
    sm_h::DOUBLE / 100 AS smoker_pct,
    CAST(rank() OVER (ORDER BY hr_h DESC) AS BIGINT) AS high_risk_rank,
    CAST(rank() OVER (ORDER BY ex_h DESC) AS BIGINT) AS exercise_rank,
    (lag(hr_h) OVER (ORDER BY state_code))::DOUBLE / 100 AS prev_state_high_risk_pct,
    (hr_h - lag(hr_h) OVER (ORDER BY state_code))::DOUBLE / 100 AS diff_from_prev_state
FROM h
ORDER BY high_risk_rank, state_code
"""

RISK_BY_INCOME_SQL = HEALTH_FACT_CTE + """,
cells AS (
    SELECT health_risk_segment, income, education, count(*) AS cell
    FROM known GROUP BY health_risk_segment, income, education
),
pct AS (
    SELECT *, (20000 * cell + sum(cell) OVER (PARTITION BY income))
              // (2 * sum(cell) OVER (PARTITION BY income)) AS cell_h
    FROM cells
),
seg AS (
    SELECT income, health_risk_segment, sum(cell) AS total, sum(cell_h) AS s, count(*) AS k
    FROM pct GROUP BY income, health_risk_segment
)
SELECT income, health_risk_segment,
    CAST(total AS BIGINT) AS total_respondents,
    ((2 * s + k) // (2 * k))::DOUBLE / 100 AS avg_pct_within_income,
    CAST(row_number() OVER (PARTITION BY income ORDER BY total DESC, health_risk_segment)
         AS BIGINT) AS rank_within_income_group
FROM seg
ORDER BY income, rank_within_income_group
"""

COHORT_BEHAVIOR_SQL_TEMPLATE = HEALTH_FACT_CTE + """,
c AS (
    SELECT income, health_risk_segment, count(*) AS t,
        sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) AS ex,
        sum(CASE WHEN smoking_status = '1' THEN 1 ELSE 0 END) AS sm
    FROM known {where}
    GROUP BY income, health_risk_segment
),
h AS (
    SELECT income, health_risk_segment, t,
        (20000 * ex + t) // (2 * t) AS ex_h, (20000 * sm + t) // (2 * t) AS sm_h,
        count(*) OVER (PARTITION BY health_risk_segment) AS n,
        rank() OVER (PARTITION BY health_risk_segment ORDER BY (20000 * ex + t) // (2 * t)) AS rx,
        rank() OVER (PARTITION BY health_risk_segment
                     ORDER BY (20000 * sm + t) // (2 * t) DESC) AS rs
    FROM c
)
SELECT income, health_risk_segment,
    CAST(t AS BIGINT) AS total_in_cohort,
    ex_h::DOUBLE / 100 AS exercise_rate,
    sm_h::DOUBLE / 100 AS smoking_rate,
    CASE WHEN n = 1 THEN 0.0
         ELSE ((20000 * (rx - 1) + (n - 1)) // (2 * (n - 1)))::DOUBLE / 100 END
        AS exercise_percentile,
    CASE WHEN n = 1 THEN 0.0
         ELSE ((20000 * (rs - 1) + (n - 1)) // (2 * (n - 1)))::DOUBLE / 100 END
        AS smoking_percentile,
    CAST(ntile({tiles}) OVER (PARTITION BY health_risk_segment ORDER BY t DESC, income)
         AS BIGINT) AS size_quartile
FROM h
ORDER BY health_risk_segment, total_in_cohort DESC, income
"""

COHORT_BEHAVIOR_SQL = COHORT_BEHAVIOR_SQL_TEMPLATE.format(
    where="WHERE income IN ('01', '02')", tiles=2)

COHORT_BEHAVIOR_ALL_INCOMES_SQL = COHORT_BEHAVIOR_SQL_TEMPLATE.format(where="", tiles=4)

RISK_SHARE_WITHIN_INCOME_SQL = HEALTH_FACT_CTE + """,
c AS (SELECT income, health_risk_segment, count(*) AS n FROM known
      GROUP BY income, health_risk_segment),
t AS (SELECT *, sum(n) OVER (PARTITION BY income) AS income_total FROM c)
SELECT income, health_risk_segment, CAST(n AS BIGINT) AS n,
    CAST(income_total AS BIGINT) AS income_total,
    ((20000 * n + income_total) // (2 * income_total))::DOUBLE / 100 AS share_pct
FROM t
"""

HEALTH_CELL_COUNTS_SQL = HEALTH_FACT_CTE + """
SELECT state_code, income, exercise, smoking_status, bmi_category, health_risk_segment,
    general_health, CAST(count(*) AS BIGINT) AS cohort_size
FROM known
GROUP BY state_code, income, exercise, smoking_status, bmi_category, health_risk_segment,
    general_health
"""

STATE_SEGMENT_SHARES_SQL = HEALTH_FACT_CTE + """,
c AS (SELECT state_code, health_risk_segment, count(*) AS n FROM fact
      GROUP BY state_code, health_risk_segment),
t AS (SELECT *, sum(n) OVER (PARTITION BY state_code) AS state_total FROM c)
SELECT state_code, health_risk_segment, CAST(n AS BIGINT) AS n,
    CAST(state_total AS BIGINT) AS state_total,
    ((20000 * n + state_total) // (2 * state_total))::DOUBLE / 100 AS share_pct
FROM t
"""

RISK_BY_AGE_SEX_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT age_group, sex, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr
    FROM known GROUP BY age_group, sex
)
SELECT age_group, sex, CAST(t AS BIGINT) AS total_respondents,
    ((20000 * hr + t) // (2 * t))::DOUBLE / 100 AS high_risk_pct,
    CAST(rank() OVER (ORDER BY (20000 * hr + t) // (2 * t) DESC) AS BIGINT) AS high_risk_rank
FROM c
"""

RISK_BY_BMI_CATEGORY_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT bmi_category, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr,
        sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) AS ex
    FROM known GROUP BY bmi_category
)
SELECT bmi_category, CAST(t AS BIGINT) AS total_respondents,
    ((20000 * hr + t) // (2 * t))::DOUBLE / 100 AS high_risk_pct,
    ((20000 * ex + t) // (2 * t))::DOUBLE / 100 AS exercise_pct
FROM c
"""

CHRONIC_CONDITIONS_BY_SEGMENT_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT health_risk_segment, count(*) AS t,
        sum(CASE WHEN heart_disease = '1' THEN 1 ELSE 0 END) AS hd,
        sum(CASE WHEN asthma = '1' THEN 1 ELSE 0 END) AS a,
        sum(CASE WHEN diabetes = '1' THEN 1 ELSE 0 END) AS d
    FROM fact GROUP BY health_risk_segment
)
SELECT health_risk_segment, CAST(t AS BIGINT) AS total_respondents,
    ((20000 * hd + t) // (2 * t))::DOUBLE / 100 AS heart_disease_pct,
    ((20000 * a + t) // (2 * t))::DOUBLE / 100 AS asthma_pct,
    ((20000 * d + t) // (2 * t))::DOUBLE / 100 AS diabetes_pct
FROM c
"""

CHRONIC_CONDITIONS_BY_INCOME_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT income, count(*) AS t,
        sum(CASE WHEN heart_disease = '1' THEN 1 ELSE 0 END) AS hd,
        sum(CASE WHEN asthma = '1' THEN 1 ELSE 0 END) AS a,
        sum(CASE WHEN diabetes = '1' THEN 1 ELSE 0 END) AS d
    FROM fact WHERE health_risk_segment <> 'unknown' GROUP BY income
)
SELECT income, CAST(t AS BIGINT) AS total_respondents,
    ((20000 * hd + t) // (2 * t))::DOUBLE / 100 AS heart_disease_pct,
    ((20000 * a + t) // (2 * t))::DOUBLE / 100 AS asthma_pct,
    ((20000 * d + t) // (2 * t))::DOUBLE / 100 AS diabetes_pct
FROM c
"""

INCOME_RISK_GRADIENT_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT income, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr
    FROM known GROUP BY income
),
top AS (SELECT max(CASE WHEN income = '11' THEN hr END) AS top_hr,
               max(CASE WHEN income = '11' THEN t END) AS top_t FROM c)
SELECT income, CAST(t AS BIGINT) AS total_respondents, CAST(hr AS BIGINT) AS high_risk_count,
    ((20000 * hr + t) // (2 * t))::DOUBLE / 100 AS high_risk_pct,
    CASE WHEN top_hr > 0 THEN (hr::DOUBLE * top_t) / (t::DOUBLE * top_hr) END
        AS ratio_to_top_income
FROM c, top
"""

SEGMENT_BEHAVIOR_GAP_SQL = HEALTH_FACT_CTE + """,
c AS (
    SELECT health_risk_segment, count(*) AS t,
        (20000 * sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))
            AS ex_h,
        (20000 * sum(CASE WHEN smoking_status = '1' THEN 1 ELSE 0 END) + count(*))
            // (2 * count(*)) AS sm_h
    FROM known GROUP BY health_risk_segment
),
low AS (SELECT max(CASE WHEN health_risk_segment = 'low_risk' THEN ex_h END) AS lx,
               max(CASE WHEN health_risk_segment = 'low_risk' THEN sm_h END) AS ls FROM c)
SELECT health_risk_segment, CAST(t AS BIGINT) AS total_respondents,
    ex_h::DOUBLE / 100 AS exercise_rate, sm_h::DOUBLE / 100 AS smoking_rate,
    (ex_h - lx)::DOUBLE / 100 AS exercise_gap, (sm_h - ls)::DOUBLE / 100 AS smoking_gap
FROM c, low
"""

STATE_EXTREMES_SQL = HEALTH_FACT_CTE + """,
s AS (
    SELECT state_code, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr
    FROM known GROUP BY state_code HAVING count(*) > 100
),
h AS (SELECT state_code, t, (20000 * hr + t) // (2 * t) AS hr_h FROM s),
r AS (
    SELECT state_code, t, hr_h,
        rank() OVER (ORDER BY hr_h DESC) AS hi, rank() OVER (ORDER BY hr_h ASC) AS lo
    FROM h
)
SELECT 'highest' AS side, state_code, CAST(hi AS BIGINT) AS position,
    hr_h::DOUBLE / 100 AS high_risk_pct, CAST(t AS BIGINT) AS total_respondents
FROM r WHERE hi <= 5
UNION ALL
SELECT 'lowest' AS side, state_code, CAST(lo AS BIGINT) AS position,
    hr_h::DOUBLE / 100 AS high_risk_pct, CAST(t AS BIGINT) AS total_respondents
FROM r WHERE lo <= 5
"""

INGEST_HEALTH_RECORDS_SQL = HEALTH_FACT_CTE + """
SELECT line_no, state_code, interview_year, sex, general_health, physical_health_days,
    mental_health_days, exercise, heart_disease, asthma, diabetes, education, income,
    smoking_status, race, age_group, bmi, bmi_category
FROM raw
"""

STAGE_HEALTH_SQL = HEALTH_FACT_CTE + """
SELECT line_no, state_code, interview_year, sex, age_group, education, income, general_health,
    physical_health_days, mental_health_days, exercise, smoking_status, bmi_category, bmi,
    diabetes, heart_disease, asthma, race
FROM raw
"""

HEALTH_OUTCOMES_FACT_SQL = HEALTH_FACT_CTE + """
SELECT line_no, state_code, interview_year, sex, age_group, education, income, general_health,
    physical_health_days, mental_health_days, bmi_category, bmi, diabetes, heart_disease,
    asthma, race, exercise, smoking_status, health_risk_segment
FROM fact
"""

# The all-incomes cohort report within each value of a grouping key.
COHORT_BEHAVIOR_WITHIN_TEMPLATE = """,
c AS (
    SELECT {key}, income, health_risk_segment, count(*) AS t,
        sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) AS ex,
        sum(CASE WHEN smoking_status = '1' THEN 1 ELSE 0 END) AS sm
    FROM known GROUP BY {key}, income, health_risk_segment
),
h AS (
    SELECT {key}, income, health_risk_segment, t,
        (20000 * ex + t) // (2 * t) AS ex_h, (20000 * sm + t) // (2 * t) AS sm_h,
        count(*) OVER (PARTITION BY {key}, health_risk_segment) AS n,
        rank() OVER (PARTITION BY {key}, health_risk_segment
                     ORDER BY (20000 * ex + t) // (2 * t)) AS rx,
        rank() OVER (PARTITION BY {key}, health_risk_segment
                     ORDER BY (20000 * sm + t) // (2 * t) DESC) AS rs
    FROM c
)
SELECT {key}, income, health_risk_segment,
    CAST(t AS BIGINT) AS total_in_cohort,
    ex_h::DOUBLE / 100 AS exercise_rate,
    sm_h::DOUBLE / 100 AS smoking_rate,
    CASE WHEN n = 1 THEN 0.0
         ELSE ((20000 * (rx - 1) + (n - 1)) // (2 * (n - 1)))::DOUBLE / 100 END
        AS exercise_percentile,
    CASE WHEN n = 1 THEN 0.0
         ELSE ((20000 * (rs - 1) + (n - 1)) // (2 * (n - 1)))::DOUBLE / 100 END
        AS smoking_percentile,
    CAST(ntile(4) OVER (PARTITION BY {key}, health_risk_segment
                        ORDER BY t DESC, income) AS BIGINT) AS size_quartile
FROM h
ORDER BY {key}, health_risk_segment, total_in_cohort DESC, income
"""

COHORT_BEHAVIOR_BY_STATE_SQL = HEALTH_FACT_CTE + COHORT_BEHAVIOR_WITHIN_TEMPLATE.format(
    key="state_code")

STATE_TREND_BY_INTERVIEW_YEAR_SQL = HEALTH_FACT_CTE + """,
s AS (
    SELECT interview_year, state_code, count(*) AS t,
        sum(CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END) AS hr,
        sum(CASE WHEN exercise = '1' THEN 1 ELSE 0 END) AS ex,
        sum(CASE WHEN smoking_status = '1' THEN 1 ELSE 0 END) AS sm
    FROM known GROUP BY interview_year, state_code HAVING count(*) > 100
),
h AS (
    SELECT interview_year, state_code, t,
        (20000 * hr + t) // (2 * t) AS hr_h,
        (20000 * ex + t) // (2 * t) AS ex_h,
        (20000 * sm + t) // (2 * t) AS sm_h
    FROM s
)
SELECT interview_year, state_code,
    CAST(t AS BIGINT) AS total_respondents,
    hr_h::DOUBLE / 100 AS high_risk_pct,
    ex_h::DOUBLE / 100 AS exercise_pct,
    sm_h::DOUBLE / 100 AS smoker_pct,
    CAST(rank() OVER (PARTITION BY interview_year ORDER BY hr_h DESC) AS BIGINT)
        AS high_risk_rank,
    CAST(rank() OVER (PARTITION BY interview_year ORDER BY ex_h DESC) AS BIGINT)
        AS exercise_rank,
    (lag(hr_h) OVER (PARTITION BY interview_year ORDER BY state_code))::DOUBLE / 100
        AS prev_state_high_risk_pct,
    (hr_h - lag(hr_h) OVER (PARTITION BY interview_year ORDER BY state_code))::DOUBLE / 100
        AS diff_from_prev_state
FROM h
ORDER BY interview_year, high_risk_rank, state_code
"""

COHORT_BEHAVIOR_BY_SEX_SQL = HEALTH_FACT_CTE + COHORT_BEHAVIOR_WITHIN_TEMPLATE.format(key="sex")

AGE_ADJUSTED_STATE_RISK_SQL = HEALTH_FACT_CTE + """,
aged AS (SELECT state_code, age_group, (health_risk_segment = 'high_risk')::INT AS hr FROM known
         WHERE age_group BETWEEN '01' AND '13' AND regexp_full_match(age_group, '[0-9]{2}')),
weights AS (SELECT age_group, count(*)::DOUBLE / (SELECT count(*) FROM aged) AS w
            FROM aged GROUP BY age_group),
cells AS (SELECT state_code, age_group, avg(hr) AS share FROM aged GROUP BY ALL),
adjusted AS (SELECT state_code, round(round(100 * sum(w * share) / sum(w), 9), 2) AS adjusted_pct
             FROM cells JOIN weights USING (age_group) GROUP BY state_code),
crude AS (SELECT state_code, count(*) AS n, sum(hr)::BIGINT AS hr FROM aged GROUP BY state_code
          HAVING count(*) > 100),
both_pct AS (SELECT state_code, n AS total_respondents,
                 ((20000 * hr + n) // (2 * n))::DOUBLE / 100 AS crude_pct, adjusted_pct
             FROM crude JOIN adjusted USING (state_code))
SELECT *, rank() OVER (ORDER BY crude_pct DESC) AS crude_rank,
    rank() OVER (ORDER BY adjusted_pct DESC) AS adjusted_rank
FROM both_pct
"""

STATE_RATE_REVISIONS_SQL = HEALTH_FACT_CTE + """,
received AS (SELECT date_trunc('month', received_at)::DATE AS month, state_code,
                 (health_risk_segment = 'high_risk')::INT AS high
             FROM known JOIN health_records USING (line_no)),
months AS (SELECT DISTINCT month AS as_of_month FROM received),
so_far AS (SELECT as_of_month, state_code, count(*) AS n, sum(high)::BIGINT AS high
           FROM months JOIN received ON month <= as_of_month GROUP BY ALL HAVING count(*) > 100),
final AS (SELECT state_code, (20000 * sum(high)::BIGINT + count(*)) // (2 * count(*)) AS f
          FROM received GROUP BY state_code),
rates AS (SELECT *, (20000 * high + n) // (2 * n) AS h FROM so_far JOIN final USING (state_code))
SELECT as_of_month, state_code, n AS total_respondents, h::DOUBLE / 100 AS high_risk_pct,
    rank() OVER (PARTITION BY as_of_month ORDER BY h DESC) AS high_risk_rank,
    f::DOUBLE / 100 AS final_pct, (f - h)::DOUBLE / 100 AS revision
FROM rates
"""
