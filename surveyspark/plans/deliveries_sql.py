"""Independent SQL for the delivery and line-quality jobs (DuckDB over ``health_records``)."""

from surveyspark.plans.health_sql import HEALTH_FACT_CTE

CUT_LAYOUT_FIELDS_SQL = """
SELECT h.line_no, l.field_name, substring(h.line, l.start_pos, l.width) AS value
FROM health_records h, record_layout l
"""

HEALTH_FIELD_PROFILE_SQL = HEALTH_FACT_CTE + """,
long AS (
    UNPIVOT (SELECT * EXCLUDE (line_no) FROM raw) ON COLUMNS(*)
    INTO NAME field_name VALUE value
)
SELECT field_name, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS n_empty,
    CAST(count(*) FILTER (WHERE regexp_full_match(value, ' +')) AS BIGINT) AS n_blank,
    CAST(count(*) FILTER (WHERE regexp_full_match(value, '[0-9]+')) AS BIGINT) AS n_digits,
    CAST(count(*) FILTER (WHERE value <> '' AND NOT regexp_full_match(value, ' +')
                           AND NOT regexp_full_match(value, '[0-9]+')) AS BIGINT) AS n_other,
    CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM long GROUP BY field_name
"""

MALFORMED_HEALTH_LINES_SQL = """
WITH p AS (
    SELECT line_no, source_file, CAST(length(line) AS INTEGER) AS n_chars,
        concat_ws(',',
            CASE WHEN length(line) = 0 THEN 'empty' END,
            CASE WHEN length(line) BETWEEN 1 AND 2085 THEN 'short' END,
            CASE WHEN contains(line, chr(13)) THEN 'carriage_return' END,
            CASE WHEN contains(line, chr(9)) THEN 'tab' END,
            CASE WHEN regexp_matches(line, '[^\\x00-\\x7F]') THEN 'non_ascii' END) AS problems
    FROM health_records
)
SELECT * FROM p WHERE problems <> ''
"""

DUPLICATE_HEALTH_LINES_SQL = """
SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    CAST(count(*) AS BIGINT) AS n_copies, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
    timezone('UTC', min(received_at)) AS first_received_at,
    timezone('UTC', max(received_at)) AS last_received_at
FROM health_records WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""

# Interview date and delivery lag of each line.
LINE_DATES_CTE = """
WITH d AS (
    SELECT line_no, source_file, received_at, line,
        trim(substring(line, 1, 2), ' ') AS state_code,
        CASE WHEN regexp_full_match(substring(line, 23, 4), '[0-9]+')
              AND regexp_full_match(substring(line, 17, 2), '[0-9]+')
              AND regexp_full_match(substring(line, 19, 2), '[0-9]+')
             THEN CAST(try_strptime(substring(line, 23, 4) || '-' || substring(line, 17, 2)
                                    || '-' || substring(line, 19, 2), '%Y-%m-%d') AS DATE)
        END AS interview_date,
        CAST(timezone('UTC', received_at) AS DATE) AS received_date
    FROM health_records
)
"""

LATE_DELIVERIES_BY_STATE_SQL = LINE_DATES_CTE + """,
g AS (
    SELECT state_code, count(*) AS n_lines,
        count(*) FILTER (WHERE interview_date IS NULL) AS n_undated,
        count(*) FILTER (WHERE date_diff('day', interview_date, received_date) > 90) AS n_late,
        max(date_diff('day', interview_date, received_date)) AS max_lag
    FROM d GROUP BY state_code
)
SELECT state_code, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_undated AS BIGINT) AS n_undated,
    CAST(n_late AS BIGINT) AS n_late,
    CASE WHEN n_lines > n_undated THEN
        ((20000 * n_late + (n_lines - n_undated)) // (2 * (n_lines - n_undated)))::DOUBLE / 100
    END AS late_pct,
    CAST(max_lag AS INTEGER) AS max_lag_days_seen
FROM g
"""

DELIVERY_FILE_SUMMARY_SQL = LINE_DATES_CTE + """
SELECT source_file, timezone('UTC', min(received_at)) AS received_at,
    CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT line) AS BIGINT) AS n_distinct_lines,
    min(interview_date) AS min_interview_date, max(interview_date) AS max_interview_date
FROM d GROUP BY source_file
"""

STATE_YEAR_COUNTS_SQL = HEALTH_FACT_CTE + """
SELECT state_code, interview_year, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE general_health IS NOT NULL AND general_health NOT IN ('7', '9'))
         AS BIGINT) AS n_fact_rows,
    CAST(count(*) FILTER (WHERE general_health IN ('4', '5')) AS BIGINT) AS n_high_risk
FROM raw GROUP BY state_code, interview_year
"""

STATE_MONTH_COVERAGE_SQL = """
SELECT trim(substring(line, 1, 2), ' ') AS state_code, substring(line, 17, 2) AS interview_month,
    CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE substring(line, 101, 1) NOT IN ('7', '9')) AS BIGINT)
        AS n_fact_rows
FROM health_records
GROUP BY 1, 2
"""

LATE_DELIVERY_TREND_SQL = LINE_DATES_CTE + """,
w AS (SELECT *, CAST(floor(epoch(received_at) / 604800) AS BIGINT) * 604800 AS week_start FROM d)
SELECT timezone('UTC', to_timestamp(week_start)) AS window_start, state_code,
    CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE date_diff('day', interview_date, received_date) > 90) AS BIGINT)
        AS n_late,
    ((20000 * count(*) FILTER (WHERE date_diff('day', interview_date, received_date) > 90)
      + count(*)) // (2 * count(*)))::DOUBLE / 100 AS late_pct
FROM w GROUP BY week_start, state_code
"""

RISK_BY_DELIVERY_LAG_SQL = LINE_DATES_CTE + """,
f AS (
    SELECT line_no, substring(line, 101, 1) AS general_health FROM health_records
    WHERE substring(line, 101, 1) IN ('1', '2', '3', '4', '5')
),
b AS (
    SELECT CASE WHEN d.interview_date IS NULL THEN 'undated'
                WHEN date_diff('day', d.interview_date, d.received_date) <= 90 THEN 'on_time'
                WHEN date_diff('day', d.interview_date, d.received_date) <= 180 THEN 'late'
                ELSE 'very_late' END AS lag_bucket,
        f.general_health IN ('4', '5') AS high
    FROM d JOIN f ON d.line_no = f.line_no
)
SELECT lag_bucket, CAST(count(*) AS BIGINT) AS total_respondents,
    CAST(count(*) FILTER (WHERE high) AS BIGINT) AS high_risk_count,
    ((20000 * count(*) FILTER (WHERE high) + count(*)) // (2 * count(*)))::DOUBLE / 100
        AS high_risk_pct
FROM b GROUP BY lag_bucket
"""
