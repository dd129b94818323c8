"""Independent SQL for the developer-survey models and reports, for DuckDB over ``dev_responses``."""

# Cleaned distinct export rows and the responses fact.
DEVELOPER_FACT_CTE = """
WITH clean AS (
    SELECT DISTINCT response_id, main_branch, age, trim(employment, ' ') AS employment,
        remote_work, trim(ed_level, ' ') AS ed_level, learn_code, years_code,
        CASE WHEN years_code_pro = 'Less than 1 year' THEN '0'
             WHEN years_code_pro = 'More than 50 years' THEN '51'
             ELSE years_code_pro END AS years_code_pro,
        trim(dev_type, ' ') AS dev_type, org_size, trim(country, ' ') AS country, currency,
        comp_total, language_have_worked_with, database_have_worked_with,
        platform_have_worked_with, tools_tech_have_worked_with, op_sys_personal_use,
        op_sys_professional_use, so_visit_freq, so_account, so_comm, ai_select, ai_sent, ai_acc,
        ai_ben, survey_length, survey_ease, work_exp, industry, ic_or_pm, converted_comp_yearly
    FROM dev_responses
),
dev_fact AS (
    SELECT response_id, country, age, ed_level AS education_level,
        employment AS employment_status, remote_work, dev_type AS developer_type, org_size,
        years_code AS years_coding, years_code_pro AS years_coding_professional,
        work_exp AS work_experience, industry, ic_or_pm AS individual_contributor_or_manager,
        converted_comp_yearly AS compensation_yearly_usd, currency,
        language_have_worked_with AS languages_used, database_have_worked_with AS databases_used,
        op_sys_personal_use AS os_personal, op_sys_professional_use AS os_professional,
        ai_select AS ai_usage, ai_sent AS ai_sentiment, ai_acc AS ai_accuracy,
        ai_ben AS ai_benefit,
        CASE WHEN contains(employment, 'full-time') THEN 'full_time'
             WHEN contains(employment, 'part-time') THEN 'part_time'
             WHEN contains(employment, 'freelance') THEN 'freelance'
             ELSE 'other' END AS employment_category
    FROM clean WHERE response_id IS NOT NULL
)
"""

INGEST_DEVELOPER_SURVEY_SQL = DEVELOPER_FACT_CTE + "SELECT * FROM clean"

SURVEY_RESPONSES_FACT_SQL = DEVELOPER_FACT_CTE + "SELECT * FROM dev_fact"

STAGE_DEVELOPER_SURVEY_SQL = DEVELOPER_FACT_CTE + """
SELECT response_id, country, age, ed_level AS education_level, employment AS employment_status,
    remote_work, dev_type AS developer_type, org_size, years_code AS years_coding,
    years_code_pro AS years_coding_professional, work_exp AS work_experience, industry,
    ic_or_pm AS individual_contributor_or_manager, currency, comp_total AS compensation_total,
    converted_comp_yearly AS compensation_yearly_usd, language_have_worked_with AS languages_used,
    database_have_worked_with AS databases_used, platform_have_worked_with AS platforms_used,
    op_sys_personal_use AS os_personal, op_sys_professional_use AS os_professional,
    ai_select AS ai_usage, ai_sent AS ai_sentiment, ai_acc AS ai_accuracy, ai_ben AS ai_benefit,
    so_visit_freq AS so_visit_frequency, so_account AS so_has_account,
    so_comm AS so_community_member, survey_length AS survey_length_rating,
    survey_ease AS survey_ease_rating
FROM clean
"""

EMPLOYMENT_CATEGORY_COUNTS_SQL = DEVELOPER_FACT_CTE + """,
c AS (SELECT employment_category, remote_work, count(*) AS n FROM dev_fact
      GROUP BY employment_category, remote_work),
t AS (SELECT *, sum(n) OVER () AS a FROM c)
SELECT employment_category, remote_work, CAST(n AS BIGINT) AS n,
    ((20000 * n + a) // (2 * a))::DOUBLE / 100 AS pct_of_all
FROM t
"""

LANGUAGE_POPULARITY_SQL = DEVELOPER_FACT_CTE + """,
ans AS (SELECT row_number() OVER () AS rid, languages_used FROM dev_fact
        WHERE languages_used IS NOT NULL AND languages_used <> 'NA'),
opts AS (SELECT DISTINCT rid, language
         FROM (SELECT rid, unnest(string_split(languages_used, ';')) AS language FROM ans)
         WHERE language <> ''),
c AS (SELECT language, count(*) AS n FROM opts GROUP BY language),
tot AS (SELECT count(*) AS a FROM ans)
SELECT language, CAST(n AS BIGINT) AS n_respondents,
    ((20000 * n + a) // (2 * a))::DOUBLE / 100 AS pct_of_answering,
    CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS popularity_rank
FROM c, tot
"""

AI_SENTIMENT_BY_DEVTYPE_SQL = DEVELOPER_FACT_CTE + """,
c AS (SELECT developer_type, ai_sentiment, count(*) AS n FROM dev_fact
      GROUP BY developer_type, ai_sentiment),
t AS (SELECT *, sum(n) OVER (PARTITION BY developer_type) AS type_total FROM c)
SELECT developer_type, ai_sentiment, CAST(n AS BIGINT) AS n,
    CAST(type_total AS BIGINT) AS type_total,
    ((20000 * n + type_total) // (2 * type_total))::DOUBLE / 100 AS share_pct
FROM t
"""

EXPERIENCE_DISTRIBUTION_SQL = DEVELOPER_FACT_CTE + """
SELECT years_coding_professional,
    CASE WHEN regexp_full_match(years_coding_professional, '[0-9]+')
         THEN TRY_CAST(years_coding_professional AS INTEGER) END AS years_num,
    CAST(count(*) AS BIGINT) AS n
FROM dev_fact GROUP BY years_coding_professional
"""

DUPLICATE_RESPONSE_IDS_SQL = DEVELOPER_FACT_CTE + """,
r AS (SELECT response_id, count(*) AS n_raw FROM dev_responses
      WHERE response_id IS NOT NULL GROUP BY response_id HAVING count(*) >= 2),
k AS (SELECT response_id, count(*) AS n_clean FROM clean GROUP BY response_id)
SELECT r.response_id, CAST(n_raw AS BIGINT) AS n_raw_rows,
    CAST(coalesce(n_clean, 0) AS BIGINT) AS n_clean_rows, coalesce(n_clean, 0) > 1 AS still_duplicate
FROM r LEFT JOIN k ON r.response_id = k.response_id
"""

SANITIZE_HEADERS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
    regexp_replace(column_name, '[^a-zA-Z0-9_]', '_', 'g') AS clean_name,
    column_name <> regexp_replace(column_name, '[^a-zA-Z0-9_]', '_', 'g') AS changed
FROM information_schema.columns WHERE table_name = 'dev_responses'
"""

REMOTE_WORK_BY_COUNTRY_SQL = DEVELOPER_FACT_CTE + """,
c AS (SELECT country, remote_work, count(*) AS n FROM dev_fact GROUP BY country, remote_work),
t AS (SELECT *, sum(n) OVER (PARTITION BY country) AS country_total FROM c)
SELECT country, remote_work, CAST(n AS BIGINT) AS n, CAST(country_total AS BIGINT) AS country_total,
    ((20000 * n + country_total) // (2 * country_total))::DOUBLE / 100 AS share_pct
FROM t
"""

AI_USAGE_BY_EXPERIENCE_SQL = DEVELOPER_FACT_CTE + """,
c AS (SELECT years_coding_professional, ai_usage, count(*) AS n FROM dev_fact
      GROUP BY years_coding_professional, ai_usage),
t AS (SELECT *, sum(n) OVER (PARTITION BY years_coding_professional) AS experience_total FROM c)
SELECT years_coding_professional, ai_usage, CAST(n AS BIGINT) AS n,
    CAST(experience_total AS BIGINT) AS experience_total,
    ((20000 * n + experience_total) // (2 * experience_total))::DOUBLE / 100 AS share_pct
FROM t
"""
