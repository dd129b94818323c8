"""Independent SQL for the model-input queries (DuckDB over ``health_records``)."""

from surveyspark.plans.health_sql import HEALTH_FACT_CTE


def _numeric(code: str, name: str) -> str:
    trimmed = f"trim({code}, ' ' || chr(9))"
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({trimmed} AS DOUBLE) END AS {name}")


_CODES = (("exercise", "exercise_num"), ("smoking_status", "smoking_num"),
          ("physical_health_days", "physical_health_num"),
          ("mental_health_days", "mental_health_num"), ("bmi_category", "bmi_num"),
          ("age_group", "age_num"), ("education", "education_num"), ("income", "income_num"),
          ("state_code", "state_num"))
_BASE = ", ".join(n for _, n in _CODES)
_EXT = _BASE + (", bad_health_days_total, healthy_behavior, age_bmi_interaction, high_bmi, "
                "senior, low_income")

# Training rows, base and extended features, the split with folds.
FEATURES_CTE = HEALTH_FACT_CTE + """,
tr AS (
    SELECT line_no, exercise, smoking_status, physical_health_days, mental_health_days,
        bmi_category, age_group, education, income, state_code,
        CASE WHEN health_risk_segment = 'high_risk' THEN 1 ELSE 0 END AS is_high_risk
    FROM known
    WHERE exercise <> ' ' AND smoking_status <> ' ' AND physical_health_days <> '  '
      AND mental_health_days <> '  ' AND bmi_category <> ' ' AND age_group <> '  '
      AND education <> ' ' AND income <> '  '
),
num AS (SELECT line_no, """ + ", ".join(_numeric(c, n) for c, n in _CODES) + """, is_high_risk
        FROM tr),
base AS (SELECT * FROM num WHERE """ + " AND ".join(f"{n} IS NOT NULL" for _, n in _CODES) + """),
ext AS (
    SELECT line_no, """ + _BASE + """,
        physical_health_num + mental_health_num AS bad_health_days_total,
        CASE WHEN exercise_num = 1 AND smoking_num = 2 THEN 1 ELSE 0 END AS healthy_behavior,
        age_num * bmi_num AS age_bmi_interaction,
        CASE WHEN bmi_num >= 3 THEN 1 ELSE 0 END AS high_bmi,
        CASE WHEN age_num >= 7 THEN 1 ELSE 0 END AS senior,
        CASE WHEN income_num <= 3 THEN 1 ELSE 0 END AS low_income,
        is_high_risk
    FROM base
),
cc AS (SELECT is_high_risk, count(*) AS n_c FROM base GROUP BY is_high_risk),
tt AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS t FROM cc),
q1 AS (SELECT is_high_risk, (n_c * t) // n AS fl, n_c * t - ((n_c * t) // n) * n AS rem, t
       FROM cc, tt),
q2 AS (SELECT *, t - sum(fl) OVER () AS left_over,
              row_number() OVER (ORDER BY rem DESC, is_high_risk) AS rr FROM q1),
q AS (SELECT is_high_risk, fl + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS quota FROM q2),
rk AS (SELECT line_no, is_high_risk,
              row_number() OVER (PARTITION BY is_high_risk
                                 ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) AS r
       FROM base),
sp AS (SELECT rk.line_no, rk.is_high_risk, r <= quota AS is_test,
              CASE WHEN r > quota THEN CAST((r - quota - 1) % 5 AS INTEGER) END AS fold
       FROM rk JOIN q USING (is_high_risk))
"""

TRAINING_ROWS_SQL = FEATURES_CTE + "SELECT * FROM tr"

BASE_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM base"

EXTENDED_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM ext"

STRATIFIED_SPLIT_SQL = FEATURES_CTE + "SELECT line_no, is_high_risk, is_test FROM sp"

STRATIFIED_FOLDS_SQL = FEATURES_CTE + """
SELECT line_no, is_high_risk, fold FROM sp WHERE NOT is_test
"""

FEATURE_SUMMARY_SQL = FEATURES_CTE + """,
d AS (SELECT is_high_risk, """ + ", ".join(
    f"CAST({n} AS DOUBLE) AS {n}" for n in _EXT.split(", ")) + """ FROM ext),
long AS (UNPIVOT d ON """ + _EXT + """ INTO NAME feature VALUE value)
SELECT feature, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
    stddev_pop(value) AS std_pop, min(value) AS min_value, max(value) AS max_value,
    avg(value) FILTER (WHERE is_high_risk = 1) AS mean_high_risk,
    avg(value) FILTER (WHERE is_high_risk = 0) AS mean_not_high_risk,
    CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM long GROUP BY feature
"""

# Predictions of the fixed stand-in rule and their confusion counts.
RULE_COUNTS_CTE = FEATURES_CTE + """,
pr AS (
    SELECT is_high_risk,
        CASE WHEN physical_health_num BETWEEN 14 AND 30
               OR (exercise_num = 2 AND smoking_num <= 2) THEN 1 ELSE 0 END AS prediction
    FROM base
),
k AS (
    SELECT count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 0) AS tn,
        count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 1) AS tp
    FROM pr
)
"""

RULE_CONFUSION_MATRIX_SQL = RULE_COUNTS_CTE + """
SELECT 'not_high_risk' AS actual, 'not_high_risk' AS predicted, CAST(tn AS BIGINT) AS n FROM k
UNION ALL SELECT 'not_high_risk', 'high_risk', fp FROM k
UNION ALL SELECT 'high_risk', 'not_high_risk', fn FROM k
UNION ALL SELECT 'high_risk', 'high_risk', tp FROM k
"""

RULE_CLASSIFICATION_REPORT_SQL = RULE_COUNTS_CTE + """,
m AS (
    SELECT tn + fp + fn + tp AS total, tn + fp AS s0, tp + fn AS s1,
        coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0,
        coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
        coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1,
        coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
        coalesce((tn + tp)::DOUBLE / nullif(tn + fp + fn + tp, 0), 0) AS acc
    FROM k
),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT 'not_high_risk' AS label, p0 AS precision, r0 AS recall, f0 AS f1,
    CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'high_risk', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
    (f0 * s0 + f1 * s1) / total, total FROM f
"""

EXPLANATION_SAMPLE_SQL = FEATURES_CTE + """
SELECT ext.* FROM ext JOIN sp USING (line_no)
WHERE sp.is_test
ORDER BY md5('42:' || CAST(ext.line_no AS VARCHAR)), ext.line_no
LIMIT 1000
"""

TRAINING_STAGE_COUNTS_SQL = FEATURES_CTE + """
SELECT 'fact' AS stage, 1 AS stage_order, CAST(count(*) AS BIGINT) AS n_rows FROM fact
UNION ALL SELECT 'known', 2, count(*) FROM known
UNION ALL SELECT 'training_rows', 3, count(*) FROM tr
UNION ALL SELECT 'complete_cases', 4, count(*) FROM base
UNION ALL SELECT 'train', 5, count(*) FROM sp WHERE NOT is_test
UNION ALL SELECT 'test', 6, count(*) FROM sp WHERE is_test
"""
