SELECT feature, statistic, dof, p_value, CAST(rk AS INTEGER) AS rank, rk <= 7 AS selected
FROM (SELECT *, row_number() OVER (ORDER BY CASE WHEN p_value < 1e-12 THEN 0.0 ELSE p_value END, CASE feature WHEN 'gender' THEN 0 WHEN 'married' THEN 1 WHEN 'dependents' THEN 2 WHEN 'education' THEN 3 WHEN 'self_employed' THEN 4 WHEN 'property_area' THEN 5 WHEN 'credit_history' THEN 6 WHEN 'term_bucket' THEN 7 END) AS rk
      FROM (WITH c AS (SELECT loan_id, received_at, loan_status, coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married, coalesce(dependents, '2') AS dependents, coalesce(education, 'Graduate') AS education, coalesce(CAST(credit_history AS DOUBLE), 1.0) AS credit_history, coalesce(self_employed, 'No') AS self_employed, coalesce(property_area, 'Semiurban') AS property_area, coalesce(loan_amount_term, 360) AS loan_amount_term, CASE WHEN coalesce(CAST(applicant_income AS DOUBLE), 3812.5) > 0 THEN pow(coalesce(CAST(applicant_income AS DOUBLE), 3812.5), 0.3333) ELSE 0.0 END AS cube_root_applicant_income, CASE WHEN coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5) > 0 THEN pow(coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5), 0.3333) ELSE 0.0 END AS cube_root_coapplicant_income, CASE WHEN coalesce(CAST(loan_amount AS DOUBLE), 126.0) > 0 THEN pow(coalesce(CAST(loan_amount AS DOUBLE), 126.0), 0.3333) ELSE 0.0 END AS cube_root_loan_amount
FROM loan_applications WHERE loan_status IN ('Y', 'N')),
cells AS (
  SELECT feature, level, loan_status, count(*) AS o FROM (
SELECT 'gender' AS feature, CAST(gender AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'married' AS feature, CAST(married AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'dependents' AS feature, CAST(dependents AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'education' AS feature, CAST(education AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'self_employed' AS feature, CAST(self_employed AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'property_area' AS feature, CAST(property_area AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'credit_history' AS feature, CAST(credit_history AS VARCHAR) AS level, loan_status FROM c
UNION ALL SELECT 'term_bucket' AS feature, CAST(CAST(CASE WHEN loan_amount_term < 150 THEN 0 WHEN loan_amount_term < 200 THEN 1 WHEN loan_amount_term < 350 THEN 2 WHEN loan_amount_term < 450 THEN 3 ELSE 4 END AS DOUBLE) AS VARCHAR) AS level, loan_status FROM c
  ) WHERE level IS NOT NULL GROUP BY feature, level, loan_status
),
lv AS (SELECT DISTINCT feature, level FROM cells),
oc AS (SELECT DISTINCT feature, loan_status FROM cells),
grid AS (
  SELECT lv.feature, lv.level, oc.loan_status, coalesce(c.o, 0) AS o
  FROM lv JOIN oc ON lv.feature = oc.feature
  LEFT JOIN cells c ON c.feature = lv.feature AND c.level = lv.level AND c.loan_status = oc.loan_status
),
m AS (
  SELECT *, sum(o) OVER (PARTITION BY feature, level) AS rt, sum(o) OVER (PARTITION BY feature, loan_status) AS ct,
         sum(o) OVER (PARTITION BY feature) AS tot FROM grid
),
t AS (
  SELECT feature, max(tot) AS n, sum((o - rt * ct / tot) * (o - rt * ct / tot) / (rt * ct / tot)) AS stat,
         (count(DISTINCT level) - 1) * (count(DISTINCT loan_status) - 1) AS dof
  FROM m GROUP BY feature
),
r AS (
  SELECT feature, CAST(n AS BIGINT) AS n, CASE WHEN dof > 0 THEN greatest(stat, 0.0) ELSE 0.0 END AS statistic,
         CAST(dof AS INTEGER) AS dof FROM t
),
p AS (
  SELECT feature, n, statistic, dof,
    CASE WHEN dof = 0 OR statistic <= 0 THEN 1.0
         WHEN statistic > 400 THEN 0.0
         ELSE greatest(0.0, 1.0 - (SELECT sum(exp(-statistic / 2 + (dof / 2.0 + j) * ln(statistic / 2) - lgamma(dof / 2.0 + j + 1)))
                                   FROM range(0, 501) g(j))) END AS p_value
  FROM r
)
SELECT sp.feature, CAST(coalesce(p.n, 0) AS BIGINT) AS n, coalesce(p.statistic, 0.0) AS statistic,
  CAST(coalesce(p.dof, 0) AS INTEGER) AS dof, coalesce(p.p_value, 1.0) AS p_value
FROM (SELECT 'gender' AS feature UNION ALL SELECT 'married' AS feature UNION ALL SELECT 'dependents' AS feature UNION ALL SELECT 'education' AS feature UNION ALL SELECT 'self_employed' AS feature UNION ALL SELECT 'property_area' AS feature UNION ALL SELECT 'credit_history' AS feature UNION ALL SELECT 'term_bucket' AS feature) sp LEFT JOIN p ON sp.feature = p.feature))
