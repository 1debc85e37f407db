SELECT feature, p_value, p_value < 0.05 AS keep FROM (
WITH cells AS (
  SELECT feature, level, loan_status, count(*) AS o FROM (
SELECT 'credit_history' AS feature, CAST(credit_history AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(credit_history AS VARCHAR) IN ('0', '1')
UNION ALL
SELECT 'dependents' AS feature, CAST(dependents AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(dependents AS VARCHAR) IN ('0', '1', '2', '3+')
UNION ALL
SELECT 'education' AS feature, CAST(education AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(education AS VARCHAR) IN ('Graduate', 'Not Graduate')
UNION ALL
SELECT 'gender' AS feature, CAST(gender AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(gender AS VARCHAR) IN ('Female', 'Male')
UNION ALL
SELECT 'married' AS feature, CAST(married AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(married AS VARCHAR) IN ('No', 'Yes')
UNION ALL
SELECT 'property_area' AS feature, CAST(property_area AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(property_area AS VARCHAR) IN ('Rural', 'Semiurban', 'Urban')
UNION ALL
SELECT 'self_employed' AS feature, CAST(self_employed AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND CAST(self_employed AS VARCHAR) IN ('No', 'Yes')
  ) GROUP BY feature, level, loan_status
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
FROM (SELECT 'credit_history' AS feature UNION ALL SELECT 'dependents' AS feature UNION ALL SELECT 'education' AS feature UNION ALL SELECT 'gender' AS feature UNION ALL SELECT 'married' AS feature UNION ALL SELECT 'property_area' AS feature UNION ALL SELECT 'self_employed' AS feature) sp LEFT JOIN p ON sp.feature = p.feature
)
