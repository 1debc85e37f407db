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
lv AS (SELECT DISTINCT feature, level FROM cells)
SELECT lv.feature, lv.level, s.loan_status, CAST(coalesce(c.o, 0) AS BIGINT) AS n
FROM lv CROSS JOIN (VALUES ('Y'), ('N')) s(loan_status)
LEFT JOIN cells c ON c.feature = lv.feature AND c.level = lv.level AND c.loan_status = s.loan_status
