WITH l AS (
SELECT 'gender' AS feature, CAST(gender AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'married' AS feature, CAST(married AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'dependents' AS feature, CAST(dependents AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'education' AS feature, CAST(education AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'self_employed' AS feature, CAST(self_employed AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'property_area' AS feature, CAST(property_area AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
UNION ALL
SELECT 'credit_history' AS feature, CAST(credit_history AS VARCHAR) AS level, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N')
), c AS (SELECT feature, level, loan_status, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY feature, level, loan_status)
SELECT feature, level, loan_status, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY feature, level) AS share FROM c
