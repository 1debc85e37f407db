WITH u AS (
SELECT 'p' AS side, 'gender' AS feature, CAST(gender AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'married' AS feature, CAST(married AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'dependents' AS feature, CAST(dependents AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'education' AS feature, CAST(education AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'self_employed' AS feature, CAST(self_employed AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'property_area' AS feature, CAST(property_area AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'credit_history' AS feature, CAST(credit_history AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'p' AS side, 'loan_amount_term' AS feature, CAST(loan_amount_term AS VARCHAR) AS level FROM loan_applications
UNION ALL
SELECT 'q' AS side, 'gender' AS feature, CAST(gender AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'married' AS feature, CAST(married AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'dependents' AS feature, CAST(dependents AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'education' AS feature, CAST(education AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'self_employed' AS feature, CAST(self_employed AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'property_area' AS feature, CAST(property_area AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'credit_history' AS feature, CAST(credit_history AS VARCHAR) AS level FROM score_requests
UNION ALL
SELECT 'q' AS side, 'loan_amount_term' AS feature, CAST(loan_amount_term AS VARCHAR) AS level FROM score_requests
), c AS (SELECT feature, level, count(*) FILTER (WHERE side = 'p') AS cp, count(*) FILTER (WHERE side = 'q') AS cq FROM u GROUP BY feature, level),
s AS (SELECT *, count(*) OVER (PARTITION BY feature) AS L, sum(cp) OVER (PARTITION BY feature) AS np, sum(cq) OVER (PARTITION BY feature) AS nq FROM c),
sh AS (SELECT feature, L, (cp + 0.5) / (np + 0.5 * L) AS p, (cq + 0.5) / (nq + 0.5 * L) AS q FROM s)
SELECT feature, CAST(max(L) AS INTEGER) AS n_levels, sum((q - p) * ln(q / p)) AS psi FROM sh GROUP BY feature
