WITH l AS (
SELECT 'applicant_income' AS column_name, CAST(applicant_income AS DOUBLE) AS score, CAST(loan_status = 'Y' AS INTEGER) AS pos FROM loan_applications WHERE loan_status IN ('Y', 'N') AND applicant_income IS NOT NULL
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(coapplicant_income AS DOUBLE) AS score, CAST(loan_status = 'Y' AS INTEGER) AS pos FROM loan_applications WHERE loan_status IN ('Y', 'N') AND coapplicant_income IS NOT NULL
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(loan_amount AS DOUBLE) AS score, CAST(loan_status = 'Y' AS INTEGER) AS pos FROM loan_applications WHERE loan_status IN ('Y', 'N') AND loan_amount IS NOT NULL
UNION ALL
SELECT 'credit_history' AS column_name, CAST(credit_history AS DOUBLE) AS score, CAST(loan_status = 'Y' AS INTEGER) AS pos FROM loan_applications WHERE loan_status IN ('Y', 'N') AND credit_history IS NOT NULL
), g AS (SELECT column_name, score, sum(pos) AS p, sum(1 - pos) AS n FROM l GROUP BY column_name, score),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY column_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_below FROM g)
SELECT column_name, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (n_below + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM c GROUP BY column_name
