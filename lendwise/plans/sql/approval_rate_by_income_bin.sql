WITH l AS (
SELECT 'applicant_income' AS column_name, CAST(applicant_income AS DOUBLE) AS x, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND applicant_income IS NOT NULL
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(coapplicant_income AS DOUBLE) AS x, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND coapplicant_income IS NOT NULL
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(loan_amount AS DOUBLE) AS x, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND loan_amount IS NOT NULL
UNION ALL
SELECT 'loan_amount_term' AS column_name, CAST(loan_amount_term AS DOUBLE) AS x, loan_status FROM loan_applications WHERE loan_status IN ('Y', 'N') AND loan_amount_term IS NOT NULL
), b AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM l GROUP BY column_name),
binned AS (
  SELECT l.column_name, l.loan_status, b.lo, b.hi,
    CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor(10.0 * (l.x - b.lo) / (b.hi - b.lo)) AS INTEGER) + 1, 10) END AS bin
  FROM l JOIN b ON l.column_name = b.column_name
)
SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 10.0 AS bin_low, lo + bin * (hi - lo) / 10.0 AS bin_high,
  CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE loan_status = 'Y') AS BIGINT) AS n_approved,
  CAST(count(*) FILTER (WHERE loan_status = 'Y') AS DOUBLE) / count(*) AS approval_rate
FROM binned GROUP BY column_name, bin, lo, hi
