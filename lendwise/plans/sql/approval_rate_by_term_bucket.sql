SELECT CAST(CASE WHEN loan_amount_term IS NULL THEN NULL ELSE CASE WHEN loan_amount_term < 150 THEN 0 WHEN loan_amount_term < 200 THEN 1 WHEN loan_amount_term < 350 THEN 2 WHEN loan_amount_term < 450 THEN 3 ELSE 4 END END AS INTEGER) AS term_bucket,
  CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE loan_status = 'Y') AS BIGINT) AS n_approved,
  CAST(count(*) FILTER (WHERE loan_status = 'Y') AS DOUBLE) / count(*) AS approval_rate
FROM loan_applications WHERE loan_status IN ('Y', 'N') GROUP BY 1
