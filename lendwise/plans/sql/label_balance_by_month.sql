SELECT CAST(date_trunc('month', (submitted_at AT TIME ZONE 'UTC')) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE loan_status = 'Y') AS BIGINT) AS n_y, CAST(count(*) FILTER (WHERE loan_status = 'N') AS BIGINT) AS n_n,
  CAST(count(*) - count(*) FILTER (WHERE loan_status IN ('Y', 'N')) AS BIGINT) AS n_other,
  CASE WHEN count(*) FILTER (WHERE loan_status IN ('Y', 'N')) > 0
       THEN CAST(count(*) FILTER (WHERE loan_status = 'Y') AS DOUBLE) / count(*) FILTER (WHERE loan_status IN ('Y', 'N')) END AS approval_rate
FROM loan_applications GROUP BY 1
