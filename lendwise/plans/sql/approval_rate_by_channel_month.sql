SELECT CAST(date_trunc('month', a.submitted_at AT TIME ZONE 'UTC') AS DATE) AS month, b.channel,
  CAST(count(*) FILTER (WHERE a.loan_status IN ('Y', 'N')) AS BIGINT) AS n_labelled,
  CAST(count(*) FILTER (WHERE a.loan_status = 'Y') AS BIGINT) AS n_approved,
  CASE WHEN count(*) FILTER (WHERE a.loan_status IN ('Y', 'N')) > 0
       THEN CAST(count(*) FILTER (WHERE a.loan_status = 'Y') AS DOUBLE) / count(*) FILTER (WHERE a.loan_status IN ('Y', 'N')) END AS approval_rate
FROM loan_applications a LEFT JOIN branches b ON a.branch_id = b.branch_id
GROUP BY 1, 2
