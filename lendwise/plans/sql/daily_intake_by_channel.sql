SELECT CAST((u.submitted_at AT TIME ZONE 'UTC') AS DATE) AS day, b.channel,
  CAST(count(DISTINCT u.loan_id) AS BIGINT) AS n_loans, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT loan_id, branch_id, submitted_at FROM loan_applications
      UNION ALL SELECT loan_id, branch_id, submitted_at FROM score_requests) u
LEFT JOIN branches b ON u.branch_id = b.branch_id
GROUP BY 1, 2
