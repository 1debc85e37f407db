SELECT a.branch_id, b.branch_name, b.channel, a.n_rows, a.n_labelled, a.n_approved,
  CASE WHEN a.n_labelled > 0 THEN CAST(a.n_approved AS DOUBLE) / a.n_labelled END AS approval_rate
FROM (SELECT branch_id, CAST(count(*) AS BIGINT) AS n_rows,
        CAST(count(*) FILTER (WHERE loan_status IN ('Y', 'N')) AS BIGINT) AS n_labelled,
        CAST(count(*) FILTER (WHERE loan_status = 'Y') AS BIGINT) AS n_approved
      FROM loan_applications GROUP BY branch_id) a
LEFT JOIN branches b ON a.branch_id = b.branch_id
