WITH v AS (SELECT DISTINCT loan_id, received_at, loan_status FROM loan_applications),
l AS (
  SELECT loan_id, count(*) AS versions, arg_min_null(loan_status, received_at) AS first_status,
         arg_max_null(loan_status, received_at) AS final_status
  FROM v GROUP BY loan_id HAVING count(*) >= 2
)
SELECT CAST(count(*) AS BIGINT) AS n_loans,
  CAST(count(*) FILTER (WHERE first_status = 'Y') AS DOUBLE) / nullif(count(*) FILTER (WHERE first_status IN ('Y', 'N')), 0) AS first_approval_rate,
  CAST(count(*) FILTER (WHERE final_status = 'Y') AS DOUBLE) / nullif(count(*) FILTER (WHERE final_status IN ('Y', 'N')), 0) AS final_approval_rate,
  CAST(count(*) FILTER (WHERE first_status = 'N' AND final_status = 'Y') AS BIGINT) AS n_now_approved,
  CAST(count(*) FILTER (WHERE first_status = 'Y' AND final_status = 'N') AS BIGINT) AS n_now_rejected
FROM l
