SELECT loan_id, CAST(count(*) AS BIGINT) AS n_rows, min(decided_at) AS first_decided_at
FROM loan_outcomes
WHERE loan_id NOT IN (SELECT loan_id FROM score_requests)
GROUP BY loan_id
