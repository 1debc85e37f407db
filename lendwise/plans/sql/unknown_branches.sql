SELECT 'loan_applications' AS table_name, branch_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans
FROM loan_applications WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
GROUP BY branch_id
UNION ALL
SELECT 'score_requests' AS table_name, branch_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans
FROM score_requests WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
GROUP BY branch_id
