SELECT 'loan_applications' AS table_name, CAST((SELECT count(*) FROM loan_applications) AS BIGINT) AS n_rows,
  CAST(count(*) AS BIGINT) AS n_distinct_rows,
  CAST((SELECT count(*) FROM loan_applications) - count(*) AS BIGINT) AS n_repeated,
  CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans,
  CAST((SELECT count(*) FROM (SELECT loan_id FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY loan_id HAVING count(*) > 1)) AS BIGINT) AS n_multi_version_loans
FROM (SELECT DISTINCT * FROM loan_applications)
UNION ALL
SELECT 'score_requests' AS table_name, CAST((SELECT count(*) FROM score_requests) AS BIGINT) AS n_rows,
  CAST(count(*) AS BIGINT) AS n_distinct_rows,
  CAST((SELECT count(*) FROM score_requests) - count(*) AS BIGINT) AS n_repeated,
  CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans,
  CAST((SELECT count(*) FROM (SELECT loan_id FROM (SELECT DISTINCT * FROM score_requests) GROUP BY loan_id HAVING count(*) > 1)) AS BIGINT) AS n_multi_version_loans
FROM (SELECT DISTINCT * FROM score_requests)
UNION ALL
SELECT 'loan_outcomes' AS table_name, CAST((SELECT count(*) FROM loan_outcomes) AS BIGINT) AS n_rows,
  CAST(count(*) AS BIGINT) AS n_distinct_rows,
  CAST((SELECT count(*) FROM loan_outcomes) - count(*) AS BIGINT) AS n_repeated,
  CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans,
  CAST((SELECT count(*) FROM (SELECT loan_id FROM (SELECT DISTINCT * FROM loan_outcomes) GROUP BY loan_id HAVING count(*) > 1)) AS BIGINT) AS n_multi_version_loans
FROM (SELECT DISTINCT * FROM loan_outcomes)
