SELECT loan_id, CAST(count(*) AS BIGINT) AS n_versions, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at,
  count(DISTINCT loan_status) + CASE WHEN count(*) > count(loan_status) THEN 1 ELSE 0 END > 1 AS status_changed,
  count(DISTINCT loan_amount) + CASE WHEN count(*) > count(loan_amount) THEN 1 ELSE 0 END > 1 AS amount_changed
FROM (SELECT DISTINCT * FROM loan_applications)
GROUP BY loan_id HAVING count(*) >= 2
