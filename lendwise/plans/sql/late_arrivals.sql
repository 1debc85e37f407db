SELECT table_name, month, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE delay > 24) AS DOUBLE) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM (SELECT 'loan_applications' AS table_name, CAST(date_trunc('month', (submitted_at AT TIME ZONE 'UTC')) AS DATE) AS month, ((epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0) AS delay FROM loan_applications UNION ALL SELECT 'score_requests' AS table_name, CAST(date_trunc('month', (submitted_at AT TIME ZONE 'UTC')) AS DATE) AS month, ((epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0) AS delay FROM score_requests)
GROUP BY table_name, month
