SELECT CAST(date_trunc('day', (submitted_at AT TIME ZONE 'UTC')) AS TIMESTAMP) AS window_start, property_area,
  CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS n_loans
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE ((epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0) <= 48
GROUP BY 1, 2
