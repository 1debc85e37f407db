WITH l AS (SELECT loan_id, loan_status, decided_at, decision_source
FROM loan_outcomes
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY decided_at DESC) = 1),
s AS (SELECT loan_id, min(submitted_at) AS submitted_at FROM score_requests GROUP BY loan_id),
j AS (SELECT l.decision_source, ((epoch_us(l.decided_at) - epoch_us(s.submitted_at)) / 3600000000.0) AS lag_hours FROM l JOIN s ON l.loan_id = s.loan_id)
SELECT decision_source, CAST(count(*) AS BIGINT) AS n, avg(lag_hours) AS mean_lag_hours,
  CAST(quantile_cont(lag_hours, 0.5) AS DOUBLE) AS median_lag_hours, max(lag_hours) AS max_lag_hours
FROM j GROUP BY decision_source
