SELECT r.loan_id, r.first_received_at, r.first_received_at + INTERVAL 720 HOUR AS deadline, d.decided_at
FROM (SELECT loan_id, min(received_at) AS first_received_at FROM score_requests GROUP BY loan_id) r
LEFT JOIN (SELECT loan_id, min(decided_at) AS decided_at FROM loan_outcomes GROUP BY loan_id) d ON d.loan_id = r.loan_id
WHERE r.first_received_at + INTERVAL 720 HOUR <= (SELECT max(decided_at) FROM loan_outcomes)
  AND (d.decided_at IS NULL OR d.decided_at > r.first_received_at + INTERVAL 720 HOUR)
