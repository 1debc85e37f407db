SELECT l.loan_id, l.loan_status, l.decided_at, l.decision_source, d.n_decisions
FROM (SELECT loan_id, loan_status, decided_at, decision_source
FROM loan_outcomes
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY decided_at DESC) = 1) l
JOIN (SELECT loan_id, CAST(count(DISTINCT decided_at) AS BIGINT) AS n_decisions FROM loan_outcomes GROUP BY loan_id) d
  ON l.loan_id = d.loan_id
