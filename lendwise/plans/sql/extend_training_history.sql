WITH decision AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY decided_at DESC NULLS LAST) AS n FROM loan_outcomes),
known AS (
  SELECT r.*, d.loan_status, row_number() OVER (PARTITION BY r.loan_id ORDER BY r.received_at DESC) AS k
  FROM score_requests r JOIN decision d ON d.loan_id = r.loan_id AND d.n = 1 AND r.received_at <= d.decided_at)
SELECT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount,
  loan_amount_term, credit_history, property_area, loan_status, branch_id, submitted_at, received_at,
  CAST(NULL AS VARCHAR) AS remarks
FROM known WHERE k = 1
