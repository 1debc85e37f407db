SELECT loan_id AS Loan_ID, loan_status AS Loan_Status FROM (SELECT loan_id, loan_status, decided_at, decision_source
FROM loan_outcomes
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY decided_at DESC) = 1)
