SELECT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, loan_status, received_at
FROM loan_applications
ORDER BY received_at, loan_id
LIMIT 20
