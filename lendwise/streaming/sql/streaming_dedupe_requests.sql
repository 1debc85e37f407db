SELECT DISTINCT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, branch_id, submitted_at, received_at FROM score_requests
