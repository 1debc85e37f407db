SELECT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, loan_status, branch_id, submitted_at, received_at, remarks FROM loan_applications
