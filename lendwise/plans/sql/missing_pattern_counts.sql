SELECT pattern, CAST(count(*) AS BIGINT) AS n
FROM (SELECT concat_ws(',', CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN married IS NULL THEN 'married' END, CASE WHEN dependents IS NULL THEN 'dependents' END, CASE WHEN education IS NULL THEN 'education' END, CASE WHEN self_employed IS NULL THEN 'self_employed' END, CASE WHEN applicant_income IS NULL THEN 'applicant_income' END, CASE WHEN coapplicant_income IS NULL THEN 'coapplicant_income' END, CASE WHEN loan_amount IS NULL THEN 'loan_amount' END, CASE WHEN loan_amount_term IS NULL THEN 'loan_amount_term' END, CASE WHEN credit_history IS NULL THEN 'credit_history' END, CASE WHEN property_area IS NULL THEN 'property_area' END, CASE WHEN loan_status IS NULL THEN 'loan_status' END) AS pattern FROM loan_applications)
GROUP BY pattern
