SELECT loan_id, received_at, n_missing_fields
FROM (SELECT loan_id, received_at, CAST(gender IS NULL AS INTEGER) + CAST(married IS NULL AS INTEGER) + CAST(dependents IS NULL AS INTEGER) + CAST(education IS NULL AS INTEGER) + CAST(self_employed IS NULL AS INTEGER) + CAST(applicant_income IS NULL AS INTEGER) + CAST(coapplicant_income IS NULL AS INTEGER) + CAST(loan_amount IS NULL AS INTEGER) + CAST(loan_amount_term IS NULL AS INTEGER) + CAST(credit_history IS NULL AS INTEGER) + CAST(property_area IS NULL AS INTEGER) AS n_missing_fields FROM loan_applications)
WHERE n_missing_fields > 0
