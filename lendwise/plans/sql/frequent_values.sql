SELECT 'applicant_income' AS column_name, applicant_income AS value, CAST(count(*) AS BIGINT) AS n
FROM loan_applications WHERE applicant_income IS NOT NULL GROUP BY applicant_income
HAVING count(*) > 0.5 * (SELECT count(*) FROM loan_applications)
UNION ALL
SELECT 'coapplicant_income' AS column_name, coapplicant_income AS value, CAST(count(*) AS BIGINT) AS n
FROM loan_applications WHERE coapplicant_income IS NOT NULL GROUP BY coapplicant_income
HAVING count(*) > 0.5 * (SELECT count(*) FROM loan_applications)
UNION ALL
SELECT 'loan_amount' AS column_name, loan_amount AS value, CAST(count(*) AS BIGINT) AS n
FROM loan_applications WHERE loan_amount IS NOT NULL GROUP BY loan_amount
HAVING count(*) > 0.5 * (SELECT count(*) FROM loan_applications)
UNION ALL
SELECT 'loan_amount_term' AS column_name, loan_amount_term AS value, CAST(count(*) AS BIGINT) AS n
FROM loan_applications WHERE loan_amount_term IS NOT NULL GROUP BY loan_amount_term
HAVING count(*) > 0.5 * (SELECT count(*) FROM loan_applications)
