WITH f AS (SELECT coalesce(CAST(applicant_income AS DOUBLE), 4583.0) AS applicant_income, coalesce(CAST(coapplicant_income AS DOUBLE), 240.0) AS coapplicant_income, coalesce(CAST(loan_amount AS DOUBLE), 133.0) AS loan_amount, coalesce(CAST(loan_amount_term AS DOUBLE), 360.0) AS loan_amount_term FROM loan_applications)
SELECT 'applicant_income' AS col_a, 'applicant_income' AS col_b, CASE WHEN stddev_samp(applicant_income) > 0 THEN 1.0 END AS r FROM f
UNION ALL
SELECT 'applicant_income' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(coapplicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, coapplicant_income) / (stddev_samp(applicant_income) * stddev_samp(coapplicant_income)))) END AS r FROM f
UNION ALL
SELECT 'applicant_income' AS col_a, 'loan_amount' AS col_b, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(loan_amount) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, loan_amount) / (stddev_samp(applicant_income) * stddev_samp(loan_amount)))) END AS r FROM f
UNION ALL
SELECT 'applicant_income' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, loan_amount_term) / (stddev_samp(applicant_income) * stddev_samp(loan_amount_term)))) END AS r FROM f
UNION ALL
SELECT 'coapplicant_income' AS col_a, 'applicant_income' AS col_b, CASE WHEN stddev_samp(coapplicant_income) > 0 AND stddev_samp(applicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(coapplicant_income, applicant_income) / (stddev_samp(coapplicant_income) * stddev_samp(applicant_income)))) END AS r FROM f
UNION ALL
SELECT 'coapplicant_income' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN stddev_samp(coapplicant_income) > 0 THEN 1.0 END AS r FROM f
UNION ALL
SELECT 'coapplicant_income' AS col_a, 'loan_amount' AS col_b, CASE WHEN stddev_samp(coapplicant_income) > 0 AND stddev_samp(loan_amount) > 0 THEN greatest(-1.0, least(1.0, covar_samp(coapplicant_income, loan_amount) / (stddev_samp(coapplicant_income) * stddev_samp(loan_amount)))) END AS r FROM f
UNION ALL
SELECT 'coapplicant_income' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN stddev_samp(coapplicant_income) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(coapplicant_income, loan_amount_term) / (stddev_samp(coapplicant_income) * stddev_samp(loan_amount_term)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount' AS col_a, 'applicant_income' AS col_b, CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(applicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount, applicant_income) / (stddev_samp(loan_amount) * stddev_samp(applicant_income)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(coapplicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount, coapplicant_income) / (stddev_samp(loan_amount) * stddev_samp(coapplicant_income)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount' AS col_a, 'loan_amount' AS col_b, CASE WHEN stddev_samp(loan_amount) > 0 THEN 1.0 END AS r FROM f
UNION ALL
SELECT 'loan_amount' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount, loan_amount_term) / (stddev_samp(loan_amount) * stddev_samp(loan_amount_term)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount_term' AS col_a, 'applicant_income' AS col_b, CASE WHEN stddev_samp(loan_amount_term) > 0 AND stddev_samp(applicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount_term, applicant_income) / (stddev_samp(loan_amount_term) * stddev_samp(applicant_income)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount_term' AS col_a, 'coapplicant_income' AS col_b, CASE WHEN stddev_samp(loan_amount_term) > 0 AND stddev_samp(coapplicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount_term, coapplicant_income) / (stddev_samp(loan_amount_term) * stddev_samp(coapplicant_income)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount_term' AS col_a, 'loan_amount' AS col_b, CASE WHEN stddev_samp(loan_amount_term) > 0 AND stddev_samp(loan_amount) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount_term, loan_amount) / (stddev_samp(loan_amount_term) * stddev_samp(loan_amount)))) END AS r FROM f
UNION ALL
SELECT 'loan_amount_term' AS col_a, 'loan_amount_term' AS col_b, CASE WHEN stddev_samp(loan_amount_term) > 0 THEN 1.0 END AS r FROM f
