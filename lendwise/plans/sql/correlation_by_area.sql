WITH f AS (SELECT property_area, coalesce(CAST(applicant_income AS DOUBLE), 4583.0) AS applicant_income, coalesce(CAST(coapplicant_income AS DOUBLE), 240.0) AS coapplicant_income, coalesce(CAST(loan_amount AS DOUBLE), 133.0) AS loan_amount, coalesce(CAST(loan_amount_term AS DOUBLE), 360.0) AS loan_amount_term FROM loan_applications)
SELECT property_area, 'applicant_income' AS col_a, 'coapplicant_income' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(coapplicant_income) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, coapplicant_income) / (stddev_samp(applicant_income) * stddev_samp(coapplicant_income)))) END AS r FROM f GROUP BY property_area
UNION ALL
SELECT property_area, 'applicant_income' AS col_a, 'loan_amount' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(loan_amount) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, loan_amount) / (stddev_samp(applicant_income) * stddev_samp(loan_amount)))) END AS r FROM f GROUP BY property_area
UNION ALL
SELECT property_area, 'applicant_income' AS col_a, 'loan_amount_term' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(applicant_income) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(applicant_income, loan_amount_term) / (stddev_samp(applicant_income) * stddev_samp(loan_amount_term)))) END AS r FROM f GROUP BY property_area
UNION ALL
SELECT property_area, 'coapplicant_income' AS col_a, 'loan_amount' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(coapplicant_income) > 0 AND stddev_samp(loan_amount) > 0 THEN greatest(-1.0, least(1.0, covar_samp(coapplicant_income, loan_amount) / (stddev_samp(coapplicant_income) * stddev_samp(loan_amount)))) END AS r FROM f GROUP BY property_area
UNION ALL
SELECT property_area, 'coapplicant_income' AS col_a, 'loan_amount_term' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(coapplicant_income) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(coapplicant_income, loan_amount_term) / (stddev_samp(coapplicant_income) * stddev_samp(loan_amount_term)))) END AS r FROM f GROUP BY property_area
UNION ALL
SELECT property_area, 'loan_amount' AS col_a, 'loan_amount_term' AS col_b, CAST(count(*) AS BIGINT) AS n, CASE WHEN stddev_samp(loan_amount) > 0 AND stddev_samp(loan_amount_term) > 0 THEN greatest(-1.0, least(1.0, covar_samp(loan_amount, loan_amount_term) / (stddev_samp(loan_amount) * stddev_samp(loan_amount_term)))) END AS r FROM f GROUP BY property_area
