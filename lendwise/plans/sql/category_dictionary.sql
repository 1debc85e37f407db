WITH c AS (SELECT loan_id, received_at, loan_status, coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married, coalesce(dependents, '2') AS dependents, coalesce(education, 'Graduate') AS education, coalesce(CAST(credit_history AS DOUBLE), 1.0) AS credit_history, coalesce(self_employed, 'No') AS self_employed, coalesce(property_area, 'Semiurban') AS property_area, coalesce(loan_amount_term, 360) AS loan_amount_term, CASE WHEN coalesce(CAST(applicant_income AS DOUBLE), 3812.5) > 0 THEN pow(coalesce(CAST(applicant_income AS DOUBLE), 3812.5), 0.3333) ELSE 0.0 END AS cube_root_applicant_income, CASE WHEN coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5) > 0 THEN pow(coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5), 0.3333) ELSE 0.0 END AS cube_root_coapplicant_income, CASE WHEN coalesce(CAST(loan_amount AS DOUBLE), 126.0) > 0 THEN pow(coalesce(CAST(loan_amount AS DOUBLE), 126.0), 0.3333) ELSE 0.0 END AS cube_root_loan_amount
FROM loan_applications
WHERE loan_status IN ('Y', 'N')),
l AS (SELECT 'gender' AS feature, gender AS level FROM c UNION ALL SELECT 'married' AS feature, married AS level FROM c UNION ALL SELECT 'dependents' AS feature, dependents AS level FROM c UNION ALL SELECT 'education' AS feature, education AS level FROM c UNION ALL SELECT 'self_employed' AS feature, self_employed AS level FROM c UNION ALL SELECT 'property_area' AS feature, property_area AS level FROM c),
n AS (SELECT feature, level, CAST(count(*) AS BIGINT) AS n FROM l WHERE level IS NOT NULL GROUP BY feature, level)
SELECT feature, level, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) - 1 AS INTEGER) AS idx FROM n
