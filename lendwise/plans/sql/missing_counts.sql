SELECT 'raw' AS stage, 'loan_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'married' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE married IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'dependents' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE dependents IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'education' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE education IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'self_employed' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE self_employed IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'applicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE applicant_income IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'coapplicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coapplicant_income IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'loan_amount' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_amount IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'loan_amount_term' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_amount_term IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'credit_history' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE credit_history IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'property_area' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE property_area IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'loan_status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_status IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'branch_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'submitted_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'raw' AS stage, 'remarks' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'loan_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(gender, 'Male') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'married' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(married, 'Yes') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'dependents' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(dependents, '2') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'education' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(education, 'Graduate') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'self_employed' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(self_employed, 'No') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'applicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(CAST(applicant_income AS DOUBLE), 3812.5) IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'coapplicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5) IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'loan_amount' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(CAST(loan_amount AS DOUBLE), 126.0) IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'loan_amount_term' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(loan_amount_term, 360) IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'credit_history' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(CAST(credit_history AS DOUBLE), 1.0) IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'property_area' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coalesce(property_area, 'Semiurban') IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'loan_status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_status IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'branch_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'submitted_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'filled' AS stage, 'remarks' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS n_missing FROM loan_applications
