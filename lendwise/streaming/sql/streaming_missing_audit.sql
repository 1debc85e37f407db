SELECT 'loan_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'married' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE married IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'dependents' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE dependents IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'education' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE education IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'self_employed' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE self_employed IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'applicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE applicant_income IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE coapplicant_income IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_amount IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'loan_amount_term' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_amount_term IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'credit_history' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE credit_history IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'property_area' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE property_area IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'loan_status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loan_status IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'branch_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'submitted_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS n_missing FROM loan_applications
UNION ALL
SELECT 'remarks' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS n_missing FROM loan_applications
