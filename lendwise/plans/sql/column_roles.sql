SELECT 'loan_id' AS column_name, 'string' AS data_type, CAST(count(DISTINCT loan_id) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT loan_id) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, CAST(count(DISTINCT gender) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT gender) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'married' AS column_name, 'string' AS data_type, CAST(count(DISTINCT married) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT married) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'dependents' AS column_name, 'string' AS data_type, CAST(count(DISTINCT dependents) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT dependents) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'education' AS column_name, 'string' AS data_type, CAST(count(DISTINCT education) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT education) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'self_employed' AS column_name, 'string' AS data_type, CAST(count(DISTINCT self_employed) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT self_employed) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'applicant_income' AS column_name, 'int' AS data_type, CAST(count(DISTINCT applicant_income) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT applicant_income) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'coapplicant_income' AS column_name, 'int' AS data_type, CAST(count(DISTINCT coapplicant_income) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT coapplicant_income) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'loan_amount' AS column_name, 'int' AS data_type, CAST(count(DISTINCT loan_amount) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT loan_amount) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'loan_amount_term' AS column_name, 'int' AS data_type, CAST(count(DISTINCT loan_amount_term) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT loan_amount_term) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'credit_history' AS column_name, 'int' AS data_type, CAST(count(DISTINCT credit_history) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT credit_history) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'property_area' AS column_name, 'string' AS data_type, CAST(count(DISTINCT property_area) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT property_area) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'loan_status' AS column_name, 'string' AS data_type, CAST(count(DISTINCT loan_status) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT loan_status) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
UNION ALL
SELECT 'branch_id' AS column_name, 'bigint' AS data_type, CAST(count(DISTINCT branch_id) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT branch_id) <= 10 THEN 'categorical' ELSE 'continuous' END AS role FROM loan_applications
UNION ALL
SELECT 'submitted_at' AS column_name, 'timestamp' AS data_type, CAST(count(DISTINCT submitted_at) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT submitted_at) <= 10 THEN 'categorical' ELSE 'temporal' END AS role FROM loan_applications
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp' AS data_type, CAST(count(DISTINCT received_at) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT received_at) <= 10 THEN 'categorical' ELSE 'temporal' END AS role FROM loan_applications
UNION ALL
SELECT 'remarks' AS column_name, 'string' AS data_type, CAST(count(DISTINCT remarks) AS BIGINT) AS n_distinct, CASE WHEN count(DISTINCT remarks) <= 10 THEN 'categorical' ELSE 'text' END AS role FROM loan_applications
