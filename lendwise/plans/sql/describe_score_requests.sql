SELECT 'loan_id' AS column_name, CAST(count(loan_id) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(loan_id) AS VARCHAR) AS min_text, CAST(max(loan_id) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'gender' AS column_name, CAST(count(gender) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(gender) AS VARCHAR) AS min_text, CAST(max(gender) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'married' AS column_name, CAST(count(married) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(married) AS VARCHAR) AS min_text, CAST(max(married) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'dependents' AS column_name, CAST(count(dependents) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(dependents) AS VARCHAR) AS min_text, CAST(max(dependents) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'education' AS column_name, CAST(count(education) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(education) AS VARCHAR) AS min_text, CAST(max(education) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'self_employed' AS column_name, CAST(count(self_employed) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(self_employed) AS VARCHAR) AS min_text, CAST(max(self_employed) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'applicant_income' AS column_name, CAST(count(applicant_income) AS BIGINT) AS n_values, avg(CAST(applicant_income AS DOUBLE)) AS mean, stddev_samp(CAST(applicant_income AS DOUBLE)) AS stddev, CAST(min(applicant_income) AS VARCHAR) AS min_text, CAST(max(applicant_income) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(count(coapplicant_income) AS BIGINT) AS n_values, avg(CAST(coapplicant_income AS DOUBLE)) AS mean, stddev_samp(CAST(coapplicant_income AS DOUBLE)) AS stddev, CAST(min(coapplicant_income) AS VARCHAR) AS min_text, CAST(max(coapplicant_income) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(count(loan_amount) AS BIGINT) AS n_values, avg(CAST(loan_amount AS DOUBLE)) AS mean, stddev_samp(CAST(loan_amount AS DOUBLE)) AS stddev, CAST(min(loan_amount) AS VARCHAR) AS min_text, CAST(max(loan_amount) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'loan_amount_term' AS column_name, CAST(count(loan_amount_term) AS BIGINT) AS n_values, avg(CAST(loan_amount_term AS DOUBLE)) AS mean, stddev_samp(CAST(loan_amount_term AS DOUBLE)) AS stddev, CAST(min(loan_amount_term) AS VARCHAR) AS min_text, CAST(max(loan_amount_term) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'credit_history' AS column_name, CAST(count(credit_history) AS BIGINT) AS n_values, avg(CAST(credit_history AS DOUBLE)) AS mean, stddev_samp(CAST(credit_history AS DOUBLE)) AS stddev, CAST(min(credit_history) AS VARCHAR) AS min_text, CAST(max(credit_history) AS VARCHAR) AS max_text FROM score_requests
UNION ALL
SELECT 'property_area' AS column_name, CAST(count(property_area) AS BIGINT) AS n_values, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(property_area) AS VARCHAR) AS min_text, CAST(max(property_area) AS VARCHAR) AS max_text FROM score_requests
