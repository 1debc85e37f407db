WITH u AS (
  SELECT 'loan_applications' AS table_name, CAST(date_trunc('month', (submitted_at AT TIME ZONE 'UTC')) AS DATE) AS month, CAST(gender IS NULL AS INTEGER) AS gender, CAST(married IS NULL AS INTEGER) AS married, CAST(dependents IS NULL AS INTEGER) AS dependents, CAST(education IS NULL AS INTEGER) AS education, CAST(self_employed IS NULL AS INTEGER) AS self_employed, CAST(applicant_income IS NULL AS INTEGER) AS applicant_income, CAST(coapplicant_income IS NULL AS INTEGER) AS coapplicant_income, CAST(loan_amount IS NULL AS INTEGER) AS loan_amount, CAST(loan_amount_term IS NULL AS INTEGER) AS loan_amount_term, CAST(credit_history IS NULL AS INTEGER) AS credit_history, CAST(property_area IS NULL AS INTEGER) AS property_area, CAST(branch_id IS NULL AS INTEGER) AS branch_id FROM loan_applications
  UNION ALL
  SELECT 'score_requests' AS table_name, CAST(date_trunc('month', (submitted_at AT TIME ZONE 'UTC')) AS DATE) AS month, CAST(gender IS NULL AS INTEGER) AS gender, CAST(married IS NULL AS INTEGER) AS married, CAST(dependents IS NULL AS INTEGER) AS dependents, CAST(education IS NULL AS INTEGER) AS education, CAST(self_employed IS NULL AS INTEGER) AS self_employed, CAST(applicant_income IS NULL AS INTEGER) AS applicant_income, CAST(coapplicant_income IS NULL AS INTEGER) AS coapplicant_income, CAST(loan_amount IS NULL AS INTEGER) AS loan_amount, CAST(loan_amount_term IS NULL AS INTEGER) AS loan_amount_term, CAST(credit_history IS NULL AS INTEGER) AS credit_history, CAST(property_area IS NULL AS INTEGER) AS property_area, CAST(branch_id IS NULL AS INTEGER) AS branch_id FROM score_requests
), agg AS (
  SELECT table_name, month, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(gender) AS BIGINT) AS gender, CAST(sum(married) AS BIGINT) AS married, CAST(sum(dependents) AS BIGINT) AS dependents, CAST(sum(education) AS BIGINT) AS education, CAST(sum(self_employed) AS BIGINT) AS self_employed, CAST(sum(applicant_income) AS BIGINT) AS applicant_income, CAST(sum(coapplicant_income) AS BIGINT) AS coapplicant_income, CAST(sum(loan_amount) AS BIGINT) AS loan_amount, CAST(sum(loan_amount_term) AS BIGINT) AS loan_amount_term, CAST(sum(credit_history) AS BIGINT) AS credit_history, CAST(sum(property_area) AS BIGINT) AS property_area, CAST(sum(branch_id) AS BIGINT) AS branch_id
  FROM u GROUP BY table_name, month
), long AS (
  UNPIVOT agg ON gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, branch_id INTO NAME column_name VALUE n_missing
)
SELECT table_name, month, column_name, n_rows, CAST(n_missing AS BIGINT) AS n_missing,
       CAST(n_missing AS DOUBLE) / n_rows AS missing_rate
FROM long
