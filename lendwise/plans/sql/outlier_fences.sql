SELECT 'applicant_income' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
  (SELECT CAST(count(*) AS BIGINT) FROM loan_applications WHERE applicant_income < q1 - 1.5 * (q3 - q1) OR applicant_income > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT CAST(quantile_cont(applicant_income, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(applicant_income, 0.75) AS DOUBLE) AS q3 FROM loan_applications)
UNION ALL
SELECT 'coapplicant_income' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
  (SELECT CAST(count(*) AS BIGINT) FROM loan_applications WHERE coapplicant_income < q1 - 1.5 * (q3 - q1) OR coapplicant_income > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT CAST(quantile_cont(coapplicant_income, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(coapplicant_income, 0.75) AS DOUBLE) AS q3 FROM loan_applications)
UNION ALL
SELECT 'loan_amount' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
  (SELECT CAST(count(*) AS BIGINT) FROM loan_applications WHERE loan_amount < q1 - 1.5 * (q3 - q1) OR loan_amount > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT CAST(quantile_cont(loan_amount, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(loan_amount, 0.75) AS DOUBLE) AS q3 FROM loan_applications)
