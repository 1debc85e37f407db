SELECT 'gender' AS column_name,
  (SELECT gender FROM loan_applications WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'married' AS column_name,
  (SELECT married FROM loan_applications WHERE married IS NOT NULL GROUP BY married ORDER BY count(*) DESC, married LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'dependents' AS column_name,
  (SELECT dependents FROM loan_applications WHERE dependents IS NOT NULL GROUP BY dependents ORDER BY count(*) DESC, dependents LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'education' AS column_name,
  (SELECT education FROM loan_applications WHERE education IS NOT NULL GROUP BY education ORDER BY count(*) DESC, education LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'self_employed' AS column_name,
  (SELECT self_employed FROM loan_applications WHERE self_employed IS NOT NULL GROUP BY self_employed ORDER BY count(*) DESC, self_employed LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'property_area' AS column_name,
  (SELECT property_area FROM loan_applications WHERE property_area IS NOT NULL GROUP BY property_area ORDER BY count(*) DESC, property_area LIMIT 1) AS fill_text,
  CAST(NULL AS DOUBLE) AS fill_number
UNION ALL
SELECT 'credit_history' AS column_name, CAST(NULL AS VARCHAR) AS fill_text,
  (SELECT CAST(credit_history AS DOUBLE) FROM loan_applications WHERE credit_history IS NOT NULL GROUP BY credit_history ORDER BY count(*) DESC, credit_history LIMIT 1) AS fill_number
UNION ALL
SELECT 'applicant_income' AS column_name, CAST(NULL AS VARCHAR) AS fill_text,
  (SELECT CAST(quantile_cont(applicant_income, 0.5) AS DOUBLE) FROM loan_applications) AS fill_number
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(NULL AS VARCHAR) AS fill_text,
  (SELECT CAST(quantile_cont(coapplicant_income, 0.5) AS DOUBLE) FROM loan_applications) AS fill_number
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(NULL AS VARCHAR) AS fill_text,
  (SELECT CAST(quantile_cont(loan_amount, 0.5) AS DOUBLE) FROM loan_applications) AS fill_number
UNION ALL
SELECT 'loan_amount_term' AS column_name, CAST(NULL AS VARCHAR) AS fill_text,
  (SELECT CAST(quantile_cont(loan_amount_term, 0.5) AS DOUBLE) FROM loan_applications) AS fill_number
