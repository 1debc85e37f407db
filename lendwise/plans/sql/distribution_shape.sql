SELECT 'applicant_income' AS column_name, CAST(count(x) AS BIGINT) AS n,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 1.5) END AS skewness,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(applicant_income AS DOUBLE) AS x, avg(CAST(applicant_income AS DOUBLE)) OVER () AS m FROM loan_applications WHERE applicant_income IS NOT NULL)
UNION ALL
SELECT 'coapplicant_income' AS column_name, CAST(count(x) AS BIGINT) AS n,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 1.5) END AS skewness,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(coapplicant_income AS DOUBLE) AS x, avg(CAST(coapplicant_income AS DOUBLE)) OVER () AS m FROM loan_applications WHERE coapplicant_income IS NOT NULL)
UNION ALL
SELECT 'loan_amount' AS column_name, CAST(count(x) AS BIGINT) AS n,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 1.5) END AS skewness,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(loan_amount AS DOUBLE) AS x, avg(CAST(loan_amount AS DOUBLE)) OVER () AS m FROM loan_applications WHERE loan_amount IS NOT NULL)
UNION ALL
SELECT 'loan_amount_term' AS column_name, CAST(count(x) AS BIGINT) AS n,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 1.5) END AS skewness,
  CASE WHEN count(x) > 0 AND avg((x - m) * (x - m)) > 0 THEN avg((x - m) * (x - m) * (x - m) * (x - m)) / pow(avg((x - m) * (x - m)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(loan_amount_term AS DOUBLE) AS x, avg(CAST(loan_amount_term AS DOUBLE)) OVER () AS m FROM loan_applications WHERE loan_amount_term IS NOT NULL)
