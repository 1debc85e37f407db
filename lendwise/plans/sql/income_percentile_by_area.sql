SELECT property_area, CAST(count(applicant_income) AS BIGINT) AS n,
  CAST(quantile_cont(applicant_income, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_cont(applicant_income, 0.9) AS DOUBLE) AS p90
FROM loan_applications GROUP BY property_area
