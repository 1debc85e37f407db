SELECT s.loan_status,
  CAST(count(a.loan_status) FILTER (WHERE a.property_area = 'Rural') AS BIGINT) AS Rural,
  CAST(count(a.loan_status) FILTER (WHERE a.property_area = 'Semiurban') AS BIGINT) AS Semiurban,
  CAST(count(a.loan_status) FILTER (WHERE a.property_area = 'Urban') AS BIGINT) AS Urban
FROM (VALUES ('Y'), ('N')) s(loan_status)
LEFT JOIN loan_applications a ON a.loan_status = s.loan_status
GROUP BY s.loan_status
