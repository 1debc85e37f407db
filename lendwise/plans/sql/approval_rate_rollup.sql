SELECT CAST(CASE grouping(property_area, education) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
  property_area, education, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE loan_status = 'Y') AS BIGINT) AS n_approved,
  CAST(count(*) FILTER (WHERE loan_status = 'Y') AS DOUBLE) / count(*) AS approval_rate
FROM loan_applications WHERE loan_status IN ('Y', 'N')
GROUP BY ROLLUP (property_area, education)
