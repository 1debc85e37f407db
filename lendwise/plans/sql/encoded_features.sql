WITH dict AS (
WITH c AS (SELECT loan_id, received_at, loan_status, coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married, coalesce(dependents, '2') AS dependents, coalesce(education, 'Graduate') AS education, coalesce(CAST(credit_history AS DOUBLE), 1.0) AS credit_history, coalesce(self_employed, 'No') AS self_employed, coalesce(property_area, 'Semiurban') AS property_area, coalesce(loan_amount_term, 360) AS loan_amount_term, CASE WHEN coalesce(CAST(applicant_income AS DOUBLE), 3812.5) > 0 THEN pow(coalesce(CAST(applicant_income AS DOUBLE), 3812.5), 0.3333) ELSE 0.0 END AS cube_root_applicant_income, CASE WHEN coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5) > 0 THEN pow(coalesce(CAST(coapplicant_income AS DOUBLE), 1239.5), 0.3333) ELSE 0.0 END AS cube_root_coapplicant_income, CASE WHEN coalesce(CAST(loan_amount AS DOUBLE), 126.0) > 0 THEN pow(coalesce(CAST(loan_amount AS DOUBLE), 126.0), 0.3333) ELSE 0.0 END AS cube_root_loan_amount
FROM loan_applications
WHERE loan_status IN ('Y', 'N')),
l AS (SELECT 'gender' AS feature, gender AS level FROM c UNION ALL SELECT 'married' AS feature, married AS level FROM c UNION ALL SELECT 'dependents' AS feature, dependents AS level FROM c UNION ALL SELECT 'education' AS feature, education AS level FROM c UNION ALL SELECT 'self_employed' AS feature, self_employed AS level FROM c UNION ALL SELECT 'property_area' AS feature, property_area AS level FROM c),
n AS (SELECT feature, level, CAST(count(*) AS BIGINT) AS n FROM l WHERE level IS NOT NULL GROUP BY feature, level)
SELECT feature, level, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) - 1 AS INTEGER) AS idx FROM n
), lab AS (
WITH s(loan_status, pos) AS (VALUES ('Y', 0), ('N', 1)),
c AS (SELECT s.loan_status, s.pos, CAST(count(a.loan_status) AS BIGINT) AS n
      FROM s LEFT JOIN loan_applications a ON a.loan_status = s.loan_status GROUP BY s.loan_status, s.pos)
SELECT loan_status, n, CAST(row_number() OVER (ORDER BY n DESC, pos) - 1 AS INTEGER) AS idx FROM c
), r AS (
  SELECT loan_id, received_at, loan_status, coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married, coalesce(dependents, '2') AS dependents, coalesce(education, 'Graduate') AS education, coalesce(self_employed, 'No') AS self_employed, coalesce(property_area, 'Semiurban') AS property_area,
         credit_history, loan_amount_term, applicant_income, coapplicant_income
  FROM loan_applications WHERE loan_status IN ('Y', 'N')
)
SELECT r.loan_id, r.received_at, CAST((SELECT idx FROM lab WHERE lab.loan_status = r.loan_status) AS DOUBLE) AS label,
  list_value(CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'gender' AND d.level = r.gender), (SELECT count(*) FROM dict d WHERE d.feature = 'gender')) AS DOUBLE), CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'married' AND d.level = r.married), (SELECT count(*) FROM dict d WHERE d.feature = 'married')) AS DOUBLE), CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'dependents' AND d.level = r.dependents), (SELECT count(*) FROM dict d WHERE d.feature = 'dependents')) AS DOUBLE), CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'education' AND d.level = r.education), (SELECT count(*) FROM dict d WHERE d.feature = 'education')) AS DOUBLE), CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'self_employed' AND d.level = r.self_employed), (SELECT count(*) FROM dict d WHERE d.feature = 'self_employed')) AS DOUBLE), CAST(coalesce((SELECT d.idx FROM dict d WHERE d.feature = 'property_area' AND d.level = r.property_area), (SELECT count(*) FROM dict d WHERE d.feature = 'property_area')) AS DOUBLE), coalesce(CAST(r.credit_history AS DOUBLE), 1.0), CAST(CASE WHEN coalesce(r.loan_amount_term, 360) < 150 THEN 0 WHEN coalesce(r.loan_amount_term, 360) < 200 THEN 1 WHEN coalesce(r.loan_amount_term, 360) < 350 THEN 2 WHEN coalesce(r.loan_amount_term, 360) < 450 THEN 3 ELSE 4 END AS DOUBLE), CASE WHEN coalesce(CAST(r.applicant_income AS DOUBLE), 3812.5) > 0 THEN pow(coalesce(CAST(r.applicant_income AS DOUBLE), 3812.5), 0.3333) ELSE 0.0 END, CASE WHEN coalesce(CAST(r.coapplicant_income AS DOUBLE), 1239.5) > 0 THEN pow(coalesce(CAST(r.coapplicant_income AS DOUBLE), 1239.5), 0.3333) ELSE 0.0 END) AS features
FROM r
