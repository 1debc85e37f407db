WITH u AS (
SELECT 'loan_applications' AS table_name, 'gender' AS column_name, gender AS raw_value, (CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'married' AS column_name, married AS raw_value, (CASE lower(regexp_replace(married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'dependents' AS column_name, dependents AS raw_value, (CASE lower(regexp_replace(dependents, '^\s+|\s+$', '', 'g')) WHEN '0' THEN '0' WHEN '1' THEN '1' WHEN '2' THEN '2' WHEN '3+' THEN '3+' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'education' AS column_name, education AS raw_value, (CASE lower(regexp_replace(education, '^\s+|\s+$', '', 'g')) WHEN 'graduate' THEN 'Graduate' WHEN 'not graduate' THEN 'Not Graduate' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'self_employed' AS column_name, self_employed AS raw_value, (CASE lower(regexp_replace(self_employed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'property_area' AS column_name, property_area AS raw_value, (CASE lower(regexp_replace(property_area, '^\s+|\s+$', '', 'g')) WHEN 'urban' THEN 'Urban' WHEN 'semiurban' THEN 'Semiurban' WHEN 'rural' THEN 'Rural' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS table_name, 'loan_status' AS column_name, loan_status AS raw_value, (CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 'Y' WHEN 'n' THEN 'N' END) AS canonical FROM loan_applications
UNION ALL
SELECT 'score_requests' AS table_name, 'gender' AS column_name, gender AS raw_value, (CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END) AS canonical FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'married' AS column_name, married AS raw_value, (CASE lower(regexp_replace(married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS canonical FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'dependents' AS column_name, dependents AS raw_value, (CASE lower(regexp_replace(dependents, '^\s+|\s+$', '', 'g')) WHEN '0' THEN '0' WHEN '1' THEN '1' WHEN '2' THEN '2' WHEN '3+' THEN '3+' END) AS canonical FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'education' AS column_name, education AS raw_value, (CASE lower(regexp_replace(education, '^\s+|\s+$', '', 'g')) WHEN 'graduate' THEN 'Graduate' WHEN 'not graduate' THEN 'Not Graduate' END) AS canonical FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'self_employed' AS column_name, self_employed AS raw_value, (CASE lower(regexp_replace(self_employed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS canonical FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'property_area' AS column_name, property_area AS raw_value, (CASE lower(regexp_replace(property_area, '^\s+|\s+$', '', 'g')) WHEN 'urban' THEN 'Urban' WHEN 'semiurban' THEN 'Semiurban' WHEN 'rural' THEN 'Rural' END) AS canonical FROM score_requests
)
SELECT table_name, column_name, raw_value, canonical, coalesce(raw_value = canonical, false) AS exact_match,
  CAST(count(*) AS BIGINT) AS n
FROM u GROUP BY table_name, column_name, raw_value, canonical
