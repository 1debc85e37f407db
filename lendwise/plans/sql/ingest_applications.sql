SELECT loan_id, (CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END) AS gender, (CASE lower(regexp_replace(married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS married, (CASE lower(regexp_replace(dependents, '^\s+|\s+$', '', 'g')) WHEN '0' THEN '0' WHEN '1' THEN '1' WHEN '2' THEN '2' WHEN '3+' THEN '3+' END) AS dependents, (CASE lower(regexp_replace(education, '^\s+|\s+$', '', 'g')) WHEN 'graduate' THEN 'Graduate' WHEN 'not graduate' THEN 'Not Graduate' END) AS education, (CASE lower(regexp_replace(self_employed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) AS self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, (CASE lower(regexp_replace(property_area, '^\s+|\s+$', '', 'g')) WHEN 'urban' THEN 'Urban' WHEN 'semiurban' THEN 'Semiurban' WHEN 'rural' THEN 'Rural' END) AS property_area, (CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 'Y' WHEN 'n' THEN 'N' END) AS loan_status, branch_id, submitted_at, received_at, remarks
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE NOT (((gender IS NOT NULL AND regexp_replace(gender, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END) IS NULL) OR (married IS NOT NULL AND regexp_replace(married, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) OR (dependents IS NOT NULL AND regexp_replace(dependents, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(dependents, '^\s+|\s+$', '', 'g')) WHEN '0' THEN '0' WHEN '1' THEN '1' WHEN '2' THEN '2' WHEN '3+' THEN '3+' END) IS NULL) OR (education IS NOT NULL AND regexp_replace(education, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(education, '^\s+|\s+$', '', 'g')) WHEN 'graduate' THEN 'Graduate' WHEN 'not graduate' THEN 'Not Graduate' END) IS NULL) OR (self_employed IS NOT NULL AND regexp_replace(self_employed, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(self_employed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) OR (property_area IS NOT NULL AND regexp_replace(property_area, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(property_area, '^\s+|\s+$', '', 'g')) WHEN 'urban' THEN 'Urban' WHEN 'semiurban' THEN 'Semiurban' WHEN 'rural' THEN 'Rural' END) IS NULL) OR (loan_status IS NOT NULL AND regexp_replace(loan_status, '^\s+|\s+$', '', 'g') <> '' AND (CASE lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) WHEN 'y' THEN 'Y' WHEN 'n' THEN 'N' END) IS NULL)) OR ((loan_status IS NULL OR regexp_replace(loan_status, '^\s+|\s+$', '', 'g') = '')) OR ((coalesce(applicant_income < 0, false) OR coalesce(coapplicant_income < 0, false) OR coalesce(loan_amount < 0, false))) OR (coalesce(loan_amount_term <= 0, false)) OR (coalesce(credit_history NOT IN (0, 1), false)))
