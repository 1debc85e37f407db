SELECT loan_id, CAST(floor((CAST(('0x' || substr(sha256('lendwise-folds-11:' || loan_id), 1, 13)) AS BIGINT) / 4503599627370496.0) * 5) AS INTEGER) AS fold
FROM (SELECT DISTINCT loan_id FROM loan_applications WHERE loan_status IN ('Y', 'N'))
WHERE (CAST(('0x' || substr(sha256('lendwise-split-11:' || loan_id), 1, 13)) AS BIGINT) / 4503599627370496.0) >= 0.2
