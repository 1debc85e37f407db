WITH s(loan_status, pos) AS (VALUES ('Y', 0), ('N', 1)),
c AS (SELECT s.loan_status, s.pos, CAST(count(a.loan_status) AS BIGINT) AS n
      FROM s LEFT JOIN loan_applications a ON a.loan_status = s.loan_status GROUP BY s.loan_status, s.pos)
SELECT loan_status, n, CAST(row_number() OVER (ORDER BY n DESC, pos) - 1 AS INTEGER) AS idx FROM c
