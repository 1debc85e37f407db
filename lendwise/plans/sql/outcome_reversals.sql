WITH d AS (SELECT DISTINCT loan_id, decided_at, loan_status FROM loan_outcomes),
o AS (SELECT loan_id, decided_at, loan_status,
        lag(loan_status) OVER (PARTITION BY loan_id ORDER BY decided_at) AS prev,
        row_number() OVER (PARTITION BY loan_id ORDER BY decided_at) AS rn
      FROM d)
SELECT loan_id, arg_min_null(loan_status, decided_at) AS first_status, arg_max_null(loan_status, decided_at) AS final_status,
  CAST(sum(CASE WHEN rn > 1 AND prev IS DISTINCT FROM loan_status THEN 1 ELSE 0 END) AS INTEGER) AS n_changes
FROM o GROUP BY loan_id
HAVING sum(CASE WHEN rn > 1 AND prev IS DISTINCT FROM loan_status THEN 1 ELSE 0 END) >= 1
