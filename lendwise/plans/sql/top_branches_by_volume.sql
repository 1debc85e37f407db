SELECT CAST(row_number() OVER (ORDER BY n_loans DESC, branch_id) AS INTEGER) AS rank, branch_id, branch_code, n_loans
FROM (SELECT a.branch_id, b.branch_code, CAST(count(DISTINCT a.loan_id) AS BIGINT) AS n_loans
      FROM loan_applications a JOIN branches b ON a.branch_id = b.branch_id
      GROUP BY a.branch_id, b.branch_code)
ORDER BY n_loans DESC, branch_id
LIMIT 10
