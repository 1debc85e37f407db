WITH history AS (
  SELECT loan_id, branch_id, CAST(loan_status = 'Y' AS INTEGER) AS y,
         CAST(floor((CAST(('0x' || substr(sha256('lendwise-folds-11:' || loan_id), 1, 13)) AS BIGINT) / 4503599627370496.0) * 5) AS INTEGER) AS fold
  FROM (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) = 1)
  WHERE loan_status IN ('Y', 'N')
), asked AS (
  SELECT 'history' AS source, loan_id, branch_id, fold FROM history
  UNION ALL
  SELECT 'request', loan_id, branch_id, NULL
  FROM (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) = 1)
), folds AS (
  SELECT DISTINCT fold FROM asked
), compared AS (
  SELECT f.fold, h.branch_id, h.y FROM folds f JOIN history h ON h.fold IS DISTINCT FROM f.fold
), per_branch AS (
  SELECT fold, branch_id, count(*) AS n, sum(y) AS y FROM compared GROUP BY fold, branch_id
), overall AS (
  SELECT fold, avg(y) AS r FROM compared GROUP BY fold
)
SELECT a.source, a.loan_id, a.branch_id, a.fold, coalesce(b.n, 0) AS n_branch, (coalesce(b.y, 0) + 20 * o.r) / (coalesce(b.n, 0) + 20) AS code
FROM asked a
LEFT JOIN per_branch b ON b.fold IS NOT DISTINCT FROM a.fold AND b.branch_id IS NOT DISTINCT FROM a.branch_id
LEFT JOIN overall o ON o.fold IS NOT DISTINCT FROM a.fold
