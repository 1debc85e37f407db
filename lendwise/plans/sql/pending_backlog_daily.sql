WITH opened AS (SELECT loan_id, epoch_us(min(received_at)) AS opened FROM score_requests GROUP BY loan_id),
decided AS (SELECT loan_id, epoch_us(min(decided_at)) AS decided FROM loan_outcomes GROUP BY loan_id),
loans AS (
  SELECT opened, CASE WHEN decided IS NULL THEN 9000000000000000000 ELSE greatest(opened, decided) END AS closed
  FROM opened LEFT JOIN decided USING (loan_id)),
days AS (
  SELECT unnest(range(min(opened) // 86400000000, max(opened) // 86400000000 + 1)) AS number FROM loans),
ends AS (SELECT number, number * 86400000000 AS start, (number + 1) * 86400000000 AS stop FROM days)
SELECT DATE '1970-01-01' + CAST(number AS INTEGER) AS day,
  count(*) FILTER (WHERE opened >= start) AS n_new,
  count(*) FILTER (WHERE closed >= start AND closed < stop) AS n_closed,
  count(*) FILTER (WHERE closed >= stop) AS n_open,
  count(*) FILTER (WHERE closed >= stop AND stop - opened > 30 * 86400000000) AS n_open_30_days
FROM ends JOIN loans ON opened < stop
GROUP BY number
