-- First and last date, active days, rows and revenue of every ledger deal name.
SELECT deal_name, MIN(date) AS first_seen, MAX(date) AS last_seen,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue
FROM partner_ledger
GROUP BY deal_name
