-- Daily revenue of deal names first seen on or after the campaign start.
WITH firsts AS (
  SELECT deal_name FROM partner_ledger WHERE deal_name IS NOT NULL
  GROUP BY deal_name HAVING MIN(date) >= DATE '2026-07-01'
)
SELECT p.date, p.deal_name, CAST(ROUND(SUM(p.revenue), 2) AS DOUBLE) AS revenue
FROM partner_ledger p JOIN firsts f ON p.deal_name = f.deal_name
GROUP BY 1, 2
