-- Quarters of each fact table with rows ingested since the previous build.
WITH fresh AS (
  SELECT 'bid_responses' AS table_name, date FROM bid_responses WHERE ingested_at >= TIMESTAMP '2026-08-07 00:00:00'
  UNION ALL SELECT 'partner_ledger', date FROM partner_ledger WHERE ingested_at >= TIMESTAMP '2026-08-07 00:00:00'
  UNION ALL SELECT 'enriched_responses', date FROM enriched_responses WHERE ingested_at >= TIMESTAMP '2026-08-07 00:00:00'
  UNION ALL SELECT 'demand_daily', date FROM demand_daily WHERE ingested_at >= TIMESTAMP '2026-08-07 00:00:00'
)
SELECT table_name, CAST(date_trunc('quarter', date) AS DATE) AS quarter, CAST(COUNT(*) AS BIGINT) AS new_rows,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM fresh
GROUP BY 1, 2
