-- Per fact table and quarter: all rows and revenue beside the rows ingested since the previous build.
WITH facts AS (
  SELECT 'bid_responses' AS table_name, date, ingested_at, net_imp_paid * 0.001 AS revenue FROM bid_responses
  UNION ALL SELECT 'partner_ledger', date, ingested_at, revenue FROM partner_ledger
  UNION ALL SELECT 'enriched_responses', date, ingested_at, revenue FROM enriched_responses
  UNION ALL SELECT 'demand_daily', date, ingested_at, revenue_gross FROM demand_daily
), marked AS (
  SELECT table_name, CAST(date_trunc('quarter', date) AS DATE) AS quarter, revenue,
         ingested_at >= TIMESTAMP '2026-08-07 00:00:00' AS late,
         date_diff('day', date, CAST(ingested_at AS DATE)) AS delay
  FROM facts
)
SELECT table_name, quarter,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(ROUND(COALESCE(SUM(revenue), 0), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(COALESCE(SUM(revenue) FILTER (WHERE late), 0), 2) AS DOUBLE) AS late_revenue,
       CASE WHEN COALESCE(SUM(revenue), 0) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(revenue) FILTER (WHERE late), 0) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) END AS late_share,
       CAST(MAX(delay) FILTER (WHERE late) AS INTEGER) AS max_days_late
FROM marked
GROUP BY 1, 2
