-- In-scope demand revenue and impressions per quarter and dimensions before the build date.
WITH scoped AS (
  SELECT d.*,
         CASE WHEN c.direct_for_dsp = d.dsp_group_name THEN 'Direct' ELSE d.connection_type END AS conn
  FROM demand_daily d LEFT JOIN channel_rules c ON d.channel_id = c.channel_id
  WHERE d.date >= DATE '2025-01-01' AND d.date < DATE '2026-08-07'
    AND d.connection_type <> 'Reseller'
    AND NOT contains(d.business_line, 'Direct') AND NOT contains(d.business_line, 'External')
)
SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, conn AS connection_type, business_line,
       product_category, dsp_group_name, channel_id,
       CAST(ROUND(SUM(revenue_gross), 2) AS DOUBLE) AS rev_gross,
       CAST(COALESCE(SUM(total_impressions), 0) AS BIGINT) AS impressions
FROM scoped
GROUP BY 1, 2, 3, 4, 5, 6
HAVING SUM(revenue_gross) > 0
