-- In-scope demand revenue for the two rolling weeks before the build date.
WITH scoped AS (
  SELECT d.*,
         CASE WHEN c.direct_for_dsp = d.dsp_group_name THEN 'Direct' ELSE d.connection_type END AS conn,
         CASE WHEN d.date >= DATE '2026-07-31' THEN 'current_week' ELSE 'previous_week' END AS period
  FROM demand_daily d LEFT JOIN channel_rules c ON d.channel_id = c.channel_id
  WHERE d.date >= DATE '2026-07-24' AND d.date < DATE '2026-08-07'
    AND d.connection_type <> 'Reseller'
    AND NOT contains(d.business_line, 'Direct') AND NOT contains(d.business_line, 'External')
)
SELECT period, conn AS connection_type, business_line, product_category, dsp_group_name, account, channel_id,
       CAST(ROUND(SUM(revenue_gross), 2) AS DOUBLE) AS rev_gross
FROM scoped
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING SUM(revenue_gross) > 0
